"""Distributes this package to executors so that Python workers can import it without installing it."""

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from faremill.session import get_shared_folder
from faremill.sources.files import Folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to executors via the shared directory, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _sources(resources.files(__package__), __package__):
                archive.writestr(name, source)
        folder = Folder(spark, get_shared_folder(spark))
        file_name = f"{__package__}-{uuid.uuid4().hex}.zip"
        folder.write_bytes(file_name, buffer.getvalue())
        sc.addPyFile(folder.uri_of(file_name))
        _shipped_app_ids.add(sc.applicationId)


def _sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
