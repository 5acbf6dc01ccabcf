import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faremill.queries import inputs
from faremill.session import build_session
from faremill.sources.files import Folder
from faremill.sources.tables import Workspace
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The suite runs thousands of tiny jobs that finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory):
    """Return a directory of the smallest sample tables, with handwritten edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("data")
    for name in inputs.SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(odd_rows.TABLES[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    """Return a directory with an empty copy of every input table."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in inputs.SCHEMAS:
        pq.write_table(
            pq.read_schema(sample_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def shared_studies():
    return {}


@pytest.fixture
def run_query(spark, shared_studies, monkeypatch):
    """Return a query runner that reuses persisted stages across queries on the same input directory."""

    def run(query, input_dir):
        if input_dir not in shared_studies:
            shared_studies[input_dir] = Workspace(spark, f"{input_dir}-workspace")
        monkeypatch.setattr(
            inputs, "new_workspace", lambda _: shared_studies[input_dir]
        )
        return query(spark, input_dir).toArrow()

    return run


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of one test."""
    original_values = []

    def override_conf(overrides):
        for key, value in overrides.items():
            original_values.append((key, spark.conf.get(key)))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_values):
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that fails a table's nth subsequent write once, after writing its files but before commit."""
    original_write_bytes = Folder.write_bytes

    def inject_failure(table_name, nth=1):
        remaining = nth

        def failing_write_bytes(folder, name, content):
            nonlocal remaining
            if folder.path.endswith(f"/{table_name}/_log"):
                remaining -= 1
                if remaining == 0:
                    raise InterruptedError("stopped by the test")
            original_write_bytes(folder, name, content)

        monkeypatch.setattr(Folder, "write_bytes", failing_write_bytes)

    return inject_failure
