"""Exactly-once ingestion of raw export files into the trip store."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.schema import TAXI
from faremill.session import literal_table, materialize
from faremill.sources import exports
from faremill.sources.dictionary import (
    RAW_ID,
    assign_codes,
    read_dictionary,
    write_dictionary,
)
from faremill.sources.exports import FILE, is_export
from faremill.sources.files import Folder, staged
from faremill.sources.lines import read_lines
from faremill.sources.trip_store import TripStore

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 1000

_REPORT = (
    f"{FILE} string, status string, data_lines long, malformed_lines long, first_malformed_line long,"
    " unknown_taxi_lines long, stored_rows long"
)


class ExportLoader:
    """Loads export files from a folder, replacing raw taxi IDs with their dictionary codes.

    File names are committed atomically with their trips, so loads are idempotent: an interrupted load can be
    safely rerun, and a run with no new files is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        export_folder: str,
        dictionary_path: str,
        store_path: str,
    ):
        self.spark = spark
        self.dictionary_path = dictionary_path
        self.folder = Folder(spark, export_folder)
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no export folder at {self.folder.path}")
        self.codes = read_dictionary(spark, dictionary_path)
        self.store = TripStore(spark, store_path)

    def load(
        self, names: Iterable[str] | None = None, max_files: int | None = None
    ) -> list[str]:
        """Load valid lines from new exports, quarantine the rest, and return the loaded file names.

        ``names`` restricts the load to the given files. Files beyond ``max_files`` are deferred to later runs.
        """
        self.store.create()
        new_files = self.new_exports()
        files = self.folder.files_named(
            new_files if names is None else new_files.intersection(names)
        )[:max_files]
        for batch in batched(files, FILES_PER_COMMIT):
            with self._checked(batch) as validated:
                self.store.quarantine.add(
                    exports.rejected_lines(exports.number_lines(validated)), batch
                )
                self.store.append(exports.accepted_trips(validated), batch)
            log.info("loaded %d export files, through %s", len(batch), batch[-1])
        return files

    def load_strictly(self) -> DataFrame:
        """Load only the new exports with no malformed lines, and return a report covering every new file.

        Lines with unknown taxi IDs are quarantined without failing their file. Rejected files are not marked as
        loaded, so they are picked up again once fixed.
        """
        self.store.create()
        reports = [literal_table(self.spark, [], _REPORT)]
        loaded_files = self.store.trips.labels()
        for batch in batched(
            (name for name in self.folder.files() if name not in loaded_files),
            FILES_PER_COMMIT,
        ):
            with self._checked(batch) as validated:
                numbered_lines = exports.number_lines(validated)
                report = materialize(exports.file_report(numbered_lines))
                valid_files = [
                    name
                    for (name,) in report.where("status = 'loaded'")
                    .select(FILE)
                    .collect()
                ]
                self.store.quarantine.add(
                    exports.rejected_lines(numbered_lines), filter(is_export, batch)
                )
                if valid_files:
                    self.store.append(
                        exports.accepted_trips(
                            validated.where(F.col(FILE).isin(valid_files))
                        ),
                        valid_files,
                    )
            reports += [
                report,
                self._report_without_lines(batch).join(report, FILE, "left_anti"),
            ]
        return reduce(DataFrame.unionByName, reports)

    def extend_dictionary(self, output_path: str) -> DataFrame:
        """Assign codes to taxi IDs that appear in the exports but not in the dictionary.

        Writes the existing and new entries to ``output_path`` and returns the new ones with their ``lost_lines``.
        """
        batch_counts = [
            literal_table(self.spark, [], f"{RAW_ID} string, lost_lines long")
        ]
        for batch in batched(
            self.folder.files_named(filter(is_export, self.folder.names())),
            FILES_PER_COMMIT,
        ):
            with read_lines(self.folder, batch) as lines:
                batch_counts.append(
                    materialize(
                        exports.unknown_taxis(exports.validate_files(lines, self.codes))
                    )
                )
        unknown_ids = (
            reduce(DataFrame.union, batch_counts)
            .groupBy(RAW_ID)
            .agg(F.sum("lost_lines").alias("lost_lines"))
        )
        new_codes = assign_codes(unknown_ids, self.codes)
        write_dictionary(
            self.codes.unionByName(new_codes.drop("lost_lines")), output_path
        )
        return new_codes

    def recover(self) -> str:
        """Assign codes to quarantined taxi IDs, replay their trips, and return the dictionary path for future loads.

        The extended dictionary is persisted with the store before the trips are written, so the same codes are
        reused after an interruption or when there is nothing left to recover.
        """
        dictionaries = self.store.dictionaries
        latest_codes = read_dictionary(self.spark, self._latest_dictionary())
        missing_codes = self.codes.subtract(latest_codes)
        codes = latest_codes.union(missing_codes)
        if codes.groupBy(TAXI).count().where("count > 1").count():
            raise ValueError(
                f"the dictionary gives away codes that {self._latest_dictionary()} has used already"
            )
        new_codes = assign_codes(
            self.store.quarantine.waiting_ids().join(codes, RAW_ID, "left_anti"), codes
        )
        if missing_codes.unionByName(new_codes).count():
            with dictionaries.transaction(replaces=True) as commit:
                write_dictionary(
                    codes.unionByName(new_codes),
                    f"{dictionaries.path_of(commit)}/codes",
                )
        self.codes = read_dictionary(self.spark, self._latest_dictionary())
        self.store.replay(self.codes)
        return self._latest_dictionary()

    def new_exports(self) -> set[str]:
        """Return the names of the exports that have not been loaded yet."""
        return set(filter(is_export, self.folder.names())) - self.store.trips.labels()

    def _latest_dictionary(self) -> str:
        dictionaries = self.store.dictionaries
        return (
            f"{dictionaries.path_of(dictionaries.latest())}/codes"
            if dictionaries.commits()
            else self.dictionary_path
        )

    @contextmanager
    def _checked(self, files: Sequence[str]) -> Iterator[DataFrame]:
        with read_lines(self.folder, files) as lines, staged(
            exports.validate_files(lines, self.codes)
        ) as validated:
            yield validated

    def _report_without_lines(self, files: Sequence[str]) -> DataFrame:
        rows = [
            (name, "bad_header" if is_export(name) else "skipped", 0, 0, None, 0, 0)
            for name in files
        ]
        return literal_table(self.spark, rows, _REPORT)
