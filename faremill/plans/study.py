"""Revenue study pipeline: predict each taxi's revenue from its trips in the previous year.

::

    trips -> clean_trips_<year> -> features_<year>, labels_<year> -> train and test tables
          -> <name>_model -> <name>_predictions

Each stage is materialized as a named table in a workspace. Requesting a stage builds any missing upstream
stages, so an interrupted study resumes where it left off.
"""

import hashlib
import logging
import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faremill.functions.periods import Every
from faremill.models.base import Model, Regressor
from faremill.models.evaluation import ACTUAL, PREDICTION, with_residual
from faremill.models.mllib import LeastSquares
from faremill.models.store import load_model, save_model
from faremill.models.tuning import GridSearch
from faremill.operators.cleaning import (
    STEPS,
    CleaningRules,
    cleaning_row_counts,
    kept_trips,
    screen_trips,
)
from faremill.operators.matrix import (
    LABEL,
    build_matrix,
    feature_names,
    build_period_labels,
)
from faremill.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    assign_split,
    attach_labels,
    count_attrition,
)
from faremill.plans.ingest import ExportLoader
from faremill.schema import TAXI, TOTAL
from faremill.session import run_concurrently
from faremill.sources.tables import Table, Workspace
from faremill.sources.trip_store import TripStore, slice_trips

log = logging.getLogger(__name__)

YEAR = "trip_year"
FEATURES = tuple(feature_names(periods=12))


@dataclass(frozen=True)
class StudySettings:
    """Configuration for a study's stages.

    Periods are numbered from the start of each year. ``label`` is the next year's total, or ``y_<n>`` for its n-th
    ``label_period``.
    """

    first_year: int = 2015
    cleaning: CleaningRules = CleaningRules()
    test_share: float = 0.2
    seed: int = 999
    feature_period: Every = Every(1, "month")
    label_period: Every = Every(1, "month")
    label: str = LABEL

    def __post_init__(self):
        periods, _ = self.label_period.within(self.years[1])
        if self.label not in (
            LABEL,
            *(f"y_{period_no}" for period_no in range(1, len(periods) + 1)),
        ):
            raise ValueError(
                f"label must be {LABEL} or one of y_1 to y_{len(periods)}, not {self.label!r}"
            )

    @property
    def feature_periods(self) -> int:
        """The number of feature periods in the first year."""
        return len(self.feature_period.within(self.first_year)[0])

    @property
    def years(self) -> tuple[int, int]:
        """The feature year and the label year."""
        return self.first_year, self.first_year + 1


def compute_version_label(*inputs: object) -> str:
    """Hash a result's inputs into a version label that changes whenever any input changes."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def clean_year(
    trips: DataFrame,
    year: int,
    output: Table,
    rules: CleaningRules = CleaningRules(),
    labels: Iterable[str] = (),
) -> dict[str, tuple[int, int]]:
    """Clean one year of stored trips and overwrite the output table with the result.

    Returns the row counts before and after each step. They are observed during the write to avoid an extra pass,
    along with the approximate number of distinct totals, which saves a scan when building features.
    """
    observation = Observation()
    distinct_totals = F.approx_count_distinct(TOTAL).alias("totals")
    screened = screen_trips(slice_trips(trips, year=year), rules, reread=True)
    with output.transaction(labels, replaces=True) as commit:
        output.write(
            commit,
            kept_trips(
                screened.observe(observation, cleaning_row_counts(), distinct_totals)
            ),
        )
        counts = observation.get.get("survivors") or [0] * (len(STEPS) + 1)
        commit.notes["rows"] = audit = {
            step: (counts[index], counts[index + 1]) for index, step in enumerate(STEPS)
        }
        commit.notes["distinct_totals"] = observation.get.get("totals")
    for step, (rows_before, rows_after) in audit.items():
        log.info(
            "cleaning %d, %s: %d rows before, %d after",
            year,
            step,
            rows_before,
            rows_after,
        )
    return audit


class SplitTables:
    """The four model input tables: train and test features, and train and test labels."""

    def __init__(self, workspace: Workspace, label: str, prefix: str = ""):
        self.spark, self.label = workspace.spark, label
        self._tables = {
            (side, kind): workspace.table(f"{prefix}{side}_{kind}")
            for side in (TRAIN, TEST)
            for kind in ("features", "labels")
        }

    def save(self, build_split: Callable[[], DataFrame], version_label: str) -> None:
        """Overwrite the tables that lack ``version_label``, using the labeled, split taxis from ``build_split``."""
        stale_keys = [
            key
            for key, table in self._tables.items()
            if version_label not in table.labels()
        ]
        taxis = build_split() if stale_keys else None

        def save_table(side: str, kind: str) -> None:
            split_df = taxis.where(F.col(SPLIT) == side)
            output_df = (
                split_df.select(TAXI, self.label)
                if kind == "labels"
                else split_df.drop(self.label, SPLIT)
            )
            self._tables[side, kind].replace(output_df, [version_label])

        run_concurrently(self.spark, (partial(save_table, *key) for key in stale_keys))

    def side(self, side: str) -> DataFrame:
        """Return the features and label for the train or test set."""
        return (
            self._tables[side, "features"]
            .read()
            .join(self._tables[side, "labels"].read(), TAXI)
        )

    def both(self) -> DataFrame:
        """Return the union of the train and test sets with a ``split`` column."""
        return reduce(
            DataFrame.union,
            (self.side(side).withColumn(SPLIT, F.lit(side)) for side in (TRAIN, TEST)),
        )


class Study:
    """A study pipeline whose stages are materialized on demand.

    A saved stage is reused until its inputs change: the settings it depends on and the ``versions`` of the
    trips for its years, which ``of_store`` reads from the store. New trips in one year therefore do not
    invalidate the other year's stages, and a new seed does not invalidate any yearly stage.
    """

    def __init__(
        self,
        trips: DataFrame,
        workspace: Workspace,
        settings: StudySettings = StudySettings(),
        versions: Mapping[int, str] | None = None,
    ):
        self.trips = trips
        self.workspace = workspace
        self.settings = settings
        self.first_year, self.second_year = settings.years
        self._versions = versions or {}
        self.feature_names = tuple(feature_names(settings.feature_periods))
        self.label = settings.label
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def of_store(
        cls,
        store: TripStore,
        workspace: Workspace,
        settings: StudySettings = StudySettings(),
    ) -> "Study":
        """Create a study from the current snapshot of a trip store."""
        versions = store.year_versions()
        return cls(store.scan(), workspace, settings, versions)

    def cleaned(self, year: int) -> DataFrame:
        """Return a year's cleaned trips."""
        return self._cleaned_table(year).read()

    def features(self, year: int) -> DataFrame:
        """Return a year's feature matrix: 14 features per taxi and period, or 168 with monthly periods."""

        def build(table: Table, labels: list[str]) -> None:
            cleaned, (periods, frequency) = self._cleaned_table(
                year
            ), self.settings.feature_period.within(year)
            matrix = build_matrix(
                cleaned.read(),
                periods,
                frequency,
                cleaned.latest().notes.get("distinct_totals"),
            )
            columns = feature_names(len(periods))
            observation = Observation()
            incomplete_count = F.expr(
                f"count_if(size(array_compact(array({', '.join(columns)}))) < {len(columns)})"
            )
            with table.transaction(labels, replaces=True) as commit:
                table.write(
                    commit,
                    matrix.observe(observation, incomplete_count.alias("incomplete")),
                )
                if matrix.columns != [TAXI, *columns] or observation.get.get(
                    "incomplete"
                ):
                    raise ValueError(f"the features of {year} are incomplete")

        return self._stage(
            f"features_{year}",
            self._year_edition(year, self.settings.feature_period),
            build,
        ).read()

    def labels(self, year: int) -> DataFrame:
        """Return each taxi's revenue from cleaned trips, for the whole year and for each label period."""

        def build(table: Table, labels: list[str]) -> None:
            table.replace(
                build_period_labels(
                    self.cleaned(year), *self.settings.label_period.within(year)
                ),
                labels,
            )

        return self._stage(
            f"labels_{year}",
            self._year_edition(year, self.settings.label_period),
            build,
        ).read()

    def per_year(self, stage: Callable[[int], DataFrame]) -> list[DataFrame]:
        """Build a yearly stage for both years concurrently and return the results in year order."""
        return run_concurrently(
            self.workspace.spark, (partial(stage, year) for year in self.settings.years)
        )

    def both_years(self, stage: Callable[[int], DataFrame]) -> DataFrame:
        """Union a stage's output for both years, with ``trip_year`` as the last column."""
        df_year_pairs = zip(self.per_year(stage), self.settings.years)
        return reduce(
            DataFrame.union,
            (df.withColumn(YEAR, F.lit(year)) for df, year in df_year_pairs),
        )

    def features_and_labels(self) -> list[DataFrame]:
        """Return the first year's features and the second year's labels, building them concurrently."""
        stages = [
            partial(self.features, self.first_year),
            partial(self.labels, self.second_year),
        ]
        return run_concurrently(self.workspace.spark, stages)

    def train(self) -> DataFrame:
        """Return the features and label for the training set."""
        return self._split_tables().side(TRAIN)

    def test(self) -> DataFrame:
        """Return the features and label for the test set."""
        return self._split_tables().side(TEST)

    def split(self) -> DataFrame:
        """Return the features, label and ``split`` for every taxi present in both years."""
        return self._split_tables().both()

    def fit(self, regressor: Regressor) -> Model:
        """Fit a regressor on the training set without saving the model."""
        return regressor.fit(self.train(), self.feature_names, self.label)

    def model(self, name: str, regressor: Regressor) -> Model:
        """Load a model from the workspace, first fitting it on the training set if it is missing or stale."""

        def build(table: Table, labels: list[str]) -> None:
            save_model(self.fit(regressor), table, labels)

        return load_model(
            self._stage(f"{name}_model", self.split_edition(regressor), build)
        )

    def score(self, model: Model) -> DataFrame:
        """Return a model's prediction and residual for every taxi in the train and test sets."""
        predictions = model.transform(self.split())
        return with_residual(
            predictions.select(TAXI, SPLIT, F.col(self.label).alias(ACTUAL), PREDICTION)
        )

    def predictions(self, name: str, regressor: Regressor) -> DataFrame:
        """Return the saved model's materialized predictions and residuals."""

        def build(table: Table, labels: list[str]) -> None:
            table.replace(self.score(self.model(name, regressor)), labels)

        return self._stage(
            f"{name}_predictions", self.split_edition(regressor), build
        ).read()

    def tune(self, name: str, search: GridSearch) -> DataFrame:
        """Run a grid search, save the refitted best model under ``name`` and return all candidates' scores."""

        def build(table: Table, labels: list[str]) -> None:
            result = search.run(
                self.train(), self.test(), self.feature_names, self.label
            )
            if result.best is not None:
                model_version = self.split_edition(result.best.settings)
                save_model(
                    result.best, self.workspace.table(f"{name}_model"), [model_version]
                )
            for top_candidate in search.leaders(result.candidates).collect():
                log.info("%s candidate: %s", name, top_candidate.asDict())
            table.replace(result.candidates, labels)

        search_version = self.split_edition(
            search.candidates(), search.folds, search.metric.__name__
        )
        return self._stage(f"{name}_search", search_version, build).read()

    def split_edition(self, *extra_inputs: object) -> str:
        """Return the version label for a result that depends on the train/test split and ``extra_inputs``."""
        return compute_version_label(
            *map(self._year_edition, self.settings.years), self.settings, *extra_inputs
        )

    def _cleaned_table(self, year: int) -> Table:
        build = partial(clean_year, self.trips, year, rules=self.settings.cleaning)
        return self._stage(f"clean_trips_{year}", self._year_edition(year), build)

    def _split_tables(self) -> SplitTables:
        def build_split() -> DataFrame:
            features, labels = self.features_and_labels()
            taxis = attach_labels(features, labels, self.label)
            settings = self.settings
            jobs = [
                partial(assign_split, taxis, settings.test_share, settings.seed),
                count_attrition(features, labels).first,
            ]
            split_df, attrition = run_concurrently(self.workspace.spark, jobs)
            log.info(
                "%d of %d taxis have no label in %d",
                attrition.leavers,
                attrition.taxis,
                self.second_year,
            )
            return split_df

        tables = SplitTables(self.workspace, self.label)
        with self._lock(SPLIT):
            tables.save(build_split, self.split_edition())
        return tables

    def _stage(
        self, name: str, version_label: str, build: Callable[..., object]
    ) -> Table:
        """Return a stage's table, first calling ``build(table, labels=...)`` if it is missing or stale."""
        table = self.workspace.table(name)
        with self._lock(name):
            if version_label not in table.labels():
                build(table, labels=[version_label])
        return table

    def _year_edition(self, year: int, *extra_inputs: object) -> str:
        return compute_version_label(
            year, self._versions.get(year), self.settings.cleaning, *extra_inputs
        )

    def _lock(self, name: str) -> threading.Lock:
        return self._locks.setdefault(name, threading.Lock())


def predict_from_exports(
    spark: SparkSession,
    export_folder: str,
    dictionary_path: str,
    workspace_path: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run the pipeline end to end, from raw exports to the linear baseline's saved predictions.

    The workspace also holds the trip store, which may already contain trips. Rerunning after an interruption
    or after new exports arrive rebuilds only missing or stale stages.
    """
    loader = ExportLoader(spark, export_folder, dictionary_path, workspace_path)
    loader.load()
    return baseline_predictions(
        Study.of_store(loader.store, Workspace(spark, workspace_path), settings)
    )


def baseline_predictions(study: Study) -> DataFrame:
    """Return the linear baseline's saved predictions joined with each taxi's first-year revenue."""
    stages = [
        partial(study.predictions, "linear", LeastSquares()),
        partial(study.labels, study.first_year),
    ]
    predictions, prior_labels = run_concurrently(study.workspace.spark, stages)
    prior_revenue = F.col(LABEL).alias(f"revenue_{study.first_year}")
    return predictions.join(prior_labels, TAXI).select(
        TAXI, SPLIT, prior_revenue, ACTUAL, PREDICTION, "residual"
    )
