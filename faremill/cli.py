"""Command line for scheduled runs: ``python -m faremill <command>``, or the same under ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faremill.functions.periods import Every
from faremill.plans.backtests import compare_backtests
from faremill.plans.batches import refresh_study
from faremill.plans.comparison import SEARCHES, compare_models, side_by_side
from faremill.plans.ingest import ExportLoader
from faremill.plans.study import Study, StudySettings, clean_year, predict_from_exports
from faremill.queries import cleaning, forecasts, models, periods, store, taxis
from faremill.session import build_session
from faremill.sources.tables import Workspace
from faremill.sources.trip_store import TripStore
from faremill.streaming.exports import watch_exports
from faremill.streaming.inbox import Inbox

ANALYSES = {
    name: function
    for module in (store, cleaning, periods, taxis, models, forecasts)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
MAX_DISPLAY_ROWS = 50


def load(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Append the new CSV exports to the workspace's trip store."""
    loader = ExportLoader(spark, options.exports, options.dictionary, options.workspace)
    if options.strict:
        return loader.load_strictly()
    loader.load()
    return None


def recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give codes to unknown taxis, store their quarantined trips, and print the dictionary to use from now on."""
    print(
        ExportLoader(
            spark, options.exports, options.dictionary, options.workspace
        ).recover()
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep loading CSV exports as they arrive."""
    inbox = Inbox(options.exports, options.interval)
    watch_exports(
        spark, inbox, options.dictionary, options.workspace
    ).awaitTermination()


def clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean one year of the trip store and save it as a named table."""
    source = TripStore(spark, options.workspace)
    output = Workspace(spark, options.workspace).table(options.name)
    reserved = source.trips, source.quarantine.table, source.dictionaries, source.merged
    if output.folder.path in (own.folder.path for own in reserved):
        raise SystemExit(
            f"{options.name!r} is a table of the trip store; choose another name"
        )
    clean_year(source.scan(), options.year, output)


def predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the whole chain from the exports to the linear baseline's predictions."""
    return predict_from_exports(
        spark,
        options.exports,
        options.dictionary,
        options.workspace,
        _build_settings(options),
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the stages that new trips or settings have outdated, and show new beside old predictions."""
    return refresh_study(
        TripStore(spark, options.workspace),
        Workspace(spark, options.workspace),
        _build_settings(options),
    )


def tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune one tree model by grid search and save the best."""
    return (
        _load_study(spark, options)
        .tune(options.model, SEARCHES[options.model])
        .orderBy("score_rank")
    )


def compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the five revenue models side by side."""
    return side_by_side(compare_models(_load_study(spark, options))).orderBy(
        "measure", "split"
    )


def backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the monthly errors of the autoregression and the forest."""
    return compare_backtests(_load_study(spark, options)).orderBy("step")


def analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made analyses on a data folder."""
    return ANALYSES[options.analysis](spark, options.data_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it to ``--output``."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _build_settings(options: argparse.Namespace) -> StudySettings:
    names = (
        "first_year",
        "test_share",
        "seed",
        "feature_period",
        "label_period",
        "label",
    )
    return StudySettings(**{name: getattr(options, name) for name in names})


def _period(text: str) -> Every:
    count, _, unit = text.rpartition(" ")
    return Every(int(count or 1), unit.removesuffix("s"))


def _load_study(spark: SparkSession, options: argparse.Namespace) -> Study:
    return Study.of_store(
        TripStore(spark, options.workspace),
        Workspace(spark, options.workspace),
        _build_settings(options),
    )


def _build_parser() -> argparse.ArgumentParser:
    group = partial(argparse.ArgumentParser, add_help=False)
    workspace = group()
    exports = group()
    study = group()
    output = group()
    workspace.add_argument(
        "workspace", help="folder of the trip store and all saved tables"
    )
    exports.add_argument("--exports", required=True, help="folder of CSV exports")
    exports.add_argument(
        "--dictionary", required=True, help="JSON dictionary of taxi codes"
    )
    study.add_argument("--first-year", type=int, default=StudySettings.first_year)
    study.add_argument("--test-share", type=float, default=StudySettings.test_share)
    study.add_argument("--seed", type=int, default=StudySettings.seed)
    study.add_argument(
        "--feature-period",
        type=_period,
        default="month",
        help="such as 'quarter' or '2 weeks'",
    )
    study.add_argument("--label-period", type=_period, default="month")
    study.add_argument(
        "--label",
        default=StudySettings.label,
        help="y_total, or y_<n> for one label period",
    )
    output.add_argument(
        "--output", help="new Parquet folder for the result, which is otherwise shown"
    )

    parser = argparse.ArgumentParser(prog="faremill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *groups: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=groups
        )
        added.set_defaults(run=run)
        return added

    command(load, workspace, exports, output).add_argument(
        "--strict",
        action="store_true",
        help="refuse every file that has a malformed line",
    )
    command(recover, workspace, exports)
    command(watch, workspace, exports).add_argument("--interval", default="1 minute")
    cleaner = command(clean, workspace)
    cleaner.add_argument("year", type=int)
    cleaner.add_argument("name", help="table to save the cleaned trips as")
    command(predict, workspace, exports, study, output)
    command(refresh, workspace, study, output)
    command(tune, workspace, study, output).add_argument("model", choices=SEARCHES)
    command(compare, workspace, study, output)
    command(backtest, workspace, study, output)
    analyzer = command(analyze, output)
    analyzer.add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help="one of: %(choices)s"
    )
    analyzer.add_argument("data_dir")
    return parser
