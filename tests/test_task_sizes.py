"""Test that analyses limit partition sizes unless the session already configures them."""

import pyarrow.parquet as pq
import pytest

from faremill.operators import cleaning as screening
from faremill.operators import filters
from faremill.queries import cleaning, periods, store
from faremill.queries.inputs import SCHEMAS, read_trips
from faremill.schema import TRIP_SCHEMA
from faremill.session import PARTITION_SIZE_CONF, set_default_partition_sizes
from faremill.streaming.inbox import Inbox
from tests.builders import collect_sorted_rows, make_trip, make_trip_table

ANALYSES = [
    periods.idle_time_between_trips,
    cleaning.clean_with_rule_sets,
    cleaning.cleaning_audit,
    periods.revenue_by_frequency,
    cleaning.outlier_flag_agreement,
    cleaning.drop_repeated_trips,
    store.repeated_trip_report,
]


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    for key in PARTITION_SIZE_CONF:
        session.conf.unset(key)
    return session


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("tables")
    for name in ("trips", "fare_rules"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def one_repeat(spark, tmp_path_factory):
    """Return a directory with one synthetic trip for each of 200 taxis, a duplicate for taxi 7, and a fare rule."""
    input_dir = tmp_path_factory.mktemp("one_repeat")
    pq.write_table(
        make_trip_table([make_trip(taxi_id) for taxi_id in (*range(200), 7)]),
        input_dir / "trips.parquet",
    )
    rules_df = spark.createDataFrame(
        [(1, "strict", 50.0, "abs_fare_diff", 5.0)], SCHEMAS["fare_rules"]
    )
    rules_df.write.parquet(f"{input_dir}/fare_rules.parquet")
    return str(input_dir)


@pytest.fixture
def compared_in_full(monkeypatch):
    """Record the taxi ID of each trip passed to ``count_copies``, which groups by all columns."""
    taxi_ids = []
    original_count_copies = filters.count_copies

    def spy_count_copies(trips_df, *columns):
        taxi_ids.extend(row.taxi_id for row in trips_df.collect())
        return original_count_copies(trips_df, *columns)

    for module in (filters, screening):
        monkeypatch.setattr(module, "count_copies", spy_count_copies)
    return taxi_ids


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_analysis_applies_default_partition_sizes(plain_session, tables, analysis):
    conf = analysis(plain_session, tables).sparkSession.conf
    assert {key: conf.get(key) for key in PARTITION_SIZE_CONF} == PARTITION_SIZE_CONF


def test_explicit_partition_sizes_are_preserved(plain_session):
    plain_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    set_default_partition_sizes(plain_session)
    assert plain_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_rule_sets_are_evaluated_without_grouping_all_trips(
    spark, one_repeat, compared_in_full
):
    result_df = cleaning.clean_with_rule_sets(spark, one_repeat)
    assert collect_sorted_rows(result_df, "trip_year", "rows_checked") == [
        (2015, 199),
        (2016, 0),
    ]
    assert compared_in_full == [7, 7]


def test_audit_does_not_group_all_trips(spark, one_repeat, compared_in_full):
    audit_df = cleaning.cleaning_audit(spark, one_repeat).where("step_no = 1")
    assert collect_sorted_rows(audit_df, "trip_year", "rows_before", "rows_after") == [
        (2015, 201, 199),
        (2016, 0, 0),
    ]
    assert compared_in_full == [7, 7]


def test_shuffle_partitions_scale_with_trip_count(plain_session, tmp_path):
    plain_session.conf.set("spark.sql.shuffle.partitions", 2)
    for key in (
        *PARTITION_SIZE_CONF,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    ):
        plain_session.conf.set(key, "2k")
    partition_counts = []
    for num_taxis in (1_000, 6_000):
        (input_dir := tmp_path / str(num_taxis)).mkdir()
        pq.write_table(
            make_trip_table([make_trip(taxi_id) for taxi_id in range(num_taxis)]),
            input_dir / "trips.parquet",
        )
        partition_counts.append(
            filters.count_copies(
                read_trips(plain_session, str(input_dir))
            ).rdd.getNumPartitions()
        )
    assert partition_counts[1] > 2 * partition_counts[0]


def test_hourly_rollup_does_not_explode_rows_per_frequency(spark, one_repeat, capsys):
    resampled_df = periods.revenue_by_frequency(spark, one_repeat)
    rows = resampled_df.collect()
    resampled_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "Generate" not in plan and (
        plan.count("FileScan"),
        plan.count("- Exchange"),
    ) == (1, 2)
    assert (
        len(rows) == 6 * 200
        and [row[3:] for row in rows if row.taxi_id == 7] == [(1, 2, 27.5)] * 6
    )


def test_outlier_flags_are_compared_without_grouping_all_trips(
    spark, one_repeat, compared_in_full
):
    assert (
        sum(
            row.row_count
            for row in cleaning.outlier_flag_agreement(spark, one_repeat).collect()
        )
        == 199
    )
    assert compared_in_full == [7, 7]


def test_duplicates_are_dropped_without_grouping_all_trips(
    spark, one_repeat, compared_in_full
):
    result_df = cleaning.drop_repeated_trips(spark, one_repeat)
    assert collect_sorted_rows(result_df, "taxi_id") == [
        (taxi_id,) for taxi_id in range(200) if taxi_id != 7
    ]
    assert compared_in_full == [7, 7]


def test_duplicates_are_reported_without_grouping_all_trips(
    spark, one_repeat, compared_in_full
):
    assert collect_sorted_rows(
        store.repeated_trip_report(spark, one_repeat), "taxi_id", "copies"
    ) == [(7, 2)]
    assert compared_in_full == [7, 7]


def test_stream_applies_default_partition_sizes(plain_session, tmp_path):
    conf = Inbox(str(tmp_path)).trips(plain_session, TRIP_SCHEMA).sparkSession.conf
    assert {key: conf.get(key) for key in PARTITION_SIZE_CONF} == PARTITION_SIZE_CONF
