"""Evaluation of analyst-defined fare rules.

Rules are supplied as a table of ``rule_id``, ``rule_set``, ``max_total``, ``metric`` and ``min_value``. They are
treated as configuration, so they are compiled into predicates instead of being joined to the trips.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.logic import any_of, sum_or_zero
from faremill.operators.fares import FareRule
from faremill.operators.fences import FENCE_FLAG
from faremill.schema import TOTAL

# Longer rule lists are evaluated in multiple passes over the trips to keep each pass's generated code small.
CONDITIONS_PER_PASS = 64


def rule_hit_rates(priced_trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the count and fraction of priced trips matched by each rule, evaluated independently."""

    def build_aggs(is_match: Column) -> list[Column]:
        return [
            F.count_if(is_match).alias("hits"),
            F.try_divide(F.count_if(is_match), F.count("*")).alias("hit_share"),
        ]

    hit_rates = _aggregate_by_rule_key(priced_trips, [], rules, "rule_id", build_aggs)
    return rules.select("rule_id", "rule_set").join(hit_rates, "rule_id")


def rule_set_effects(
    flagged_trips: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Report, per group and rule set, what the final cleaning step would drop if it used that set.

    ``flagged_trips`` contains priced trips with an ``iqr_outlier`` column. Each trip is counted once per rule
    set, even if it matches multiple rules.
    """

    def build_aggs(is_match: Column) -> list[Column]:
        is_dropped = is_match & (F.col(FENCE_FLAG) == 1)
        return [
            F.count("*").alias("rows_checked"),
            F.count_if(is_match).alias("rule_flagged"),
            F.count_if(is_dropped).alias("rows_dropped"),
            sum_or_zero(F.when(is_dropped, 0).otherwise(F.col(TOTAL))).alias(
                "revenue_kept"
            ),
        ]

    return _aggregate_by_rule_key(flagged_trips, by, rules, "rule_set", build_aggs)


def _aggregate_by_rule_key(
    trips: DataFrame,
    by: Sequence[str],
    rules: DataFrame,
    key: str,
    build_aggs: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return one row of aggregates per trip group and distinct value of the rules' ``key`` column."""
    key_type = rules.schema[key].dataType
    conditions = _build_conditions_by_key(rules, key) or {None: F.lit(False)}
    batch_results = []
    for batch in batched(conditions.items(), CONDITIONS_PER_PASS):
        structs = (
            F.struct(F.lit(name).cast(key_type).alias(key), *build_aggs(is_match))
            for name, is_match in batch
        )
        batch_results.append(
            trips.groupBy(*by).agg(F.array(*structs).alias("_entries"))
        )
    return (
        reduce(DataFrame.union, batch_results)
        .select(*by, F.inline("_entries"))
        .where(F.col(key).isNotNull())
    )


def _build_conditions_by_key(rules: DataFrame, key: str) -> Mapping[object, Column]:
    rules_by_key = {}
    for rule in rules.collect():
        rules_by_key.setdefault(rule[key], []).append(
            FareRule(rule.metric, rule.min_value, rule.max_total)
        )
    return {
        name: any_of(rule.hits() for rule in dict.fromkeys(group))
        for name, group in rules_by_key.items()
    }
