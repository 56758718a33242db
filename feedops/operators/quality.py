"""Data-quality rules: named conditions that rows must meet. A null result counts as a failure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from feedops.functions.columns import all_of, is_true

Rules = Mapping[str, Column]


def drop_violations(df: DataFrame, rules: Rules) -> DataFrame:
    return df.filter(all_of(rules.values()))


def rule_counters(rules: Rules) -> list[Column]:
    """Build the `<rule>_passed`, `<rule>_failed`, `kept_rows` and `dropped_rows` aggregates."""
    counters = []
    for name, condition in rules.items():
        counters.append(count_if(condition).alias(f"{name}_passed"))
        counters.append(count_if(~is_true(condition)).alias(f"{name}_failed"))
    is_valid = is_true(all_of(rules.values()))
    return [
        *counters,
        count_if(is_valid).alias("kept_rows"),
        count_if(~is_valid).alias("dropped_rows"),
    ]


def apply_expectations(df: DataFrame, rules: Rules) -> tuple[DataFrame, Observation]:
    """Drop invalid rows and observe `rule_counters`, populated by the result's first action."""
    observation = Observation()
    return (
        drop_violations(df.observe(observation, *rule_counters(rules)), rules),
        observation,
    )


def first_violation(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes all rules."""
    return coalesce(
        *[when(~is_true(condition), name) for name, condition in rules.items()]
    )


def build_rule_report(df: DataFrame, rules: Rules, by: Sequence[str]) -> DataFrame:
    """Return one row per group and `rule`, with `passed` and `failed` row counts."""
    rule_results = [
        struct(
            lit(name).alias("rule"),
            col(f"{name}_passed").alias("passed"),
            col(f"{name}_failed").alias("failed"),
        )
        for name in rules
    ]
    return (
        df.groupBy(*by)
        .agg(*rule_counters(rules))
        .select(*by, inline(array(*rule_results)))
    )
