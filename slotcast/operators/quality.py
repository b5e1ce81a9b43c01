"""Data quality rules. Rows that fail any rule are dropped and counted."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct

Rules = Mapping[str, str]

# Rules for the two silver tables, mapping each rule name to the SQL condition a row must meet.
STATUS_RULES = {
    "has_line_id": "line_id IS NOT NULL",
    "has_severity": "status_severity IS NOT NULL",
}
WEATHER_RULES = {"has_observed_at": "observed_at IS NOT NULL"}


def enforce_rules(
    df: DataFrame, rules: Rules, observation: Observation | str | None = None
) -> DataFrame:
    """Keep the rows that pass every rule.

    If ``observation`` is given, failures per rule are counted in the same pass. Use an
    ``Observation`` for a batch, or a name under which to report them in streaming query progress.
    """
    if observation is not None:
        df = df.observe(
            observation, *[_count_failures(rules[name]).alias(name) for name in rules]
        )
    return df.filter(_passes_all(rules))


def build_rule_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Return row counts per rule: ``checked``, ``failed``, and ``kept`` after applying all rules."""
    reports = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("checked"),
            _count_failures(condition).alias("failed"),
            count_if(_passes_all(rules)).alias("kept"),
        )
        for name, condition in rules.items()
    ]
    return df.agg(array(reports).alias("reports")).select(inline("reports"))


def _passes_all(rules: Rules) -> Column:
    return reduce(operator.and_, map(expr, rules.values()))


def _count_failures(condition: str) -> Column:
    return count_if(~expr(condition).eqNullSafe(True))
