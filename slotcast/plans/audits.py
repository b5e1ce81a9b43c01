"""Data quality audits for feeds and labels."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import audits, completeness, sketches
from slotcast.operators.quality import STATUS_RULES, WEATHER_RULES, build_rule_report
from slotcast.operators.statuses import (
    flatten,
    filter_timestamped_polls,
    with_poll_time,
)
from slotcast.operators.weather import deduplicate_readings
from slotcast.plans.inputs import Inputs


def expectation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows checked and dropped by each data quality rule."""
    inputs = Inputs(spark, data_dir)
    statuses = flatten(with_poll_time(inputs.status_polls(details=())))
    readings = deduplicate_readings(inputs.polled_readings())
    return build_rule_report(statuses, STATUS_RULES).unionByName(
        build_rule_report(readings, WEATHER_RULES)
    )


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each line's polling gaps, which result in null targets."""
    return audits.find_polling_gaps(Inputs(spark, data_dir).timeline())


def slot_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots in which one line ID has multiple names or modes."""
    return audits.find_grain_conflicts(
        Inputs(spark, data_dir).timed_statuses(("name", "modeName"), carry=["poll_id"])
    )


def severity_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the severity codes in the feeds and the delay level each maps to."""
    return audits.summarize_severity_codes(
        Inputs(spark, data_dir).statuses(("statusSeverityDescription", "disruption"))
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report next-hour label coverage per line and day, with missing labels broken down by cause."""
    return audits.compute_label_coverage(Inputs(spark, data_dir).timeline())


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feed reports a lower delay level for a line than another feed does."""
    return completeness.compute_feed_disagreement(
        Inputs(spark, data_dir).feed_timeline()
    )


def late_poll_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots still missing or incorrect at each allowed-lateness threshold."""
    statuses = Inputs(spark, data_dir).timed_statuses(carry=["landed_at"])
    return completeness.compute_late_poll_impact(statuses)


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of lines, line slots and reasons in the polls, daily and overall."""
    return sketches.estimate_daily_coverage(
        Inputs(spark, data_dir).timed_statuses(("reason",))
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate poll arrival lag per source and day."""
    inputs = Inputs(spark, data_dir)
    columns = ["source", "ingested_at", "landed_at"]
    polls = (
        inputs.status_polls()
        .select(columns)
        .unionByName(inputs.weather_polls().select(columns))
    )
    return sketches.estimate_arrival_lag(filter_timestamped_polls(polls))


def frequent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which reasons account for at least 1% of disruption notices."""
    return sketches.estimate_frequent_reasons(
        Inputs(spark, data_dir).statuses(("reason",))
    )
