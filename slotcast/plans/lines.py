"""Line reliability and disruption reports."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import network, reliability
from slotcast.operators.slots import build_slot_levels, build_slot_states
from slotcast.operators.transitions import compute_markov_forecast
from slotcast.plans.inputs import Inputs


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive disrupted slots into episodes with start, duration, worst level and recovery status."""
    return reliability.find_disruption_episodes(Inputs(spark, data_dir).timeline())


def recovery_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve per level: the probability that a disruption exceeds each duration."""
    return reliability.compute_survival_curve(disruption_episodes(spark, data_dir))


def line_daily_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lines within each local day by the fraction of time they were disrupted."""
    return reliability.compute_daily_reliability(
        build_slot_levels(Inputs(spark, data_dir).timeline())
    )


def weekly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disruption and planned work rates by mode, local day of week and hour."""
    return reliability.compute_weekly_pattern(
        build_slot_states(Inputs(spark, data_dir).detailed_timeline())
    )


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-hour disruption rate and lift by mode and weather code for normal-service slots."""
    return reliability.compute_weather_impact(Inputs(spark, data_dir).features())


def co_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure disruption co-occurrence for pairs of lines in the same feed."""
    return network.compute_co_disruption(Inputs(spark, data_dir).feed_timeline())


def disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines into connected components of the co-disruption graph."""
    return network.find_clusters(Inputs(spark, data_dir).feed_timeline())


def level_chain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast disruption probability one hour ahead per line and level with a Markov chain over levels."""
    return compute_markov_forecast(Inputs(spark, data_dir).timeline())
