"""DuckDB reference queries for the final output of the ``live`` streams."""

from slotcast.plans.inputs_sql import (
    AS_OF,
    FORECASTS_CTE,
    COUNT_AGGREGATES,
    WITH_INPUTS,
)
from slotcast.plans.serving_sql import SCORER_OUTPUT_CTE

STREAM_SLOT_ROLLUP = f"""{WITH_INPUTS}
SELECT * EXCLUDE (line_name, mode) FROM slots
JOIN (SELECT line_id, time_bucket, max(ingested_at) AS last_polled FROM statuses GROUP BY ALL)
USING (line_id, time_bucket)
"""

POLLED_READINGS = (
    f"{WITH_INPUTS} SELECT * EXCLUDE (ingested_at, poll_id) FROM polled_readings"
)

STREAM_STATUS_WEATHER = f"""{WITH_INPUTS}
SELECT line_id, time_bucket, delay_level, observed_at IS NOT NULL AS has_weather,
    readings.* EXCLUDE (observed_at)
FROM slots LEFT JOIN readings ON observed_at = time_bucket
"""

STREAM_RECENT_HISTORY = f"""{WITH_INPUTS}
SELECT line_id, time_bucket, delay_level, prev_delay_level, disrupted_buckets_2h, max_delay_level_2h
FROM history QUALIFY time_bucket = max(time_bucket) OVER (PARTITION BY line_id)
"""

STREAM_HORIZON_LABELS = f"""{WITH_INPUTS}
SELECT line_id, time_bucket, delay_level, delay_level_next_1h, is_disrupted_next_1h FROM labelled
"""

STREAM_LEVEL_CHANGES = f"""{WITH_INPUTS},
levelled AS (FROM slots WHERE delay_level IS NOT NULL)
SELECT s.line_id, s.time_bucket, p.time_bucket AS previous_slot, p.delay_level AS from_level,
    s.delay_level AS to_level,
    CASE WHEN from_level = 0 THEN 'onset' WHEN to_level = 0 THEN 'recovery'
        WHEN to_level > from_level THEN 'worse' ELSE 'better' END AS change
FROM levelled s ASOF JOIN levelled p ON p.line_id = s.line_id AND s.time_bucket > p.time_bucket
WHERE from_level <> to_level
"""

STREAM_PREDICTIONS_UPSERT = f"""
WITH {FORECASTS_CTE}, {SCORER_OUTPUT_CTE}
SELECT line_id, time_bucket, predicted_for, disruption_prob,
    (disruption_prob >= 0.5)::INT AS predicted_disrupted, model_version, scored_at
FROM (FROM forecasts UNION ALL BY NAME FROM scores)
QUALIFY 1 = row_number() OVER (
    PARTITION BY line_id, time_bucket
    ORDER BY scored_at DESC, model_version DESC, disruption_prob DESC
)
"""

STREAM_TRACK_RECORD = f"""{WITH_INPUTS}
SELECT date_trunc('hour', predicted_for) AS hour_start, {COUNT_AGGREGATES} FROM judged GROUP BY hour_start
"""

STREAM_FEED_STALENESS = f"""{WITH_INPUTS}
SELECT feed, count(DISTINCT poll_id) AS polls,
    count(DISTINCT poll_id) FILTER (ingested_at IS NULL OR coalesce(len(payload), 0) = 0)
        AS unusable,
    max(ingested_at) FILTER (len(payload) > 0) AS last_polled,
    coalesce(last_polled < {AS_OF} - INTERVAL 3 HOUR, true) AS is_stale
FROM polls GROUP BY feed
"""

STREAM_USAGE_TOTALS = """
SELECT usage_date, billing_origin_product, count(*) AS records,
    sum(usage_quantity)::DECIMAL(28, 6) AS units,
    coalesce(sum(usage_quantity) FILTER (usage_quantity < 0), 0)::DECIMAL(28, 6) AS corrected_units,
    max(recorded_at) AT TIME ZONE 'UTC' AS last_recorded
FROM billing_usage GROUP BY usage_date, billing_origin_product
"""
