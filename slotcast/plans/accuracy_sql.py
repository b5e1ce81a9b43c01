"""DuckDB reference queries for ``accuracy``."""

from slotcast.plans.inputs_sql import (
    AS_OF,
    METRIC_COLUMNS,
    COUNT_AGGREGATES,
    WITH_INPUTS,
)

EVALUATED_FORECASTS = f"{WITH_INPUTS} FROM judged"

TRACK_RECORD_24H = f"""{WITH_INPUTS}
SELECT {COUNT_AGGREGATES} FROM judged WHERE predicted_for >= {AS_OF} - INTERVAL 24 HOUR
"""

TRACK_RECORD_BY_LINE = f"""{WITH_INPUTS}
SELECT line_id, (predicted_for AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')::DATE AS local_day,
    {COUNT_AGGREGATES}
FROM judged GROUP BY ROLLUP (line_id, local_day)
"""

ROLLING_TRACK_RECORD = f"""{WITH_INPUTS},
hours AS (
    SELECT unnest(generate_series(min(closing), max(closing), INTERVAL 1 HOUR)) AS as_of
    FROM (SELECT date_trunc('hour', predicted_for + INTERVAL 59 MINUTE) AS closing FROM judged)
)
SELECT as_of, {COUNT_AGGREGATES}
FROM hours LEFT JOIN judged ON predicted_for BETWEEN as_of - INTERVAL 24 HOUR AND as_of
GROUP BY as_of
"""

ONSET_WARNINGS = f"""{WITH_INPUTS},
onsets AS (
    SELECT s.line_id, s.time_bucket AS predicted_for
    FROM slots s, unnest([15, 30, 45, 60]) AS back (minutes), slots earlier
    WHERE earlier.line_id = s.line_id AND earlier.time_bucket = s.time_bucket - to_minutes(minutes)
        AND s.delay_level >= 1 AND earlier.delay_level = 0
    GROUP BY ALL HAVING count(*) = 4
)
SELECT line_id, count(*) AS onsets, count(*) FILTER (disruption_prob >= 0.5) AS likely,
    count(*) FILTER (disruption_prob >= 0.25 AND disruption_prob < 0.5) AS watch,
    count(*) FILTER (disruption_prob < 0.25) AS clear,
    count(*) - count(disruption_prob) AS unscored
FROM onsets LEFT JOIN forecasts USING (line_id, predicted_for) GROUP BY line_id
"""

FORECAST_COVERAGE = f"""{WITH_INPUTS},
paired AS (
    SELECT line_id, time_bucket, s.line_id IS NOT NULL AS observed, f.line_id IS NOT NULL AS issued,
        delay_level IS DISTINCT FROM current_delay_level AS differs
    FROM slots s FULL JOIN forecasts f USING (line_id, time_bucket)
),
marked AS (
    SELECT *, bool_or(issued) OVER (PARTITION BY line_id ORDER BY time_bucket) AS live FROM paired
)
SELECT date_trunc('hour', time_bucket) AS hour_start,
    count(*) FILTER (observed AND issued) AS scored,
    count(*) FILTER (NOT issued AND live) AS missed, count(*) FILTER (NOT live) AS not_live,
    count(*) FILTER (NOT observed) AS orphaned,
    count(*) FILTER (observed AND issued AND differs) AS level_changed
FROM marked GROUP BY hour_start
"""

FORECAST_METRICS = f"""{WITH_INPUTS},
counts AS (
    SELECT model_version,
        count(*) FILTER (predicted_disrupted = 1 AND outcome = 1) AS tp,
        count(*) FILTER (predicted_disrupted = 1 AND outcome = 0) AS fp,
        count(*) FILTER (predicted_disrupted = 0 AND outcome = 1) AS fn,
        count(*) FILTER (predicted_disrupted = 0 AND outcome = 0) AS tn,
        count(*) FILTER (current_delay_level >= 1 AND outcome = 1) AS persisted,
        count(*) FILTER (current_delay_level >= 1) AS disrupted
    FROM judged GROUP BY model_version
)
SELECT model_version, tp, fp, fn, tn, {METRIC_COLUMNS},
    coalesce(2 * persisted / nullif(disrupted + tp + fn, 0), 0) AS baseline_f1,
    f1 > baseline_f1 AS beats_baseline
FROM counts
"""

RANKING_METRICS = f"""{WITH_INPUTS},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(outcome) OVER (PARTITION BY version ORDER BY disruption_prob DESC) AS precision_here
    FROM (SELECT unnest([model_version, NULL]) AS version, disruption_prob, outcome FROM judged)
    WINDOW rising AS (PARTITION BY version ORDER BY disruption_prob)
)
SELECT version AS model_version, count(*) AS judged, sum(outcome)::BIGINT AS positives,
    (avg(mid_rank) FILTER (outcome = 1) - (positives + 1) / 2) / nullif(count(*) - positives, 0)
        AS roc_auc,
    CASE WHEN positives < count(*) THEN avg(precision_here) FILTER (outcome = 1) END AS pr_auc
FROM ranked GROUP BY version
"""

THRESHOLD_TUNING = f"""{WITH_INPUTS},
counts AS (
    SELECT pct::INT AS threshold_pct,
        count(*) FILTER (disruption_prob >= pct / 100 AND outcome = 1) AS tp,
        count(*) FILTER (disruption_prob >= pct / 100 AND outcome = 0) AS fp,
        count(*) FILTER (disruption_prob < pct / 100 AND outcome = 1) AS fn
    FROM range(1, 100) AS thresholds (pct) LEFT JOIN judged ON true GROUP BY pct
)
SELECT *, {METRIC_COLUMNS}, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM counts
"""

FORECAST_CALIBRATION = f"""{WITH_INPUTS}
SELECT bin, CASE WHEN bin >= 10 THEN 'likely' WHEN bin >= 5 THEN 'watch' ELSE 'clear' END AS band,
    count(*) AS judged, avg(disruption_prob) AS mean_prob, avg(outcome) AS observed_rate,
    avg((disruption_prob - outcome) ** 2) AS brier
FROM (SELECT *, least(floor(20 * disruption_prob), 19)::INT AS bin FROM judged) GROUP BY bin
"""

PERSISTENCE_BY_HORIZON = f"""{WITH_INPUTS},
counts AS (
    SELECT horizon_minutes, count(b.is_disrupted) AS pairs,
        count(*) FILTER (a.is_disrupted = 1 AND b.is_disrupted = 1) AS tp,
        count(*) FILTER (a.is_disrupted = 1 AND b.is_disrupted = 0) AS fp,
        count(*) FILTER (b.is_disrupted = 1) - tp AS fn
    FROM unnest([15, 30, 60, 120, 1440]) AS horizons (horizon_minutes)
    LEFT JOIN slots a ON true
    LEFT JOIN slots b
        ON b.line_id = a.line_id AND b.time_bucket = a.time_bucket + to_minutes(horizon_minutes)
    GROUP BY horizon_minutes
)
SELECT horizon_minutes, pairs, {METRIC_COLUMNS} FROM counts
"""

FORECAST_SWINGS = f"""{WITH_INPUTS}
SELECT model_version, count(*) AS steps,
    avg(abs(a.disruption_prob - b.disruption_prob)) AS mean_change,
    count(*) FILTER (
        least(floor(4 * a.disruption_prob), 2) <> least(floor(4 * b.disruption_prob), 2)
    ) AS band_changes
FROM forecasts a JOIN forecasts b USING (line_id, model_version)
WHERE b.time_bucket = a.time_bucket + INTERVAL 15 MINUTE
    AND a.current_delay_level IS NOT DISTINCT FROM b.current_delay_level
GROUP BY model_version
"""
