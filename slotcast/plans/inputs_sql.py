"""DuckDB SQL fragments shared by the other ``*_sql`` modules. Timestamps are timezone-naive UTC.

The queries favour readability and use self-joins and correlated subqueries, so that they
validate the Spark plans through an independent implementation.
"""

AS_OF = "TIMESTAMP '2026-10-26 00:15:00'"

POLL_TIME = "try_cast(ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"

POLL_CTES = f"""
polls AS (
    SELECT poll_id, feed, {POLL_TIME} AS ingested_at, payload FROM status_polls
),
weather AS (
    SELECT poll_id, {POLL_TIME} AS ingested_at, payload FROM weather_polls
)"""

# CTEs derived from the ``polls`` and ``weather`` tables.
DERIVED_CTES = """
listed AS (
    SELECT poll_id, feed, ingested_at, line, unnest(line.lineStatuses) AS status
    FROM (SELECT *, unnest(payload) AS line FROM polls)
),
statuses AS (
    SELECT poll_id, feed, ingested_at,
        time_bucket(INTERVAL 15 MINUTE, ingested_at) AS time_bucket,
        line.id AS line_id, line.name AS line_name, line.modeName AS mode,
        status.statusSeverity AS status_severity,
        status.statusSeverityDescription AS status_description,
        status.reason AS reason, status.disruption.category AS disruption_category,
        CASE WHEN status_severity IN (10, 18) THEN 0
            WHEN status_severity IN (7, 9, 14, 17) THEN 1
            WHEN status_severity = 6 THEN 2
            WHEN status_severity IN (2, 3, 16) THEN 3 END AS delay_level,
        disruption_category IS NOT DISTINCT FROM 'PlannedWork' AS is_planned
    FROM listed WHERE line.id IS NOT NULL AND status.statusSeverity IS NOT NULL
),
slots AS (
    SELECT line_id, time_bucket, max(line_name) AS line_name, max(mode) AS mode,
        max(delay_level) AS delay_level, bool_or(is_planned)::INT AS has_planned_work,
        (max(delay_level) >= 1)::INT AS is_disrupted
    FROM statuses WHERE time_bucket IS NOT NULL GROUP BY line_id, time_bucket
),
polled_readings AS (
    SELECT try_cast(payload.current.time AS TIMESTAMP) AS observed_at,
        payload.current.temperature_2m AS temp_c, payload.current.precipitation AS precip_mm,
        payload.current.rain AS rain_mm, payload.current.wind_speed_10m AS wind_kmh,
        payload.current.weather_code AS weather_code, ingested_at, poll_id
    FROM weather
),
readings AS (
    SELECT * EXCLUDE (ingested_at, poll_id) FROM polled_readings WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY ingested_at, poll_id) = 1
),
history AS (
    SELECT *, time_bucket AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London' AS wall,
        lag(delay_level) OVER (PARTITION BY line_id ORDER BY time_bucket) AS prev_delay_level,
        sum(is_disrupted) OVER recent::BIGINT AS disrupted_buckets_2h,
        max(delay_level) OVER recent AS max_delay_level_2h
    FROM slots
    WINDOW recent AS (PARTITION BY line_id ORDER BY time_bucket RANGE INTERVAL 2 HOUR PRECEDING)
),
features AS (
    SELECT h.* EXCLUDE (wall), hour(wall)::INT AS hour_local,
        dayofweek(wall)::INT + 1 AS day_of_week, (isodow(wall) > 5)::INT AS is_weekend,
        (isodow(wall) <= 5 AND hour(wall) IN (7, 8, 9, 16, 17, 18, 19))::INT AS is_peak,
        r.* EXCLUDE (observed_at),
        later.delay_level AS delay_level_next_1h, later.is_disrupted AS is_disrupted_next_1h
    FROM history h
    LEFT JOIN readings r ON r.observed_at = h.time_bucket
    LEFT JOIN slots later
        ON later.line_id = h.line_id AND later.time_bucket = h.time_bucket + INTERVAL 1 HOUR
),
cutoff AS (
    SELECT list(time_bucket ORDER BY time_bucket)[count(*) * 4 // 5 + 1] AS cutoff
    FROM (SELECT DISTINCT time_bucket FROM features WHERE is_disrupted_next_1h IS NOT NULL)
),
labelled AS (
    SELECT *, is_disrupted_next_1h AS label,
        CASE WHEN time_bucket < (FROM cutoff) THEN 'train' ELSE 'test' END AS split
    FROM features WHERE is_disrupted_next_1h IS NOT NULL
)"""

FORECASTS_CTE = """
forecasts AS (
    SELECT * REPLACE (
        time_bucket AT TIME ZONE 'UTC' AS time_bucket,
        predicted_for AT TIME ZONE 'UTC' AS predicted_for,
        scored_at AT TIME ZONE 'UTC' AS scored_at,
        if(isnan(current_delay_level), NULL, current_delay_level) AS current_delay_level
    ) FROM prediction_history
)"""

WITH_INPUTS = f"""
WITH RECURSIVE {POLL_CTES}, {DERIVED_CTES}, {FORECASTS_CTE},
judged AS (
    SELECT f.*, s.is_disrupted AS outcome
    FROM forecasts f JOIN slots s ON s.line_id = f.line_id AND s.time_bucket = f.predicted_for
    WHERE s.delay_level IS NOT NULL
)"""

COUNT_AGGREGATES = """
    count(*) FILTER (outcome = 1 AND predicted_disrupted = 1) AS caught,
    count(*) FILTER (outcome = 1) AS total,
    count(*) FILTER (outcome = 0 AND predicted_disrupted = 1) AS false_alarms,
    count(outcome) AS checked"""

METRIC_COLUMNS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""
