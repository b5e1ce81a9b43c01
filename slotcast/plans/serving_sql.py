"""DuckDB SQL equivalents of the ``serving`` plans."""

from slotcast.plans.inputs_sql import (
    AS_OF,
    FORECASTS_CTE,
    COUNT_AGGREGATES,
    WITH_INPUTS,
)

_TO_LONDON_TIME = "AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London'"

_LATEST_CTE = """
latest AS (
    SELECT *,
        CASE current_delay_level WHEN 0 THEN 'Good service' WHEN 1 THEN 'Minor disruption'
            WHEN 2 THEN 'Severe delays' WHEN 3 THEN 'Suspended'
            ELSE 'Planned works or notice' END AS now,
        coalesce(current_delay_level >= 1, false) AS now_disrupted,
        CASE WHEN disruption_prob < 0.25 THEN 'clear' WHEN disruption_prob < 0.5 THEN 'watch'
            ELSE 'likely' END AS band
    FROM forecasts QUALIFY rank() OVER (ORDER BY time_bucket DESC) = 1
)"""

SCORER_OUTPUT_CTE = """
scores AS (
    SELECT line_id, line_name, mode, time_bucket AT TIME ZONE 'UTC' AS time_bucket,
        (time_bucket AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS predicted_for,
        if(isnan(delay_level), NULL, delay_level) AS current_delay_level, disruption_prob,
        (disruption_prob >= 0.5)::INT AS predicted_disrupted, model_version,
        scored_at AT TIME ZONE 'UTC' AS scored_at, batch_id
    FROM score_batches
)"""

PREDICTIONS_UPSERT = f"""
WITH {FORECASTS_CTE}, {SCORER_OUTPUT_CTE},
rejected AS (
    SELECT batch_id FROM scores GROUP BY batch_id, line_id, time_bucket HAVING count(*) > 1
)
SELECT * EXCLUDE (batch_id)
FROM (FROM forecasts UNION ALL BY NAME FROM scores WHERE batch_id NOT IN (FROM rejected))
QUALIFY row_number() OVER (PARTITION BY line_id, time_bucket ORDER BY batch_id DESC NULLS LAST) = 1
"""

EXPORT_SNAPSHOT = f"""{WITH_INPUTS}, {_LATEST_CTE},
record AS (SELECT {COUNT_AGGREGATES} FROM judged WHERE predicted_for >= {AS_OF} - INTERVAL 24 HOUR),
times AS (
    SELECT replace(strftime(COLUMNS(*), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
    FROM (
        SELECT {AS_OF} AS generated_at, max(scored_at) AS scored_at,
            max(predicted_for) AS predicted_for
        FROM latest
    )
)
SELECT line_id AS id, row_number() OVER (ORDER BY line_name NULLS LAST, line_id) AS position,
    line_name AS name, mode, now, now_disrupted,
    round_even(disruption_prob * 1000, 0) / 1000 AS probability, band,
    times.*, max(model_version) OVER () AS model_version, record.*
FROM latest, times, record
"""

STATUS_BOARD = rf"""
WITH {FORECASTS_CTE}, {_LATEST_CTE},
sections (place, mode, title) AS (
    VALUES (1, 'tube', 'Underground'), (2, 'elizabeth-line', 'Elizabeth line'), (3, 'dlr', 'DLR'),
        (4, 'overground', 'Overground')
)
SELECT line_id, row_number() OVER (ORDER BY place, mode, line_name, line_id) AS position,
    coalesce(title, array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(mode, '\pL+|\PL+')], ''
    )) AS section,
    line_name, now, now_disrupted, band,
    CASE band WHEN 'clear' THEN 'Looks clear' WHEN 'watch' THEN 'Worth watching'
        ELSE 'Likely disrupted' END AS band_label,
    round_even(disruption_prob * 100, 0)::INT AS percent
FROM latest LEFT JOIN sections USING (mode)
"""

FORECAST_HEADLINE = f"""
WITH {FORECASTS_CTE}, {_LATEST_CTE}
SELECT count(*) AS line_count, count(*) FILTER (band = 'likely') AS likely_count,
    strftime(max(predicted_for) {_TO_LONDON_TIME}, '%H:%M') AS forecast_time,
    dayname(max(predicted_for) {_TO_LONDON_TIME}) AS forecast_day,
    strftime(max(scored_at) {_TO_LONDON_TIME}, '%H:%M') AS updated_time,
    max(model_version) AS model_version, days_live, days_live < 3 AS early_days
FROM latest,
    (SELECT floor(epoch({AS_OF} - min(scored_at)) / 86400)::INT AS days_live FROM forecasts)
GROUP BY days_live
"""

LIKELY_LINES = f"""
WITH {FORECASTS_CTE}, {_LATEST_CTE}
SELECT line_id, line_name, predicted_for, disruption_prob,
    rank() OVER (ORDER BY disruption_prob DESC) AS risk_rank
FROM latest WHERE band = 'likely'
"""

LINE_FORECAST_HISTORY = f"""{WITH_INPUTS}
SELECT f.line_id, f.line_name, predicted_for, predicted_for {_TO_LONDON_TIME} AS local_time,
    disruption_prob, predicted_disrupted, scored_at, s.is_disrupted AS actual_disrupted,
    s.is_disrupted IS NOT DISTINCT FROM 1 AS is_hit
FROM forecasts f LEFT JOIN slots s ON s.line_id = f.line_id AND s.time_bucket = predicted_for
WHERE predicted_for >= {AS_OF} - INTERVAL 24 HOUR
"""

FORECAST_FRESHNESS = f"""
WITH {FORECASTS_CTE}
SELECT line_id, count(*) AS forecasts,
    min(scored_at) AS first_scored, max(scored_at) AS last_scored,
    floor(epoch({AS_OF} - first_scored) / 86400)::INT AS days_live, days_live < 3 AS early_days,
    epoch({AS_OF} - last_scored) / 3600 AS age_hours, age_hours > 3 AS is_stale
FROM forecasts GROUP BY line_id
"""
