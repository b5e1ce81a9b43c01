"""DuckDB reference queries for ``layers``."""

from slotcast.plans.inputs_sql import DERIVED_CTES, POLL_CTES, WITH_INPUTS

SILVER_LINE_STATUS = f"{WITH_INPUTS} SELECT * EXCLUDE (poll_id, feed) FROM statuses"

# Row counts before and after compaction. File counts cannot be reproduced in SQL.
STATUSES_PER_DAY = f"""{WITH_INPUTS},
early AS (SELECT poll_id FROM status_polls WHERE landed_at < TIMESTAMPTZ '2026-10-25 00:00:00Z')
SELECT CAST(time_bucket AS DATE) AS day,
    count(*) FILTER (poll_id IN (FROM early)) AS rows_before,
    count(*) FILTER (poll_id IN (FROM early)) AS rows_after,
    count(*) AS rows_final
FROM statuses GROUP BY day
"""

SILVER_WEATHER = f"{WITH_INPUTS} FROM readings"

SLOT_ROLLUP = f"{WITH_INPUTS} FROM slots"

GOLD_LINE_FEATURES = f"{WITH_INPUTS} FROM features"

SILVER_REBUILD = f"""{WITH_INPUTS}
SELECT line_id, time_bucket, max(delay_level) AS old_level,
    max(delay_level) FILTER (NOT is_planned) AS new_level,
    count(delay_level) FILTER (is_planned) AS relabelled
FROM statuses WHERE time_bucket IS NOT NULL
GROUP BY line_id, time_bucket HAVING old_level IS DISTINCT FROM new_level
"""

CURRENT_LINE_STATUS = f"""{WITH_INPUTS},
entries AS (
    SELECT poll_id, ingested_at, unnest(payload) AS line, generate_subscripts(payload, 1) AS place
    FROM polls WHERE ingested_at IS NOT NULL
)
SELECT line.id AS line_id, ingested_at, line.name AS line_name,
    line.lineStatuses[1].statusSeverity AS status_severity,
    line.lineStatuses[1].statusSeverityDescription AS status_description,
    line.lineStatuses[1].reason AS reason
FROM entries WHERE line_id IS NOT NULL AND status_severity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC, poll_id DESC, place) = 1
"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH first_build AS (
    WITH status_polls AS (FROM status_polls WHERE landed_at < TIMESTAMPTZ '2026-10-25 00:00:00Z'),
    weather_polls AS (FROM weather_polls WHERE landed_at < TIMESTAMPTZ '2026-10-25 00:00:00Z'),
    {POLL_CTES}, {DERIVED_CTES} FROM features
),
last_build AS ({GOLD_LINE_FEATURES})
SELECT changed.*, CASE WHEN first_build.line_id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM (FROM last_build EXCEPT FROM first_build) changed
LEFT JOIN first_build USING (line_id, time_bucket)
"""

WEATHER_ASOF_FEATURES = f"""{WITH_INPUTS},
served AS (
    SELECT * FROM (SELECT DISTINCT time_bucket FROM slots)
    ASOF JOIN readings ON time_bucket >= observed_at
    WHERE observed_at >= time_bucket - INTERVAL 1 HOUR
)
SELECT * FROM (SELECT line_id, time_bucket FROM slots) LEFT JOIN served USING (time_bucket)
"""
