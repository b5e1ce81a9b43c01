"""DuckDB reference queries for ``audits``, including exact values for its sketch-based estimates."""

from slotcast.plans.inputs_sql import POLL_TIME, WITH_INPUTS

EXPECTATION_COUNTS = f"""{WITH_INPUTS}
SELECT 'has_line_id' AS rule, count(*) AS checked, count(*) - count(line.id) AS failed,
    (SELECT count(*) FROM statuses) AS kept
FROM listed
UNION ALL
SELECT 'has_severity', count(*), count(*) - count(status.statusSeverity),
    (SELECT count(*) FROM statuses)
FROM listed
UNION ALL
SELECT 'has_observed_at', count(*), count(*) - count(observed_at), count(observed_at)
FROM (SELECT DISTINCT observed_at FROM polled_readings)
"""

POLLING_GAPS = f"""{WITH_INPUTS}
SELECT a.line_id, a.time_bucket + INTERVAL 15 MINUTE AS gap_start, b.time_bucket AS gap_end,
    date_diff('minute', gap_start, gap_end) // 15 AS missing_slots,
    a.delay_level AS level_before, b.delay_level AS level_after
FROM slots a ASOF JOIN slots b ON a.line_id = b.line_id AND a.time_bucket < b.time_bucket
WHERE gap_end > gap_start
"""

SLOT_GRAIN_CONFLICTS = f"""{WITH_INPUTS}
SELECT line_id, time_bucket, count(DISTINCT [line_name, mode]) AS variants,
    count(DISTINCT [line_name]) AS names, count(DISTINCT [mode]) AS modes,
    count(DISTINCT poll_id) AS polls
FROM statuses WHERE time_bucket IS NOT NULL GROUP BY line_id, time_bucket HAVING variants > 1
"""

SEVERITY_CODE_AUDIT = f"""{WITH_INPUTS}
SELECT status_severity, delay_level, count(*) AS statuses,
    count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT line_id) AS line_count, count(*) FILTER (is_planned) AS planned,
    (
        SELECT status_description FROM statuses same
        WHERE same.status_severity = s.status_severity AND status_description IS NOT NULL
        GROUP BY status_description ORDER BY count(*) DESC, status_description LIMIT 1
    ) AS description
FROM statuses s GROUP BY status_severity, delay_level
"""

LABEL_COVERAGE = f"""{WITH_INPUTS}
SELECT a.line_id, a.time_bucket::DATE AS day, count(*) AS slots, count(b.delay_level) AS labelled,
    count(b.line_id) - count(b.delay_level) AS no_level,
    count(*) FILTER (a.time_bucket + INTERVAL 1 HOUR > (SELECT max(time_bucket) FROM slots))
        AS pending,
    count(*) - count(b.line_id) - pending AS not_polled
FROM slots a
LEFT JOIN slots b ON b.line_id = a.line_id AND b.time_bucket = a.time_bucket + INTERVAL 1 HOUR
GROUP BY a.line_id, day
"""

FEED_DISAGREEMENT = f"""{WITH_INPUTS},
reports AS (SELECT feed, line_id, time_bucket, max(delay_level) AS own FROM statuses GROUP BY ALL)
SELECT feed, count(own) AS slots, count(*) FILTER (own < delay_level) AS understated,
    count(*) FILTER (own = 0 AND delay_level > 0) AS missed
FROM reports JOIN slots USING (line_id, time_bucket) GROUP BY feed
"""

LATE_POLL_IMPACT = f"""{WITH_INPUTS},
waited AS (
    SELECT *, landed_at AT TIME ZONE 'UTC' <= time_bucket + to_minutes(wait_minutes) AS in_time
    FROM statuses JOIN (SELECT DISTINCT poll_id, landed_at FROM status_polls) USING (poll_id),
        unnest([15, 60, 360, 1440, 4320]) AS waits (wait_minutes)
),
compared AS (
    SELECT wait_minutes, bool_or(in_time) AS seen,
        max(delay_level) FILTER (in_time) IS DISTINCT FROM max(delay_level) AS differs
    FROM waited WHERE time_bucket IS NOT NULL GROUP BY wait_minutes, line_id, time_bucket
)
SELECT wait_minutes, count(*) AS slots, count(*) FILTER (NOT seen) AS unseen,
    count(*) FILTER (seen AND differs) AS revised
FROM compared GROUP BY wait_minutes
"""

EXACT_DAILY_COVERAGE = f"""{WITH_INPUTS}
SELECT ingested_at::DATE AS day, count(*) AS statuses, count(DISTINCT line_id) AS line_count,
    count(DISTINCT (line_id, time_bucket)) AS line_slots, count(DISTINCT reason) AS reasons
FROM statuses WHERE ingested_at IS NOT NULL GROUP BY ROLLUP (day)
"""

SORTED_ARRIVAL_LAGS = f"""
WITH arrivals AS (
    SELECT source, {POLL_TIME} AS polled, (epoch_us(landed_at) - epoch_us(polled)) / 1e6 AS lag
    FROM (
        SELECT source, ingested_at, landed_at FROM status_polls
        UNION ALL SELECT source, ingested_at, landed_at FROM weather_polls
    )
)
SELECT source, polled::DATE AS day, list(lag ORDER BY lag) AS lags
FROM arrivals WHERE polled IS NOT NULL GROUP BY source, day
"""

EXACT_REASON_COUNTS = f"""{WITH_INPUTS}
SELECT reason, count(*) AS statuses FROM statuses
WHERE delay_level >= 1 AND reason IS NOT NULL GROUP BY reason
"""
