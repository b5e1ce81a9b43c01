"""DuckDB reference queries for ``lines``."""

from slotcast.plans.inputs_sql import WITH_INPUTS

DISRUPTION_EPISODES = f"""{WITH_INPUTS},
neighboured AS (
    SELECT s.*, earlier.delay_level AS level_before, later.delay_level AS level_after FROM slots s
    LEFT JOIN slots earlier
        ON earlier.line_id = s.line_id AND earlier.time_bucket = s.time_bucket - INTERVAL 15 MINUTE
    LEFT JOIN slots later
        ON later.line_id = s.line_id AND later.time_bucket = s.time_bucket + INTERVAL 15 MINUTE
    WHERE s.delay_level >= 1
),
numbered AS (
    SELECT *, count(*) FILTER (coalesce(level_before, 0) = 0)
        OVER (PARTITION BY line_id ORDER BY time_bucket) AS episode
    FROM neighboured
)
SELECT line_id, min(time_bucket) AS started_at, max(time_bucket) + INTERVAL 15 MINUTE AS ended_at,
    count(*) AS slots, max(delay_level) AS worst_level,
    last(level_after ORDER BY time_bucket) IS NOT DISTINCT FROM 0 AS recovered
FROM numbered GROUP BY line_id, episode
"""

RECOVERY_OUTLOOK = f"""
WITH episodes AS ({DISRUPTION_EPISODES}),
lengths AS (
    SELECT worst_level, slots * 15 AS minutes,
        (
            SELECT count(*) FROM episodes other
            WHERE other.worst_level = e.worst_level AND other.slots >= e.slots
        ) AS ongoing,
        count(*) FILTER (recovered) AS recovered
    FROM episodes e GROUP BY worst_level, slots
)
SELECT *, product(1 - recovered / ongoing) OVER shorter AS still_disrupted
FROM lengths WINDOW shorter AS (PARTITION BY worst_level ORDER BY minutes)
"""

LINE_DAILY_RELIABILITY = f"""{WITH_INPUTS}
SELECT line_id, wall::DATE AS local_day,
    count(*) FILTER (delay_level = 0) AS good, count(*) FILTER (delay_level = 1) AS minor,
    count(*) FILTER (delay_level = 2) AS severe, count(*) FILTER (delay_level = 3) AS suspended,
    count(*) - count(delay_level) AS no_level,
    (minor + severe + suspended) / nullif(count(delay_level), 0) AS disrupted_share,
    CASE WHEN disrupted_share IS NOT NULL
        THEN rank() OVER (PARTITION BY local_day ORDER BY disrupted_share DESC) END AS day_rank
FROM history GROUP BY line_id, local_day
"""

WEEKLY_PATTERN = f"""{WITH_INPUTS}
SELECT mode, day_of_week, hour_local, is_peak, count(*) AS slots,
    avg(has_planned_work) AS planned_share, avg(is_disrupted) AS disrupted_share
FROM features GROUP BY ALL
"""

WEATHER_IMPACT = f"""{WITH_INPUTS}
SELECT mode, weather_code, count(*) AS slots, sum(label)::BIGINT AS disrupted_next,
    avg(label) AS rate,
    rate / nullif(sum(sum(label)) OVER same_mode / sum(count(*)) OVER same_mode, 0) AS lift,
    avg(precip_mm) AS mean_precip_mm, avg(wind_kmh) AS mean_wind_kmh
FROM labelled WHERE delay_level = 0 GROUP BY mode, weather_code
WINDOW same_mode AS (PARTITION BY mode)
"""

_PAIR_CTES = """
members AS (SELECT DISTINCT feed, line_id FROM statuses WHERE ingested_at IS NOT NULL),
neighbours AS (
    SELECT DISTINCT a.line_id AS line_a, b.line_id AS line_b
    FROM members a JOIN members b ON a.feed = b.feed AND a.line_id < b.line_id
),
bad AS (SELECT line_id, list(time_bucket) AS times FROM slots WHERE delay_level >= 1 GROUP BY ALL),
pairs AS (
    SELECT line_a, line_b, len(list_intersect(a.times, b.times)) AS both_slots,
        len(list_distinct(a.times || b.times)) AS either_slots, both_slots / either_slots AS overlap
    FROM neighbours JOIN bad a ON a.line_id = line_a JOIN bad b ON b.line_id = line_b
    WHERE both_slots > 0
)"""

CO_DISRUPTION = f"{WITH_INPUTS}, {_PAIR_CTES} FROM pairs"

DISRUPTION_CLUSTERS = f"""{WITH_INPUTS}, {_PAIR_CTES},
links AS (
    SELECT unnest([line_a, line_b]) AS here, unnest([line_b, line_a]) AS there
    FROM pairs WHERE 5 * both_slots >= 2 * either_slots
),
reachable (line_id, other) AS (
    SELECT DISTINCT line_id, line_id FROM slots
    UNION SELECT line_id, there FROM reachable JOIN links ON here = other
)
SELECT line_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY line_id
"""

LEVEL_TRANSITIONS = f"""{WITH_INPUTS}
SELECT a.line_id, a.delay_level AS from_level, b.delay_level AS to_level, count(*) AS transitions
FROM slots a
JOIN slots b ON b.line_id = a.line_id AND b.time_bucket = a.time_bucket + INTERVAL 15 MINUTE
WHERE from_level IS NOT NULL AND to_level IS NOT NULL GROUP BY ALL
"""
