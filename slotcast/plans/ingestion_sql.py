"""DuckDB reference queries for ``ingestion``, excluding load timestamps and model output."""

from slotcast.plans.inputs_sql import DERIVED_CTES, POLL_TIME

_STATUS_COUNT = "coalesce(list_sum([len(line.lineStatuses) FOR line IN payload]), 0)"

_LANDED_CTES = f"""
files AS (
    SELECT file_path, source AS folder, landed_at AT TIME ZONE 'UTC' AS landed_at,
        CASE WHEN json_valid(content) AND trim(content) LIKE '{{%' THEN content END AS document,
        document ->> 'ingested_at' AS ingested_at
    FROM landing_files WHERE trim(content) <> ''
),
polls AS (
    SELECT file_path AS poll_id, NULL AS feed, document, {POLL_TIME} AS ingested_at,
        from_json(document -> 'payload', '[{{
            "id": "VARCHAR", "name": "VARCHAR", "modeName": "VARCHAR",
            "lineStatuses": [{{
                "statusSeverity": "INT", "statusSeverityDescription": "VARCHAR",
                "reason": "VARCHAR", "disruption": {{"category": "VARCHAR"}}
            }}]
        }}]') AS payload
    FROM files WHERE folder = 'line_status'
),
weather AS (
    SELECT file_path AS poll_id, document, {POLL_TIME} AS ingested_at,
        from_json(document -> 'payload', '{{"current": {{
            "time": "VARCHAR", "temperature_2m": "DOUBLE", "precipitation": "DOUBLE",
            "rain": "DOUBLE", "wind_speed_10m": "DOUBLE", "weather_code": "INT"
        }}}}') AS payload
    FROM files WHERE folder = 'weather'
)"""

_LINEAGE_COLUMNS = """
    poll_id AS source_file, document IS NULL AS is_broken, ingested_at,
    document ->> 'source' AS source"""

LAND_RAW_POLLS = f"""
WITH landed AS (
    SELECT DISTINCT source, poll_id, ingested_at, {_STATUS_COUNT} AS statuses, NULL AS reading
    FROM status_polls
    UNION ALL
    SELECT DISTINCT source, poll_id, ingested_at, 0, payload.current.time FROM weather_polls
)
SELECT source || '/' || coalesce(strftime({POLL_TIME}, '%Y/%m/%d'), 'undated') AS folder,
    count(*) AS records, sum(statuses)::BIGINT AS statuses, count(reading) AS readings
FROM landed GROUP BY folder
"""

BRONZE_STATUS_FILES = f"""
WITH {_LANDED_CTES}
SELECT {_LINEAGE_COLUMNS}, len(payload)::INT AS line_count,
    CASE WHEN payload IS NOT NULL THEN {_STATUS_COUNT}::INT END AS status_count
FROM polls
"""

BRONZE_WEATHER_FILES = f"""
WITH {_LANDED_CTES}
SELECT * RENAME (time AS reading_time)
FROM (SELECT {_LINEAGE_COLUMNS}, unnest(payload.current) FROM weather)
"""

MEDALLION_REFRESH = f"WITH {_LANDED_CTES}, {DERIVED_CTES} FROM features"

_PATH = r"regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS path"

FILES_PER_FIELD = f"""
WITH {_LANDED_CTES}
SELECT folder AS source, {_PATH}, count(DISTINCT file_path) AS files
FROM files, json_tree(document) AS node WHERE node.fullkey <> '$' AND node.type <> 'NULL'
GROUP BY 1, 2, node.type = 'OBJECT', node.type = 'ARRAY'
"""

LANDING_SCHEMA_INFERENCE = f"""
WITH {_LANDED_CTES},
fields AS (
    SELECT folder AS source, {_PATH},
        CASE WHEN node.type LIKE '%INT' THEN 'integer'
            WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS kind,
        count(DISTINCT file_path) AS files, min(landed_at) AS first_landed
    FROM files, json_tree(document) AS node
    WHERE node.fullkey <> '$' AND node.type <> 'NULL' GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER same = 1 THEN kind
    WHEN list_sort(list(kind) OVER same) = ['double', 'integer'] THEN 'double'
    ELSE 'string' END AS inferred_type
FROM fields WINDOW same AS (PARTITION BY source, path)
"""
