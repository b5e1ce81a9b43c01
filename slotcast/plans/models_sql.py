"""DuckDB SQL equivalents of the ``models`` plans that do not require model training."""

from slotcast.ml.dataset import NUMERIC_FEATURES
from slotcast.plans.inputs_sql import FORECASTS_CTE, METRIC_COLUMNS, WITH_INPUTS

_NUMERIC_CASTS = ", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)

LABELLED_ROWS = f"{WITH_INPUTS} FROM labelled"

TRAINING_PROFILE = f"""{WITH_INPUTS}
SELECT count(*) AS labelled_rows, count(DISTINCT time_bucket) AS time_slots,
    min(time_bucket) AS first_slot, max(time_bucket) AS last_slot, avg(label) AS positive_rate,
    count(DISTINCT label)::INT AS classes
FROM labelled
"""

TIME_SPLIT = f"""{WITH_INPUTS}
SELECT split, label, cutoff, count(*) AS row_count,
    CASE WHEN split = 'train' THEN sum(count(*)) OVER (PARTITION BY split) / (2 * count(*)) END
        AS class_weight,
    count(*) FILTER (split = 'train' AND time_bucket + INTERVAL 1 HOUR >= cutoff) AS overlap_rows,
    (SELECT count(DISTINCT label) = 2 FROM labelled WHERE split = 'train') AS trainable
FROM labelled, cutoff GROUP BY split, label, cutoff
"""

BASELINE_METRICS = f"""{WITH_INPUTS},
counts AS (
    SELECT count(*) AS n_test, count(*) FILTER (is_disrupted = 1 AND label = 1) AS tp,
        count(*) FILTER (is_disrupted = 1) - tp AS fp, count(*) FILTER (label = 1) - tp AS fn
    FROM labelled WHERE split = 'test'
)
SELECT cutoff, n_test, {METRIC_COLUMNS} FROM counts, cutoff
"""

ENCODED_FEATURES = f"""{WITH_INPUTS},
known AS (
    SELECT list(DISTINCT line_id ORDER BY line_id) AS ids,
        list(DISTINCT mode ORDER BY mode) AS modes
    FROM labelled WHERE split = 'train'
)
SELECT line_id, time_bucket, split, label,
    coalesce(list_position(ids, line_id), 0) - 1 AS line_code,
    CASE WHEN mode IS NOT NULL THEN coalesce(list_position(modes, mode), 0) - 1 END AS mode_code,
    {_NUMERIC_CASTS}
FROM labelled, known
"""

FEATURE_DRIFT = f"""{WITH_INPUTS},
cells AS (
    FROM (SELECT split = 'train' AS trains, {_NUMERIC_CASTS} FROM labelled)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (trains))))
),
swept AS (
    SELECT *,
        count(x) FILTER (trains) OVER so_far / nullif(count(x) FILTER (trains) OVER whole, 0)
        - count(x) FILTER (NOT trains) OVER so_far
            / nullif(count(x) FILTER (NOT trains) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (x IS NULL AND trains) AS train_nulls,
    count(*) FILTER (x IS NULL AND NOT trains) AS test_nulls,
    avg(x) FILTER (trains) AS train_mean, avg(x) FILTER (NOT trains) AS test_mean,
    max(abs(gap)) AS distance
FROM swept GROUP BY feature
"""

REGISTRY_PROMOTION = """
WITH champions AS (
    SELECT model_version AS champion_version, f1 FROM model_runs WHERE f1 > baseline_f1
)
SELECT model_version, champion_version IS NOT DISTINCT FROM model_version AS promoted,
    champion_version, coalesce(champion_version, model_version) AS serving_version,
    CASE WHEN champion_version IS NULL THEN 'latest' ELSE 'champion' END AS serving_source,
    promoted AND coalesce(r.f1 < (
        SELECT arg_max(c.f1, c.champion_version) FROM champions c
        WHERE c.champion_version < r.model_version
    ), false) AS replaced_better
FROM model_runs r ASOF LEFT JOIN champions ON model_version >= champion_version
"""

SERVED_VERSION_AUDIT = f"""
WITH {FORECASTS_CTE},
scorings AS (
    SELECT scored_at, model_version, count(*) AS forecasts, (
        SELECT coalesce(max(r.model_version) FILTER (f1 > baseline_f1), max(r.model_version))
        FROM model_runs r WHERE trained_at AT TIME ZONE 'UTC' <= scored_at
    ) AS expected_version
    FROM forecasts GROUP BY scored_at, model_version
)
SELECT *, model_version IS NOT DISTINCT FROM expected_version AS as_expected FROM scorings
"""
