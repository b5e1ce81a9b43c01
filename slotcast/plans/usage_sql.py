"""DuckDB SQL equivalents of the ``usage`` plans."""

_WITH_RECORDS = "WITH records AS (SELECT *, unnest(usage_metadata) FROM billing_usage)"
_UNITS = "round(sum(usage_quantity), 2)::DECIMAL(28, 2) AS units"

USAGE_BY_DAY_PRODUCT = f"""{_WITH_RECORDS}
SELECT usage_date, billing_origin_product, {_UNITS},
    row_number() OVER (ORDER BY usage_date DESC, units DESC, billing_origin_product) AS position
FROM records WHERE usage_date >= DATE '2026-10-19' GROUP BY usage_date, billing_origin_product
"""

USAGE_TOP_CONSUMERS = f"""{_WITH_RECORDS}
SELECT job_id, app_name, billing_origin_product, {_UNITS},
    rank() OVER (ORDER BY units DESC) AS usage_rank
FROM records WHERE usage_date >= DATE '2026-10-19' GROUP BY job_id, app_name, billing_origin_product
"""

USAGE_TREND = f"""{_WITH_RECORDS},
daily AS (
    SELECT job_id, app_name, usage_date, sum(usage_quantity)::DECIMAL(28, 6) AS units
    FROM records GROUP BY ALL
),
compared AS (
    SELECT *, sum(units) OVER (PARTITION BY usage_date) AS day_units, (
        SELECT coalesce(sum(units), 0)::DECIMAL(28, 6) FROM daily p
        WHERE p.job_id IS NOT DISTINCT FROM d.job_id AND p.app_name IS NOT DISTINCT FROM d.app_name
            AND p.usage_date BETWEEN d.usage_date - 7 AND d.usage_date - 1
    ) AS previous_7d
    FROM daily d
)
SELECT * EXCLUDE (day_units), CASE WHEN previous_7d > 0 THEN 7 * units / previous_7d END AS growth,
    CASE WHEN day_units > 0 THEN units / day_units END AS day_share
FROM compared
"""
