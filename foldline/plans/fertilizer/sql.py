"""DuckDB reference SQL for the exact fertilizer queries."""

from foldline.plans.fertilizer.plots import MEASURES

_NAMES = list(MEASURES)
_VALUES = f"[{', '.join(MEASURES)}]"
_IMPUTED_EXPRS = [
    f"coalesce({name}, avg({name}) FILTER (origin = 'train') OVER (), 0)"
    for name in MEASURES
]
_MISSING_FLAG_EXPRS = [f"({name} IS NULL)::INT" for name in MEASURES]

CATEGORY_FREQUENCIES = """
SELECT column_name, category, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS count_rank,
    count_rank = 1 AS is_most_frequent
FROM (
    SELECT unnest(['soil_type', 'crop_type', 'fertilizer_name']) AS column_name,
        unnest([soil_type, crop_type, fertilizer_name]) AS category
    FROM fertilizer WHERE origin = 'train'
)
WHERE category IS NOT NULL GROUP BY column_name, category
"""

MEASURE_CORRELATIONS = f"""
WITH firsts AS (SELECT *, unnest({_NAMES}) AS column_a, unnest({_VALUES}) AS a FROM fertilizer),
pairs AS (SELECT *, unnest({_NAMES}) AS column_b, unnest({_VALUES}) AS b FROM firsts WHERE origin = 'train'),
wanted AS (SELECT *, unnest({_NAMES}) AS column_b FROM (SELECT unnest({_NAMES}) AS column_a))
SELECT column_a, column_b, count(*) FILTER (a IS NOT NULL AND b IS NOT NULL) AS n,
    CASE WHEN isfinite(corr(a, b)) THEN corr(a, b) END AS correlation
FROM wanted LEFT JOIN pairs USING (column_a, column_b) GROUP BY ALL
"""

MEASURE_OUTLIERS = f"""
WITH cells AS (
    SELECT plot_id, unnest({_NAMES}) AS column_name, unnest({_VALUES}) AS measured
    FROM fertilizer WHERE origin = 'train'
),
fences AS (
    SELECT column_name, quantile_cont(measured, 0.25) AS q1, quantile_cont(measured, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells GROUP BY column_name
)
SELECT column_name, plot_id, measured, lower_fence, upper_fence,
    count(*) OVER (PARTITION BY column_name) AS n_outliers
FROM cells JOIN fences USING (column_name) WHERE measured < lower_fence OR measured > upper_fence
"""

MODEL_INPUT = f"""
WITH plots AS (
    SELECT *, coalesce(soil_type, 'nan') AS soil, coalesce(crop_type, 'nan') AS crop FROM fertilizer
),
known AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS code
    FROM (
        SELECT DISTINCT unnest(['soil', 'crop', 'name']) AS kind, unnest([soil, crop, fertilizer_name]) AS value
        FROM plots WHERE origin = 'train'
    ) WHERE value IS NOT NULL
)
SELECT plot_id, origin, coalesce(soils.code, -1) AS soil_code, coalesce(crops.code, -1) AS crop_code,
    names.code AS label_id,
    [{", ".join(_IMPUTED_EXPRS + _MISSING_FLAG_EXPRS)}, soil_code + 1, crop_code + 1]::DOUBLE[] AS features
FROM plots
LEFT JOIN known soils ON soils.kind = 'soil' AND soils.value = soil
LEFT JOIN known crops ON crops.kind = 'crop' AND crops.value = crop
LEFT JOIN known AS names ON names.kind = 'name' AND names.value = fertilizer_name
"""
