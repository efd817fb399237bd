"""DuckDB SQL equivalents of the profiling queries."""

from foldline.plans.loans.applications import NUMERIC_COLUMNS
from foldline.sources.tables import SCHEMAS

_TYPE_CATEGORIES = {
    "bigint": "integer",
    "int": "integer",
    "double": "float",
    "string": "text",
}


def _column_stats_sql(table: str, column: str, data_type: str) -> str:
    value_expr = (
        f"CASE WHEN isfinite({column}) THEN {column} END"
        if data_type == "double"
        else column
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{_TYPE_CATEGORIES[data_type]}' AS kind, count(*) AS n_rows,
        count(*) - count({value_expr}) AS n_missing, n_missing / nullif(n_rows, 0) AS missing_ratio,
        count(DISTINCT {value_expr}) AS n_distinct
    FROM {table}"""


_COLUMN_STATS_QUERIES = [
    _column_stats_sql(table, *column_ddl.split())
    for table in ("loans", "wellbeing", "fertilizer")
    for column_ddl in SCHEMAS[table].split(", ")
]

COLUMN_PROFILE = f"""
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS missing_rank
FROM ({" UNION ALL ".join(_COLUMN_STATS_QUERIES)})
"""

NUMERIC_HISTOGRAMS = f"""
WITH cells AS (
    FROM (
        SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name, unnest([{", ".join(NUMERIC_COLUMNS)}]) AS value, 40 AS bins
        FROM loans WHERE origin = 'train'
        UNION ALL
        SELECT 'load_mw', load_mw, 100 FROM hourly_load
    ) WHERE isfinite(value)
),
ranges AS (
    SELECT column_name, bins, IF(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM cells GROUP BY column_name, bins
),
placed AS (
    SELECT column_name, least(floor(bins * (value - low) / (high - low)), bins - 1)::INT AS bin_no, value
    FROM cells JOIN ranges USING (column_name, bins)
)
SELECT column_name, bin_no, low + bin_no * (high - low) / bins AS lower_edge,
    low + (bin_no + 1) * (high - low) / bins AS upper_edge, count(value) AS n
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges) LEFT JOIN placed USING (column_name, bin_no)
GROUP BY ALL
"""
