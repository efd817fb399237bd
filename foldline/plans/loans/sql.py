"""DuckDB SQL equivalents of the exact (non-approximate) loan queries."""

from foldline.plans.loans.applications import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from foldline.plans.loans.features import (
    CATEGORY_PAIRS,
    CODE_PAIRS,
    MODEL_CATEGORIES,
    MODEL_NUMBERS,
)


def _format_columns(template: str, columns) -> str:
    return ", ".join(template.format(name) for name in columns)


def _feature_cross_exprs(pairs) -> str:
    return ", ".join(
        f"coalesce({a}::VARCHAR, 'nan') || '_' || coalesce({b}, 'nan')"
        for a, b in pairs
    )


def _unpivot_sql(columns, source: str) -> str:
    values = _format_columns("{}::DOUBLE", columns)
    return f"SELECT *, unnest({list(columns)}) AS column_name, unnest([{values}]) AS value FROM {source}"


def _pivot_exprs(value_col: str, suffix: str, columns) -> str:
    return _format_columns(
        f"max({value_col}) FILTER (column_name = '{{0}}') AS {{0}}{suffix}", columns
    )


def _factorize_sql(source: str) -> str:
    return f"""
    SELECT loan_id, column_name, CASE WHEN value IS NULL THEN -1
        ELSE dense_rank() OVER (PARTITION BY column_name, value IS NULL ORDER BY first_seen) - 1 END AS code
    FROM (
        SELECT *, min([CASE origin WHEN 'train' THEN 0 WHEN 'test' THEN 1 ELSE 2 END, loan_id])
            OVER (PARTITION BY column_name, value) AS first_seen
        FROM {source}
    )"""


_WITH_CLEAN = f"""
WITH clean AS (
    SELECT * REPLACE ({_format_columns("CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS {0}", NUMERIC_COLUMNS)})
    FROM loans
),
cells AS ({_unpivot_sql(NUMERIC_COLUMNS, "clean")})"""

_DERIVED_EXPRS = {
    "income_loan_ratio": "annual_income / (loan_amount + 1)",
    "loan_to_income": "loan_amount / (annual_income + 1)",
    "total_debt": "debt_to_income_ratio * annual_income",
    "available_income": "annual_income * (1 - debt_to_income_ratio)",
    "debt_burden": "debt_to_income_ratio * loan_amount",
    "monthly_payment": "loan_amount * interest_rate / 1200",
    "payment_to_income": "monthly_payment / (annual_income / 12 + 1)",
    "affordability": "available_income / (loan_amount + 1)",
    "default_risk": (
        "debt_to_income_ratio * 0.40 + (850 - credit_score) / 850 * 0.35 + interest_rate / 100 * 0.25"
    ),
    "credit_utilization": "credit_score * (1 - debt_to_income_ratio)",
    "credit_interest_product": "credit_score * interest_rate / 100",
    "annual_income_log": "try(ln(1 + annual_income))",
    "loan_amount_log": "try(ln(1 + loan_amount))",
}

_CREDIT_COLUMNS = f"""
    {", ".join(f"CASE WHEN isfinite({expr}) THEN {expr} END AS {name}" for name, expr in _DERIVED_EXPRS.items())},
    nullif(grade_subgrade[1], '') AS grade_letter,
    coalesce(try_cast(regexp_extract(grade_subgrade[2:], '[0-9]+') AS INT), 0) AS grade_number,
    coalesce(nullif(strpos('ABCDEFG', grade_letter), 0), 4)::INT AS grade_rank"""

SUMMARY_STATISTICS = f"""{_WITH_CLEAN},
described AS ({_unpivot_sql((*NUMERIC_COLUMNS, "loan_paid_back"), "clean")} WHERE origin = 'train')
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT unnest({[*NUMERIC_COLUMNS, "loan_paid_back"]}) AS column_name) LEFT JOIN described USING (column_name)
GROUP BY column_name
"""

REPAYMENT_RATES = """
SELECT column_name, category, count(*) AS n, avg(loan_paid_back) AS repayment_rate,
    row_number() OVER (PARTITION BY column_name ORDER BY repayment_rate, category) AS rate_rank
FROM (
    SELECT loan_paid_back, unnest(['grade_subgrade', 'employment_status']) AS column_name,
        unnest([grade_subgrade, employment_status]) AS category
    FROM loans WHERE origin = 'train' AND loan_paid_back IN (0, 1)
)
WHERE category IS NOT NULL GROUP BY column_name, category
"""

CLASS_BALANCE = """
WITH used AS (FROM loans WHERE origin = 'train' AND loan_paid_back IN (0, 1))
SELECT loan_paid_back, count(*) AS n, count(*) / (SELECT count(*) FROM used) AS share,
    (SELECT count(*) FROM used WHERE loan_paid_back = 0) / count(*) AS class_weight
FROM used GROUP BY loan_paid_back
"""

NUMERIC_AUC = f"""{_WITH_CLEAN},
scoped AS (
    SELECT column_name, value, loan_paid_back AS label, unnest([origin, 'pooled']) AS scope
    FROM cells WHERE origin IN ('train', 'extra') AND loan_paid_back IN (0, 1) AND value IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name, scope ORDER BY value)
        + (count(*) OVER (PARTITION BY column_name, scope, value) - 1) / 2 AS mid_rank
    FROM scoped
),
wanted AS (
    SELECT *, unnest(['train', 'extra', 'pooled']) AS scope
    FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name)
)
SELECT column_name AS score_name, scope, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative,
    (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM wanted LEFT JOIN ranked USING (column_name, scope) GROUP BY column_name, scope
"""

CREDIT_FEATURES = f"""{_WITH_CLEAN}
SELECT loan_id, {_CREDIT_COLUMNS} FROM clean
"""

NUMERIC_CODES = f"""{_WITH_CLEAN}
SELECT loan_id, {_pivot_exprs("code", "_cat", NUMERIC_COLUMNS)} FROM ({_factorize_sql("cells")}) GROUP BY loan_id
"""

NUMERIC_BINS = f"""{_WITH_CLEAN},
sorted AS (
    SELECT column_name, value, lead(value, 1, value) OVER ascending AS next_value,
        row_number() OVER ascending - 1 AS position
    FROM cells WHERE value IS NOT NULL WINDOW ascending AS (PARTITION BY column_name ORDER BY value)
),
wanted AS (
    SELECT *, unnest(range(1, 50)) * last AS scaled
    FROM (SELECT column_name, max(position) AS last, min(value) AS low, max(value) AS high FROM sorted GROUP BY 1)
),
edges AS (
    SELECT DISTINCT wanted.column_name, value + scaled % 50 / 50 * (next_value - value) AS edge
    FROM wanted JOIN sorted ON sorted.column_name = wanted.column_name AND position = scaled // 50
    WHERE edge NOT IN (low, high)
),
binned AS (
    SELECT loan_id, cells.column_name, CASE WHEN value IS NOT NULL THEN count(edge)::INT END AS bin
    FROM cells LEFT JOIN edges ON edges.column_name = cells.column_name AND edge <= value
    GROUP BY loan_id, cells.column_name, value
)
SELECT loan_id, {_pivot_exprs("bin", "_bin", NUMERIC_COLUMNS)} FROM binned GROUP BY loan_id
"""

CATEGORY_COUNTS = f"""
SELECT *, nullif(count(category) OVER (PARTITION BY feature, category), 0) AS n
FROM (
    SELECT loan_id, unnest({[*CATEGORICAL_COLUMNS, *map("_".join, CATEGORY_PAIRS)]}) AS feature,
        unnest([{", ".join(CATEGORICAL_COLUMNS)}, {_feature_cross_exprs(CATEGORY_PAIRS)}]) AS category
    FROM loans
)
"""

UNLABELLED_ENCODINGS = f"""{_WITH_CLEAN},
texts AS (
    SELECT loan_id, origin, loan_paid_back, column_name, (value + 0)::VARCHAR AS value FROM cells
    UNION ALL
    SELECT loan_id, origin, loan_paid_back, 'job_grade', {_feature_cross_exprs(CATEGORY_PAIRS[:1])} FROM loans
),
learned AS (FROM texts WHERE origin <> 'test' AND loan_paid_back IN (0, 1)),
means AS (SELECT column_name AS feature, value AS seen, avg(loan_paid_back) AS mean FROM learned GROUP BY ALL),
encoded AS (
    SELECT loan_id, column_name, coalesce(mean, (SELECT avg(loan_paid_back) FROM learned)) AS encoding
    FROM texts LEFT JOIN means ON feature = column_name AND seen IS NOT DISTINCT FROM value
    WHERE origin = 'test'
)
SELECT loan_id, {_pivot_exprs("encoding", "_te", (*NUMERIC_COLUMNS, "job_grade"))} FROM encoded GROUP BY loan_id
"""

FEATURE_TABLE = f"""{_WITH_CLEAN},
derived AS (SELECT *, {_CREDIT_COLUMNS} FROM clean),
numbers AS ({_unpivot_sql(MODEL_NUMBERS, "derived")}),
coded AS (
    SELECT loan_id, {_pivot_exprs("code", "_cat", MODEL_NUMBERS)}
    FROM ({_factorize_sql("numbers")}) GROUP BY loan_id
),
families AS (
    SELECT loan_id, origin, [{_format_columns("{}::DOUBLE", MODEL_NUMBERS)}] AS numbers,
        [{", ".join(MODEL_CATEGORIES)}] AS categories, [{_format_columns("{}_cat", MODEL_NUMBERS)}] AS codes,
        [{_feature_cross_exprs(CATEGORY_PAIRS + CODE_PAIRS)}] AS crosses
    FROM derived JOIN coded USING (loan_id)
),
entries AS (
    SELECT loan_id, place, nullif(count(entry) OVER (PARTITION BY place, entry), 0) AS n
    FROM (
        SELECT loan_id, unnest(range(39)) AS place, unnest(categories || codes::VARCHAR[] || crosses) AS entry
        FROM families
    )
)
SELECT * FROM families
JOIN (SELECT loan_id, list(n ORDER BY place) AS counts FROM entries GROUP BY loan_id) USING (loan_id)
"""

_WITH_RECORDS = r"""
WITH files AS (
    SELECT file_path, list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
    ) AS lines
    FROM loan_files
),
split AS (
    SELECT file_path, line_no, regexp_full_match(',' || line, '(,("([^"]|"")*")?([^,"][^,]*)?)*') AS closed,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
            lambda field: IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
),
headers AS (SELECT file_path, fields AS header FROM split WHERE line_no = 1),
records AS (
    SELECT *, closed AND len(fields) = len(header) AS shaped
    FROM split JOIN headers USING (file_path) WHERE line_no > 1
)"""

_INTEGER_CHECK = (
    "regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS {1}) IS NOT NULL"
)
_DECIMAL_CHECK = r"regexp_full_match({0}, '(?i)[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|-?inf')"
_INTEGER_COLUMNS = {"loan_id": "BIGINT", "credit_score": "INT"}
_TYPE_CHECKS = [
    (_INTEGER_CHECK if name in _INTEGER_COLUMNS else _DECIMAL_CHECK).format(
        name, _INTEGER_COLUMNS.get(name)
    )
    for name in ("loan_id", *NUMERIC_COLUMNS)
]
_CAST_EXPRS = [
    f"IF(error IS NULL AND isfinite(try_cast({name} AS DOUBLE)), "
    f"try_cast({name} AS {_INTEGER_COLUMNS.get(name, 'DOUBLE')}), NULL) AS {name}"
    for name in ("loan_id", *NUMERIC_COLUMNS)
]

INGESTED_APPLICATIONS = f"""{_WITH_RECORDS},
texts AS (
    SELECT file_path, shaped,
        {_format_columns("nullif(fields[list_position(header, '{0}')], '') AS {0}", ("loan_id", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS))}
    FROM records
),
judged AS (
    SELECT *, CASE WHEN NOT shaped THEN 'field_count'
        WHEN {" OR ".join(f"({name} IS NOT NULL AND NOT ({type_check}))" for name, type_check in zip(("loan_id", *NUMERIC_COLUMNS), _TYPE_CHECKS))}
        THEN 'bad_number' WHEN loan_id IS NULL THEN 'no_id' END AS error
    FROM texts
)
SELECT file_path, {", ".join(_CAST_EXPRS)}, {_format_columns("IF(error IS NULL, {0}, NULL) AS {0}", CATEGORICAL_COLUMNS)}, error
FROM judged
"""

FILE_SCHEMAS = f"""{_WITH_RECORDS},
columns AS (
    SELECT file_path, (generate_subscripts(header, 1) - 1)::INT AS column_pos, unnest(header) AS column_name
    FROM headers
),
cells AS (
    SELECT columns.*, fields[column_pos + 1] AS text
    FROM columns LEFT JOIN (FROM records WHERE shaped) USING (file_path)
)
SELECT file_path, column_pos, column_name,
    CASE WHEN bool_and({_INTEGER_CHECK.format("text", "BIGINT")}) FILTER (text <> '') THEN 'bigint'
        WHEN bool_and({_DECIMAL_CHECK.format("text")}) FILTER (text <> '') THEN 'double'
        WHEN bool_or(text <> '') THEN 'string' END AS inferred_type,
    coalesce(inferred_type <> 'string', false) AS is_numeric,
    count(*) FILTER (text <> '') AS n_values, count(*) FILTER (text = '') AS n_missing
FROM cells GROUP BY file_path, column_pos, column_name
"""
