"""DuckDB SQL equivalents of the wellbeing queries that have exact results."""

from foldline.plans.wellbeing.features import CATEGORIES, NUMBERS, RATIOS


def _finite_or_null_exprs(exprs: dict[str, str]) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({sql}) THEN {sql} END AS {name}"
        for name, sql in exprs.items()
    )


_WITH_CLEAN = f"WITH clean AS (SELECT * REPLACE ({_finite_or_null_exprs({name: name for name in NUMBERS})}) FROM wellbeing)"

_DERIVED_EXPRS = {
    name: f"{numerator} / ({denominator} + 1e-8)"
    for name, (numerator, denominator) in RATIOS.items()
} | {
    "age_cgpa_interaction": "age * cgpa",
    "total_satisfaction": "study_satisfaction + job_satisfaction",
    "total_stress": "academic_pressure + work_pressure",
}
_IMPUTED_EXPRS = [
    f"coalesce({name}, avg({name}) FILTER (origin <> 'test') OVER ()) AS {name}"
    for name in NUMBERS
]
_CATEGORY_CODE_EXPRS = [
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1 AS {name}_code"
    for name in CATEGORIES
]

RATIO_FEATURES = f"""{_WITH_CLEAN}
SELECT response_id, {_finite_or_null_exprs(_DERIVED_EXPRS)},
    (profession IS NULL)::INT AS is_profession_missing, (cgpa IS NULL)::INT AS is_cgpa_missing
FROM clean
"""

IMPUTED_ANSWERS = f"""{_WITH_CLEAN}
SELECT response_id, origin, {", ".join(_IMPUTED_EXPRS)},
    CASE WHEN depression IN ('1', 'Yes') THEN 1 WHEN depression IN ('0', 'No') THEN 0 END AS label
FROM clean
"""

CATEGORY_CODES = f"""
SELECT response_id, {", ".join(_CATEGORY_CODE_EXPRS)} FROM wellbeing
"""
