"""Shared DuckDB SQL for the clean rows, splits and features that the other SQL modules build on."""

from collections.abc import Iterable

CATEGORIES = ("company_id", "job_type", "degree", "major", "industry")
NUMERIC_FEATURES = ("years_experience", "miles_from_metropolis")
FEATURES = CATEGORIES + NUMERIC_FEATURES
STATISTICS = tuple(
    f"group_{name}" for name in "mean min q1 median q3 upper max".split()
)
MODEL_FEATURES = (*(f"{name}_enc" for name in FEATURES), *STATISTICS)
STUDY_FEATURES = (
    *(f"{name}_enc" for name in CATEGORIES),
    *NUMERIC_FEATURES,
    *STATISTICS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_all(template: str, names: Iterable[str]) -> str:
    return expand_template(f"({template})", names, "\nUNION ALL ")


Q1, MEDIAN, Q3 = (
    f"quantile_cont(salary, {quantile})" for quantile in (0.25, 0.5, 0.75)
)
LOWER_FENCE = f"{Q1} - 1.5 * ({Q3} - {Q1})"
UPPER_FENCE = f"{Q3} + 1.5 * ({Q3} - {Q1})"

SALARY_STATISTICS = f"""
    avg(salary) AS group_mean, min(salary)::DOUBLE AS group_min, {Q1} AS group_q1,
    {MEDIAN} AS group_median, {Q3} AS group_q3, {UPPER_FENCE} AS group_upper,
    max(salary)::DOUBLE AS group_max
"""

POSTING_COLUMNS = expand_template("@", ("job_id", *FEATURES))
IS_COMPLETE = expand_template("@ IS NOT NULL", ("job_id", *FEATURES), " AND ")
IS_USABLE = f"{IS_COMPLETE} AND years_experience >= 0 AND miles_from_metropolis >= 0"

CLEAN_TRAINING_ROWS = f"""
SELECT min(f.row_ord) AS row_ord, {POSTING_COLUMNS}, salary
FROM train_features f JOIN train_salaries USING (job_id)
WHERE {IS_USABLE} AND salary >= 1
GROUP BY ALL
"""

CLEAN_TEST_ROWS = f"""
SELECT min(row_ord) AS row_ord, {POSTING_COLUMNS} FROM test_features WHERE {IS_USABLE} GROUP BY ALL
"""

WITH_CLEAN = f"WITH clean AS ({CLEAN_TRAINING_ROWS}), clean_test AS ({CLEAN_TEST_ROWS})"

LOOKUP_JOINS = f"""
{expand_template("LEFT JOIN by_@ USING (@)", FEATURES, " ")}
LEFT JOIN by_profile USING ({expand_template("@", CATEGORIES)})
"""

WITH_FEATURES = f"""
{WITH_CLEAN},
{expand_template("by_@ AS (SELECT @, avg(salary) AS @_enc FROM clean GROUP BY @)", FEATURES)},
by_profile AS (
    SELECT {expand_template("@", CATEGORIES)}, count(*) AS n, {SALARY_STATISTICS} FROM clean GROUP BY ALL
),
splits AS (
    SELECT row_ord, salary, job_id, row_number() OVER file_order - 1 AS pos,
        (ntile(5) OVER file_order - 1)::INT AS fold,
        row_number() OVER file_order > count(*) OVER () * 9 // 10 AS held_out
    FROM clean WINDOW file_order AS (ORDER BY row_ord, salary)
),
training AS (
    SELECT row_ord, job_id, {expand_template("@", MODEL_FEATURES)}, salary FROM clean {LOOKUP_JOINS}
),
scoring AS (
    SELECT row_ord, job_id, {expand_template("coalesce(t.@, avg(t.@) OVER ()) AS @", MODEL_FEATURES)},
        {expand_template("t.@ IS NULL", MODEL_FEATURES, " OR ")} AS filled
    FROM (SELECT * FROM clean_test {LOOKUP_JOINS}) t
),
encoded AS (SELECT * FROM clean {expand_template("JOIN by_@ USING (@)", CATEGORIES, " ")}),
by_codes AS (SELECT {expand_template("@_enc", CATEGORIES)}, {SALARY_STATISTICS} FROM encoded GROUP BY ALL),
study AS (
    SELECT row_ord, job_id, {expand_template("@", STUDY_FEATURES)}, salary
    FROM encoded JOIN by_codes USING ({expand_template("@_enc", CATEGORIES)})
)
"""


def unpivot_features_sql(
    table: str, features: Iterable[str], passthrough_column: str, overall: bool = False
) -> str:
    """Return SQL that unpivots ``table`` to ``(feature, feature_value, passthrough_column)`` rows."""
    template = f"SELECT '@' AS feature, @::VARCHAR AS feature_value, {passthrough_column} FROM {table}"
    overall_sql = (
        f" UNION ALL (SELECT 'all', 'all', {passthrough_column} FROM {table})"
        if overall
        else ""
    )
    return union_all(template, features) + overall_sql
