"""DuckDB SQL equivalents of the ``quality`` queries."""

from wagecraft.plans.postings_sql import (
    CATEGORIES,
    FEATURES,
    IS_COMPLETE,
    IS_USABLE,
    NUMERIC_FEATURES,
    POSTING_COLUMNS,
    WITH_CLEAN,
    WITH_FEATURES,
    unpivot_features_sql,
    expand_template,
    union_all,
)

_COLUMN_PROFILE = """
SELECT '{0}' AS table_name, '@' AS column_name, '{1}' AS data_type, count(*) AS total_rows,
    count(@) AS non_null
FROM {0}
"""

TABLE_PROFILE = " UNION ALL ".join(
    union_all(_COLUMN_PROFILE.format(table, data_type), columns)
    for table, data_type, columns in [
        ("train_features", "string", ("job_id", *CATEGORIES)),
        ("train_features", "bigint", NUMERIC_FEATURES),
        ("train_salaries", "string", ("job_id",)),
        ("train_salaries", "bigint", ("salary",)),
        ("test_features", "string", ("job_id", *CATEGORIES)),
        ("test_features", "bigint", NUMERIC_FEATURES),
    ]
)

_POSTING_RULES = {
    "duplicate": f"count(*) - count(DISTINCT ({POSTING_COLUMNS}))",
    "incomplete": f"count(*) FILTER (NOT ({IS_COMPLETE}))",
    "negative_years": "count(*) FILTER (years_experience < 0)",
    "negative_miles": "count(*) FILTER (miles_from_metropolis < 0)",
}
_SALARY_RULES = {
    "duplicate": "count(*) - count(DISTINCT (job_id, salary))",
    "incomplete": "count(*) FILTER (job_id IS NULL OR salary IS NULL)",
    "nonpositive_salary": "count(*) FILTER (salary <= 0)",
}

VALIDITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, {count_expr} AS violations,
        count(*) AS total_rows
    FROM {table}
    """
    for table, rules in [
        ("train_features", _POSTING_RULES),
        ("train_salaries", _SALARY_RULES),
        ("test_features", _POSTING_RULES),
    ]
    for rule, count_expr in rules.items()
)

_POSITION_EXPR = "row_number() OVER (ORDER BY row_ord) - 1 AS pos"

HEAD_ROWS = union_all(
    f"SELECT '@' AS dataset, {_POSITION_EXPR}, * FROM @_features QUALIFY pos < 10",
    ("train", "test"),
)

ROW_POSITIONS = f"SELECT row_ord, job_id, {_POSITION_EXPR} FROM test_features"

GROUP_SIZES = f"""
SELECT feature, feature_value, count(*) AS n
FROM ({unpivot_features_sql("train_features", CATEGORIES, "row_ord")})
WHERE feature_value IS NOT NULL
GROUP BY ALL
"""

DISTINCT_VALUES = f"""
SELECT feature, feature_value, min(row_ord) AS first_row_ord,
    row_number() OVER (PARTITION BY feature ORDER BY min(row_ord)) - 1 AS appearance_no
FROM ({unpivot_features_sql("train_features", CATEGORIES, "row_ord")})
GROUP BY feature, feature_value
"""

UNSEEN_VALUE_REPORT = WITH_CLEAN + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(DISTINCT ({key})) AS unseen_values, count(*) AS unseen_rows,
        (SELECT count(*) FROM clean_test) AS total_rows
    FROM clean_test ANTI JOIN clean USING ({key})
    """
    for name, key in [
        *((name, name) for name in FEATURES),
        ("group", expand_template("@", CATEGORIES)),
    ]
)

DISTINCT_POSTINGS = f"""
SELECT min(row_ord) AS row_ord, {POSTING_COLUMNS}, count(*) AS copies
FROM train_features
GROUP BY ALL
"""

COMPLETE_POSTINGS = f"SELECT * FROM train_features WHERE {IS_COMPLETE}"

NON_NEGATIVE_POSTINGS = f"""
SELECT * FROM test_features WHERE {expand_template("coalesce(@, 0) >= 0", NUMERIC_FEATURES, " AND ")}
"""

MEAN_IMPUTED_POSTINGS = f"""
SELECT * REPLACE ({expand_template("coalesce(@::DOUBLE, avg(@) OVER ()) AS @", NUMERIC_FEATURES)})
FROM (SELECT *, NOT ({IS_COMPLETE}) AS incomplete FROM test_features)
"""

_REMAINING_ROW_COUNTS = f"""
SELECT '@' AS dataset, 0 AS step_no, 'loaded' AS step_name, count(*) AS remaining FROM loaded_@
UNION ALL SELECT '@', 1, 'duplicates', count(*) FROM distinct_@
UNION ALL SELECT '@', 2, 'nulls', count(*) FROM complete_@
UNION ALL SELECT '@', 3, 'years', count(*) FROM complete_@ WHERE years_experience >= 0
UNION ALL SELECT '@', 4, 'miles', count(*) FROM complete_@ WHERE {IS_USABLE}
"""

CLEANING_AUDIT = f"""
WITH loaded_train AS (
    SELECT {POSTING_COLUMNS}, salary FROM train_features JOIN train_salaries USING (job_id)
),
loaded_test AS (SELECT {POSTING_COLUMNS} FROM test_features),
distinct_train AS (SELECT DISTINCT * FROM loaded_train),
distinct_test AS (SELECT DISTINCT * FROM loaded_test),
complete_train AS (SELECT * FROM distinct_train WHERE {IS_COMPLETE} AND salary IS NOT NULL),
complete_test AS (SELECT * FROM distinct_test WHERE {IS_COMPLETE}),
steps AS (
    {union_all(_REMAINING_ROW_COUNTS, ("train", "test"))}
    UNION ALL
    SELECT 'train', 5, 'salary', count(*) FROM complete_train WHERE {IS_USABLE} AND salary >= 1
)
SELECT dataset, step_no, step_name,
    coalesce(lag(remaining) OVER (PARTITION BY dataset ORDER BY step_no) - remaining, 0) AS removed,
    remaining
FROM steps
"""

LABELS_BY_ID = f"""
SELECT f.row_ord, s.row_ord AS salary_row_ord, {POSTING_COLUMNS}, salary
FROM train_features f JOIN train_salaries s USING (job_id)
"""

_POSITIONAL_JOIN = f"""
(SELECT *, {_POSITION_EXPR} FROM train_features) f
LEFT JOIN (SELECT *, {_POSITION_EXPR} FROM train_salaries) s USING (pos)
"""

LABELS_BY_POSITION = f"""
SELECT f.row_ord, pos, f.job_id, {expand_template("@", FEATURES)}, salary FROM {_POSITIONAL_JOIN}
"""

LABEL_PAIRING_AUDIT = f"""
WITH found AS (
    SELECT CASE
        WHEN f.job_id IS NULL THEN 'no_id'
        WHEN f.job_id = s.job_id THEN 'aligned'
        WHEN f.job_id IN (SELECT job_id FROM train_salaries) THEN 'displaced'
        ELSE 'unlabelled'
    END AS found
    FROM {_POSITIONAL_JOIN}
    UNION ALL
    SELECT 'orphan_salary' FROM train_salaries ANTI JOIN train_features USING (job_id)
)
SELECT status, count(found) AS n
FROM unnest(['no_id', 'aligned', 'displaced', 'unlabelled', 'orphan_salary']) statuses(status)
LEFT JOIN found ON found = status
GROUP BY status
"""

FOLD_ASSIGNMENT = f"{WITH_FEATURES} SELECT * EXCLUDE (held_out) FROM splits"

TAIL_HOLDOUT = f"{WITH_FEATURES} SELECT * EXCLUDE (fold) FROM splits"
