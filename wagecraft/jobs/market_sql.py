"""DuckDB SQL that computes predictions and the offer audit from a saved model's three tables."""

from wagecraft.plans.postings_sql import (
    CATEGORIES,
    FEATURES,
    MODEL_FEATURES,
    STATISTICS,
    WITH_CLEAN,
    unpivot_features_sql,
    expand_template,
)

_ENCODING_JOIN = "LEFT JOIN saved_encodings e_@ ON e_@.feature = '@' AND e_@.feature_value = t.@::VARCHAR"


def _build_estimates_cte(table: str) -> str:
    """Build the ``estimated`` CTE, which adds ``filled`` and ``estimate`` columns to ``table``."""
    return f"""
{WITH_CLEAN.replace("WITH", "WITH RECURSIVE", 1)},
looked_up AS (
    SELECT t.*, {expand_template("e_@.mean_salary AS @_enc", FEATURES)}, {expand_template("@", STATISTICS)}
    FROM {table} t LEFT JOIN saved_group_stats USING ({expand_template("@", CATEGORIES)})
    {expand_template(_ENCODING_JOIN, FEATURES, " ")}
),
complete AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, {expand_template("@ IS NULL", MODEL_FEATURES, " OR ")} AS filled,
        coalesce(industry_enc, avg(industry_enc) OVER ()) AS baseline,
        [{expand_template("coalesce(@, avg(@) OVER ())", MODEL_FEATURES)}] AS x
    FROM looked_up
),
nodes AS MATERIALIZED (
    SELECT *, list_position([{expand_template("'@'", MODEL_FEATURES)}], feature) AS feature_no
    FROM (
        SELECT tree_no, weight, generate_subscripts(nodes, 1) - 1 AS place,
            unnest(nodes, recursive := true)
        FROM saved_trees
    )
),
walk(row_no, tree_no, place) AS (
    SELECT row_no, tree_no, 0 FROM complete, saved_trees
    UNION ALL
    SELECT row_no, tree_no, if(x[feature_no] <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (tree_no, place) JOIN complete USING (row_no)
    WHERE leaf_value IS NULL
),
sums AS (
    SELECT row_no, sum(weight * leaf_value) AS total
    FROM walk JOIN nodes USING (tree_no, place) GROUP BY row_no
),
estimated AS MATERIALIZED (
    SELECT *, if(list_count(x) = len(x), total, NULL) AS estimate
    FROM complete JOIN sums USING (row_no)
)
"""


STORED_MODEL_PRICES = f"""
{_build_estimates_cte("clean_test")}
SELECT row_ord, job_id, filled, round_even(estimate * 1000, 0) / 1000 AS salary FROM estimated
"""

OFFER_GAPS = f"""
{_build_estimates_cte("clean")}
SELECT feature, feature_value, count(*) AS n, count(*) FILTER (filled) AS n_filled,
    count(*) FILTER (salary < estimate) AS n_below, avg(salary - estimate) AS mean_gap,
    avg((salary - estimate) ** 2) AS mse, avg(abs(salary - estimate)) AS mae,
    avg((salary - baseline) ** 2) AS baseline_mse
FROM ({unpivot_features_sql("estimated", FEATURES, "salary, estimate, baseline, filled", overall=True)})
GROUP BY feature, feature_value
"""
