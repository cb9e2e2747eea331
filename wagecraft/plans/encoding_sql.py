"""DuckDB SQL for the results of the ``encoding`` queries."""

from itertools import product

from wagecraft.plans.postings_sql import (
    CATEGORIES,
    FEATURES,
    LOOKUP_JOINS,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    STATISTICS,
    STUDY_FEATURES,
    WITH_CLEAN,
    WITH_FEATURES,
    unpivot_features_sql,
    expand_template,
)

_PEARSON = (
    "CASE WHEN min({0}) < max({0}) AND min({1}) < max({1}) THEN corr({0}, {1}) END"
)

_CODE_JOIN = "LEFT JOIN codes of_@ ON of_@.feature = '@' AND of_@.feature_value = p.@"

_CODED_POSTINGS = f"""
(SELECT 'train' AS dataset, * FROM train_features UNION ALL SELECT 'test', * FROM test_features) p
{expand_template(_CODE_JOIN, CATEGORIES, " ")}
"""

_TRAINING_VALUES = f"""
({unpivot_features_sql("train_features", CATEGORIES, "row_ord")})
WHERE feature_value IS NOT NULL
GROUP BY feature, feature_value
"""

ONE_HOT_POSTINGS = f"""
WITH codes AS (
    SELECT feature, feature_value, row_number() OVER (
        ORDER BY list_position(['job_type', 'degree', 'major', 'industry', 'company_id'], feature),
            min(row_ord)
    )::INT - 1 AS code
    FROM {_TRAINING_VALUES}
)
SELECT dataset, row_ord, job_id, {expand_template("@", NUMERIC_FEATURES)}, (SELECT count(*)::INT FROM codes) AS width,
    list_sort(list_distinct([{expand_template("of_@.code", CATEGORIES)}])) AS hot
FROM {_CODED_POSTINGS}
"""

LABEL_ENCODED_POSTINGS = f"""
WITH codes AS (
    SELECT feature, feature_value,
        row_number() OVER (PARTITION BY feature ORDER BY feature_value) - 1 AS code
    FROM {_TRAINING_VALUES}
)
SELECT dataset, row_ord, job_id, {expand_template("of_@.code AS @_code", CATEGORIES)},
    {expand_template("(p.@ IS NOT NULL AND of_@.code IS NULL)", CATEGORIES, " OR ")} AS unseen
FROM {_CODED_POSTINGS}
"""

TARGET_MEANS = f"""
{WITH_CLEAN}
SELECT feature, feature_value, count(*) AS n, avg(salary) AS mean_salary
FROM ({unpivot_features_sql("clean", FEATURES, "salary")})
GROUP BY ALL
"""

MEAN_ENCODED_POSTINGS = f"""
{WITH_FEATURES}
SELECT row_ord, job_id, {expand_template("@_enc", FEATURES)} FROM test_features {LOOKUP_JOINS}
"""

ENCODER_CORRELATIONS = f"""
{WITH_CLEAN},
by_value AS ({unpivot_features_sql("clean", CATEGORIES, "salary")}),
encoded AS (
    SELECT 'one_hot' AS encoder, feature, v.feature_value,
        (r.feature_value = v.feature_value)::DOUBLE AS x, salary
    FROM by_value r JOIN (SELECT DISTINCT feature, feature_value FROM by_value) v USING (feature)
    UNION ALL
    SELECT 'label', feature, '',
        dense_rank() OVER (PARTITION BY feature ORDER BY feature_value) - 1, salary
    FROM by_value
    UNION ALL
    SELECT 'target_mean', feature, '',
        avg(salary) OVER (PARTITION BY feature, feature_value), salary
    FROM by_value
    UNION ALL
    SELECT 'none', feature, '', feature_value::DOUBLE, salary
    FROM ({unpivot_features_sql("clean", NUMERIC_FEATURES, "salary")})
)
SELECT encoder, feature, feature_value, {_PEARSON.format("x", "salary")} AS correlation
FROM encoded
GROUP BY ALL
"""

POSTINGS_WITH_GROUP_STATISTICS = f"""
{WITH_FEATURES}
SELECT row_ord, job_id, g.n IS NOT NULL AS matched,
    {expand_template("coalesce(g.@, avg(g.@) OVER ()) AS @", STATISTICS)}
FROM test_features LEFT JOIN by_profile g USING ({expand_template("@", CATEGORIES)})
"""

STUDY_TABLE = f"{WITH_FEATURES} SELECT * FROM study"

STUDY_SCORING_TABLE = f"""
{WITH_FEATURES}
SELECT row_ord, job_id, {expand_template("coalesce(t.@, avg(t.@) OVER ()) AS @", STUDY_FEATURES)},
    {expand_template("t.@ IS NULL", STUDY_FEATURES, " OR ")} AS filled
FROM (
    SELECT * FROM test_features {expand_template("LEFT JOIN by_@ USING (@)", CATEGORIES, " ")}
    LEFT JOIN by_codes USING ({expand_template("@_enc", CATEGORIES)})
) t
"""

FEATURE_VECTORS = f"""
{WITH_FEATURES}
SELECT row_ord, job_id, [{expand_template("@", MODEL_FEATURES)}] AS features, salary FROM training
"""

_SCALE = (
    "avg(@) AS @_mean, CASE WHEN min(@) < max(@) THEN stddev_pop(@) ELSE 1 END AS @_std"
)

STANDARDISED_SCORING_TABLE = f"""
{WITH_FEATURES}
SELECT row_ord, job_id, {expand_template("(@ - @_mean) / @_std AS @", MODEL_FEATURES)}
FROM scoring, (SELECT {expand_template(_SCALE, MODEL_FEATURES)} FROM training)
"""


def _correlation_matrix_sql(table: str, columns: tuple[str, ...]) -> str:
    pairs = list(product(columns, repeat=2))
    return f"""
    SELECT unnest({[a for a, _ in pairs]}) AS column_a, unnest({[b for _, b in pairs]}) AS column_b,
        unnest([{", ".join(_PEARSON.format(a, b) for a, b in pairs)}]) AS correlation
    FROM {table}
    """


CORRELATION_MATRIX = WITH_FEATURES + _correlation_matrix_sql(
    "study", (*STUDY_FEATURES, "salary")
)

ENCODER_CORRELATION_MATRIX = f"""
{WITH_CLEAN},
codes AS (SELECT * REPLACE ({expand_template("dense_rank() OVER (ORDER BY @) AS @", CATEGORIES)}) FROM clean),
means AS (
    SELECT * REPLACE ({expand_template("avg(salary) OVER (PARTITION BY @) AS @", CATEGORIES)}) FROM clean
)
SELECT 'label' AS encoder, * FROM ({_correlation_matrix_sql("codes", (*FEATURES, "salary"))})
UNION ALL
SELECT 'target_mean', * FROM ({_correlation_matrix_sql("means", (*FEATURES, "salary"))})
"""

TARGET_CORRELATIONS = f"""
{WITH_FEATURES}
SELECT unnest([{expand_template("'@'", MODEL_FEATURES)}]) AS feature,
    unnest([{expand_template(_PEARSON.format("@", "salary"), MODEL_FEATURES)}]) AS correlation
FROM training
"""
