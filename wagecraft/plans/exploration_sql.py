"""DuckDB SQL for the results of the ``exploration`` queries."""

from wagecraft.plans.postings_sql import (
    CATEGORIES,
    FEATURES,
    LOWER_FENCE,
    MEDIAN,
    NUMERIC_FEATURES,
    Q1,
    Q3,
    UPPER_FENCE,
    WITH_CLEAN,
    WITH_FEATURES,
    unpivot_features_sql,
    expand_template,
)

SUMMARY_AGGREGATES = f"""
    count(*) AS n, avg(salary) AS mean_salary, stddev_samp(salary) AS std_salary,
    min(salary) AS min_salary, {Q1} AS q1, {MEDIAN} AS median, {Q3} AS q3, max(salary) AS max_salary
"""

SKEWNESS = """
CASE WHEN count(*) < 3 THEN NULL WHEN min(salary) = max(salary) THEN 0 ELSE
    avg((salary - centre) ** 3) / avg((salary - centre) ** 2) ** 1.5
    * sqrt(count(*) * (count(*) - 1)) / (count(*) - 2)
END
"""

# Clean salaries unpivoted by feature and joined to each feature value's IQR fences and mean.
WITH_FENCES = f"""
{WITH_CLEAN},
by_value AS ({unpivot_features_sql("clean", FEATURES, "salary", overall=True)}),
fenced AS (
    SELECT * FROM by_value JOIN (
        SELECT feature, feature_value, {LOWER_FENCE} AS lower_fence, {UPPER_FENCE} AS upper_fence,
            avg(salary) AS centre
        FROM by_value GROUP BY ALL
    ) USING (feature, feature_value)
)
"""

_IS_JOB_CATEGORY = "feature IN ('job_type', 'degree', 'major', 'industry')"

_WITH_POSITIVE_SALARIES = (
    "WITH market AS (SELECT salary FROM train_salaries WHERE salary > 0)"
)

SALARY_SUMMARY = f"{_WITH_POSITIVE_SALARIES} SELECT {SUMMARY_AGGREGATES} FROM market"

# Double the bounds so they stay integers when a single-value range is widened by 0.5 on each side.
_DOUBLED_RANGE = """
    2 * min(salary)::HUGEINT - (min(salary) = max(salary))::INT AS lo,
    2 * max(salary)::HUGEINT + (min(salary) = max(salary))::INT AS hi
"""

_BINS = """
    bin_no::INT AS bin_no,
    lo / 2 + bin_no * (hi - lo) / 2 / {0} AS bin_low,
    lo / 2 + (bin_no + 1) * (hi - lo) / 2 / {0} AS bin_high,
    count(*) FILTER (
        (2 * salary::HUGEINT - lo) * {0} >= bin_no * (hi - lo)
        AND ((2 * salary::HUGEINT - lo) * {0} < (bin_no + 1) * (hi - lo) OR bin_no = {0} - 1)
    ) AS n
"""

SALARY_HISTOGRAM = f"""
{_WITH_POSITIVE_SALARIES}
SELECT {_BINS.format(30)}, n / count(*) / ((hi - lo) / 2 / 30) AS density
FROM market, (SELECT {_DOUBLED_RANGE} FROM market), range(30) bins(bin_no)
GROUP BY bin_no, lo, hi
"""

GROUP_HISTOGRAM = f"""
{WITH_FENCES}
SELECT feature, feature_value, {_BINS.format(10)}
FROM by_value
JOIN (SELECT feature, feature_value, {_DOUBLED_RANGE} FROM by_value GROUP BY ALL)
    USING (feature, feature_value),
range(10) bins(bin_no)
WHERE feature NOT IN ('all', 'company_id')
GROUP BY feature, feature_value, bin_no, lo, hi
"""

DENSITY_CURVE = f"""
{_WITH_POSITIVE_SALARIES},
shape AS (
    SELECT stddev_samp(salary) * pow(count(*), -0.2) AS bandwidth, min(salary) AS lo,
        max(salary) AS hi
    FROM market HAVING lo < hi
),
grid AS (
    SELECT point_no::INT AS point_no, bandwidth,
        lo - 3 * bandwidth + (hi - lo + 6 * bandwidth) * point_no / 99 AS x
    FROM shape, range(100) points(point_no)
)
SELECT point_no, x,
    avg(exp(-0.5 * pow((x - salary) / bandwidth, 2)) / bandwidth / sqrt(2 * pi())) AS density,
    bandwidth
FROM grid, market
GROUP BY ALL
"""

COMPANY_SUMMARIES = f"""
{WITH_CLEAN}
SELECT company_id, {SUMMARY_AGGREGATES}, rank() OVER (ORDER BY avg(salary) DESC) AS mean_rank
FROM clean
GROUP BY company_id
"""

STEPPED_VALUE_SUMMARIES = f"""
{WITH_FENCES}
SELECT feature, feature_value::BIGINT AS feature_value, {SUMMARY_AGGREGATES}, {SKEWNESS} AS skewness
FROM fenced
WHERE feature = 'years_experience' AND list_contains(range(0, 25, 3)::VARCHAR[], feature_value)
    OR feature = 'miles_from_metropolis'
        AND list_contains(range(0, 100, 12)::VARCHAR[], feature_value)
GROUP BY feature, feature_value
"""

GROUP_STATISTICS = f"{WITH_FEATURES} SELECT * FROM by_profile"

RANKED_PROFILES = f"""
{WITH_CLEAN}
SELECT {expand_template("@", CATEGORIES)}, count(*) AS n, avg(salary) AS mean_salary,
    rank() OVER (ORDER BY avg(salary) DESC) AS mean_rank
FROM clean
GROUP BY {expand_template("@", CATEGORIES)}
"""

SALARY_TREND = f"""
{WITH_CLEAN},
points AS (
    SELECT feature, feature_value::BIGINT AS x, salary FROM ({unpivot_features_sql("clean", NUMERIC_FEATURES, "salary")})
),
lines AS (
    SELECT feature, regr_slope(salary, x) AS slope, regr_intercept(salary, x) AS intercept
    FROM points GROUP BY feature HAVING min(x) < max(x)
)
SELECT feature, x AS feature_value, count(*) AS n, avg(salary) AS mean_salary, slope, intercept
FROM points LEFT JOIN lines USING (feature)
GROUP BY ALL
"""

IQR_FENCES = f"""
{WITH_CLEAN}
SELECT feature, feature_value, {Q1} AS q1, {Q3} AS q3, {LOWER_FENCE} AS lower_fence,
    {UPPER_FENCE} AS upper_fence
FROM ({unpivot_features_sql("clean", CATEGORIES, "salary", overall=True)})
GROUP BY ALL
"""

OUTLIER_ROWS = f"""
{WITH_CLEAN}
SELECT * FROM clean JOIN (SELECT {UPPER_FENCE} AS upper_fence FROM clean) ON salary > upper_fence
"""

GROUP_SKEWNESS = f"""
{WITH_FENCES}
SELECT *, CASE WHEN skewness IS NOT NULL THEN
    rank() OVER (PARTITION BY feature ORDER BY round(skewness, 6) DESC NULLS LAST) END AS skew_rank
FROM (
    SELECT feature, feature_value, count(*) AS n, {SKEWNESS} AS skewness
    FROM fenced WHERE {_IS_JOB_CATEGORY} GROUP BY ALL
)
"""

GROUP_OUTLIER_COUNT = f"""
{WITH_FENCES}
SELECT *, rank() OVER (PARTITION BY feature ORDER BY outliers DESC) AS outlier_rank
FROM (
    SELECT feature, feature_value, count(*) AS n, upper_fence,
        count(*) FILTER (salary > upper_fence) AS outliers
    FROM fenced WHERE {_IS_JOB_CATEGORY} GROUP BY ALL
)
"""

BOX_SUMMARY = f"""
{WITH_FENCES}
SELECT feature, feature_value, count(*) AS n, {Q1} AS q1, {MEDIAN} AS median, {Q3} AS q3,
    min(salary) FILTER (salary BETWEEN lower_fence AND upper_fence) AS whisker_low,
    max(salary) FILTER (salary BETWEEN lower_fence AND upper_fence) AS whisker_high,
    count(*) FILTER (salary < lower_fence) AS n_below,
    count(*) FILTER (salary > upper_fence) AS n_above
FROM fenced
GROUP BY ALL
"""

SALARIES_AT_COMPARED_MILES = f"""
{WITH_CLEAN},
entries AS (
    SELECT (generate_subscripts(miles, 1) - 1)::INT AS list_pos,
        unnest(miles) AS miles_from_metropolis
    FROM (SELECT range(0, 100, 4) || range(0, 100, 12) AS miles)
)
SELECT list_pos, miles_from_metropolis, row_ord, salary
FROM entries JOIN clean USING (miles_from_metropolis)
"""

BASELINE_ERRORS = f"""
{WITH_CLEAN}
SELECT count(*) AS n, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM (SELECT salary - avg(salary) OVER (PARTITION BY industry) AS miss FROM clean)
"""
