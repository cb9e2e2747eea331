"""DuckDB SQL for the queries in ``runs`` whose results are deterministic and fully specified."""

from wagecraft.plans.deliveries_sql import PARSED_LINES
from wagecraft.plans.exploration_sql import SUMMARY_AGGREGATES, SKEWNESS, WITH_FENCES
from wagecraft.plans.networks_sql import with_network_output
from wagecraft.plans.postings_sql import IS_USABLE, POSTING_COLUMNS, WITH_FEATURES

CLEAN_DELIVERED_ROWS = f"""
WITH parsed AS ({PARSED_LINES}),
postings AS (SELECT file_name, {POSTING_COLUMNS} FROM parsed WHERE {IS_USABLE}),
salaries AS (SELECT job_id, salary FROM parsed WHERE salary >= 1)
SELECT 'train' AS dataset, {POSTING_COLUMNS}, salary
FROM postings JOIN salaries USING (job_id) WHERE file_name = 'train_features.csv'
UNION
SELECT 'test', {POSTING_COLUMNS}, NULL FROM postings WHERE file_name = 'test_features.csv'
"""

TRAINING_TABLE = f"{WITH_FEATURES} SELECT * FROM training"

SCORING_TABLE = f"{WITH_FEATURES} SELECT * FROM scoring"

EXPLORATION_SUMMARY = f"""
{WITH_FENCES}
SELECT feature, feature_value, {SUMMARY_AGGREGATES}, {SKEWNESS} AS skewness,
    count(*) FILTER (salary > upper_fence) AS outliers,
    rank() OVER (PARTITION BY feature ORDER BY avg(salary) DESC) AS mean_rank
FROM fenced
GROUP BY feature, feature_value
"""

STORED_NETWORK_PRICES = f"""
{WITH_FEATURES}
SELECT row_ord, job_id, output AS salary FROM ({with_network_output("scoring")})
"""

INDUSTRY_MEAN_PRICES = f"""
{WITH_FEATURES}
SELECT job_id, round_even(industry_enc * 1000, 0) / 1000 AS salary
FROM clean_test LEFT JOIN by_industry USING (industry)
"""
