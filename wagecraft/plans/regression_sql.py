"""DuckDB SQL equivalent of the only ``regression`` query that can be expressed in SQL."""

from wagecraft.plans.postings_sql import WITH_CLEAN

BASELINE_PREDICTIONS = f"""
{WITH_CLEAN}
SELECT row_ord, salary, industry, avg(salary) OVER (PARTITION BY industry) AS prediction FROM clean
"""
