"""Exploratory queries on the salary distribution, overall and by feature, that feed the charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit

from wagecraft.functions.numbers import any_of
from wagecraft.layout import POSTINGS
from wagecraft.operators import cleaning, profiling, sampling
from wagecraft.operators.distribution import (
    QUARTILES,
    Distribution,
    approximate_quartiles,
)
from wagecraft.operators.features import build_statistics_table
from wagecraft.operators.ordering import rank_descending
from wagecraft.operators.profiling import FEATURE_VALUE_KEYS, FEATURE, FEATURE_VALUE
from wagecraft.plans import postings
from wagecraft.runtime import materialize
from wagecraft.sources.tables import Inputs

SALARY = POSTINGS.target
COMPANY = "company_id"
MILES = "miles_from_metropolis"

# Categorical features that describe the job rather than the company.
JOB_CATEGORIES = ("job_type", "degree", "major", "industry")

OVERALL_BINS, GROUP_BINS = 30, 10
SAMPLED_COMPANIES = 20

# Evenly spaced values of the two numeric features, few enough to compare side by side.
STEPPED_VALUES = {"years_experience": range(0, 25, 3), MILES: range(0, 100, 12)}

# Distances to select salaries for: a fine grid followed by the stepped values.
COMPARED_MILES = (*range(0, 100, 4), *STEPPED_VALUES[MILES])

BOX_COLUMNS = ("n", *QUARTILES, "whisker_low", "whisker_high", "n_below", "n_above")


def summary_columns(target: str) -> list[Column | str]:
    """Return the summary columns, with mean, std, min and max suffixed by ``target``."""
    mean_col, std_col, min_col, max_col = (
        col(c).alias(f"{c}_{target}") for c in ("mean", "std", "min", "max")
    )
    return ["n", mean_col, std_col, min_col, *QUARTILES, max_col]


def distribution_by_value(
    clean_df: DataFrame,
    features: Sequence[str],
    target: str = SALARY,
    overall: bool = False,
) -> Distribution:
    """Return the target distribution grouped by feature and feature value."""
    unpivoted_df = profiling.unpivot_features(
        clean_df, features, target, overall=overall
    )
    return Distribution(unpivoted_df, target, FEATURE_VALUE_KEYS)


def _load_clean_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.clean_training(Inputs.in_folder(spark, data_dir))


def _positive_salary_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    """Return the distribution of all positive salaries, including those with no matching posting."""
    salaries_df = Inputs.in_folder(spark, data_dir).labels
    return Distribution(
        cleaning.drop_invalid(salaries_df, [POSTINGS.positive_target_rule]), SALARY
    )


def describe_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of all positive salaries."""
    return (
        _positive_salary_distribution(spark, data_dir)
        .summary()
        .select(*summary_columns(SALARY))
    )


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and densities of all positive salaries in 30 equal-width bins."""
    return _positive_salary_distribution(spark, data_dir).histogram(OVERALL_BINS)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of all positive salaries at 100 points."""
    return _positive_salary_distribution(spark, data_dir).density()


def _rank_employers(salaries_df: DataFrame) -> DataFrame:
    summary_df = Distribution(salaries_df, SALARY, [COMPANY]).summary()
    company_stats_df = summary_df.select(COMPANY, *summary_columns(SALARY))
    return rank_descending(company_stats_df, "mean_salary", [COMPANY], "mean_rank")


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics per company, ranked by mean salary."""
    return _rank_employers(_load_clean_training(spark, data_dir))


def describe_stepped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics and skewness for every third year of experience and twelfth mile."""
    unpivoted_df = profiling.unpivot_features(
        _load_clean_training(spark, data_dir), list(STEPPED_VALUES), SALARY
    )
    unpivoted_df = unpivoted_df.withColumn(
        FEATURE_VALUE, col(FEATURE_VALUE).cast("bigint")
    )
    is_stepped_value = any_of(
        (col(FEATURE) == name) & col(FEATURE_VALUE).isin(*values)
        for name, values in STEPPED_VALUES.items()
    )
    summary_df = Distribution(
        unpivoted_df.where(is_stepped_value), SALARY, FEATURE_VALUE_KEYS
    ).summary()
    return summary_df.select(*FEATURE_VALUE_KEYS, *summary_columns(SALARY), "skewness")


def approx_group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's salary quartiles and upper fence with a quantile sketch."""
    return approximate_quartiles(
        _load_clean_training(spark, data_dir), SALARY, [COMPANY]
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven salary statistics per job profile (combination of categorical values)."""
    group_keys = POSTINGS.categories
    return build_statistics_table(
        Distribution(_load_clean_training(spark, data_dir), SALARY, group_keys),
        group_keys,
    )


def rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank job profiles by descending mean salary; ties share a rank."""
    grouped = _load_clean_training(spark, data_dir).groupBy(*POSTINGS.categories)
    means_df = grouped.agg(count("*").alias("n"), avg(SALARY).alias("mean_salary"))
    return rank_descending(means_df, "mean_salary", POSTINGS.categories, "mean_rank")


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean salary by experience and by distance, with a weighted linear fit per feature."""
    means_df = materialize(
        profiling.value_means(
            _load_clean_training(spark, data_dir), POSTINGS.numbers, SALARY
        )
    )
    points_df = means_df.withColumn("x", col(FEATURE_VALUE).cast("bigint"))
    coefficients_df = broadcast(profiling.fit_weighted_lines(points_df, [FEATURE]))
    return points_df.join(coefficients_df, FEATURE).select(
        FEATURE,
        col("x").alias(FEATURE_VALUE),
        "n",
        col("mean").alias("mean_salary"),
        "slope",
        "intercept",
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR outlier fences for salary, overall and per category value."""
    distribution = distribution_by_value(
        _load_clean_training(spark, data_dir), POSTINGS.categories, overall=True
    )
    return distribution.quartiles().select(
        *FEATURE_VALUE_KEYS, "q1", "q3", "lower_fence", "upper_fence"
    )


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean postings with a salary above the overall upper fence, for review."""
    clean_df = materialize(_load_clean_training(spark, data_dir))
    quartiles_row = Distribution(clean_df, SALARY).quartiles().first()
    upper_fence = lit(quartiles_row and quartiles_row.upper_fence).cast("double")
    return clean_df.where(col(SALARY) > upper_fence).withColumn(
        "upper_fence", upper_fence
    )


def group_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary skewness per job category value, ranked within the category."""
    summary_df = distribution_by_value(
        _load_clean_training(spark, data_dir), JOB_CATEGORIES
    ).summary()
    # Round to six decimals before ranking so that floating-point error does not break ties.
    skewness_df = summary_df.select(
        *FEATURE_VALUE_KEYS, "n", "skewness", F.round("skewness", 6).alias("rounded")
    )
    return rank_descending(
        skewness_df, "rounded", FEATURE_VALUE_KEYS, "skew_rank", per=FEATURE
    ).drop("rounded")


def group_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salaries above each job category value's upper fence, ranked within the category."""
    summary_df = distribution_by_value(
        _load_clean_training(spark, data_dir), JOB_CATEGORIES
    ).summary()
    counts_df = summary_df.select(
        *FEATURE_VALUE_KEYS, "n", "upper_fence", col("n_above").alias("outliers")
    )
    return rank_descending(
        counts_df, "outliers", FEATURE_VALUE_KEYS, "outlier_rank", per=FEATURE
    )


def group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin salary histogram for each value of every feature except the company."""
    distribution = distribution_by_value(
        _load_clean_training(spark, data_dir), JOB_CATEGORIES + POSTINGS.numbers
    )
    return distribution.histogram(GROUP_BINS).drop("density")


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot quartiles, whiskers and outlier counts, overall and per feature value."""
    distribution = distribution_by_value(
        _load_clean_training(spark, data_dir), POSTINGS.features, overall=True
    )
    return distribution.summary().select(*FEATURE_VALUE_KEYS, *BOX_COLUMNS)


def sample_categories(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return all salaries of 20 randomly sampled companies."""
    salaries_df = materialize(
        _load_clean_training(spark, data_dir).select(POSTINGS.order, COMPANY, SALARY)
    )
    return sampling.sample_categories(salaries_df, COMPANY, SAMPLED_COMPANIES, seed)


def describe_sampled_companies(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return salary statistics for the 20 sampled companies, ranked by mean salary."""
    return _rank_employers(sample_categories(spark, data_dir, seed))


def select_group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salaries at each distance in ``COMPARED_MILES``, once per list entry."""
    salaries_df = _load_clean_training(spark, data_dir).select(
        MILES, POSTINGS.order, SALARY
    )
    return sampling.select_values(salaries_df, MILES, COMPARED_MILES)


def group_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of predicting the industry mean salary, the baseline a model must beat."""
    return postings.baseline_errors(_load_clean_training(spark, data_dir), POSTINGS)
