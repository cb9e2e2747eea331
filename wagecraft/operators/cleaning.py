"""Remove duplicate, incomplete and invalid rows, and audit what was removed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, get, lag, least, lit, when

from wagecraft.functions.numbers import any_null, count_where, nan_to_null
from wagecraft.layout import Minimum
from wagecraft.operators.skew import KEY_HASH, skew_join, hash_keys, find_hot_keys
from wagecraft.runtime import map_concurrently, materialize, compute_aggregates

COPIES = "copies"

# Steps 0 and 1 are loading and deduplication; each rule adds one step after the null check.
_NULL_STEP = 2


def drop_duplicates(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns but ``order_col``, keeping the first row and counting ``copies``.

    Duplicates are aggregated map-side before the shuffle, so a heavily repeated row causes no skew.
    """
    data_cols = [name for name in df.columns if name != order_col]
    deduplicated_df = df.groupBy(*data_cols).agg(
        F.min(order_col).alias(order_col), F.count("*").alias(COPIES)
    )
    return deduplicated_df.select(*df.columns, COPIES)


def drop_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN. Unlike ``dropna``, the filter is pushed down to the scan."""
    return nan_to_null(df).where(~any_null(df.columns))


def drop_invalid(df: DataFrame, rules: Sequence[Minimum]) -> DataFrame:
    """Keep the rows that satisfy all ``rules``."""
    for rule in rules:
        df = df.where(rule.holds())
    return df


def filter_usable_rows(df: DataFrame, rules: Sequence[Minimum]) -> DataFrame:
    """Keep the complete, valid rows and drop the ``copies`` column if present."""
    return drop_invalid(drop_nulls(df.drop(COPIES)), rules)


def _deduplicate_by_key(df: DataFrame, join_key: str, order_col: str) -> DataFrame:
    """Deduplicate like ``drop_duplicates``, sharing the shuffle and sort of a ``join_key`` join."""
    data_cols = [name for name in df.columns if name not in (join_key, order_col)]
    duplicates_window = Window.partitionBy(KEY_HASH, join_key, *data_cols).orderBy(
        order_col
    )
    unbounded_window = duplicates_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        COPIES: F.count("*").over(unbounded_window),
        "_earlier": lag(KEY_HASH).over(duplicates_window),
    }
    partitioned_df = df.withColumn(KEY_HASH, hash_keys([join_key])).repartition(
        KEY_HASH, join_key
    )
    return (
        partitioned_df.withColumns(window_cols)
        .where("_earlier IS NULL")
        .drop("_earlier")
    )


def join_distinct(
    features_df: DataFrame, labels_df: DataFrame, join_key: str, order_col: str
) -> DataFrame:
    """Return the distinct rows of an inner join, with their duplicate count in ``copies``.

    ``order_col`` is taken from ``features_df``. Each side is deduplicated first, so m copies of a
    row and k copies of its label produce one row instead of m * k. For ordinary keys, this needs
    no shuffle beyond the join's own. Rows with a hot key are deduplicated map-side and then go
    through a salted join.
    """
    input_dfs = [df.where(col(join_key).isNotNull()) for df in (features_df, labels_df)]
    hot_hashes = [
        key_hash
        for side_hashes in find_hot_keys(input_dfs, [join_key])
        for key_hash in side_hashes
    ]
    is_hot = hash_keys([join_key]).isin(hot_hashes)

    def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
        return materialize(drop_duplicates(df.where(is_hot), order_col))

    def prepare_labels(df: DataFrame) -> DataFrame:
        return df.drop(order_col).withColumnRenamed(COPIES, "_label_copies")

    left_df, right_df = (
        _deduplicate_by_key(df.where(~is_hot), join_key, order_col) for df in input_dfs
    )
    joined_df = left_df.join(
        prepare_labels(right_df).hint("merge"), [KEY_HASH, join_key]
    ).drop(KEY_HASH)
    if hot_hashes:
        left_df, right_df = map_concurrently(
            features_df.sparkSession, deduplicate_hot_rows, input_dfs
        )
        joined_df = joined_df.unionByName(
            skew_join(left_df, prepare_labels(right_df), [join_key])
        )
    output_cols = dict.fromkeys([*features_df.columns, *labels_df.columns])
    return joined_df.select(
        *output_cols, (col(COPIES) * col("_label_copies")).alias(COPIES)
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return compute_aggregates(df, {name: avg(name) for name in columns})


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast each column in ``fill_values`` to double and replace its nulls with the given value."""
    cols_to_cast = [
        name for name, dtype in df.dtypes if name in fill_values and dtype != "double"
    ]
    cast_df = df.withColumns({name: col(name).cast("double") for name in cols_to_cast})
    non_null_values = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return cast_df.fillna(non_null_values) if non_null_values else cast_df


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute ``columns`` with their means, flagging rows with any missing value ``incomplete``."""
    flagged_df = nan_to_null(df).withColumn("incomplete", any_null(df.columns))
    return fill_nulls(flagged_df, column_means(flagged_df, columns))


def audit_cleaning(distinct_df: DataFrame, rules: Sequence[Minimum]) -> DataFrame:
    """Return ``(step_no, step_name, removed, remaining)`` for each cleaning step.

    ``distinct_df`` must be deduplicated and have a ``copies`` column. The steps run in sequence,
    so a row is counted only at the first step that removes it.
    """
    return _steps(_count_by_removal_step(distinct_df, rules), rules)


def audit_join(
    features_df: DataFrame,
    labels_df: DataFrame,
    join_key: str,
    order_col: str,
    rules: Sequence[Minimum],
) -> DataFrame:
    """Compute ``audit_cleaning`` for an inner join from per-key counts, without joining rows."""
    left_counts_df = _count_by_removal_step(
        drop_duplicates(features_df, order_col), rules, join_key
    ).alias("a")
    right_counts_df = _count_by_removal_step(
        drop_duplicates(labels_df, order_col), rules, join_key
    ).alias("b")
    joined_counts_df = left_counts_df.join(right_counts_df, join_key).select(
        least("a.step", "b.step").alias("step"),
        (col("a.variants") * col("b.variants")).alias("variants"),
        (col("a.copies") * col("b.copies")).alias(COPIES),
    )
    return _steps(joined_counts_df, rules)


def _count_by_removal_step(
    distinct_df: DataFrame, rules: Sequence[Minimum], *keys: str
) -> DataFrame:
    """Count rows by the first step that removes them. The step is null for retained rows."""
    removal_step = when(any_null(distinct_df.columns), _NULL_STEP)
    for step_no, rule in enumerate(rules, _NULL_STEP + 1):
        if rule.column in distinct_df.columns:
            removal_step = removal_step.when(~rule.holds(), step_no)
    return distinct_df.groupBy(*keys, removal_step.alias("step")).agg(
        F.count("*").alias("variants"), F.sum(COPIES).alias(COPIES)
    )


def _steps(step_counts_df: DataFrame, rules: Sequence[Minimum]) -> DataFrame:
    step_names = ["loaded", "duplicates", "nulls", *(rule.name for rule in rules)]
    remaining_exprs = [
        f"if(step <= {step_no}, 0, variants)" for step_no in range(1, len(step_names))
    ]
    row_counts_sql = ", ".join(
        f"coalesce(sum({expr}), 0)" for expr in (COPIES, *remaining_exprs)
    )
    return (
        step_counts_df.selectExpr(f"array({row_counts_sql}) AS sizes")
        .selectExpr("sizes", "posexplode(sizes) AS (step_no, remaining)")
        .select(
            "step_no",
            get(lit(step_names), "step_no").alias("step_name"),
            F.expr("sizes[greatest(step_no - 1, 0)] - remaining AS removed"),
            "remaining",
        )
    )


def count_removals(df: DataFrame, rules: Sequence[Minimum]) -> DataFrame:
    """Return one row with the number of rows each rule removes when they are applied in order."""
    counts, passes_previous_rules = [], lit(True)
    for rule in rules:
        counts.append(count_if(passes_previous_rules & ~rule.holds()).alias(rule.name))
        passes_previous_rules = passes_previous_rules & rule.holds()
    return df.agg(*counts)


def count_violations(
    df: DataFrame, order_col: str, rules: Mapping[str, Minimum]
) -> DataFrame:
    """Return ``(rule_name, violations, total_rows)``, checking each rule against all rows."""
    copies, all_rows = col(COPIES), lit(True)
    violation_counts = {
        "duplicate": count_where(all_rows, copies - 1),
        "incomplete": count_where(any_null(df.drop(order_col).columns), copies),
        **{name: count_where(~rule.holds(), copies) for name, rule in rules.items()},
    }
    totals_df = drop_duplicates(df, order_col).agg(
        count_where(all_rows, copies).alias("total_rows"),
        *(count.alias(name) for name, count in violation_counts.items()),
    )
    return totals_df.unpivot(
        "total_rows", list(violation_counts), "rule_name", "violations"
    ).select("rule_name", "violations", "total_rows")
