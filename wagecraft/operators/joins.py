"""Label joins and lookup table joins.

Lookup tables grow with the data, so one is broadcast only if its measured size is within
``spark.wagecraft.broadcastBytes``. Otherwise a shuffle join is used, with hot keys salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log,
    shiftright,
)

from wagecraft.functions.numbers import count_where, quote_identifier
from wagecraft.operators.ordering import POSITION, number_rows
from wagecraft.operators.skew import skew_join, find_hot_keys, salted_join
from wagecraft.runtime import (
    map_concurrently,
    create_local_dataframe,
    materialize_with_metrics,
)

BROADCAST_SETTING = "spark.wagecraft.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Order column metadata key: the number of records split across rows by stray quotes.
TORN_RECORDS = "torn_records"

# Order column metadata key: the column holds line numbers, so its values are dense.
LINE_NUMBERS = "line_numbers"

_HASH_ENTRY_BYTES = 32

# Log base for bucketing lookup entries by frequency; yields at most a few hundred buckets.
_FREQUENCY_BUCKET_RATIO = 1.1


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the hash table size in bytes of a row of strings, numbers and numeric arrays."""
    size_exprs = [str(_HASH_ENTRY_BYTES + 8 * len(table.columns))]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"zeroifnull(octet_length({quote_identifier(name)}))")
        elif dtype.startswith("array"):
            size_exprs.append(f"zeroifnull(8 * array_size({quote_identifier(name)}))")
    return expr(" + ".join(size_exprs))


def materialize_lookup(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a lookup table and return it with its estimated size in bytes."""
    lookup_df, metrics = materialize_with_metrics(
        table, {"size": F.sum(estimate_row_bytes(table))}
    )
    return lookup_df, metrics["size"] or 0


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a lookup table of ``size`` bytes is within the broadcast threshold."""
    return size <= int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if it fits. Use for joins without hot keys."""
    lookup_df, size = materialize_lookup(table)
    return (
        broadcast(lookup_df) if fits_broadcast(table.sparkSession, size) else lookup_df
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    size: int,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` of ``size`` bytes.

    Hot keys are detected in ``rows``, or in ``probe``, a cheaper DataFrame with the same keys. A
    stream cannot be sampled in advance, so it is salted only if a ``probe`` is given.
    """
    if fits_broadcast(rows.sparkSession, size):
        return rows.join(broadcast(table), list(keys), how)
    probe = rows if probe is None else probe
    if probe.isStreaming:
        return salted_join(rows, table, keys, {}, {}, how)
    left_hot_keys, right_hot_keys = find_hot_keys([probe, table], keys)
    return salted_join(
        rows, table, keys, left_hot_keys, right_hot_keys if how == "inner" else {}, how
    )


def join_lookup_by_frequency(
    rows: DataFrame,
    table: DataFrame,
    size: int,
    keys: Sequence[str],
    frequency_col: str,
    probe: DataFrame,
) -> DataFrame:
    """Run a left ``join_lookup`` against a table with key frequencies in ``frequency_col``.

    If the table is too large to broadcast, its most frequent keys are still broadcast and only the
    remaining rows are shuffled. This scans ``rows`` twice. The result excludes ``frequency_col``.
    """
    skip_split = rows.isStreaming or fits_broadcast(rows.sparkSession, size)
    min_frequency = (
        None if skip_split else _min_broadcast_frequency(table, frequency_col)
    )
    if min_frequency is None:
        return join_lookup(rows, table.drop(frequency_col), size, keys, probe=probe)
    is_frequent = col(frequency_col) >= min_frequency
    frequent_df, rare_df = (
        table.where(condition).drop(frequency_col)
        for condition in (is_frequent, ~is_frequent)
    )
    remaining_df, probe = (
        df.join(broadcast(frequent_df.select(*keys)), list(keys), "left_anti")
        for df in (rows, probe)
    )
    shuffled_df = join_lookup(remaining_df, rare_df, size, keys, probe=probe)
    return rows.join(broadcast(frequent_df), list(keys)).unionByName(shuffled_df)


def _min_broadcast_frequency(table: DataFrame, frequency_col: str) -> int | None:
    """Return the lowest frequency cutoff whose entries fit in half the broadcast limit, or None."""
    buckets = table.groupBy(floor(log(_FREQUENCY_BUCKET_RATIO, frequency_col)))
    bucket_stats = buckets.agg(
        F.min(frequency_col).alias("least"),
        F.sum(estimate_row_bytes(table)).alias("size"),
    )
    cutoff, total_bytes = None, 0
    for min_frequency, size in sorted(
        bucket_stats.select("least", "size").collect(), reverse=True
    ):
        total_bytes += size
        if fits_broadcast(table.sparkSession, 2 * total_bytes):
            cutoff = min_frequency
    return cutoff


def attach_labels(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Inner join features to labels on ``key``. Null keys never match."""
    joined_df = skew_join(features, labels, [key])
    return joined_df.select(*dict.fromkeys([*features.columns, *labels.columns]))


def with_positions(df: DataFrame, order: str) -> DataFrame:
    """Add each row's ``POSITION`` by ``order``, skipping the sort for unique ``LINE_NUMBERS``.

    Line numbers are grouped into blocks of 64, each with a bitmap of the numbers present. A row's
    position is the count of set bits below its own, plus the row count of all preceding blocks.
    """
    if not df.schema[order].metadata.get(LINE_NUMBERS):
        return number_rows(df, [order]).rows
    bit_index = f"int({quote_identifier(order)} & 63)"
    block_size = col("_size")
    rows = df.withColumn("_run", shiftright(quote_identifier(order), 6))
    bitmaps = rows.groupBy("_run").agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _taken"), count("*").alias("_size")
    )
    blocks, metrics = materialize_with_metrics(
        bitmaps.withColumn("_stretch", shiftright("_run", 16)),
        {"clashes": count_if(~bit_count("_taken").eqNullSafe(block_size))},
    )
    if metrics["clashes"]:
        return number_rows(df, [order]).rows

    # Collects only one row to the driver per four million lines.
    segment_starts, total = [], 0
    for segment, n_rows in sorted(
        blocks.groupBy("_stretch").agg(F.sum(block_size)).collect()
    ):
        segment_starts.append((segment, total))
        total += n_rows
    offsets = broadcast(
        create_local_dataframe(
            df.sparkSession, segment_starts, "_stretch long, _start long"
        )
    )
    offset_in_segment = (
        F.sum(block_size).over(Window.partitionBy("_stretch").orderBy("_run"))
        - block_size
    )
    block_offsets = blocks.join(offsets, "_stretch").select(
        "_run", "_taken", (col("_start") + offset_in_segment).alias("_start")
    )
    position = expr(f"_start + bit_count(_taken & ~shiftleft(-1L, {bit_index}))").alias(
        POSITION
    )
    return join_lookup(rows, *materialize_lookup(block_offsets), ["_run"]).select(
        *df.columns, position
    )


def _add_positions_to_both(
    features: DataFrame, labels: DataFrame, order: str
) -> list[DataFrame]:
    if any(df.schema[order].metadata.get(TORN_RECORDS) for df in (features, labels)):
        raise ValueError(
            "Stray quotes leave the positions of records in doubt; pair them by id"
        )
    return map_concurrently(
        features.sparkSession, lambda df: with_positions(df, order), [features, labels]
    )


def attach_by_position(
    features: DataFrame, labels: DataFrame, target: str, order: str
) -> DataFrame:
    """Left join the labels' ``target`` by row position; rows past the last label get null."""
    left, right = _add_positions_to_both(features, labels.select(order, target), order)
    data_cols = [name for name in features.columns if name != order]
    return left.join(right.drop(order), POSITION, "left").select(
        order, POSITION, *data_cols, target
    )


def audit_label_pairing(
    features: DataFrame, labels: DataFrame, key: str, order: str
) -> DataFrame:
    """Compare joining by position with joining by ``key``, and return ``(status, n)`` counts.

    A feature row is ``no_id`` (null key), ``aligned`` (label at the same position), ``displaced``
    (label elsewhere) or ``unlabelled``. An ``orphan`` is a label with a null or unmatched key.
    """
    left, right = _add_positions_to_both(
        features.select(order, key), labels.select(order, key), order
    )
    aligned_count = left.join(right, [POSITION, key], "left_semi").count()
    combined_df = left.select(key, lit(False).alias("is_label")).unionByName(
        right.select(key, lit(True).alias("is_label"))
    )
    key_counts = combined_df.groupBy(key).agg(
        count_if(~col("is_label")).alias("rows"), count_if("is_label").alias("labels")
    )
    row_count = col("rows")
    label_count = col("labels")
    is_null_key = col(key).isNull()
    counts = key_counts.agg(
        count_where(is_null_key, row_count).alias("no_id"),
        lit(aligned_count).cast("bigint").alias("aligned"),
        (
            count_where(~is_null_key & (label_count > 0), row_count) - aligned_count
        ).alias("displaced"),
        count_where(~is_null_key & (label_count == 0), row_count).alias("unlabelled"),
        count_where(is_null_key | (row_count == 0), label_count).alias("orphan"),
    )
    return counts.unpivot([], counts.columns, "status", "n")
