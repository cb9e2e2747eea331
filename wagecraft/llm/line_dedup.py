"""Remove boilerplate by keeping each line shared by many documents in only one of them.

The corpus is processed in batches, and the hashes of all lines seen so far are stored as sorted
runs. Each new batch is merge-anti-joined against these runs, takes ownership of the unseen lines,
and adds them to the runs together with its counts. Text from earlier batches is never reread.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    transform,
    zeroifnull,
)

from wagecraft.functions.numbers import quote_identifier
from wagecraft.llm.columnar import (
    with_kernel_columns,
    build_struct_lists,
    sanitize_text,
)
from wagecraft.llm.findings import (
    ROW_KEY_COLUMNS,
    row_key,
    temp_column_name,
    join_findings,
)
from wagecraft.llm.sorted_runs import SortedRunStore
from wagecraft.operators.joins import join_lookup
from wagecraft.runtime import (
    materialize,
    materialize_with_metrics,
    materialize_result,
    new_scratch_path,
)


class LineIndex:
    """Maps each line hash to its document count and the ``owner`` document that keeps the line."""

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3) -> None:
        merge_aggs = [F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")]
        schema = "line_hash binary, n_docs long, owner long"
        self.runs = SortedRunStore(spark, path, schema, "line_hash", merge_aggs, fanout)

    def add(self, batch_id: str, line_counts: DataFrame) -> None:
        """Add one batch's ``(line_hash, n_docs, owner)`` rows. Existing lines keep their owner."""
        new_owners = self.runs.absent(
            line_counts.withColumn("n_docs", lit(0).cast("long"))
        )
        counts = line_counts.withColumn("owner", lit(None).cast("long"))
        self.runs.add(batch_id, [new_owners, counts])


@dataclass(frozen=True)
class LineDeduplicator:
    """Drops lines of at least ``min_chars`` code points found in at least ``min_docs`` documents.

    Text is split on line feeds. Lines are compared by 128-bit hash after trimming ASCII whitespace
    and lowercasing ASCII letters. The document that owns a line keeps all its occurrences.

    Rows are never removed, though their text may become empty. A null text counts as one empty line
    and stays null. Rows that share an id count as one document. So do all rows with a null id, and
    that document has the lowest priority for ownership.
    """

    min_chars: int = 20
    min_docs: int = 3
    id_col: str = "doc_id"
    text_col: str = "text"

    def deduplicate(self, documents: DataFrame, n_batches: int = 4) -> DataFrame:
        """Deduplicate lines across a whole corpus. The largest id containing a line owns it.

        Adds ``n_lines`` (the original line count) and ``n_dropped``. The corpus is loaded into a
        new index in ``n_batches`` descending id ranges; the batch count does not affect the result.
        """
        spark = documents.sparkSession

        def find_lines_to_drop() -> DataFrame:
            quantiles = [i / n_batches for i in range(1, n_batches + 1)]
            metric_exprs = {"ids": percentile_approx("doc_id", quantiles, 100)}
            lines, metrics = materialize_with_metrics(
                self._lines(documents), metric_exprs
            )
            batched_lines = lines.withColumn(
                "batch", _id_range_index(metrics["ids"] or [])
            )
            line_counts = materialize(_aggregate_line_counts(batched_lines, "batch"))
            index = LineIndex(spark, new_scratch_path(spark))
            for batch in reversed(range(n_batches)):
                index.add(
                    str(batch), line_counts.where(col("batch") == batch).drop("batch")
                )
            return self._drops(lines, index)

        return self._rewrite(documents, materialize_result(spark, find_lines_to_drop))

    def add_batch(
        self, index: LineIndex, batch_id: str, documents: DataFrame
    ) -> DataFrame:
        """Add new documents to a persistent ``index`` and deduplicate their lines against it.

        A line is owned by the largest id in the first batch that contained it. A document must not
        span batches. The call is idempotent: a ``batch_id`` already in the index adds nothing, so a
        failed job can safely be retried.
        """

        def find_lines_to_drop() -> DataFrame:
            lines = materialize(self._lines(documents))
            if batch_id not in index.runs.batches:
                index.add(batch_id, materialize(_aggregate_line_counts(lines)))
            return self._drops(lines, index)

        return self._rewrite(
            documents, materialize_result(documents.sparkSession, find_lines_to_drop)
        )

    def _lines(self, documents: DataFrame) -> DataFrame:
        """Return the row key, ``doc_id``, ``line_no`` and ``line_hash`` of each long enough line."""
        keyed_texts = documents.select(
            *row_key(self.id_col, self.text_col),
            col(quote_identifier(self.id_col)).cast("long").alias("doc_id"),
            sanitize_text(self.text_col).alias("text"),
        )
        kernel = partial(_hash_lines, min_chars=self.min_chars)
        schema = "lines array<struct<line_no: int, line_hash: binary>>"
        hashed = with_kernel_columns(keyed_texts, col("text"), kernel, schema)
        return hashed.select(*ROW_KEY_COLUMNS, "doc_id", inline("lines"))

    def _drops(self, lines: DataFrame, index: LineIndex) -> DataFrame:
        """Return the row key and ``dropped`` line numbers of each row that has lines to remove."""
        frequent_lines, lookup_size = index.runs.lookup(col("n_docs") >= self.min_docs)
        matched_lines = join_lookup(
            lines, frequent_lines, lookup_size, ["line_hash"], "inner"
        )
        duplicate_lines = matched_lines.where(~col("doc_id").eqNullSafe(col("owner")))
        return duplicate_lines.groupBy(*ROW_KEY_COLUMNS).agg(
            collect_set("line_no").alias("dropped")
        )

    def _rewrite(self, documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
        dropped_col = temp_column_name()
        lines_col = temp_column_name()
        annotated = join_findings(
            documents,
            lines_to_drop,
            self.id_col,
            self.text_col,
            lambda findings: {dropped_col: findings.dropped},
        ).withColumn(lines_col, split(sanitize_text(self.text_col), "\n"))
        retained_line_nos = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        deduplicated_text = array_join(
            transform(retained_line_nos, lambda i: col(lines_col)[i]), "\n"
        )
        output_columns = {
            self.text_col: coalesce(deduplicated_text, quote_identifier(self.text_col)),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": zeroifnull(array_size(dropped_col)).cast("long"),
        }
        return annotated.withColumns(output_columns).drop(dropped_col, lines_col)


def _id_range_index(upper_bounds: list[int]) -> Column:
    """Return each id's range index, given ascending ``upper_bounds``. The last range is unbounded."""
    bounds_array = lit(upper_bounds[:-1]).cast("array<long>")
    return size(F.filter(bounds_array, lambda bound: col("doc_id") > bound))


def _aggregate_line_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    return lines.groupBy(*group_cols, "line_hash").agg(
        count_distinct("id_key").alias("n_docs"), F.max("doc_id").alias("owner")
    )


def _hash_lines(texts: pa.Array, min_chars: int) -> dict[str, pa.Array]:
    line_lists = pc.split_pattern(pc.ascii_lower(texts), "\n")
    normalized_lines = pc.ascii_trim_whitespace(line_lists.flatten())
    positions = np.flatnonzero(pc.utf8_length(normalized_lines).to_numpy() >= min_chars)
    eligible_lines = (
        normalized_lines.take(positions)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = pa.array(map(xxhash.xxh3_128_digest, eligible_lines), pa.binary())
    row_offsets = line_lists.offsets.to_numpy()
    row_indices = row_offsets.searchsorted(positions, "right") - 1
    line_numbers = positions - row_offsets[row_indices]
    return {
        "lines": build_struct_lists(
            row_indices, len(texts), line_no=line_numbers, line_hash=hashes
        )
    }
