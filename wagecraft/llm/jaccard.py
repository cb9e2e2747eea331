"""Exact near-duplicate detection using the Jaccard similarity of word shingles.

1. Group documents with identical shingle sets into classes, each represented by a single set.
2. Prune sets that have too many unique shingles to be similar to any other. Counting a fixed
   sample of the hashes across the corpus rules out most sets, at a fraction of the shuffle cost.
3. Run the heavy-light join on the remaining sets and verify its candidates against the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from wagecraft.functions.numbers import quote_identifier
from wagecraft.llm.columnar import with_kernel_columns, sanitize_text
from wagecraft.llm.components import connected_components
from wagecraft.llm.findings import temp_column_name
from wagecraft.llm.heavy_light import HeavyLightJoin
from wagecraft.llm.shingles import PARITY_COLUMNS, sketch_sets, whole_sets
from wagecraft.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_lookup,
)
from wagecraft.runtime import (
    ScratchTable,
    materialize,
    materialize_result,
    overridden,
    union,
)

# Each step reads a materialized table, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Step 2 samples this multiple of the largest fraction of unique shingles a matching set can have.
_PROBE_SURPLUS = 1.5


class JaccardJoinResult(NamedTuple):
    """Similar pairs of classes, and the class of each document.

    ``pairs`` has ``(left_id, right_id, similarity)``, with the smaller class id first. ``members``
    has ``(doc_id, n_shingles, class_id)`` per input row; a class id is its smallest document id.
    """

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets are at least ``threshold`` similar.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than one
    shingle forms a single shingle; a null text or one without words is never linked. Shingles are
    compared by 64-bit hash. Rows that share an id are one document, which can be linked through any
    of its texts. A row with a null id is never linked, and its class and component are null.

    ``boundary`` sets the maximum size of a light set. It affects the cost, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    boundary: int | None = None
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not (self.shingle_words >= 1 and 0.5 < self._ratio <= 1):
            raise ValueError(
                "Shingles need a word, and a threshold above 0.5 and at most 1"
            )

    def links(self, documents: DataFrame) -> JaccardJoinResult:
        """Return all similar pairs of distinct shingle sets, and the documents with each set."""
        with overridden(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            members, set_join = self._prepare(documents)
            return JaccardJoinResult(materialize(set_join.all_links()), members)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)``, giving each row its smallest connected id.

        Sets already known to be connected are not compared, so the cost of a large group of
        near-duplicates is roughly linear in its size rather than quadratic.
        """

        def compute_components() -> DataFrame:
            members, set_join = self._prepare(documents)
            pivot_components = connected_components(
                set_join.pivot_links().drop("similarity")
            )
            cross_links = set_join.links_across(pivot_components).drop("similarity")
            edge_dfs = [
                pivot_components,
                cross_links,
                members.select("doc_id", "class_id"),
            ]
            roots = connected_components(
                union(df.toDF("one", "other") for df in edge_dfs)
            )
            return members.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )

        with overridden(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialize_result(documents.sparkSession, compute_components)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the rows of the document with the smallest id in each component, unchanged."""
        components = self.components(documents)
        duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
            "doc_id"
        )
        return self._matched(documents, duplicate_ids, "left_anti")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def _id(self) -> Column:
        return col(quote_identifier(self.id_col)).cast("long")

    def _texts(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            self._id.alias("doc_id"), sanitize_text(self.text_col).alias("text")
        )

    def _matched(self, documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        join_key = temp_column_name()
        return documents.join(
            broadcast_if_small(ids.toDF(join_key)), self._id == col(join_key), how
        )

    def _prepare(self, documents: DataFrame) -> tuple[DataFrame, HeavyLightJoin]:
        sketches = ScratchTable(self._sketches(documents))
        classes = materialize(self._classes(sketches.rows))
        duplicate_classes = classes.where("has_copies").select("set_key", "class_id")
        doc_keys = sketches.rows.select("doc_id", "size", "set_key")
        doc_classes = join_lookup(
            doc_keys, *materialize_lookup(duplicate_classes), ["set_key"]
        )
        class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
        members = materialize(
            doc_classes.select(
                "doc_id", col("size").alias("n_shingles"), class_id.alias("class_id")
            )
        )
        sketches.drop()
        sets = materialize(
            self._sets(documents, classes.where("may_link").select("class_id"))
        )
        return members, HeavyLightJoin(sets, self._ratio, self.boundary)

    def _sketches(self, documents: DataFrame) -> DataFrame:
        sample_fraction = max(0.01, _PROBE_SURPLUS * (1 - self.threshold))
        kernel = partial(
            sketch_sets, width=self.shingle_words, probed_share=sample_fraction
        )
        schema = "size long, set_key binary, probes array<long>"
        sketches = with_kernel_columns(
            self._texts(documents), col("text"), kernel, schema
        ).drop("text")
        return sketches.withColumn("row_no", monotonically_increasing_id())

    def _classes(self, sketches: DataFrame) -> DataFrame:
        """Return ``(set_key, class_id, has_copies, may_link)`` for each distinct set."""
        valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("size") > 0))
        probes = valid_sketches.select(
            "row_no", xxhash64("set_key").alias("set"), "probes"
        ).select("row_no", "set", explode("probes").alias("probe"))
        probe_stats = probes.groupBy("probe").agg(
            F.min("row_no").alias("row_no"),
            (F.min("set") == F.max("set")).alias("private"),
        )
        unique_counts = (
            probe_stats.where("private")
            .groupBy("row_no")
            .agg(count("*").alias("n_private"))
        )
        classes = valid_sketches.groupBy("set_key", "size").agg(
            F.min("row_no").alias("row_no"),
            F.min("doc_id").alias("class_id"),
            (count("*") > 1).alias("has_copies"),
        )
        max_overlap = col("size") - zeroifnull("n_private")
        may_link = (
            max_overlap * self._ratio.denominator >= col("size") * self._ratio.numerator
        )
        return classes.join(unique_counts, "row_no", "left").select(
            "set_key", "class_id", "has_copies", may_link.alias("may_link")
        )

    def _sets(self, documents: DataFrame, class_ids: DataFrame) -> DataFrame:
        """Recompute the full shingle sets of ``class_ids``; this is cheaper than storing all sets."""
        texts = self._texts(self._matched(documents, class_ids, "left_semi"))
        kernel = partial(whole_sets, width=self.shingle_words)
        parity_fields = ", ".join(f"{name} long" for name in PARITY_COLUMNS)
        schema = f"set_key binary, shingles array<long>, {parity_fields}"
        sets = with_kernel_columns(texts, col("text"), kernel, schema)
        distinct_sets = sets.groupBy("set_key", *PARITY_COLUMNS).agg(
            F.min("doc_id").alias("class_id"), first("shingles").alias("shingles")
        )
        return distinct_sets.drop("set_key").withColumns(
            {
                "set_no": monotonically_increasing_id(),
                "size": size("shingles").cast("long"),
            }
        )
