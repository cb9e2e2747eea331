"""Size-aware set similarity join that finds all pairs of similar sets.

With each set's shingles ordered by ascending frequency, two similar sets share at least two
shingles in their short prefixes. This overlap is found with the two methods of Deng, Tao and Li,
"Overlap Set Similarity Joins with Theoretical Guarantees" (2018):

* A light set enumerates the two-shingle subsets of its prefix and joins with sets that share one.
* A heavy set scans the inverted list of each prefix shingle and counts the matches per set.

The number of subsets is quadratic in set size, while scan cost grows with list length, so the size
boundary between light and heavy is chosen by estimated cost. Both methods produce inverted index
entries and share the same filters and joins. No step introduces false negatives.
"""

from __future__ import annotations

import logging
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from wagecraft.llm.shingles import PARITY_COLUMNS
from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.operators.skew import salted_lookup_join
from wagecraft.runtime import materialize

log = logging.getLogger(__name__)

# Long inverted lists are split into tiles of about this many entries; a task compares two tiles.
TILE_ENTRIES = 1024

# Writing and shuffling one entry costs about as much as this many comparisons.
_ENTRY_COST = 20

# Pivots are chosen among sets whose sizes differ by a few percent.
_PIVOT_SIZE_RATIO = 1.04

_SUBSET_SIZE = 2


class HeavyLightJoin:
    """Self-join of materialized ``sets`` at a Jaccard similarity ``threshold`` above 0.5.

    ``sets`` has a unique ``set_no``, ``class_id``, ``size``, ``shingles`` and ``PARITY_COLUMNS``.
    Sets with at most ``boundary`` shingles are light; the default is the cheapest boundary.
    Results have the columns ``(left_id, right_id, similarity)``, where the ids are class ids.
    """

    def __init__(
        self, sets: DataFrame, threshold: Fraction, boundary: int | None = None
    ) -> None:
        self._sets = sets
        self._above = threshold.numerator
        self._below = threshold.denominator
        prefixes = materialize(self._prefixes())
        self.boundary = (
            _choose_size_boundary(prefixes) if boundary is None else boundary
        )
        log.info("sets of up to %d shingles are light", self.boundary)
        self._entries = self._subset_entries(prefixes).unionByName(
            self._shingle_entries(prefixes)
        )

    def all_links(self) -> DataFrame:
        """Return all similar pairs. The output is quadratic in a near-duplicate group's size."""
        return self._links_between_groups(
            self._entries.withColumn("group", col("set_no"))
        )

    def pivot_links(self) -> DataFrame:
        """Find some similar pairs at linear cost by comparing each entry with a pivot of its list.

        The pivot is the set with the fewest rare shingles. Among near-duplicates that is the
        original or close to it, so these links alone connect almost all of a group.
        """
        size_band = floor(F.log(_PIVOT_SIZE_RATIO, "size"))
        banded = self._entries.select(
            "*",
            explode(array(size_band, size_band + 1)).alias("band"),
            _tile_id(_n_tiles(col("frequency"))).alias("tile"),
        )
        pivot_window = Window.partitionBy("list", "band", "tile").orderBy(
            col("size") - col("remaining"), "set_no"
        )
        pivot_pairs = banded.select(
            _index_entry().alias("a"),
            first(_index_entry()).over(pivot_window).alias("b"),
        )
        a, b = col("a"), col("b")
        candidates = pivot_pairs.where(
            (a.set_no != b.set_no) & self._may_be_similar(a, b)
        )
        return self._verified(candidates.select(*_ordered_set_pair(a, b)).distinct())

    def links_across(self, components: DataFrame) -> DataFrame:
        """Return all similar pairs not already connected by the ``(node, root)`` components."""
        roots = components.select(col("node").alias("class_id"), "root")
        grouped = self._entries.join(roots, "class_id", "left")
        grouped = grouped.withColumn("group", coalesce("root", "class_id")).drop("root")
        return self._links_between_groups(materialize(grouped))

    def _prefixes(self) -> DataFrame:
        """Return each set's ``prefix`` shingles that also occur in other sets, if it has any.

        Each element has its ``frequency`` and the count ``remaining`` from it to the set's end.
        """
        postings = self._sets.select("set_no", explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
        shared = salted_lookup_join(
            postings, frequencies.where(col("frequency") > 1), ["shingle"]
        )
        frequency_window = Window.partitionBy("set_no").orderBy(
            desc("frequency"), desc("shingle")
        )
        ranked = shared.withColumn("remaining", row_number().over(frequency_window))
        # The prefix ends where too few shingles remain to reach the required overlap.
        scaled_max_overlap = (
            col("remaining").cast("long") + _SUBSET_SIZE - 1
        ) * self._below
        enriched = ranked.join(self._sets.drop("shingles"), "set_no")
        element = struct("remaining", "shingle", "frequency")
        return (
            enriched.where(scaled_max_overlap >= col("size") * self._above)
            .groupBy("set_no", "class_id", "size", *PARITY_COLUMNS)
            .agg(sort_array(collect_list(element), asc=False).alias("prefix"))
        )

    def _subset_entries(self, prefixes: DataFrame) -> DataFrame:
        light_sets = prefixes.where(col("size") <= self.boundary)
        first_shingles = light_sets.select(
            "*", posexplode("prefix").alias("place", "first")
        )
        later_shingles = F.slice("prefix", col("place") + 2, F.size("prefix"))
        return first_shingles.withColumn("second", explode(later_shingles)).select(
            *prefixes.drop("prefix").columns,
            xxhash64("first.shingle", "second.shingle").alias("list"),
            "first.frequency",
            "second.remaining",
            lit(_SUBSET_SIZE).alias("n_shared"),
            lit(True).alias("scans"),
        )

    def _shingle_entries(self, prefixes: DataFrame) -> DataFrame:
        """Build index entries for heavy sets, and for light sets large enough to match one."""
        eligible_sets = prefixes.where(
            col("size") * self._below > self.boundary * self._above
        )
        return eligible_sets.select("*", inline("prefix")).select(
            *prefixes.drop("prefix").columns,
            col("shingle").alias("list"),
            "frequency",
            "remaining",
            lit(1).alias("n_shared"),
            (col("size") > self.boundary).alias("scans"),
        )

    def _links_between_groups(self, entries: DataFrame) -> DataFrame:
        """Compare the entries outside each list's largest group (``stray``) with the whole list."""
        group_sizes = entries.groupBy("list", "group").agg(count("*").alias("n"))
        list_stats = group_sizes.groupBy("list").agg(
            max_by("group", "n").alias("largest"),
            _n_tiles(F.sum("n")).alias("entry_tiles"),
            _n_tiles(F.sum("n") - F.max("n")).alias("stray_tiles"),
        )
        multi_group_lookup = materialize_lookup(
            list_stats.where(col("stray_tiles") > 0)
        )
        enriched = join_lookup(entries, *multi_group_lookup, ["list"], "inner")
        enriched = enriched.withColumn("stray", col("group") != col("largest"))

        def assign_tiles(
            df: DataFrame, side: str, tile_col: str, other_tile_col: str
        ) -> DataFrame:
            return df.select(
                "list",
                _tile_id(col(f"{tile_col}s")).alias(tile_col),
                explode(sequence(lit(0), col(f"{other_tile_col}s") - 1)).alias(
                    other_tile_col
                ),
                _index_entry("group", "stray", "scans", "n_shared").alias(side),
            )

        minority_entries = assign_tiles(
            enriched.where("stray"), "a", "stray_tile", "entry_tile"
        )
        all_entries = assign_tiles(enriched, "b", "entry_tile", "stray_tile")
        a, b = col("a"), col("b")
        candidates = minority_entries.join(
            all_entries.hint("merge"), ["list", "stray_tile", "entry_tile"]
        ).where(
            (a.group != b.group)
            & (~b.stray | (a.set_no < b.set_no))
            & (a.scans | b.scans)
            & self._may_be_similar(a, b)
        )
        overlaps = candidates.groupBy(*_ordered_set_pair(a, b)).agg(
            F.sum(a.n_shared).alias("n_shared")
        )
        return self._verified(overlaps.where(col("n_shared") >= _SUBSET_SIZE))

    def _may_be_similar(self, a: Column, b: Column) -> Column:
        """Apply size, position and parity filters: false only if the entries can't start a match."""
        total_size = a["size"] + b["size"]
        parity_distance = sum(
            bit_count(a[name].bitwiseXOR(b[name])) for name in PARITY_COLUMNS
        )
        position_bound = least(a.remaining, b.remaining) + _SUBSET_SIZE - 1
        twice_max_overlap = least(
            2 * least(a["size"], b["size"], position_bound),
            total_size - parity_distance,
        )
        return (
            twice_max_overlap * (self._above + self._below)
            >= 2 * self._above * total_size
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            sets = self._sets.select("set_no", "class_id", "shingles")
            side_sets = sets.toDF(f"{side}_no", f"{side}_id", f"{side}_set")
            candidates = candidates.join(side_sets.hint("merge"), f"{side}_no")
        # Wrapping it in explode() stops the filter from computing each intersection several times.
        overlap = explode(
            array(F.size(array_intersect("left_set", "right_set")).cast("long"))
        )
        total_size = F.size("left_set").cast("long") + F.size("right_set")
        pair_sizes = candidates.select(
            "left_id", "right_id", total_size.alias("total"), overlap.alias("both")
        )
        intersection_size = col("both")
        union_size = col("total") - col("both")
        return pair_sizes.where(
            intersection_size * self._below >= union_size * self._above
        ).select(
            least("left_id", "right_id").alias("left_id"),
            greatest("left_id", "right_id").alias("right_id"),
            (intersection_size / union_size).alias("similarity"),
        )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the set size up to which subsets are cheaper than scans, using upper bounds on cost.

    A shingle starts one subset per later shingle in its prefix, and no subset occurs in more sets
    than its first shingle. Sizes are bucketed in 20% steps, so only a few dozen rows are collected.
    """
    elements = prefixes.select(
        "size", F.size("prefix").alias("length"), posexplode("prefix.frequency")
    )
    scan_cost = _ENTRY_COST + col("col")
    n_subsets = col("length") - col("pos") - 1
    cost_by_size = elements.groupBy(ceil(F.log(1.2, "size"))).agg(
        F.max("size").alias("size"),
        F.sum(scan_cost * (n_subsets - 1.0)).alias("extra_if_light"),
    )
    buckets = sorted(cost_by_size.select("size", "extra_if_light").collect())
    costs = accumulate((extra_cost for _, extra_cost in buckets), initial=0.0)
    return min(zip(costs, [0, *(size for size, _ in buckets)], strict=True))[1]


def _index_entry(*extra_cols: str) -> Column:
    return struct("set_no", "size", "remaining", *PARITY_COLUMNS, *extra_cols)


def _ordered_set_pair(a: Column, b: Column) -> list[Column]:
    set_numbers = a.set_no, b.set_no
    return [
        least(*set_numbers).alias("left_no"),
        greatest(*set_numbers).alias("right_no"),
    ]


def _n_tiles(n_entries: Column) -> Column:
    return ceil(n_entries / TILE_ENTRIES)


def _tile_id(n_tiles: Column) -> Column:
    return pmod(xxhash64("list", "set_no"), n_tiles)
