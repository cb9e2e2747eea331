"""Detect benchmark items in training text, even with numbers, names and units substituted.

Documents and items are converted to templates and hash-joined on their sliding windows (n-grams).
Each match aligns an item with a document at some offset. The item's full template is then compared
at that offset to find the document's value for each slot. A reparameterised question fills its
slots consistently, whereas a coincidental match does not.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wagecraft.functions.numbers import quote_identifier
from wagecraft.llm.findings import (
    ROW_KEY_COLUMNS,
    row_key,
    temp_column_name,
    join_findings,
)
from wagecraft.llm.templates import NAME, literal_key, window_key, with_template
from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.runtime import materialize_with_metrics, materialize_result

_ITEM_COLUMNS = ["item_key", "item_id", "item_words", "min_fixed"]


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for word-level overlap with a ``benchmark`` of ``(item_id, text)``.

    Case and punctuation are ignored.

    A document leaks an item if matching windows of ``window`` words cover at least ``min_coverage``
    of the item, or if verbatim windows cover at least ``min_verbatim_words`` of its words. A window
    with substituted values counts only if the alignment is consistent: names map one to one, and
    the ratio of the item's distinct values to distinct substitutions is at least
    ``min_consistency``. This tolerates two quantities that happened to be equal in the item.

    Slots alone would match any table of numbers or list of names, so substituted values count only
    if the covered words include half a window of fixed (non-slot) words, or all of the item's fixed
    words if it has fewer. An item with no fixed words only matches verbatim.

    An item shorter than a window must match in full. Items that are null or shorter than
    ``min_item_words`` words are too weak as evidence and never match. Items are deduplicated by
    text, keeping the smallest id. Each row is evaluated on its own text, so ids may be null or
    duplicated. A null or empty text is clean.
    """

    benchmark: DataFrame
    window: int = 8
    min_coverage: float = 0.6
    min_verbatim_words: int = 13
    min_consistency: float = 0.75
    min_item_words: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"

    def assess(self, documents_df: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag and ``n_items``, the number of items a document leaks.

        Also adds ``item_id``, ``coverage`` and ``reparameterised`` (whether values were
        substituted) for the item with the highest coverage, breaking ties by smallest id. For clean
        rows these are null, 0 and false.
        """

        def build_result_columns(finding: Column) -> dict[str, Column]:
            return {
                "contaminated": finding.n_items.isNotNull(),
                "n_items": zeroifnull(finding.n_items),
                "item_id": finding.item_id,
                "coverage": zeroifnull(finding.coverage),
                "reparameterised": coalesce(finding.reparameterised, lit(False)),
            }

        return join_findings(
            documents_df,
            self._leaks(documents_df),
            self.id_col,
            self.text_col,
            build_result_columns,
        )

    def keep_clean(self, documents_df: DataFrame) -> DataFrame:
        """Filter out contaminated rows and return the rest unchanged."""
        temp_col = temp_column_name()
        leaks_df = self._leaks(documents_df)
        flagged_df = join_findings(
            documents_df,
            leaks_df,
            self.id_col,
            self.text_col,
            lambda finding: {temp_col: finding.n_items},
        )
        return flagged_df.where(col(temp_col).isNull()).drop(temp_col)

    def _leaks(self, documents_df: DataFrame) -> DataFrame:
        def find_leaks() -> DataFrame:
            covered = col("covered")
            verbatim = col("verbatim")
            coverage_df = self._evidence(self._alignments(documents_df)).withColumns(
                {
                    "coverage": covered / col("item_words"),
                    "reparameterised": covered > verbatim,
                }
            )
            leaked_df = coverage_df.where(
                (col("coverage") >= self.min_coverage)
                | (verbatim >= self.min_verbatim_words)
            )
            sort_key = struct(
                -col("coverage"), "item_id", "coverage", "reparameterised"
            )
            summary_df = leaked_df.groupBy(*ROW_KEY_COLUMNS).agg(
                count("*").alias("n_items"), F.min(sort_key).alias("best")
            )
            best_match_cols = ["best.item_id", "best.coverage", "best.reparameterised"]
            return summary_df.select(*ROW_KEY_COLUMNS, "n_items", *best_match_cols)

        return materialize_result(documents_df.sparkSession, find_leaks)

    def _items(self) -> tuple[DataFrame, list[int]]:
        """Return the templates of the usable items and their distinct window widths."""
        items_df = self.benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
        lowercase_df = with_template(items_df, lower("text"), ["item_id", "text"])
        lowercase_df = lowercase_df.withColumnRenamed("template", "lowered")
        templates_df = with_template(
            lowercase_df, col("text"), ["item_id", "text", "lowered"]
        ).withColumns(
            {
                "item_key": xxhash64("text"),
                "item_words": size("words"),
                "width": least(size("words"), lit(self.window)),
            }
        )
        is_usable = col("item_words") >= self.min_item_words
        materialized_df, metrics = materialize_with_metrics(
            templates_df.drop("text"),
            {"widths": collect_set(when(is_usable, col("width")))},
        )
        n_fixed = size(F.filter("template", lambda code: code < 0))
        min_fixed = greatest(least(n_fixed, ceil(col("width") / 2)), lit(1))
        widths = sorted(metrics["widths"]) or [self.window]
        return (
            materialized_df.where(is_usable).withColumn("min_fixed", min_fixed),
            widths,
        )

    def _alignments(self, documents_df: DataFrame) -> DataFrame:
        """Align items with documents at every offset where one of the item's windows matches.

        ``aligned`` has one entry per item word: the item's ``kind`` and ``old`` word, and the
        document's ``code`` and ``new`` word, which are null outside the bounds of the text.
        """
        items_df, widths = self._items()
        texts_df = documents_df.select(
            col(quote_identifier(self.id_col)).alias("id"),
            col(quote_identifier(self.text_col)).alias("text"),
        )
        # Re-read the matched texts so that window rows do not have to carry the full text.
        seeded_df = join_findings(
            texts_df,
            _find_seed_matches(texts_df, items_df, widths),
            "id",
            "text",
            lambda finding: {"seeds": finding.seeds},
        )
        candidates_df = seeded_df.where("seeds IS NOT NULL").select(
            *row_key("id", "text"), "seeds", "text"
        )
        templates_df = with_template(
            candidates_df, col("text"), [*ROW_KEY_COLUMNS, "seeds"]
        )

        def slice_passage(col_name: str) -> Column:
            shift = col("shift")
            n_padding = greatest(-shift, lit(0))
            overlap = F.slice(
                col_name, shift + n_padding + 1, col("item_words") - n_padding
            )
            return concat(array_repeat(lit(None), n_padding), overlap)

        passages_df = templates_df.select(
            *ROW_KEY_COLUMNS, "words", "template", inline("seeds")
        ).select(
            *ROW_KEY_COLUMNS,
            "item_key",
            slice_passage("template").alias("code"),
            slice_passage("words").alias("new"),
        )
        item_lookup_df = items_df.select(
            *_ITEM_COLUMNS,
            "width",
            col("template").alias("kind"),
            col("words").alias("old"),
        )
        return join_lookup(
            passages_df, *materialize_lookup(item_lookup_df), ["item_key"], "inner"
        ).select(
            *ROW_KEY_COLUMNS,
            *_ITEM_COLUMNS,
            "width",
            arrays_zip("kind", "old", "code", "new").alias("aligned"),
        )

    def _evidence(self, alignments_df: DataFrame) -> DataFrame:
        """Count the ``covered`` and ``verbatim`` item words for each document and item."""
        aligned = col("aligned")

        def get_substitution(position: Column) -> Column:
            return struct(
                *(
                    aligned[position][name].alias(name)
                    for name in ("kind", "old", "new")
                )
            )

        def annotate_position(position: Column) -> Column:
            return struct(
                position.alias("place"),
                array_contains("unchanged", position).alias("same"),
                (least(aligned[position].kind, aligned[position].code) < 0).alias(
                    "fixed"
                ),
            )

        compared_df = alignments_df.withColumns(
            {
                "places": _covered_positions(
                    lambda word: (word.old == word.new) | (word.kind == word.code)
                ),
                "unchanged": _covered_positions(lambda word: word.old == word.new),
            }
        )
        slots = F.filter(
            transform("places", get_substitution), lambda word: word.kind > 0
        )
        consistent_positions = when(self._is_consistent(col("slots")), col("places"))
        positions_df = compared_df.withColumn("slots", array_distinct(slots)).select(
            *ROW_KEY_COLUMNS,
            *_ITEM_COLUMNS,
            inline(
                transform(
                    coalesce(consistent_positions, "unchanged"), annotate_position
                )
            ),
        )
        deduplicated_df = positions_df.groupBy(
            *ROW_KEY_COLUMNS, *_ITEM_COLUMNS, "place"
        ).agg(bool_or("same").alias("same"), bool_or("fixed").alias("fixed"))
        n_verbatim = count_if("same")
        has_enough_fixed = count_if("fixed") >= col("min_fixed")
        return deduplicated_df.groupBy(*ROW_KEY_COLUMNS, *_ITEM_COLUMNS).agg(
            when(has_enough_fixed, count("*")).otherwise(n_verbatim).alias("covered"),
            n_verbatim.alias("verbatim"),
        )

    def _is_consistent(self, slots: Column) -> Column:
        """Check that an alignment's distinct ``(kind, old, new)`` slots form a consistent mapping."""

        def count_distinct(values: Column) -> Column:
            return size(array_distinct(values))

        name_slots = F.filter(slots, lambda slot: slot.kind == NAME)
        return (
            (count_distinct(name_slots.old) == size(name_slots))
            & (count_distinct(name_slots.new) == size(name_slots))
            & (count_distinct(slots.old) >= self.min_consistency * size(slots))
        )


def _build_window_index(items_df: DataFrame, widths: list[int]) -> DataFrame:
    """Index the windows of all items by ``key``.

    Each window is indexed by its template, the template of its lowercased text and its literal
    words, so that a copy is found regardless of capitalisation.
    """
    start, width = col("start"), col("width")
    template_variants = explode(array("template", "lowered")).alias("template")
    windows_df = _explode_window_starts(items_df).select(
        "item_key", "item_words", "words", start, width, template_variants
    )
    keys = explode(array(_key(widths), literal_key(start, width))).alias("key")
    return windows_df.select(
        "item_key", "item_words", start.alias("item_start"), keys
    ).distinct()


def _find_seed_matches(
    texts_df: DataFrame, items_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Hash-join document and item windows to collect each document's matching items and offsets.

    As long as the benchmark can be broadcast, only matching windows are shuffled.
    """
    templates_df = with_template(
        texts_df.select(*row_key("id", "text"), "text"), col("text"), ROW_KEY_COLUMNS
    )
    windows_df = _explode_window_starts(
        templates_df.withColumn("width", explode(lit(widths)))
    ).select(*ROW_KEY_COLUMNS, "start", coalesce(_key(widths), lit(0)).alias("key"))
    index_lookup = materialize_lookup(_build_window_index(items_df, widths))
    seed = struct(
        "item_key", "item_words", (col("start") - col("item_start")).alias("shift")
    )
    matches_df = join_lookup(windows_df, *index_lookup, ["key"], "inner").select(
        *ROW_KEY_COLUMNS, seed.alias("seed")
    )
    return (
        matches_df.distinct()
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(collect_list("seed").alias("seeds"))
    )


def _covered_positions(predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based ``aligned`` positions in windows whose words all satisfy ``predicate``."""
    width = col("width")
    starts = F.filter(
        sequence(lit(0), col("item_words") - width),
        lambda start: forall(F.slice("aligned", start + 1, width), predicate),
    )
    windows = transform(starts, lambda start: sequence(start, start + width - 1))
    return array_distinct(flatten(windows))


def _explode_window_starts(templates_df: DataFrame) -> DataFrame:
    """Explode each row to one row per ``start`` where a window of ``width`` fits its template."""
    last_start = size("template") - col("width")
    return templates_df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _key(widths: list[int]) -> Column:
    """Return the join key of a row's window, whose ``width`` must be one of ``widths``."""
    start = col("start")
    key = window_key(start, widths[-1])
    for width in widths[:-1]:
        key = when(col("width") == width, window_key(start, width)).otherwise(key)
    return key
