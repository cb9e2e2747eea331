"""Tests for line deduplication and the sorted runs that back its index."""

from pyspark.sql.functions import col

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
)
from wagecraft.llm import queries, queries_sql
from wagecraft.llm.line_dedup import LineDeduplicator, LineIndex
from wagecraft.operators.joins import BROADCAST_SETTING

FOOTER = "subscribe to our news"


def test_report_matches_sql(spark, corpus_dir):
    report_df = queries.line_dedup(spark, corpus_dir)
    assert_matches_sql(report_df, queries_sql.LINES_WITHOUT_BOILERPLATE, corpus_dir)
    assert not report_df.where("n_dropped > 0").isEmpty()


def test_handles_edge_cases_with_broadcast_disabled(frame, setting):
    setting(BROADCAST_SETTING, -1)
    rare_line = "only two documents have this"
    short_line = "é" * 19
    cases = [
        (None, f"{FOOTER}\nno id", "no id", 2, 1),
        (
            1,
            f"\t{FOOTER.upper()} \r\n{rare_line}\n{short_line}\n",
            f"{rare_line}\n{short_line}\n",
            4,
            1,
        ),
        (1, f"{rare_line}\n{FOOTER}", rare_line, 2, 1),
        (2, f"{FOOTER}\n{FOOTER}", "", 2, 2),
        (2, f"{FOOTER}\n{FOOTER}", "", 2, 2),
        (3, f"{rare_line}\n{short_line}", f"{rare_line}\n{short_line}", 2, 0),
        (4, None, None, 1, 0),
        (
            2**62,
            f"{FOOTER}\n{short_line}\n{FOOTER}",
            f"{FOOTER}\n{short_line}\n{FOOTER}",
            3,
            0,
        ),
    ]
    schema = "doc_id long, text string, id_key string, n_lines string"
    docs_df = frame(
        schema, [(doc_id, text, "mine", None) for doc_id, text, *_ in cases]
    )
    expected = [
        (doc_id, cleaned_text, "mine", *counts)
        for doc_id, _, cleaned_text, *counts in cases
    ]
    assert_rows_equal(LineDeduplicator().deduplicate(docs_df, n_batches=2), expected)


def test_index_persists_and_compacts_across_batches(
    spark, documents, setting, tmp_path
):
    setting("spark.sql.shuffle.partitions", 2)

    def ingest_batch(doc_id):
        index = LineIndex(spark, str(tmp_path), fanout=2)
        batch_df = documents([(doc_id, f"{FOOTER}\nthe own line of document {doc_id}")])
        cleaned_df = LineDeduplicator().add_batch(index, f"day{doc_id}", batch_df)
        return cleaned_df.first().n_dropped, [len(level) for level in index.runs.levels]

    # Replay the second batch to simulate a retry after a failure; ingestion must be idempotent.
    assert [ingest_batch(doc_id) for doc_id in (1, 2, 2, 3, 4)] == [
        (0, [1]),
        (0, [0, 1]),
        (0, [0, 1]),
        (1, [1, 1]),
        (1, [0, 0, 1]),
    ]
    runs = LineIndex(spark, str(tmp_path)).runs
    shared_lines_df, _ = runs.lookup(col("n_docs") > 1)
    assert collect_rows(shared_lines_df.select("n_docs", "owner")) == [(4, 1)]
    # The anti join shuffles only the batch side, not the stored runs.
    plan = get_query_plan(runs.absent(shared_lines_df))
    assert "SortMergeJoin LeftAnti" in plan and plan.count(") Exchange") == 1
    assert not spark.catalog.listTables(pattern="wagecraft_run_*")
