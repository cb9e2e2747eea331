"""Tests for the corpus pipeline on synthetic cases, and for all operators on an empty corpus."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.samples import packed, random_text, sha256
from wagecraft.llm import queries
from wagecraft.runtime import new_scratch_path

DOCUMENTS_SCHEMA = "doc_id long, text string, n_lines string, n_chars long"


@pytest.fixture
def write(frame, tmp_path):
    def write_tables(rows, benchmark_items):
        document_rows = [(*row, None, len(row[1] or "")) for row in rows]
        frame(DOCUMENTS_SCHEMA, document_rows).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame("item_id long, text string", benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_consumes_previous_stage_output(
    spark, write, library_ids, monkeypatch
):
    footer = random_text(20, 8)
    benchmark_item = random_text(21, 30)
    bodies = [random_text(seed, 100) for seed in range(5)]
    rows = [
        (0, f"{bodies[0]}\n{footer}"),
        (1, f"{bodies[1]}\n{footer}"),
        (2, f"{bodies[2]}\n{footer}"),
        (3, bodies[3]),
        (4, f"{bodies[3]} again"),
        (5, f"{bodies[4]} {benchmark_item}"),
        (6, None),
        (7, f"{'buy now ' * 50}\n{footer}"),
    ]
    input_dir = write(rows, [(0, benchmark_item)])
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, data_dir):
            stage_inputs.append(docs.toArrow().sort_by("doc_id").to_pydict())
            return stage(session, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    scratch_dir = Path(new_scratch_path(spark)).parent
    existing_paths = set(scratch_dir.glob("*"))
    result_df = corpus_pipeline.run(spark, input_dir)

    expected_texts = {
        0: bodies[0],
        1: bodies[1],
        2: f"{bodies[2]}\n{footer}",
        3: bodies[3],
    }
    expected = [
        (doc_id, packed(library_ids(text)), sha256(text))
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(
        result_df.select("doc_id", "packed_ids", "decoded_sha256"), expected
    )
    assert [len(docs["doc_id"]) for docs in stage_inputs] == [8, 6, 6, 5, 4]
    for docs in stage_inputs[1:]:
        assert list(docs) == list(stage_inputs[0]) and set(docs["n_lines"]) == {None}
        assert docs["n_chars"] == [len(text) for text in docs["text"]]
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repetition_quality,
        queries.token_counts,
        queries.secret_spans,
        queries.token_shards,
        queries.license_notices,
    ],
)
def test_empty_corpus_returns_empty_result(spark, write, query):
    result_df = query(spark, write([], []))
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []
