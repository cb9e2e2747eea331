"""Tests for grammar compression and the token store: lossless round trips from any offset."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import packed, random_text
from wagecraft.llm import grammar as grammars
from wagecraft.llm import queries
from wagecraft.llm.grammar import Grammar
from wagecraft.llm.token_store import TokenStore


def round_trip_grammar(ids):
    return Grammar.from_fields(Grammar.compress(np.array(ids, np.uint32)).to_fields())


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1),
    st.integers(1, 30),
    st.data(),
)
def test_any_range_expands_to_original_ids(pattern, repeats, data):
    ids = pattern * repeats
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = round_trip_grammar(ids)
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_pair_counts_are_updated_incrementally(monkeypatch):
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 9_000)
    input_sizes = []
    count_pairs = grammars._PairCounts.of
    replace_pairs = grammars._replace

    def checked_replace(sequence, pairs, frequent_pairs, first_symbol):
        assert frequent_pairs.tolist() == count_pairs(pairs).frequent(2**16)[0].tolist()
        return replace_pairs(sequence, pairs, frequent_pairs, first_symbol)

    def spy_count_pairs(occurrences):
        input_sizes.append(len(occurrences))
        return count_pairs(occurrences)

    monkeypatch.setattr(grammars, "_replace", checked_replace)
    monkeypatch.setattr(grammars._PairCounts, "of", staticmethod(spy_count_pairs))
    assert round_trip_grammar(ids).expand(0, len(ids)).tolist() == ids.tolist()
    assert len(input_sizes) == 5 and sum(input_sizes) < 2 * len(ids)


def test_repetitive_input_compresses_to_nested_rules():
    for ids in ([7] * 10_000, list(range(100)) * 100):
        grammar = round_trip_grammar(ids)
        assert len(grammar.sequence) + grammar.rules.size < 300
        assert grammar.rule_lengths.max() >= 100


@pytest.mark.parametrize("n_ids", [65_000, 65_536, 70_000])
def test_round_trip_around_uint16_symbol_limit(n_ids):
    ids = list(range(n_ids)) * 6
    assert round_trip_grammar(ids).expand(0, len(ids)).tolist() == ids


def test_shard_report_matches_per_document_encoding(
    spark, corpus_dir, texts, library_ids
):
    encoded = [[*library_ids(text), 0] for text in texts]
    offsets = list(accumulate(map(len, encoded), initial=0))
    expected = [
        (doc_id, offsets[doc_id], len(ids), zlib.crc32(packed(ids)))
        for doc_id, ids in enumerate(encoded)
    ]
    assert_rows_equal(queries.token_shards(spark, corpus_dir), expected)


def test_shards_form_contiguous_token_stream(
    spark, frame, setting, vocabulary, library_ids, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (None, "no id"),
        (-5, None),
        (-5, None),
        *((i, random_text(i, 60, 40)) for i in range(80)),
    ]
    conflicting_df = frame(
        "doc_id long, text string, tie int", [(*row, 0) for row in reversed(rows)]
    )
    store = TokenStore(spark, str(tmp_path)).write(
        conflicting_df, vocabulary, 9, shard_tokens=300
    )
    encoded = [[*library_ids(text), 9] for _, text in rows]
    stream = [token for ids in encoded for token in ids]

    partition_ids = [
        partition_id for (partition_id,) in collect_rows(store.shards().select("part"))
    ]
    assert len(partition_ids) > len(set(partition_ids)) > 1
    stored_rows = sorted(
        collect_rows(store.documents().select("start", "doc_id", "packed_ids"))
    )
    assert [row[1] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row[2] for row in stored_rows] == [packed(ids) for ids in encoded]
    assert collect_rows(store.document(40).select("start", "doc_id", "packed_ids")) == [
        stored_rows[43]
    ]
    chunks = sorted(collect_rows(store.stretch(1_001, 5_003)))
    assert chunks[0][0] == 1_001
    assert b"".join(ids for _, ids in chunks) == packed(stream[1_001:5_003])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(conflicting_df, vocabulary)
