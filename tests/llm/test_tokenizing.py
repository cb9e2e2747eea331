"""Tests for token counts and byte-level BPE, compared with reference tokenizers on full texts."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    packed,
    random_text,
    sha256,
    edge_case_text_strategy,
)
from wagecraft.llm import encoders, known_pieces, queries
from wagecraft.llm import vocabulary as vocabularies
from wagecraft.llm.byte_bpe import ByteBpe
from wagecraft.llm.byte_table import to_bytes, to_characters
from wagecraft.llm.token_counts import TokenCounter, count_tokens_chunked
from wagecraft.llm.vocabulary import Vocabulary

# Pre-tokenization regex for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(name):
    entries = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def load_reference_encoder(name):
    if name.endswith(".tiktoken"):
        return load_tiktoken_encoder(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(batch=st.lists(edge_case_text_strategy, max_size=4))
def test_splitting_into_pieces_preserves_token_ids(vocabulary, library_ids, batch):
    ids = vocabulary.encoder().encode(pa.array(batch, pa.string()))
    assert ids.as_lists().to_pylist() == [library_ids(text) for text in batch]


def test_uncached_pieces_encode_independently_of_adjacent_pieces(
    library_ids, monkeypatch
):
    monkeypatch.setattr(encoders, "MAX_KNOWN_PIECE_BYTES", 0)
    encoder = encoders.TokenizersEncoder(
        Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    )
    rng = random.Random(0)
    for _ in range(500):
        batch = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(7)))
            for _ in range(30)
        ]
        ids = encoder.encode(pa.array(batch))
        assert ids.as_lists().to_pylist() == [library_ids(text) for text in batch]


def test_vocabulary_with_missing_bytes_matches_reference():
    tokenizer = Tokenizer(models.BPE({"a": 0, to_characters(b" "): 1}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    batch = ["bb a", "a ab", "", "b"]
    ids = encoders.TokenizersEncoder(tokenizer).encode(pa.array(batch))
    assert ids.as_lists().to_pylist() == [tokenizer.encode(text).ids for text in batch]


def test_cache_slot_collisions_preserve_token_ids(library_ids, monkeypatch):
    monkeypatch.setattr(known_pieces, "_SLOT_BITS", 3)
    encoder = encoders.TokenizersEncoder(
        Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    )
    for seed in (0, 1, 0):
        text = random_text(seed, 500, vocabulary=300)
        assert encoder.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_cache_eviction_preserves_token_ids(vocabulary, library_ids, monkeypatch):
    monkeypatch.setattr(encoders, "MAX_KNOWN_PIECES", 10)
    for seed in range(3):
        text = random_text(seed, 500, vocabulary=300)
        assert vocabulary.encoder().encode(
            pa.array([text])
        ).values.tolist() == library_ids(text)


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "byte_bpe_multi_50k.tiktoken",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_chunked_and_batched_encoding_match_full_text_encoding(spark, name):
    encoder = Vocabulary.read(spark, name).encoder()
    reference_encode = load_reference_encoder(name)
    for seed in range(25):
        text = "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=400))
        count = count_tokens_chunked(
            encoder, text, chunk_chars=150 + seed, overlap_chars=5 + 4 * seed
        )
        assert count.n_tokens == len(reference_encode(text)) and count.n_chunks > 1
        assert encoder.encode(pa.array([text])).values.tolist() == reference_encode(
            text
        )


def test_chunk_overlap_widens_until_boundary_is_found(
    documents, vocabulary, library_ids
):
    text = f"{random_text(1, 100)} {'ab' * 2_000} {random_text(2, 2_000)}"
    counter = TokenCounter(vocabulary, chunk_chars=500, overlap_chars=80)
    counts_df = counter.count(documents([(None, text), (None, text)]))
    first, second = collect_rows(
        counts_df.select("n_tokens", "n_chunks", "n_widenings")
    )
    assert first == second and first[0] == len(library_ids(text))
    assert first[1] > 10 and first[2] > 1


def test_token_count_report_matches_reference(spark, corpus_dir, texts, library_ids):
    sizes = [(len((text or "").encode()), len(library_ids(text))) for text in texts]
    report_df = queries.token_counts(spark, corpus_dir)
    expected = [(doc_id, size, n, n > 1024) for doc_id, (size, n) in enumerate(sizes)]
    assert_rows_equal(report_df.select(report_df.columns[:4]), expected)


def test_bpe_round_trip_matches_tiktoken(spark, corpus_dir, texts):
    encoded = map(
        load_tiktoken_encoder(queries.RANK_FILE), (text or "" for text in texts)
    )
    expected = [
        (doc_id, len(ids), sha256(packed(ids)), sha256(texts[doc_id] or ""))
        for doc_id, ids in enumerate(encoded)
    ]
    assert_rows_equal(
        queries.bpe_round_trip(spark, corpus_dir).drop("n_split_tokens"), expected
    )


def test_offsets_match_reference_and_decoding_restores_text(documents, vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    codec = ByteBpe(vocabulary)
    round_trip_df = codec.decode(
        codec.encode(documents(list(enumerate(EDGE_CASE_TEXTS[:9]))))
    )
    columns = ["text", "token_ids", "token_starts", "token_ends", "decoded_text"]
    for text, ids, starts, ends, decoded in collect_rows(
        round_trip_df.select(*columns)
    ):
        expected = tokenizer.encode(text or "")
        assert (
            ids == expected.ids
            and list(zip(starts, ends, strict=True)) == expected.offsets
        )
        assert decoded == (text or "")


def test_character_split_across_rows_is_recoverable_from_bytes(
    frame, documents, vocabulary, library_ids
):
    codec = ByteBpe(vocabulary)
    ids = library_ids("a🦜")
    replacement = "\N{REPLACEMENT CHARACTER}"
    rows = list(enumerate([ids[:2], ids[2:], None, [None, -1, 10**9]]))
    decoded_df = codec.decode(frame("n int, token_ids array<long>", rows))
    head, tail, null, invalid = sorted(
        collect_rows(decoded_df.select("n", "decoded_bytes", "decoded_text"))
    )
    assert head[1] + tail[1] == "a🦜".encode() and head[2] == "a" + replacement
    assert null[2] == "" and invalid[2] == 3 * replacement
    round_trip_df = codec.round_trip(documents([(1, "a🦜"), (2, "plain"), (3, "🦜")]))
    assert_rows_equal(
        round_trip_df.select("n_split_tokens"), [(len(ids) - 2,), (0,), (len(ids) - 2,)]
    )


def test_byte_table_is_printable_and_reversible():
    chars = to_characters(bytes(range(256)))
    assert chars.isprintable() and len(set(chars)) == 256 and chars[ord(" ")] == "Ġ"
    assert to_bytes(chars) == bytes(range(256))


def test_rejects_unsupported_and_oversized_vocabularies(spark, monkeypatch):
    with pytest.raises(ValueError, match="known kinds"):
        Vocabulary.read(spark, "vocabulary.txt")
    monkeypatch.setattr(vocabularies, "MAX_VOCABULARY_BYTES", 10)
    with pytest.raises(ValueError, match="larger"):
        Vocabulary.read(spark, queries.TOKENIZER_FILE)
