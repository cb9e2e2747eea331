"""Tests for the similarity join and connected components against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.samples import ascii_lower, random_text, split_words
from wagecraft.llm import heavy_light, queries, queries_sql
from wagecraft.llm.components import connected_components
from wagecraft.llm.jaccard import JaccardJoin
from wagecraft.operators.joins import BROADCAST_SETTING


def families():
    """Generate randomly edited variants of texts of many lengths, so pairs straddle any threshold."""
    rng, texts = random.Random(5), []
    for seed, length in enumerate([1, 2, 3, 5, 7, 9, 12, 16, 20, 24, 30, 45, 80, 400]):
        variants = [random_text(seed, length, vocabulary=25).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 15)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                replacement = rng.choice([[], ["new"], [str(rng.random())]])
                words[pos : pos + rng.randint(0, 1)] = replacement
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def reference_shingles(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(shingles_by_id, threshold):
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in sorted(shingles_by_id.items())
            if shingles
        ],
        2,
    )
    scored_pairs = [
        (a, b, Fraction(len(x & y), len(x | y))) for (a, x), (b, y) in pairs
    ]
    return [
        (a, b, float(score))
        for a, b, score in scored_pairs
        if score >= Fraction(threshold)
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_report_matches_sql(spark, corpus_dir):
    report_df = queries.jaccard_components(spark, corpus_dir)
    assert_matches_sql(report_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, corpus_dir)


@pytest.mark.parametrize(
    ("threshold", "boundary"), [("0.8", 0), ("0.6", 20), ("0.75", 1_000)]
)
def test_finds_each_pair_exactly_once_for_any_boundary(
    documents, monkeypatch, threshold, boundary
):
    monkeypatch.setattr(heavy_light, "TILE_ENTRIES", 3)
    rows = families()
    class_ids = {reference_shingles(text, 2): doc_id for doc_id, text in reversed(rows)}
    expected = reference_similar_pairs(
        {doc_id: shingles for shingles, doc_id in class_ids.items()}, threshold
    )
    links = JaccardJoin(2, float(threshold), boundary).links(documents(rows))
    assert len(expected) > 100
    assert_rows_equal(links.pairs, expected)
    doc_shingles = [(doc_id, reference_shingles(text, 2)) for doc_id, text in rows]
    assert_rows_equal(
        links.members,
        [
            (doc_id, len(shingles), class_ids[shingles] if shingles else doc_id)
            for doc_id, shingles in doc_shingles
        ],
    )


def test_components_include_edges_missed_by_pivots(documents, monkeypatch, setting):
    monkeypatch.setattr(heavy_light, "TILE_ENTRIES", 2)
    setting(BROADCAST_SETTING, -1)
    shingles_by_id = {
        doc_id: reference_shingles(text, 2) for doc_id, text in families()
    }
    roots = reference_components(
        shingles_by_id, reference_similar_pairs(shingles_by_id, "0.8")
    )
    expected = [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in shingles_by_id.items()
    ]
    assert_rows_equal(
        JaccardJoin(shingle_words=2).components(documents(families())), expected
    )


def test_deduplicate_keeps_one_document_per_cluster(frame):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    kept_rows = [
        (None, text),
        *[(-3, text)] * 2,
        (5, None),
        (6, ""),
        (7, " "),
        (9, random_text(3, 50)),
    ]
    dropped_rows = [
        (1, text.upper()),
        (2, f"{text} more"),
        (2, other_text),
        (4, f"more {other_text}"),
    ]
    docs_df = frame(
        "doc_id long, text string, class_id int",
        [(*row, 0) for row in kept_rows + dropped_rows],
    )
    assert_rows_equal(
        JaccardJoin().deduplicate(docs_df), [(*row, 0) for row in kept_rows]
    )


def test_merges_components_that_span_multiple_tasks(frame):
    nodes = random.Random(1).sample(range(-50, 250), 300)
    chain_edges = list(zip(nodes[:100], nodes[1:101], strict=True))
    star_edges = [(nodes[101], node) for node in nodes[102:]]
    edges_df = frame(
        "a long, b long", [*chain_edges, *star_edges, (1, 1), (None, 3)]
    ).repartition(6)
    roots = reference_components(nodes, chain_edges + star_edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(connected_components(edges_df, edges_per_task=100), expected)


def test_rejects_threshold_of_one_half():
    with pytest.raises(ValueError, match="above 0.5"):
        JaccardJoin(threshold=0.5)
