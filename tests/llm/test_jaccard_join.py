"""Test the Jaccard similarity join against a brute-force comparison of synthetic documents."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rarefold.llm.count_tree import CountTree, JaccardThreshold
from rarefold.llm.jaccard_join import (
    GROUP_WEIGHT,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng):
    """Generate chain and star clusters of edited copies near the threshold, with a shared suffix."""
    suffix, texts = generate_words(rng, 30), []
    for length, copies in ((1, 3), (3, 12), (36, 25), (100, 60), (230, 25), (4200, 6)):
        words = original = generate_words(rng, length)
        for _ in range(copies):
            words = list(rng.choice([words, original]))
            for _ in range(rng.randrange(2 + length // 30)):
                pos = rng.randrange(len(words))
                words[pos : pos + 1] = generate_words(rng, rng.randrange(1, 3))
            texts.append(" ".join(words + suffix))
    boundary_words = generate_words(rng, 23, vocabulary=10**6)
    texts += [" ".join(boundary_words[:size]) for size in (23, 20, 17)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "a b c",
        texts[50].upper(),
        texts[50],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "group_weight"),
    [(JaccardThreshold(4, 85), GROUP_WEIGHT), (JaccardThreshold(5, 80), 6000)],
)
def test_clusters_match_brute_force(spark, similarity, group_weight):
    texts = generate_near_duplicates(Random(group_weight))
    actual = cluster_near_duplicates(
        documents(spark, texts), similarity, group_weight=group_weight
    )
    expected = brute_force_clusters(texts, similarity)
    assert collect_sorted(actual) == expected
    assert 10 < len({label for *_, label in expected}) < len(texts) - 50


def test_count_tree_candidate_pairs_match_brute_force():
    rng = np.random.default_rng(0)
    similarity = JaccardThreshold(percent=70)
    points = rng.poisson(2.5, (300, 12)).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    blocks = rng.integers(4, size=300)
    actual = CountTree(points, sizes, blocks, similarity).surviving_pairs(np.not_equal)
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if blocks[a] == blocks[b]
        and similarity.reached(
            int(np.minimum(points[a], points[b]).sum()), sizes[a], sizes[b]
        )
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected != []


def test_saturated_coordinate_does_not_prune_matching_pair():
    similarity = JaccardThreshold()
    tokens = np.arange(1000, dtype=np.uint64) * 128
    points = np.stack([similarity.point(tokens, 10)] * 2)
    tree = CountTree(points, np.array([1000, 1000]), np.zeros(2), similarity)
    assert list(tree.surviving_pairs(np.not_equal)) == [(0, 1)]


def test_keeps_one_copy_of_duplicate_row(spark):
    expected_rows = [
        (1, "a b c"),
        (1, "other words"),
        (3, "d e f"),
        (4, ""),
        (4, ""),
        (None, "a b c"),
    ]
    docs = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [*expected_rows, (1, "a b c"), (2, "a b c")],
    )
    expected = make_df(spark, "doc_id BIGINT, text STRING", expected_rows)
    assert collect_sorted(
        drop_near_duplicates(with_conflicting_columns(docs))
    ) == collect_sorted(with_conflicting_columns(expected))
