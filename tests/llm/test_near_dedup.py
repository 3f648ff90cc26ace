"""Tests for near-duplicate clustering, MinHash signatures and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.minhash import OnePermutationHasher, shingle_sets
from riskloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_star_edges,
)
from riskloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    make_corpus,
    fold,
    generate_text,
    split_words,
    retained_row_counts,
)


def shingles(text, shingle_size):
    words = split_words(fold(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(texts, shingle_size):
    """Cluster texts by all-pairs Jaccard similarity, using the smallest member index as the cluster ID."""
    doc_shingles, cluster_ids = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (i, len(doc_shingles[i]), cluster_id, i == cluster_id)
        for i, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_shingle_set_sizes_match_reference():
    texts = [text for _, text, _, _ in EDGE_CASE_ROWS] + ["a A a a", "a b", "b a"]
    for shingle_size in (1, 2, 5):
        actual = shingle_sets(pa.array(texts), shingle_size)
        assert list(map(len, actual)) == [
            len(shingles(text, shingle_size)) for text in texts
        ]
    assert actual[-1] != actual[-2]


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    hasher = OnePermutationHasher(240)
    match_rates = []
    for _ in range(60):
        union = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(union[size // 10 :])
        right = np.sort(union[: -size // 10])
        assert np.isin(hasher.signature(left), left).all()
        match_rates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.015)
    assert np.std(match_rates) < 0.04


def test_large_bucket_produces_one_edge_per_member(spark):
    members = [
        (node, bucket)
        for node in range(500)
        for bucket in (1, 2 + node % 2, 100 + node)
    ]
    edges = build_star_edges(
        create_local_dataframe(spark, members, "node long, bucket long")
    ).collect()
    assert len(edges) <= 750 and len({edge.centre for edge in edges}) == 2


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(60)] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    component_ids = dict(
        connected_components(
            create_local_dataframe(spark, edges, "node long, other long")
        ).collect()
    )
    assert Counter(
        (node < 1000, component_ids[node] < 1000) for node in component_ids
    ) == {
        (True, True): 61,
        (False, False): 200,
    }
    assert len(set(component_ids.values())) == 2


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"block_bytes": 4_000, "max_stray_blocks": 99},
        {"block_bytes": 2_000, "max_stray_blocks": 1},
    ],
    ids=["whole stars", "split stars", "rebucketed stars"],
)
def test_clusters_match_brute_force_when_edges_bypass_star_centre(spark, limits):
    rng = random.Random(1)
    texts = [generate_text(0, 80)]
    for _ in range(150):
        base_text = rng.choice(texts[:1] + texts)
        texts.append(apply_random_edits(rng, base_text, rng.randint(0, 7)))
    texts += [
        f"{generate_text(1, 60)} {generate_text(100 + i, 9 + i % 9)}" for i in range(40)
    ]
    texts += ["a b c d e f", "a b c d e", "A B C D", "One", "one", "ÖNE", "öne", "", ""]
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=2, **limits)
    actual = sorted(
        map(
            tuple,
            find_near_duplicate_groups(make_corpus(spark, texts), config).collect(),
        )
    )
    assert actual == brute_force_clusters(texts, 2)


def test_edge_case_rows(odd):
    duplicate_text = generate_text(6, 60)
    expected = Counter(
        (
            doc_id,
            6 if text == duplicate_text else doc_id,
            text != duplicate_text or doc_id == 6,
        )
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    assert (
        row_counts(
            find_near_duplicate_groups(odd), "doc_id", "component_id", "is_first"
        )
        == expected
    )
    expected_retained = {row[:2] for row in EDGE_CASE_ROWS} - {
        (8, duplicate_text),
        (None, duplicate_text),
    }
    assert retained_row_counts(drop_near_duplicates(odd), odd) == Counter(
        expected_retained
    )


def test_empty_corpus(nothing):
    assert find_near_duplicate_groups(nothing).collect() == []
