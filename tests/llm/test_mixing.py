"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm import mixing
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, split_words

WEIGHTS = {"big": 1, "small": 5, None: 2}


def make_numbered_text(doc_id: int, num_words: int) -> str:
    return " ".join(f"{doc_id}:{position}" for position in range(num_words))


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 60 + ["small"] * 3 + [None] * 20 + ["unweighted"] * 2
    rows = [
        (i, make_numbered_text(i, 7 * i % 45), "en", source)
        for i, source in enumerate(sources)
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def mixture(docs):
    return mixing.mix_sources(docs, WEIGHTS, block_tokens=16, shard_blocks=10)


@pytest.fixture(scope="module")
def blocks(mixture):
    return sorted(mixture.blocks.collect(), key=lambda block: (block.shard, block.slot))


def test_redistributes_budget_above_epoch_limit_by_weight():
    sizes = {"a": 10, "b": 60, "c": 930, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.allocate_token_budget(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 180,
        "c": 790,
        "d": 0,
    }
    assert mixing.allocate_token_budget({"a": 9, "b": 9}, {"a": 1, "b": 0}, 99, 3) == {
        "a": 27,
        "b": 0,
    }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_bijective_and_depends_on_key(size):
    first, second = (
        mixing.permute(
            np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key, "u8")
        )
        for key in (1, 99)
    )
    assert sorted(first) == list(range(size + 1)) and first[size] == size
    assert size < 16 or (first != second).mean() > 0.6


def test_shards_are_full_and_interleave_sources(blocks):
    positions = [(block.shard, block.slot) for block in blocks]
    assert positions == [divmod(i, 10) for i in range(len(blocks))]
    counts_by_shard = Counter(block.shard for block in blocks if block.source is None)
    assert (
        len(set(counts_by_shard.values())) > 1
        and len(counts_by_shard) >= blocks[-1].shard
    )


def test_block_metadata_matches_block_text(blocks):
    for block in blocks:
        tokens_by_doc = Counter(int(word.split(":")[0]) for word in block.text.split())
        assert tokens_by_doc == dict(zip(block.doc_ids, block.doc_tokens))
        assert tokens_by_doc.total() == block.n_tokens <= 16
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if block.n_tokens < 16
    )
    assert max(partial_block_counts.values()) == 1


def test_sources_meet_token_targets_and_repeat_evenly(mixture, blocks):
    word_counts = Counter(word for block in blocks for word in block.text.split())
    sampled_tokens = Counter()
    targets = {}
    repeat_counts = defaultdict(set)
    for row in mixture.usage().collect():
        doc_word_counts = [
            word_counts[word]
            for word in make_numbered_text(row.doc_id, row.size).split()
        ]
        assert row.taken == sum(doc_word_counts) <= 3 * row.size
        sampled_tokens[row.source] += row.taken
        targets[row.source] = round(row.target)
        repeat_counts[row.source].update(doc_word_counts)
    assert sampled_tokens == targets and targets.keys() == WEIGHTS.keys()
    assert repeat_counts == {"big": {0, 1}, "small": {3}, None: {2, 3}}


def test_result_depends_on_seed_but_not_on_partitioning(docs, blocks, configure):
    def collect_mixed_blocks(df, seed):
        mixture = mixing.mix_sources(
            df, WEIGHTS, block_tokens=16, shard_blocks=10, seed=seed
        )
        return sorted(
            mixture.blocks.collect(), key=lambda block: (block.shard, block.slot)
        )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_mixed_blocks(docs.repartition(2), seed=0) == blocks
    assert collect_mixed_blocks(docs, seed=1) != blocks


def test_shards_are_written_in_slot_order(spark, mixture, tmp_path):
    mixing.write_shards(mixture.blocks, f"{tmp_path}/shards")
    shard_df = spark.read.parquet(f"{tmp_path}/shards/shard=2")
    assert [row.slot for row in shard_df.collect()] == list(range(10))


def test_usage_includes_every_edge_case_row(odd):
    weights = mixing.assign_cyclic_weights(odd, (5, 2, 1))
    assert list(weights.items()) == [("books", 5), ("web", 2), ("wéb", 1), (None, 5)]
    usage = mixing.mix_sources(odd, weights).usage().collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in usage) == expected_sizes
    assert all(row.taken == 3 * row.size for row in usage if row.source != "books")
    assert sum(row.taken for row in usage) == sum(row.size for row in usage)


def test_empty_corpus_produces_empty_mixture(nothing):
    mixture = mixing.mix_sources(
        nothing, mixing.assign_cyclic_weights(nothing, (5, 2, 1))
    )
    assert mixture.blocks.collect() == mixture.usage().collect() == []


def test_mixture_is_unchanged_when_sources_exceed_broadcast_limit(
    odd, many_partitions, monkeypatch
):
    weights = mixing.assign_cyclic_weights(odd, (5, 2, 1))
    expected = mixing.mix_sources(odd, weights).blocks.collect()
    monkeypatch.setattr(mixing, "MAX_BROADCAST_GROUPS", 1)
    blocks_df = mixing.mix_sources(odd, weights).blocks
    assert "Broadcast" not in final_plan(blocks_df)
    assert sorted(blocks_df.collect()) == sorted(expected)
