"""Mix sources by target weight into shards of fixed-length token blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Each output shard
samples its per-source slot counts from a multinomial distribution. A source's slots are mapped to a
pseudorandom permutation of its block indices, and the blocks are joined to the slots by index.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.documents import document_key, text_or_empty
from riskloom.llm.words import (
    Batches,
    TokenizedTexts,
    map_chunks,
    apply_text_udf,
    splitmix64,
)
from riskloom.operators.joins import MAX_BROADCAST_GROUPS
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.tables import create_local_dataframe

Weights = Mapping[str | None, float]

_LANES_PER_PARTITION = 4
_FEISTEL_STEPS = 4


@dataclass(frozen=True)
class Mixture:
    """The mixed blocks and their per-document metadata.

    ``blocks`` has one row per ``shard`` and ``slot``: its ``source``, the source's ``epoch``, the
    ``block`` index, ``n_tokens``, the ``text``, and the ``doc_ids``, ``doc_offsets`` and
    ``doc_tokens`` of its document segments. ``documents`` has one row per input row:
    ``doc_id``, ``source``, ``size``, its ``offset`` in the source, ``source_size`` and ``target``.
    """

    blocks: DataFrame
    documents: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of tokens sampled, including repeats."""
        token_usage = (
            self.blocks.select(
                "source", inline(arrays_zip("doc_offsets", "doc_tokens"))
            )
            .groupBy(
                struct("source", col("doc_offsets").alias("offset")).alias("place")
            )
            .agg(F.sum("doc_tokens").alias("taken"))
        )
        # An empty document shares its offset with the next one and must not inherit its count.
        tokens_used = coalesce(when(col("size") > 0, col("taken")), lit(0))
        keyed_docs = self.documents.withColumn("place", struct("source", "offset"))
        return (
            keyed_docs.join(token_usage, "place", "left")
            .withColumn("taken", tokens_used)
            .drop("place")
        )


def write_shards(blocks: DataFrame, path: str) -> None:
    """Write the blocks as Parquet, partitioned by shard and sorted by slot."""
    sorted_blocks = blocks.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_blocks.write.partitionBy("shard").parquet(path)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, nulls last."""
    sources = [
        row[0] for row in docs.select(col("source").cast("string")).distinct().collect()
    ]
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def allocate_token_budget(
    sizes: Mapping[str | None, int], weights: Weights, budget: float, max_epochs: int
) -> dict[str | None, float]:
    """Allocate ``budget`` by weight, redistributing any excess over ``max_epochs`` of a source."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights[source] > 0]
    remaining_weight = math.fsum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        allocation = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = min(allocation, float(max_epochs * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Mix a corpus by ``source`` according to ``weights``. Tokens are whitespace-delimited words.

    The token budget is ``budget_share`` of the total size of the sources in ``weights``. Each source
    contributes its target, rounded to the nearest token, and is exhausted before any of its blocks
    repeats, so no document is sampled more than ``max_epochs`` times. Partial blocks occur only at
    the end of a source or its target. The result depends on the seed, not on the partitioning.

    A null source is treated like any other, and sources missing from ``weights`` are excluded.
    Null and empty texts have size 0 and are never sampled. Long texts span blocks. Duplicate rows
    count as separate documents; ids, including nulls, are simply passed through.
    """
    spark = docs.sparkSession
    join_strategy = (
        "broadcast" if len(weights) <= MAX_BROADCAST_GROUPS else "shuffle_hash"
    )
    source_lookup = create_local_dataframe(
        spark, enumerate(weights), "source_no int, named string"
    ).hint(join_strategy)
    source_docs = docs.select(
        "doc_id",
        col("source").cast("string").alias("source"),
        text_or_empty().alias("text"),
        xxhash64(lit(seed), document_key()).alias("order"),
    ).join(source_lookup, col("source").eqNullSafe(col("named")))
    source_docs = source_docs.drop("named").withColumns(
        {
            "size": apply_text_udf(_word_counts, "long", col("text")),
            "lane": _range_bucket(spark),
        }
    )
    doc_sizes = cut_lineage(source_docs.drop("text"))
    bucket_sizes = cut_lineage(
        doc_sizes.groupBy("source_no", "lane").agg(F.sum("size").alias("words"))
    )

    token_counts = dict(bucket_sizes.groupBy("source_no").sum("words").collect())
    source_sizes = {source: token_counts.get(i, 0) for i, source in enumerate(weights)}
    budget = budget_share * sum(source_sizes.values())
    targets = allocate_token_budget(source_sizes, weights, budget, max_epochs)
    sources = create_local_dataframe(
        spark,
        zip(range(len(weights)), weights, source_sizes.values(), targets.values()),
        "source_no int, source string, source_size long, target double",
    ).hint(join_strategy)

    schedule = _BlockSchedule(
        np.array(list(source_sizes.values()), np.int64),
        np.rint(list(targets.values())).astype(np.int64),
        block_tokens,
        shard_blocks,
        seed,
    )
    blocks = _pack_blocks(_with_offsets(source_docs, bucket_sizes), block_tokens).join(
        schedule.slots(spark).hint("shuffle_hash"), ["source_no", "block"]
    )
    documents = (
        _with_offsets(doc_sizes, bucket_sizes).drop("source").join(sources, "source_no")
    )
    return Mixture(
        _materialise_blocks(blocks.join(sources, "source_no")),
        documents.select("doc_id", "source", "size", "offset", "source_size", "target"),
    )


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range,
    so the permutation is never materialised. Out-of-range positions are returned unchanged.
    """
    values = positions.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes.astype(float))[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(_FEISTEL_STEPS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + step) ^ right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class _BlockSchedule:
    """Assignment of blocks to shard slots. ``sizes`` and ``quotas`` are token counts per source."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    def slot_counts(self) -> np.ndarray:
        """Return each source's total slot count across all shards."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks_of(self.sizes) + self._blocks_of(remainder)

    def shard_count(self) -> int:
        return -(-int(self.slot_counts().sum()) // self.shard_blocks)

    def draw_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for ``shard`` and the totals for all preceding shards.

        The shard range is repeatedly bisected. The first half samples multinomial counts from the
        range's totals, and the second gets the remainder. This keeps the totals exact and lets a
        task compute its own shard's counts without sampling those of the other shards.
        """
        counts = self.slot_counts()
        offsets = np.zeros_like(counts)
        low = 0
        high = self.shard_count()
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            sampled = np.zeros_like(counts)
            while n_unfilled := (middle - low) * self.shard_blocks - sampled.sum():
                remaining = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                counts, high = sampled, middle
            else:
                counts = counts - sampled
                offsets = offsets + sampled
                low = middle
        return counts, offsets

    def place(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the epoch, block and token count for each source's ``draw_index``-th slot."""
        size = self.sizes[source]
        block_tokens = self.block_tokens
        epoch, position = np.divmod(draw_index, np.maximum(self._blocks_of(size), 1))
        source_keys = splitmix64(splitmix64(source.astype(np.uint64)) + self.seed)
        keys = splitmix64(source_keys + epoch.astype(np.uint64))
        epoch_tokens = np.minimum(size, self.quotas[source] - epoch * size)
        return {
            "epoch": epoch,
            "block": permute(position, size // block_tokens, keys),
            "wanted": np.minimum(block_tokens, epoch_tokens - position * block_tokens),
        }

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the block assignments, with one row per shard and slot."""

        def generate_slots(batches: Batches) -> Batches:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                counts, offsets = self.draw_counts(shard)
                source = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                draw_index = (
                    np.arange(len(source))
                    + (offsets - np.cumsum(counts) + counts)[source]
                )
                slot = np.random.default_rng([self.seed, shard]).permutation(
                    len(source)
                )
                columns = {
                    "shard": np.full(len(source), shard),
                    "slot": slot,
                    "source_no": source,
                }
                yield pa.record_batch(columns | self.place(source, draw_index))

        return spark.range(self.shard_count()).mapInArrow(
            generate_slots,
            "shard long, slot long, source_no int, epoch long, block long, wanted long",
        )

    def _blocks_of(self, token_counts: np.ndarray) -> np.ndarray:
        return -(-token_counts // self.block_tokens)


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(TokenizedTexts(texts).counts)


def _range_bucket(spark: SparkSession) -> Column:
    """Bucket the seeded sort key into equal ranges to parallelise a large source's prefix sum."""
    n_buckets = _LANES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return shiftright("order", 64 - (n_buckets - 1).bit_length())


def _with_offsets(docs: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Add ``offset``, the number of tokens that precede each document in its source.

    To avoid a join, each bucket gets an extra first row holding the total of all earlier buckets.
    """
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("lane")
    ) - col("words")
    offset_rows = bucket_sizes.select("source_no", "lane", bucket_offset.alias("size"))
    bucket_window = Window.partitionBy("source_no", "lane").orderBy(
        "order", "doc_id", "size"
    )
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        docs.unionByName(offset_rows, allowMissingColumns=True)
        .withColumn("offset", running_total - col("size"))
        .filter(col("order").isNotNull())
    )


def _pack_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per source and block, with its ordered document segments in ``pieces``."""

    def split_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        segments = []
        for row, offset in enumerate(batch["offset"].to_pylist()):
            doc_end = offset + int(words.counts[row])
            shift = int(words.bounds[row]) - offset
            boundaries = [
                offset,
                *range(
                    offset - offset % block_tokens + block_tokens, doc_end, block_tokens
                ),
                doc_end,
            ]
            for start, end in pairwise(boundaries):
                text = words.data[
                    words.starts[start + shift] : words.ends[end + shift - 1]
                ]
                segments.append(
                    (row, *divmod(start, block_tokens), end - start, text.tobytes())
                )
        rows, *numeric_columns, texts = zip(*segments)
        metadata = batch.drop_columns("text").take(pa.array(rows))
        return pa.record_batch(
            [
                *metadata.columns,
                *map(pa.array, numeric_columns),
                pa.array(texts).view(pa.string()),
            ],
            [*metadata.column_names, "block", "position", "tokens", "text"],
        )

    segments = docs.filter("size > 0").select("doc_id", "source_no", "offset", "text")
    segments = map_chunks(
        segments,
        lambda chunks: map(split_documents, chunks),
        f"doc_id {segments.schema['doc_id'].dataType.simpleString()}, source_no int, offset long, "
        "block long, position long, tokens long, text string",
    )
    segment = struct("position", "doc_id", "offset", "tokens", "text")
    return segments.groupBy("source_no", "block").agg(
        sort_array(collect_list(segment)).alias("pieces")
    )


def _materialise_blocks(blocks: DataFrame) -> DataFrame:
    """Build each block's text from ``wanted`` tokens. Only a source's last slot can be truncated."""

    def truncate_segment(segment: Column) -> Column:
        max_tokens = col("wanted") - segment["position"]
        words = F.slice(
            split(segment["text"], r"(?<=\S)(?=\s)"), 1, max_tokens.cast("int")
        )
        truncated = segment.withField("text", array_join(words, "")).withField(
            "tokens", max_tokens
        )
        return when(max_tokens < segment["tokens"], truncated).otherwise(segment)

    segments = F.filter("pieces", lambda segment: segment["position"] < col("wanted"))
    return blocks.withColumn("pieces", transform(segments, truncate_segment)).select(
        "shard",
        "slot",
        "source",
        "epoch",
        "block",
        col("wanted").alias("n_tokens"),
        array_join("pieces.text", "\n\n").alias("text"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("doc_offsets"),
        col("pieces.tokens").alias("doc_tokens"),
    )
