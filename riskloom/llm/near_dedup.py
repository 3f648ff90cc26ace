"""Group near-duplicate documents using MinHash LSH and exact Jaccard similarity.

1. Collapse documents with the same shingle set into one node, so exact duplicates add no work.
2. Assign each node to one bucket per band of its one-permutation signature.
3. Build a star graph around each bucket's most representative node: one candidate edge per member.
4. Partition each star's texts into bounded blocks and verify its edges on the full shingle sets.
5. A member that does not match the centre may still match another member. Use it as the centre of
   a new star, first in its own block and then in the others, so that no link within a bucket is
   missed. Emit only links that merge two groups.
6. If a star has thousands of unmatched members, such as pages with shared boilerplate, first
   rebucket its members by their rarest shingles. This splits the star without losing links.
7. Compute the groups as the connected components of the verified links.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
)

from riskloom.llm.components import connected_components
from riskloom.llm.documents import join_on_doc_key, keyed_rows, keyed_texts
from riskloom.llm.expressions import indices
from riskloom.llm.minhash import OnePermutationHasher, compute_band_keys, shingle_sets
from riskloom.llm.words import apply_text_udf
from riskloom.operators.joins import prepare_skew_join
from riskloom.sources.scratch import cut_lineage

# Every member of a block may need probing, so blocks of short texts also need a row limit.
_MAX_BLOCK_MEMBERS = 256
_LINK_SCHEMA = "centre long, node long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings.

    Documents are linked if their sets of ``shingle_words``-word shingles (split on whitespace,
    ASCII-lowercased) have a Jaccard similarity of at least ``percent``. With the default bands, the
    LSH false negative rate is 1 in 190,000 at exactly 80% similarity and 1 in 170 million at 85%.
    ``block_bytes`` is the approximate amount of a star's text that one task holds at a time. If a
    star's unmatched members exceed ``max_stray_blocks`` blocks, rebucketing is cheaper than search.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    block_bytes: int = 1 << 20
    max_stray_blocks: int = 8


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    ``component_id`` is the smallest id in the row's connected component; it is null only if every
    id in the group is null. ``is_first`` marks the group's first document, including any duplicate
    rows of it. A text with no words has no shingles and is never linked.
    """
    return _assign_groups(docs, config).select(
        col("doc_key.doc_id").alias("doc_id"),
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("doc_key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, the first document, for each group from ``find_near_duplicate_groups``."""
    doc_counts = _assign_groups(docs, config).groupBy("doc_key", "first").count()
    duplicates = cut_lineage(doc_counts.filter("doc_key != first OR count > 1"))
    rows = keyed_rows(docs)
    deduplicated = join_on_doc_key(rows, duplicates.select("doc_key"), "left_anti")
    repeated_keys = duplicates.filter("doc_key = first").select("doc_key")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_on_doc_key(rows, repeated_keys, "left_semi").dropDuplicates(
                ["doc_key"]
            )
        )
    return deduplicated.select("row.*")


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and its group's ``first`` document key."""
    texts = keyed_texts(docs)
    sketches = cut_lineage(_compute_sketches(texts, config))
    nodes = cut_lineage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(struct("doc_key", "bytes", "buckets")).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )
    edges = build_star_edges(nodes.select("node", explode("buckets").alias("bucket")))
    stars = cut_lineage(edges.join(nodes.select("node", "doc_key", "bytes"), "node"))
    node_texts = join_on_doc_key(
        texts, stars.select("doc_key", "node").distinct(), "inner"
    )
    node_texts = cut_lineage(node_texts.select("node", "text").dropDuplicates(["node"]))
    links = _verify_candidate_links(stars.drop("doc_key"), node_texts, config)

    components = cut_lineage(
        connected_components(links).join(nodes.select("node", "doc_key"), "node")
    )
    first_by_component = components.groupBy("component").agg(
        F.min("doc_key").alias("first")
    )
    first_by_node = components.join(
        prepare_skew_join(first_by_component), "component"
    ).select("node", "first")
    first_by_digest = nodes.join(first_by_node, "node", "left").select(
        "digest", coalesce("first", "doc_key").alias("first")
    )
    return sketches.join(first_by_digest, "digest", "left").select(
        "doc_key", "n_shingles", coalesce("first", "doc_key").alias("first")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and LSH bucket per band."""
    hasher = OnePermutationHasher(config.bands * config.band_rows)

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        sets = shingle_sets(chunk, config.shingle_words)
        keys = compute_band_keys(
            np.stack([hasher.signature(hashes) for hashes in sets]), config.bands
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, sets), pa.int64()),
                pa.array(xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets),
                pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * config.bands, keys.ravel()
                ),
            ],
            ["n_shingles", "digest", "buckets"],
        )

    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = apply_text_udf(sketch_chunk, sketch_schema, col("text"))
    return texts.select(
        "doc_key", octet_length("text").alias("bytes"), sketch.alias("sketch")
    ).select("doc_key", "bytes", "sketch.*")


def build_star_edges(members: DataFrame) -> DataFrame:
    """Return a ``(centre, node)`` edge per member of a shared ``bucket``, including self-loops.

    The centre is the member with the largest total bucket size. Among edited copies, this is the
    text closest to the original, so most edges pass verification and the bands yield the same star.
    """
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    candidates = cut_lineage(
        members.join(prepare_skew_join(bucket_sizes).hint("shuffle_hash"), "bucket")
    )
    node_scores = candidates.groupBy("node").agg(F.sum("count").alias("company"))
    centres = (
        candidates.join(node_scores, "node")
        .groupBy("bucket")
        .agg(F.max(struct("company", "node"))["node"].alias("centre"))
    )
    return (
        candidates.join(prepare_skew_join(centres), "bucket")
        .select("centre", "node")
        .distinct()
    )


def _verify_candidate_links(
    stars: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
    may_rebucket: bool = True,
) -> DataFrame:
    """Return links connecting the nodes in each star that meet the similarity threshold."""

    def compare_tiles(tiles: DataFrame, *keys: str) -> DataFrame:
        def find_links(tile: pa.Table) -> pa.Table:
            return _find_tile_links(tile, config)

        rows = tiles.select(*keys, "node", "is_probe").join(node_texts, "node")
        return cut_lineage(rows.groupBy(*keys).applyInArrow(find_links, _LINK_SCHEMA))

    members = cut_lineage(
        _assign_blocks(stars.filter("node != centre"), config.block_bytes)
    )
    centres = members.select("centre", "block", col("centre").alias("node")).distinct()
    results = compare_tiles(_build_tiles(centres, members), "centre", "block")
    links = results.filter("other IS NOT NULL")

    multi_block_members = members.filter("n_blocks > 1")
    unmatched = multi_block_members.join(
        results.filter("other IS NULL"), ["centre", "node"], "left_semi"
    )
    unmatched = _assign_blocks(
        unmatched.select("centre", "node", "bytes"), config.block_bytes
    )
    unmatched = cut_lineage(
        unmatched.withColumnsRenamed({"block": "party", "n_blocks": "n_parties"})
    )
    is_oversized = col("n_parties") > config.max_stray_blocks
    if may_rebucket and not unmatched.filter(is_oversized).isEmpty():
        oversized_stars = unmatched.filter(is_oversized).select("centre").distinct()
        members_to_rebucket = multi_block_members.join(
            prepare_skew_join(oversized_stars), "centre"
        )
        texts = cut_lineage(node_texts.join(members_to_rebucket, "node", "left_semi"))
        edges = build_star_edges(cut_lineage(_prefix_filter_buckets(texts, config)))
        rebucketed_stars = edges.join(
            texts.select("node", octet_length("text").alias("bytes")), "node"
        )
        links = links.union(
            _verify_candidate_links(rebucketed_stars, texts, config, may_rebucket=False)
        )
        unmatched = unmatched.filter(~is_oversized)
    if unmatched.isEmpty():
        return links
    probes = _replicate_across_blocks(
        unmatched, multi_block_members, "n_blocks", "block"
    )
    candidates = _replicate_across_blocks(
        multi_block_members, unmatched, "n_parties", "party"
    )
    return links.union(
        compare_tiles(_build_tiles(probes, candidates), "centre", "block", "party")
    )


def _prefix_filter_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a ``bucket`` for each of a ``node``'s rarest shingles (prefix filtering).

    Each text drops its ``k - 1`` most frequent shingles, where ``k`` is the minimum overlap needed
    for a match. Two similar texts therefore both retain their rarest shared shingle.
    """

    def compute_shingles(chunk: pa.Array) -> pa.Array:
        sets = shingle_sets(chunk, config.shingle_words)
        return pa.array([hashes.view(np.int64) for hashes in sets])

    shingles = apply_text_udf(compute_shingles, "array<long>", col("text"))
    sets = cut_lineage(texts.select("node", shingles.alias("set")))
    node_shingles = sets.select(
        "node", size("set").alias("size"), explode("set").alias("bucket")
    )
    doc_freqs = node_shingles.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    return (
        node_shingles.join(prepare_skew_join(doc_freqs), "bucket")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(f"100L * rank >= {config.percent}L * size")
        .select("node", "bucket")
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each star's members into ``n_blocks`` blocks, sized by bytes and row count."""
    estimated_blocks = greatest(
        F.sum("bytes") / block_bytes, count("*") / _MAX_BLOCK_MEMBERS
    )
    n_blocks = least(ceil(estimated_blocks), count("*")).cast("int")
    block_counts = members.groupBy("centre").agg(n_blocks.alias("n_blocks"))
    return members.join(prepare_skew_join(block_counts), "centre").withColumn(
        "block", pmod(F.hash("node"), col("n_blocks"))
    )


def _replicate_across_blocks(
    df: DataFrame, other_df: DataFrame, count_col: str, block_col: str
) -> DataFrame:
    """Replicate each row once per block of the same star in ``other_df``."""
    block_counts = prepare_skew_join(other_df.select("centre", count_col).distinct())
    return df.join(block_counts, "centre").withColumn(
        block_col, explode(indices(col(count_col)))
    )


def _build_tiles(probes: DataFrame, members: DataFrame) -> DataFrame:
    return probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )


def _find_tile_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare a tile's probes with its other texts and return the links that merge groups.

    When the probe is the star's centre, members that do not match it are also used as probes. Any
    that remain outside the centre's group are unmatched and are returned with a null ``other``.
    """
    nodes = tile["node"].to_numpy()
    centre = tile["centre"][0].as_py()
    sets = shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    starts = np.cumsum(sizes) - sizes
    shingles = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(shingles)
    # A text with too many unshared shingles cannot reach the threshold with any other text.
    shared_counts = np.add.reduceat(doc_freqs[shingles] > 1, starts, dtype=np.int64)
    is_candidate = 100 * shared_counts >= config.percent * sizes
    groups, links = np.arange(len(nodes)), []

    def probe(i: int) -> None:
        if not is_candidate[i]:
            return
        in_probe = np.zeros(len(doc_freqs), bool)
        in_probe[shingles[starts[i] : starts[i] + sizes[i]]] = True
        overlap = np.add.reduceat(in_probe[shingles], starts, dtype=np.int64)
        is_similar = 100 * overlap >= config.percent * (sizes + sizes[i] - overlap)
        matches = np.flatnonzero(is_similar & (groups != groups[i]))
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        links.extend((nodes[i], other) for other in nodes[matches[first_indices]])
        groups[np.isin(groups, matched_groups)] = groups[i]

    for i in np.flatnonzero(tile["is_probe"].to_numpy()):
        probe(i)
        if nodes[i] == centre:
            for unmatched_index in np.flatnonzero(groups != groups[i]):
                probe(unmatched_index)
            links.extend((node, None) for node in nodes[groups != groups[i]])
    columns = [
        [centre] * len(links),
        [link[0] for link in links],
        [link[1] for link in links],
    ]
    return pa.table(
        [pa.array(ids, pa.int64()) for ids in columns], ["centre", "node", "other"]
    )
