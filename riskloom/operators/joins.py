"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline, struct

from riskloom.sources.scratch import cut_lineage

SALT_COUNT = 1024
MAX_BROADCAST_GROUPS = 100_000


def prepare_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key when the other side may be skewed.

    Adaptive query execution (AQE) splits a skewed partition only when both join inputs come directly
    from a shuffle, but an aggregate would reuse its existing partitioning. A generator hides that
    partitioning from Spark, and the join's own shuffle is the only one added.
    """
    return aggregated.select(inline(array(struct("*"))))


def prepare_hash_join(keys_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on distinct keys to avoid sorting the much larger side.

    Each task builds a hash table from its partition of the keys. The hint would also prevent a
    broadcast join, so it is skipped when the keys fit within the auto-broadcast threshold.
    """
    estimated_bytes = (
        keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    can_broadcast = (
        estimated_bytes <= keys_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return keys_df if can_broadcast else keys_df.hint("shuffle_hash")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left-join ``df`` to a ``lookup_df`` with unique keys, using salting to handle skew.

    Input rows are salted by a hash of their contents. Each lookup row is replicated only to the
    salts that reference it, so neither side is fully replicated, and Spark can broadcast a small key
    set instead of shuffling the lookup table. Identical input rows share a salt; adaptive query
    execution handles that remaining skew.

    ``transform`` may add columns to the matched lookup rows before the final join. Its work is not
    repeated for each input row, and columns that only it needs are not shuffled again.
    """
    salted = df.withColumn("_salt", expr(f"pmod(xxhash64(*), {SALT_COUNT})"))
    matches = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    if transform:
        matches = transform(matches)
    return salted.join(matches, [*join_keys, "_salt"], "left").drop("_salt")


def join_group_stats(
    df: DataFrame,
    group_stats: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Left-join ``df`` to ``group_stats``, which has one narrow row per group.

    Counts the groups first, then uses a broadcast join for up to ``max_broadcast_groups`` and a
    salted lookup otherwise. The join is null-safe.
    """
    group_key = struct(*join_keys)
    group_stats = cut_lineage(
        group_stats.withColumn("_group", group_key).drop(*join_keys)
    )
    df = df.withColumn("_group", group_key)
    if group_stats.count() <= max_broadcast_groups:
        return df.join(broadcast(group_stats), "_group", "left").drop("_group")
    return salted_lookup(df, group_stats, ["_group"]).drop("_group")
