"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    min_by,
    when,
    xxhash64,
)

from riskloom.sources.scratch import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint in ``edges`` (``node``, ``other``).

    Each iteration relabels every node with the lowest-ranked node among itself and its neighbours,
    then drops the resulting self-loops. Nodes are ranked by hash, so even a long chain shrinks by a
    constant factor per iteration. Each component is identified by one of its nodes.
    """
    mappings = []
    edges = edges.select("node", "other").filter("node != other")
    while not edges.isEmpty():
        endpoints = edges.select(
            explode(array("node", "other")).alias("end"), "node", "other"
        )
        ranks = xxhash64("node"), xxhash64("other")
        min_node = when(ranks[0] < ranks[1], col("node")).otherwise(col("other"))
        mapping = endpoints.groupBy("end").agg(
            min_by(min_node, least(*ranks)).alias("to")
        )
        mapping = cut_lineage(mapping)
        mappings.append(mapping)
        edges = _relabel_nodes(_relabel_nodes(edges, "node", mapping), "other", mapping)
        edges = cut_lineage(edges.filter("node != other"))

    final_mapping = mappings.pop() if mappings else edges.toDF("end", "to")
    for mapping in reversed(mappings):
        final_mapping = _relabel_nodes(mapping, "to", final_mapping)
    return final_mapping.select(col("end").alias("node"), col("to").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(col("end").alias(column), col("to").alias("new_name"))
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).drop("new_name")
