"""Graph algorithms implemented as iterative joins on edges with ``source`` and ``target`` columns.

Both algorithms take a number of iterations logarithmic in the longest path length, and materialise
each iteration to the shared scratch directory.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rostermark.operators.joins import join_summary
from rostermark.sources.scratch import materialise_to_scratch

_EDGE_COLUMNS = ("source", "target")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (``hub``): the node with the lowest hash among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("hub"))
            for endpoint in _EDGE_COLUMNS
        )
    )
    endpoints = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"), min_endpoint.alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["hub"].alias("hub"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        edges = (
            join_summary(
                edges, representatives.toDF(endpoint, "hub"), [endpoint], "inner"
            )
            .drop(endpoint)
            .withColumnRenamed("hub", endpoint)
        )
    non_loop_edges = edges.where(col("source") != col("target"))
    return (
        non_loop_edges.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component`` (smallest node ID) and component ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a representative
    chosen by hash, which shrinks the graph by a constant factor per iteration regardless of topology.
    """
    edges = materialise_to_scratch(edges.select(*_EDGE_COLUMNS), "edges")
    contractions = []
    for seed in count():
        contractions.append(_select_representatives(edges, seed))
        edges = materialise_to_scratch(
            _contract_edges(edges, contractions[-1]), "edges"
        )
        if edges.isEmpty():
            break

    roots = contractions.pop()
    for representatives in reversed(contractions):
        joined_df = join_summary(representatives, roots.toDF("hub", "root"), ["hub"])
        roots = joined_df.select("node", coalesce("root", "hub").alias("hub"))
    roots = materialise_to_scratch(roots, "components")
    components = roots.groupBy("hub").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summary(roots, components, ["hub"], "inner").drop("hub")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length (``steps``) for each pair of distinct nodes connected by a directed path.

    Each iteration extends the longest known paths with all known paths, doubling the maximum length covered.
    """
    endpoints_differ = col("source") != col("target")
    paths = materialise_to_scratch(
        edges.where(endpoints_differ)
        .select(*_EDGE_COLUMNS, lit(1).alias("steps"))
        .distinct(),
        "paths",
    )
    max_length = 1
    while not (frontier := paths.where(col("steps") == max_length)).isEmpty():
        joined_paths = frontier.toDF("source", "via", "covered").join(
            paths.toDF("via", "target", "steps"), "via"
        )
        extended_paths = joined_paths.where(endpoints_differ).select(
            *_EDGE_COLUMNS, (col("steps") + max_length).alias("steps")
        )
        min_distances = (
            paths.unionByName(extended_paths)
            .groupBy(*_EDGE_COLUMNS)
            .agg(F.min("steps").alias("steps"))
        )
        paths = materialise_to_scratch(min_distances, "paths")
        max_length *= 2
    return paths
