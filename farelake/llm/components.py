"""Distributed union-find over an edge list, using only DataFrame operations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from farelake.concurrency import compute_num_partitions
from farelake.sources.scratch import materialize, materialize_as_parquet

_FEWEST_LINKS_PER_TASK = 100_000
_MOST_LINKS_PER_TASK = 2_000_000


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    normalized = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _hook(links: DataFrame, seed: int, tasks: int) -> DataFrame:
    """Assign each node a ``root``: its lowest-ranked neighbour, or that node's lowest-ranked neighbour if lower still.

    Ranks are random. A node that ranks below all its neighbours is hooked the same way, because keeping it as its
    own root would only halve a star graph.
    """

    def rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    neighbours = links.selectExpr(
        "inline(array(struct(a AS node, b AS near), struct(b AS node, a AS near)))"
    )
    parents = materialize(
        neighbours.groupBy("node")
        .agg(min_by("near", rank("near")).alias("near"))
        .coalesce(tasks)
    )
    root = when(rank("near") < rank("far"), col("near")).otherwise(col("far"))
    roots = parents.join(parents.toDF("near", "far"), "near").select(
        "node", root.alias("root")
    )
    return materialize(roots.coalesce(tasks))


def replace_with_root(table: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are left unchanged."""
    root_mapping = roots.select(
        col("node").alias(column), col("root").alias("new_root")
    )
    return (
        table.join(root_mapping, column, "left")
        .withColumn(column, coalesce("new_root", column))
        .drop("new_root")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return every ``node`` of the integer edge list ``(a, b)`` with the ``root`` that identifies its component.

    Each iteration hooks every node to one within two hops and contracts the edges, until none remain. Random
    ranking keeps the number of iterations logarithmic even for long chains. High-degree nodes are aggregated
    map-side during hooking, and all joins are between materialized tables, so that adaptive query execution can
    split skewed keys across tasks. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    # A checkpoint would retain its plan's size estimate. Joins multiply the estimates, so their digit count would grow
    # fivefold per iteration until the planner ran out of memory. A Parquet table reports its actual size.
    links = materialize_as_parquet(_to_undirected_edges(links), "links")
    root_mappings, max_partitions = [], 1
    for seed in count():
        num_edges = links.count()
        if not num_edges:
            break
        num_partitions = compute_num_partitions(
            links.sparkSession, num_edges, _FEWEST_LINKS_PER_TASK, _MOST_LINKS_PER_TASK
        )
        links = links.coalesce(num_partitions)
        max_partitions = max(max_partitions, num_partitions)
        roots = _hook(links, seed, num_partitions)
        links = materialize_as_parquet(
            _to_undirected_edges(
                replace_with_root(replace_with_root(links, "a", roots), "b", roots)
            ).coalesce(num_partitions),
            "links",
        )
        root_mappings.append(roots)
    if not root_mappings:
        return links.toDF("node", "root")
    roots = root_mappings.pop()
    for previous_roots in reversed(root_mappings):
        roots = replace_with_root(previous_roots, "root", roots)
    return materialize(roots.select("node", "root").coalesce(max_partitions))
