"""Distributed union-find over an edge table, using only DataFrame operations.

Each round assigns every component its first-ranked neighbour as a parent, then contracts the edges to connect the
merged components. Self-loops are dropped, so the table shrinks until it is empty. The first round ranks by node id,
which collapses a star graph immediately. Later rounds use a new random order, which shrinks even a long chain by a
constant factor per round (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lapframe.llm.corpus import stage
from lapframe.operators.joins import lookup_join

# Once contraction leaves at most this many edges, the remaining rounds run in one partition to avoid shuffle overhead.
MAX_LOCAL_EDGES = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another node and its ``component``, identified by one of its member nodes.

    ``edges`` has the 64-bit columns ``left`` and ``right``. Direction, duplicate edges and self-loops are ignored.
    """
    edges = stage(edges.filter(col("left") != col("right")).select("left", "right"))
    parents_by_round = []
    while edge_count := edges.count():
        is_small = bool(parents_by_round) and edge_count <= MAX_LOCAL_EDGES
        edges = edges.coalesce(1) if is_small else edges
        parents = stage(_select_parents(edges, len(parents_by_round)))
        parents_by_round.append(broadcast(parents) if is_small else parents)
        edges = stage(_contract_edges(edges, parents_by_round[-1]))
    if not parents_by_round:
        return edges.toDF("node", "component")
    # Compress paths backwards from the last (smallest) round, so the large first round is joined only once.
    roots = reduce(
        lambda acc, round_parents: map_to_components(round_parents, "component", acc),
        reversed(parents_by_round),
    )
    return stage(roots) if len(parents_by_round) > 1 else roots


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its component id, leaving unmatched nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    return (
        lookup_join(df, mapping, [column])
        .withColumn(column, coalesce("new_name", column))
        .select(df.columns)
    )


def _select_parents(edges: DataFrame, round_number: int) -> DataFrame:
    left_rank, right_rank = (
        xxhash64(side, lit(round_number)) if round_number else col(side)
        for side in ("left", "right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        when(left_rank < right_rank, col("left"))
        .otherwise(col("right"))
        .alias("parent"),
        least(left_rank, right_rank).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        min_by("parent", "priority").alias("component")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    contracted = map_to_components(
        map_to_components(edges, "left", parents), "right", parents
    ).filter(col("left") != col("right"))
    return contracted.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()
