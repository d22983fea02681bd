"""Parent-id hierarchies by pointer jumping: levels, broken chains and subtree totals.

Every node points at its parent. In each round it takes over the pointer of
the node it points at, so pointers reach twice as far as in the round before,
and a chain of n nodes is done after log2(n) rounds, with one join each. No
ancestor/descendant pairs are ever formed, and depth is not capped.

A node whose pointer still finds no end is below or in a cycle as soon as a round
settles no further node: while a chain with an end is left, each round settles
at least one more of its nodes.

Each round is stored in the session's checkpoint folder (read from
``spark.checkpoint.dir``), which cuts lineage and lets a lost executor be
recovered from the saved round instead of recomputing the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.sources.tables import stored

UNKNOWN_PARENT = "unknown_parent"
CYCLE = "cycle"


def _save(df: DataFrame) -> DataFrame:
    return stored(df, "hierarchy")


def _edges(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, up): one row per node. A repeated node is a root if one of its rows has no parent, else below the smallest one."""
    edges = nodes.select(F.col(node).alias("node"), F.col(parent).alias("up")).filter("node is not null")
    return edges.groupBy("node").agg(F.when(F.count("up") == F.count(F.lit(1)), F.min("up")).alias("up"))


def _climb(pointers: DataFrame) -> DataFrame:
    """(node, up, links, ended) with pointers moved on until no more of them reach an end.

    ``up`` lies ``links`` steps above the node. ``ended`` nodes have nothing
    further to climb; all others are left below or in cycles.
    """
    state, left = pointers, None
    while True:
        state = _save(state)
        before, left = left, state.filter("not ended").count()
        if left == 0 or left == before:
            return state
        above = state.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("links").alias("_links"), F.col("ended").alias("_ended"))
        moved = state.filter("not ended").join(above, F.col("up") == F.col("_node")).select(
            "node", F.col("_up").alias("up"), (F.col("links") + F.col("_links")).alias("links"), F.col("_ended").alias("ended"))
        state = state.filter("ended").unionByName(moved)


def hierarchy_ends(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, up, links, ended): where the chain of parents above each node ends.

    For chains that end in a root, ``up`` is null and ``links`` counts the
    nodes up to and including it; for those that end in a parent id without a node, ``up``
    is that id and ``links`` the steps to it. Nodes in or below a cycle are not
    ``ended``.
    """
    edges = _edges(nodes, node, parent)
    known = edges.select(F.col("node").alias("_known"))
    checked = edges.join(known, F.col("up") == F.col("_known"), "left")
    return _climb(checked.select("node", "up", F.lit(1).cast("long").alias("links"), F.col("_known").isNull().alias("ended")))


def hierarchy_levels(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, level)`` for every node reachable from a root (null parent = level 1)."""
    return hierarchy_ends(nodes, node, parent).filter("ended and up is null").select(F.col("node").alias(node), F.col("links").alias("level"))


def outside_hierarchy(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, cause, broken_at, links) for every node that no chain of parents links to a root.

    ``broken_at`` is the parent id without a node, or the smallest node of the
    cycle that the chain runs into; ``links`` counts the steps to that id, or to
    the first node in the cycle, 0 for nodes in it.
    """
    ends = hierarchy_ends(nodes, node, parent)
    unknown = ends.filter("ended and up is not null").select(
        "node", F.lit(UNKNOWN_PARENT).alias("cause"), F.col("up").alias("broken_at"), "links")
    edges = _edges(nodes, node, parent).join(ends.filter("not ended").select("node"), "node", "left_semi")
    # A pointer that reaches further than there are nodes has passed every way into a cycle and gone all around it.
    state = _save(edges.withColumn("least", F.least("node", "up")))
    reach, n = 1, state.count()
    while reach < n:
        above = state.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("least").alias("_least"))
        state = _save(state.join(above, F.col("up") == F.col("_node")).select("node", F.col("_up").alias("up"), F.least("least", "_least").alias("least")))
        reach *= 2
    # So the pointers end on all nodes of the cycles, and on no others.
    inside = state.join(state.select(F.col("up").alias("node")).distinct(), "node", "left_semi").select(F.col("node").alias("_inside"), "least")
    entered = edges.join(inside, F.col("node") == F.col("_inside"), "left").select(
        "node", F.when(F.col("_inside").isNull(), F.col("up")).otherwise(F.col("node")).alias("up"),
        F.col("_inside").isNull().cast("long").alias("links"), F.col("_inside").isNotNull().alias("ended"))
    cyclic = _climb(entered).join(inside, F.col("up") == F.col("_inside")).select(
        "node", F.lit(CYCLE).alias("cause"), F.col("least").alias("broken_at"), "links")
    return unknown.unionByName(cyclic).withColumnRenamed("node", node)


def nearest_above(nodes: DataFrame, node: str, parent: str, wanted: DataFrame) -> DataFrame:
    """(node, above, links) for every node that isn't wanted but has a wanted one above it.

    ``wanted`` has the wanted nodes in a column named like ``node``. ``above``
    is the first of them on the way up, ``links`` steps away.
    """
    wanted = wanted.select(F.col(node).alias("_wanted")).distinct()
    edges = _edges(nodes, node, parent)
    climbing = edges.join(wanted, F.col("node") == F.col("_wanted"), "left_anti")
    # A pointer ends at whatever isn't climbing itself: a wanted node, no node at all or an unknown one.
    checked = climbing.join(climbing.select(F.col("node").alias("_climbing")), F.col("up") == F.col("_climbing"), "left")
    ends = _climb(checked.select("node", "up", F.lit(1).cast("long").alias("links"), F.col("_climbing").isNull().alias("ended")))
    return ends.filter("ended").join(wanted, F.col("up") == F.col("_wanted")).select(F.col("node").alias(node), F.col("up").alias("above"), "links")


def subtree_totals(levels: DataFrame, nodes: DataFrame, node: str, parent: str,
                   own: DataFrame, value: str) -> DataFrame:
    """Totals per reachable node: ``team_size`` and the sum of ``value`` over the subtree.

    ``levels`` is the output of :func:`hierarchy_levels`; ``own`` holds each
    node's own ``value`` (missing nodes count 0). After each round a node has
    the totals of twice as many levels below it: its own, and those of the
    nodes that point at it.
    """
    state = _save(
        _edges(nodes, node, parent).join(levels.select(F.col(node).alias("node")), "node", "left_semi")
        .join(own.select(F.col(node).alias("node"), F.col(value).alias("own")), "node", "left")
        .select("node", "up", F.coalesce("own", F.lit(0)).cast("long").alias("own"), F.lit(1).cast("long").alias("size"))
        .withColumn("total", F.col("own")))
    while not state.filter("up is not null").isEmpty():
        below = state.filter("up is not null").groupBy(F.col("up").alias("_below")).agg(F.sum("size").alias("_size"), F.sum("total").alias("_total"))
        above = state.select(F.col("node").alias("_node"), F.col("up").alias("_up"))
        state = _save(
            state.join(below, F.col("node") == F.col("_below"), "left").join(above, F.col("up") == F.col("_node"), "left")
            .select("node", F.col("_up").alias("up"), "own", (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
                    (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total")))
    return state.select(F.col("node").alias(node), F.col("size").alias("team_size"), F.col("own").alias(f"own_{value}"),
                        F.col("total").alias(f"team_{value}"))
