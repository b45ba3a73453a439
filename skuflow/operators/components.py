"""Connected components of an undirected graph by repeated contraction.

Each round points every node at its least neighbour, follows those pointers to
their ends, and replaces the graph by the one between the ends. A node that is
not the least of its neighbourhood disappears, so the graph shrinks by a
factor per round whatever its shape; a chain in ascending order takes one
round. There is no limit on rounds: the loop ends when no edge is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.session import Workspace


def _follow_to_ends(work: Workspace, pointers: DataFrame) -> DataFrame:
    """Replace each node's pointer by the last node of its chain.

    Pointers only lead to lesser nodes, so chains end; each step doubles the
    distance covered.
    """
    while True:
        ends = pointers.select(F.col("node").alias("_via"), F.col("label").alias("_end"))
        moved = work.table(
            pointers.join(ends, F.col("label") == F.col("_via")).select(
                "node", F.col("_end").alias("label"), (F.col("_end") != F.col("label")).alias("_moved")
            ),
            "pointers",
        )
        work.drop(pointers)
        pointers = moved
        if moved.where("_moved").isEmpty():
            return pointers


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node``, ``component``.

    ``edges`` has the columns ``src`` and ``dst`` of one orderable type; edges
    may repeat, run either way or join a node to itself (which gives that node
    a row of its own), and edges with a null end are ignored. The component is
    the least node that can be reached, so a table without edges gives a table
    without rows.
    """
    work = Workspace(edges.sparkSession, "components")
    graph = work.table(
        edges.where("src IS NOT NULL AND dst IS NOT NULL")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "edges",
    )
    rounds = []
    while True:
        both = graph.unionByName(graph.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_least"))
        pointers = _follow_to_ends(
            work,
            work.table(least.select("node", F.least("node", "_least").alias("label")), "pointers"),
        )
        rounds.append(pointers)
        a = pointers.select(F.col("node").alias("src"), F.col("label").alias("_a"))
        b = pointers.select(F.col("node").alias("dst"), F.col("label").alias("_b"))
        contracted = work.table(
            graph.join(a, "src")
            .join(b, "dst")
            .where("_a != _b")
            .select(F.greatest("_a", "_b").alias("src"), F.least("_a", "_b").alias("dst"))
            .distinct(),
            "edges",
        )
        work.drop(graph)
        graph = contracted
        if graph.isEmpty():
            break
    # The tables shrink from round to round, so composing them from the last
    # to the first joins each round with one smaller than itself.
    labels = rounds.pop().select("node", F.col("label").alias("component"))
    while rounds:
        later = labels.select(F.col("node").alias("label"), F.col("component").alias("_later"))
        labels = (
            rounds.pop()
            .join(later, "label", "left")
            .select("node", F.coalesce("_later", "label").alias("component"))
        )
    return labels
