"""Fixity audit of web archive replicas with Merkle trees.

Each record of an archive file is hashed. The digests of the records that begin
in one range of offsets, in order and with their offsets, are hashed to a leaf;
neighbouring nodes are hashed to a node of the next level, up to a root per
file. Files are joined by a hash of their names, up to one root per replica.

Two replicas are compared from their roots down. Only nodes whose parents
differ are looked at, so an audit of sound replicas compares two rows, and one
of damaged replicas the branches that lead to the damage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.session import Workspace

RANGE_BYTES = 1 << 20
#: Ranges to a node of the next level, as a power of two, and such levels; what lies further on in a file has a node of its own.
FANOUT_BITS = 8
FILE_LEVELS = 2
NAME_GROUPS = 4096


def _node(level: int, file: Column, number: Column) -> Column:
    return F.concat_ws(" ", F.lit(level), number, file)


def _hash_children(order: str) -> Column:
    """SHA-256 over a group's rows (order, digest), sorted."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("digest").alias("d"))))
    return F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(" ", r["o"], r["d"])), "\n").cast("binary"), 256)


class ReplicaTree:
    """Record digests and tree nodes of one replica, written as tables.

    ``records`` has ``file``, ``offset`` (bytes from the start of the file) and
    ``payload`` (the record's bytes, or null). Other columns are ignored. A
    missing payload differs from an empty one, and several records at one place
    are one entry. Records without a file or an offset form a place of their own.
    """

    def __init__(self, records: DataFrame):
        work = Workspace(records.sparkSession, "fixity")
        hashed = records.select(
            F.col("file").cast("string").alias("file"),
            F.col("offset").cast("long").alias("offset"),
            F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("none")).alias("digest"),
        )
        # Copies are counted first, so any number of them is one row.
        counted = hashed.groupBy("file", "offset", "digest").agg(F.count(F.lit(1)).alias("copies"))
        name, number = F.coalesce("file", F.lit("")), F.floor(F.coalesce("offset", F.lit(-1)) / RANGE_BYTES).cast("long")
        self.records = work.table(
            counted.select(
                "file", "offset", F.concat_ws("*", "digest", "copies").alias("digest"), _node(0, name, number).alias("up")
            ),
            "records",
        )
        places = self.records.groupBy(name.alias("name"), number.alias("number"))
        nodes = places.agg(_hash_children("offset").alias("digest"))
        self.levels = []
        for level in range(FILE_LEVELS + 1):
            up = F.shiftright("number", FANOUT_BITS)
            parent = _node(level + 1, F.col("name"), up) if level < FILE_LEVELS else _name_group(F.col("name"))
            own = nodes.withColumn("node", _node(level, F.col("name"), F.col("number"))).withColumn("up", parent)
            self.levels.append(work.table(own, "nodes"))
            nodes = self.levels[-1].groupBy("name", up.alias("number")).agg(_hash_children("number").alias("digest"))
        files = self.levels[-1].groupBy(F.col("up").alias("node")).agg(_hash_children("node").alias("digest"))
        self.levels.append(work.table(files.withColumn("up", F.lit("root")), "names"))
        root = self.levels[-1].agg(_hash_children("node").alias("digest"))
        self.levels.append(work.table(root.select(F.lit("root").alias("node"), "digest", F.lit("").alias("up")), "root"))


def _name_group(name: Column) -> Column:
    return F.concat_ws(" ", F.lit("files"), F.pmod(F.xxhash64(name), F.lit(NAME_GROUPS)))


def _below(level: DataFrame, suspects: DataFrame | None) -> DataFrame:
    if suspects is None:
        return level
    return level.join(suspects.select(F.col("node").alias("up")), "up", "left_semi")


def audit(replica: ReplicaTree, other: ReplicaTree) -> DataFrame:
    """Places where two replicas differ: ``file``, ``offset`` and ``finding``.

    The finding is ``changed`` where both have other records at the place, ``lost``
    where only the first replica has one, ``extra`` where only the second has.
    Equal replicas give no rows.
    """
    work = Workspace(replica.records.sparkSession, "audit")
    suspects = None
    for own, others in zip(reversed(replica.levels), reversed(other.levels)):
        mine = _below(own, suspects).select("node", F.col("digest").alias("_a"))
        theirs = _below(others, suspects).select("node", F.col("digest").alias("_b"))
        suspects = work.table(mine.join(theirs, "node", "full").where("NOT _a <=> _b").select("node"), "suspects")

    def places(tree: ReplicaTree, name: str) -> DataFrame:
        digests = F.array_sort(F.collect_list("digest"))
        return _below(tree.records, suspects).groupBy("file", "offset").agg(digests.alias(name))

    mine, theirs = places(replica, "_a").alias("a"), places(other, "_b").alias("b")
    same_place = F.expr("a.file <=> b.file AND a.offset <=> b.offset")
    finding = F.when(F.col("_b").isNull(), "lost").when(F.col("_a").isNull(), "extra").otherwise("changed")
    return (
        mine.join(theirs, same_place, "full")
        .where("NOT _a <=> _b")
        .select(
            F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.offset", "b.offset").alias("offset"), finding.alias("finding")
        )
    )
