"""Near-duplicate documents by SimHash, found with vantage-point trees.

A fingerprint has 64 bits. Two that differ in at most ``max_distance`` bits
differ in at most half as many (rounded down) in one of their two 32-bit
halves, so each half gets a tree of its own that is searched with the smaller
radius. A tree splits by the distance to a vantage point; by the triangle
inequality a search only has to enter both sides where the distance comes
within the radius of the split. (One tree over all 64 bits would have to enter
both sides for most fingerprints, as their distances crowd around 32.)

The leaves are the shards: a fingerprint is at home in one leaf per tree and
visits the leaves that its search ball overlaps. Each leaf compares its own
members with all its visitors over the full 64 bits and returns links that
connect what is linked there, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from skuflow.llm.words import encoded
from skuflow.operators.components import connected_components
from skuflow.session import Workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints that a leaf should hold, and how many are sampled for each leaf to choose the splits.
LEAF_SIZE = 1000
SAMPLE_PER_LEAF = 16
MAX_SAMPLE = 200_000
HALVES = (0, 32)
HALF_MASK = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is set where it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array(
        [xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], "<u8"
    )
    count = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)]
        count += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = count * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of whole texts as a signed 64-bit number; texts without words have fingerprint zero."""

    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in encoded(texts)], np.uint64)
        return pd.Series(found.view(np.int64))

    return F.pandas_udf(of_batch, LongType())(text)


@dataclass(frozen=True)
class VantageTree:
    """A tree over 32-bit codes as arrays: inner node i has children 2i + 1 (within the radius) and 2i + 2."""

    points: np.ndarray
    radii: np.ndarray

    def leaves(self, codes: np.ndarray, tolerance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position of the code, leaf) for every leaf with something within ``tolerance`` of a code."""
        who, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for _ in range(int(np.log2(len(self.points) + 1))):
            d = np.bitwise_count(codes[who] ^ self.points[node]).astype(np.int64)
            near, far = d - tolerance <= self.radii[node], d + tolerance > self.radii[node]
            who, node = np.concatenate([who[near], who[far]]), np.concatenate([2 * node[near] + 1, 2 * node[far] + 2])
        return who, node


def grow_tree(sample: np.ndarray, depth: int) -> VantageTree:
    """Split a sample of codes ``depth`` times, each time into halves as equal as whole distances allow."""
    points, radii = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 32)
    held = {0: sample}
    for node in range(2**depth - 1):
        codes = held.pop(node)
        if len(codes):
            points[node] = codes[len(codes) // 2]
            d = np.bitwise_count(codes ^ points[node]).astype(np.int64)
            within = np.searchsorted(np.sort(d), np.arange(33), "right")
            radii[node] = np.argmin(np.abs(within - len(codes) / 2))
            near = d <= radii[node]
            held[2 * node + 1], held[2 * node + 2] = codes[near], codes[~near]
        else:
            held[2 * node + 1] = held[2 * node + 2] = codes
    return VantageTree(points, radii)


def _links_in_leaf(own: np.ndarray, visitors: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of visitors and, for each, a visitor that it is connected to, of equal or lesser position.

    ``own`` holds positions of the leaf's members among the visitors.
    """
    label = np.arange(len(visitors))
    for part in np.split(own, range(64, len(own), 64)):
        near = np.bitwise_count(visitors[part, None] ^ visitors[None, :]) <= distance
        for row in np.flatnonzero(near.sum(1) > 1):
            met = label[near[row]]
            if (met != met[0]).any():
                label[np.isin(label, met)] = met.min()
    linked = label != np.arange(len(visitors))
    return np.flatnonzero(linked), label[linked]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links ``src``, ``dst`` that connect all distinct fingerprints (column ``fp``) within the distance."""
    total = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / leaf_size))))
    wanted = min(MAX_SAMPLE, SAMPLE_PER_LEAF * 2**depth)
    share = min(1.0, wanted / max(total, 1))
    chosen = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = chosen.toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    trees = [grow_tree(sample >> np.uint64(shift) & HALF_MASK, depth) for shift in HALVES]
    tolerance = max_distance // 2

    def to_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64)
            for number, (shift, tree) in enumerate(zip(HALVES, trees)):
                codes = fp.view(np.uint64) >> np.uint64(shift) & HALF_MASK
                who, leaf = tree.leaves(codes, tolerance)
                one_each, home = tree.leaves(codes, 0)
                at_home = np.empty(len(fp), np.int64)
                at_home[one_each] = home
                yield pd.DataFrame({"leaf": leaf * 2 + number, "fp": fp[who], "own": at_home[who] == leaf})

    def link(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("fp")
        fp = leaf["fp"].to_numpy(np.int64)
        src, dst = _links_in_leaf(np.flatnonzero(leaf["own"]), fp.view(np.uint64), max_distance)
        return pd.DataFrame({"src": fp[src], "dst": fp[dst]})

    placed = prints.select("fp").mapInPandas(to_leaves, "leaf long, fp long, own boolean")
    return placed.groupBy("leaf").applyInPandas(link, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to all documents.

    Texts are compared by their words, A to Z as a to z; a missing text counts
    as empty, and all texts without words share fingerprint zero. Two documents
    are linked when their fingerprints differ in at most ``max_distance`` bits;
    the component is the least ``doc_id`` that can be reached over links, the
    document's own included. Repeated rows are kept. Columns named like the two
    new ones are replaced.
    """
    work = Workspace(docs.sparkSession, "near_duplicates")
    printed = work.table(
        docs.drop("fingerprint", "component_id").withColumn("_fp", simhash(F.col("text"), shingle_words)), "printed"
    )
    prints = work.table(
        printed.groupBy(F.col("_fp").alias("fp")).agg(F.min("doc_id").alias("first_id")), "prints"
    )
    members = connected_components(fingerprint_links(prints, max_distance))
    grouped = prints.join(members, prints["fp"] == members["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = work.table(
        grouped.join(least, "component").select(F.col("fp").alias("_fp"), "component_id"), "groups"
    )
    return (
        printed.join(groups, "_fp")
        .withColumn("fingerprint", F.lower(F.lpad(F.hex("_fp"), 16, "0")))
        .drop("_fp")
    )
