"""Hard negatives: vectors of another label that score almost as high as an anchor's own.

Every anchor is compared with every vector, in blocks, but most pairs are ruled
out without scoring them. A vector is cut into segments, and each segment is
summed up by its mean and its deviation. For two vectors, the product of the
means, plus or minus the product of the deviations, bounds what a segment adds
to their score (Cauchy-Schwarz); the sum over segments bounds the score. Pairs
that may still matter are bounded again with finer segments, and what is left
is scored exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.llm.integer_vectors import exact_products, is_finite, scaled_integers
from skuflow.session import Workspace, shuffle_partitions

SCALE = 256
#: Segments of a vector, level by level.
SEGMENTS = (4, 16)
#: A task compares at most about so many vectors with so many anchors.
SHARD_VECTORS = 1 << 17
BLOCK_ANCHORS = 1 << 15
TILE_VECTORS, TILE_ANCHORS = 4096, 256
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Summarised:
    """Integer vectors with the means and deviations of their segments."""

    def __init__(self, vectors: np.ndarray, summaries: list[tuple[np.ndarray, np.ndarray]] | None = None):
        self.vectors = vectors
        self.summaries = summaries or [self._summary(n) for n in SEGMENTS if n <= vectors.shape[1]]

    def _summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean and deviation of each segment, both times the root of its length."""
        edges = np.arange(segments + 1) * self.vectors.shape[1] // segments
        x = self.vectors.astype(np.float64)
        mean = np.add.reduceat(x, edges[:-1], axis=1) / np.sqrt(np.diff(edges))
        square = np.add.reduceat(x * x, edges[:-1], axis=1)
        return mean, np.sqrt(np.maximum(square - mean * mean, 0))

    def __getitem__(self, rows) -> Summarised:
        return Summarised(self.vectors[rows], [(mean[rows], deviation[rows]) for mean, deviation in self.summaries])

    def may_score(self, others: Summarised, low: np.ndarray, high: np.ndarray, open_pairs: np.ndarray) -> np.ndarray:
        """Which open pairs may score from ``low`` to ``high``, by ever finer segments."""
        for (mean, deviation), (other_mean, other_deviation) in zip(self.summaries, others.summaries):
            middle, spread = mean @ other_mean.T, deviation @ other_deviation.T
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-3  # rounding of the bounds themselves
            open_pairs = open_pairs & (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
            if not open_pairs.any():
                break
        return open_pairs

    def scores(self, others: Summarised, pairs: np.ndarray) -> np.ndarray:
        """Exact scores of the marked pairs, ``LEAST`` elsewhere."""
        out = np.full(pairs.shape, LEAST)
        rows, columns = np.flatnonzero(pairs.any(1)), np.flatnonzero(pairs.any(0))
        found = exact_products(self.vectors[rows], others.vectors[columns])
        out[np.ix_(rows, columns)] = np.where(pairs[np.ix_(rows, columns)], found, LEAST)
        return out


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's ``k`` highest scores, ties by lesser id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group, "left") < k]


def best_in_windows(
    anchors: Summarised,
    vectors: Summarised,
    ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    allowed: Callable[[slice, slice], np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and each of its score windows, the ``k`` best allowed vectors in the window.

    Returns anchor, window, id and score of each. The worst of a full window's
    best raises the window's lower end for the vectors that follow.
    """
    windows = low.shape[1]
    found = []
    for a in range(0, len(low), TILE_ANCHORS):
        rows = slice(a, a + TILE_ANCHORS)
        own, floor, top = anchors[rows], low[rows].copy(), high[rows]
        group, score, near = np.zeros((3, 0), np.int64)
        for v in range(0, len(ids), TILE_VECTORS):
            tile = slice(v, v + TILE_VECTORS)
            others = vectors[tile]
            pairs = own.may_score(others, floor.min(1), top.max(1), allowed(rows, tile))
            if not pairs.any():
                continue
            scores = own.scores(others, pairs)
            for w in range(windows):
                inside = np.where((scores >= floor[:, w, None]) & (scores <= top[:, w, None]), scores, LEAST)
                if k < inside.shape[1]:
                    last = np.partition(inside, -k, axis=1)[:, -k]
                    inside[inside < last[:, None]] = LEAST
                anchor, vector = np.nonzero(inside != LEAST)
                group = np.concatenate([group, anchor * windows + w])
                score = np.concatenate([score, inside[anchor, vector]])
                near = np.concatenate([near, ids[tile][vector]])
            best = _first(group, score, near, k)
            group, score, near = group[best], score[best], near[best]
            full, worst = np.flatnonzero(np.bincount(group, minlength=floor.size) == k), np.full(floor.size, MOST)
            np.minimum.at(worst, group, score)
            floor.ravel()[full] = np.maximum(floor.ravel()[full], worst[full])
        found.append((group // windows + a, group % windows, near, score))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(
    vectors: DataFrame, anchors: DataFrame, percent: int | None, k: int, width: int, scale: int
) -> DataFrame:
    """For each anchor and each of its windows, the best ``k`` vectors.

    ``anchors`` has ``high``, a list of highest scores. With ``percent``, a window
    begins at so many percent of that and holds vectors of other labels; without,
    it has no lower end and holds vectors of the anchor's label. Vectors are dealt
    to shards and anchors to blocks by a hash of their ids, and each shard meets
    each block once. Returns ``anchor_id``, ``high``, ``vec_id``, ``score``.
    """
    shards = max(-(-vectors.count() // SHARD_VECTORS), shuffle_partitions(vectors.sparkSession))
    blocks = -(-max(anchors.count(), 1) // BLOCK_ANCHORS)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def place(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def compare(asked: pa.Table, own: pa.Table) -> pa.Table:
        kinds = [pa.int64()] * 4
        names = ["anchor_id", "high", "vec_id", "score"]
        if not len(asked) or not len(own):
            return pa.table([pa.array([], kind) for kind in kinds], names)
        asked, own = asked.sort_by("label"), own.sort_by("label")
        anchor_ids, ids = asked["vec_id"].to_numpy(), own["vec_id"].to_numpy()
        labels, own_labels = asked["label"].to_numpy(), own["label"].to_numpy()
        lists = asked["high"].to_pylist()
        windows = max(map(len, lists))
        high = np.array([x + [LEAST] * (windows - len(x)) for x in lists], np.int64)
        low = np.full(high.shape, LEAST + 1) if percent is None else -(-high * percent // 100)
        low[high == LEAST] = MOST

        def allowed(rows: slice, tile: slice) -> np.ndarray:
            alike = labels[rows, None] == own_labels[tile]
            return (alike == (percent is None)) & (anchor_ids[rows, None] != ids[tile])

        def summarised(table: pa.Table) -> Summarised:
            return Summarised(scaled_integers(table["embedding"].combine_chunks(), scale, width))

        anchor, window, near, score = best_in_windows(summarised(asked), summarised(own), ids, low, high, allowed, k)
        return pa.table([anchor_ids[anchor], high[anchor, window], near, score], names)

    own = vectors.withColumn("shard", place(shards)).withColumn("block", every(blocks))
    asked = anchors.withColumn("block", place(blocks)).withColumn("shard", every(shards))
    found = (
        asked.groupBy("shard", "block")
        .cogroup(own.groupBy("shard", "block"))
        .applyInArrow(compare, "anchor_id long, high long, vec_id long, score long")
    )
    best = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = SCALE,
) -> DataFrame:
    """The best negatives of every anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``is_anchor`` marks anchors. A score is the inner product of both vectors in integers,
    ``floor(scale * x)`` each. An anchor's positives are the other vectors of its
    label with the highest scores. Its negatives for a positive are the vectors
    of other labels with the highest scores not above the positive's and not
    below ``least_percent`` of it. Ties go to the lesser id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or vector
    and those with a missing or non-finite component take no part. Of rows that
    repeat an id, the least counts (by label, then by vector). Shorter vectors
    count as ending in zeros.
    """
    work = Workspace(vectors.sparkSession, "hard_negatives")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    least = F.min(F.struct("label", "embedding")).alias("own")
    single = usable.groupBy("vec_id").agg(least).select("vec_id", "own.*")
    own = work.table(single.withColumn("label", F.col("label").cast("long")), "vectors")
    width = own.agg(F.max(F.size("embedding")).alias("n")).first()["n"] or 1

    anchors = work.table(own.where(is_anchor), "anchors")
    any_score = F.array(F.lit(int(MOST)))
    alike = work.table(_search(own, anchors.withColumn("high", any_score), None, positives, width, scale), "positives")
    chosen = alike.select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    limits = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("positive_score")).alias("high")
    )
    limited = work.table(anchors.join(limits, "vec_id"), "limited_anchors")
    others = _search(own, limited, least_percent, negatives, width, scale)
    return chosen.join(
        others.select(
            "anchor_id",
            F.col("high").alias("positive_score"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            F.col("score").alias("negative_score"),
        ),
        ["anchor_id", "positive_score"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
