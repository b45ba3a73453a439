"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a unit vector by projecting it on a few random Gaussian
directions and rounding each projection down to a multiple of a width. A near
vector's projections differ by normally distributed amounts, so for every
bucket of a table the chance that it holds a neighbour at a given distance can
be computed; a query visits buckets from the likeliest on until the chances,
over all tables, add up to the wanted recall. The distance to plan for is that
of the k-th neighbours of a small sample of queries, found by a full scan.

Buckets are grouped into shards. A shard meets the queries that visit any of its
buckets in blocks, computes exact cosines for the visited buckets, and returns
its best few per query; merging the shards of all tables gives the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.session import Workspace

TABLES = 2
PROJECTIONS = 4
WIDTH = 1.5
RECALL = 0.97
SAMPLE_QUERIES = 200
SHARD_VECTORS = 4000
QUERY_BLOCK = 4096


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no missing or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class HashTable:
    """Directions and offsets of one table; a bucket's coordinates are limited to ``-span`` to ``span``."""

    directions: np.ndarray
    offsets: np.ndarray
    span: int = 3

    @classmethod
    def drawn(cls, seed: int, size: int) -> HashTable:
        random = np.random.default_rng(seed)
        return cls(random.normal(size=(size, PROJECTIONS)), random.uniform(0, WIDTH, PROJECTIONS))

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Bucket number of each unit vector; outer buckets take all that lies beyond them."""
        cell = np.floor((unit @ self.directions + self.offsets) / WIDTH).clip(-self.span, self.span)
        return (cell.astype(np.int64) + self.span) @ (2 * self.span + 1) ** np.arange(PROJECTIONS)

    def visits(self, unit: np.ndarray, distance: float, chance: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, bucket): the likeliest buckets whose chances reach ``chance``."""
        side = np.arange(-self.span, self.span + 1)
        cells = np.array(list(product(side, repeat=PROJECTIONS)))[:, ::-1]
        edges = np.r_[-np.inf, side[1:] * WIDTH, np.inf]
        gaps = (edges - (unit @ self.directions + self.offsets)[..., None]) / (distance * 2**0.5)
        below = np.vectorize(erf, otypes=[float])(gaps) / 2
        each = np.diff(below, axis=-1)
        chances = np.ones((len(unit), len(cells)))
        for i in range(PROJECTIONS):
            chances *= each[:, i, cells[:, i] + self.span]
        order = np.argsort(-chances, axis=1)
        reached = np.cumsum(np.take_along_axis(chances, order, 1), axis=1)
        visited = np.c_[np.ones(len(unit), bool), (reached[:, :-1] < chance) | (chance >= 1)]
        return np.nonzero(visited)[0], order[visited]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distance_to_plan_for(index: DataFrame, queries: DataFrame, k: int) -> float:
    """Distance within which nine in ten sampled queries have their k-th neighbour."""
    total = max(queries.count(), 1)
    share = min(1.0, SAMPLE_QUERIES / total)
    sample = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(1 << 30)) <= int(share * (1 << 30))).toPandas()
    if not len(sample):
        return 1.0
    asked = _unit(_matrix(sample["vector"]))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = np.full((len(asked), k + 1), -1.0)
        for batch in batches:
            found = np.c_[top, asked @ _unit(_matrix(batch["vector"])).T]
            top = -np.sort(-found, axis=1)[:, : k + 1]
        yield pd.DataFrame({"query": np.arange(len(asked)), "top": list(top)})

    tops = index.select("vector").mapInPandas(best, "query int, top array<double>")
    merged = F.sort_array(F.flatten(F.collect_list("top")), asc=False)[k].alias("nearness")
    nearness = [r["nearness"] for r in tops.groupBy("query").agg(merged).collect()]
    return float(np.sqrt(max(2 - 2 * np.quantile(nearness, 0.1), 1e-6)))


def _search(index: DataFrame, queries: DataFrame, size: int, k: int, distance: float, recall: float) -> DataFrame:
    """Best distinct vectors per query and shard: ``query_id``, ``score``, ``ids``."""
    tables = [HashTable.drawn(seed, size) for seed in range(TABLES)]
    chance = 1 - (1 - recall) ** (1 / TABLES)
    shards = max(1, round(index.count() / SHARD_VECTORS))
    blocks = max(1, round(queries.count() / QUERY_BLOCK))

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = _unit(_matrix(batch["vector"]))
            for number, table in enumerate(tables):
                bucket = table.buckets(unit)
                placed = batch.assign(bucket=bucket, shard=bucket % shards * TABLES + number)
                for block in range(blocks):
                    yield placed.assign(block=block)

    def to_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.iloc[first : first + 512]
                unit = _unit(_matrix(part["vector"]))
                for number, table in enumerate(tables):
                    query, bucket = table.visits(unit, distance, chance)
                    visits = pd.DataFrame({"query": query, "shard": bucket % shards, "bucket": bucket})
                    visits = visits.groupby(["query", "shard"])["bucket"].agg(list).reset_index()
                    yield part.iloc[visits["query"]].assign(
                        buckets=visits["bucket"].to_numpy(), shard=visits["shard"].to_numpy() * TABLES + number
                    )

    def compare(own: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(visitors):
            vectors = _matrix(own["vector"])
            unit, first_id = _unit(vectors), own["ids"].str[0].to_numpy()
            names, bucket = np.unique(own["bucket"], return_inverse=True)
            for start in range(0, len(visitors), 256):
                part = visitors.iloc[start : start + 256]
                asked = _matrix(part["vector"])
                open_to = np.array([np.isin(names, b) for b in part["buckets"]])
                near = np.where(open_to[:, bucket], _unit(asked) @ unit.T, -np.inf)
                last = -np.partition(-near, min(k, len(own) - 1), axis=1)[:, min(k, len(own) - 1)]
                # Rounding differs by the shape of the product, so what is
                # about as near as the last one is compared exactly.
                query, vector = np.nonzero((near >= last[:, None] - 1e-12) & (near > -np.inf))
                a, b = asked[query], vectors[vector]
                score = (a * b).sum(1) / np.sqrt((a * a).sum(1)) / np.sqrt((b * b).sum(1))
                order = np.lexsort((first_id[vector], -score, query))
                query, vector, score = query[order], vector[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query, "left") <= k
                out.append(
                    pd.DataFrame(
                        {
                            "query_id": part["query_id"].to_numpy()[query[best]],
                            "score": score[best],
                            "ids": own["ids"].to_numpy()[vector[best]],
                        }
                    )
                )
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "score": [], "ids": []}, dtype=object)

    kind = queries.schema["query_id"].dataType.simpleString()
    placed = index.select("ids", "vector").mapInPandas(
        to_shards, f"ids array<{kind}>, vector array<double>, bucket long, shard long, block long"
    )
    visits = queries.select("query_id", "vector", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")).mapInPandas(
        to_visits, f"query_id {kind}, vector array<double>, block long, buckets array<long>, shard long"
    )
    return (
        placed.groupBy("shard", "block")
        .cogroup(visits.groupBy("shard", "block"))
        .applyInPandas(compare, f"query_id {kind}, score double, ids array<{kind}>")
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query, itself excluded.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (1 on), ``vec_id`` and ``score``; ties go to the lesser id. Equal vectors are
    hashed once, with the least k + 1 of their ids, so many copies of a vector
    cost no more than one. Vectors without a direction (see ``is_usable``) take no
    part. Vectors are compared with those of the same length, one length after
    another. A query whose buckets held fewer than ``k`` others is compared with all vectors. Queries
    that repeat an id count once.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    usable = vectors.where(is_usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    asked = queries.where(is_usable(F.col("embedding"))).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    sizes = [r["n"] for r in usable.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    found = [_nearest_of_size(work, usable, asked, size, k, recall) for size in sizes or [1]]
    return reduce(DataFrame.unionByName, found)


def _nearest_of_size(
    work: Workspace, usable: DataFrame, queries: DataFrame, size: int, k: int, recall: float
) -> DataFrame:
    """Neighbours among the vectors with ``size`` components."""
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    index = work.table(
        usable.where(F.size("vector") == size)
        .withColumn("_n", F.row_number().over(by_id))
        .where(F.col("_n") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "index",
    )
    asked = work.table(
        queries.where(F.size("vector") == size).dropDuplicates(["query_id"]),
        "queries",
    )
    distance = _distance_to_plan_for(index, asked, k)
    found = work.table(_ranked(_search(index, asked, size, k, distance, recall), k), "found")
    full = found.where(F.col("rank") == k).select("query_id")
    short = work.table(asked.join(full, "query_id", "left_anti"), "short")
    rest = _ranked(_search(index, short, size, k, distance, 1.0), k)
    return found.join(full, "query_id", "left_semi").unionByName(rest)


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    """Merge the shards' candidates: one row per query and id, the best ``k``."""
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where(F.col("vec_id") != F.col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
