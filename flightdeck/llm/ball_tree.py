"""Exact search for the vectors with the highest inner product, by ball trees.

Vectors are dealt into shards of bounded size.  A task builds a ball tree over
one shard, once, and all queries pass through it.  The inner product with any vector of a
ball is at most the one with its centre plus the query's length times the radius,
so nodes are visited by falling bound until none can beat the query's current
``k``-th score.  Every query first searches one shard; the score it reaches there
is its starting limit in all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.words import stored

LEAF = 128
SHARD_ROWS = 16_384
_NO_LIMIT = -(1 << 62)


class BallTree:
    """Ball tree over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(vectors))
        self.vectors = vectors
        points = vectors.astype(np.float64)
        self.nodes: list[tuple[int, int, int, int]] = []  # first row, end, left child, right child
        centres, radii = [], []
        waiting = [(0, len(vectors), -1, 0)]
        while waiting:
            low, high, parent, side = waiting.pop()
            rows = self.order[low:high]
            inside = points[rows]
            centre = inside.mean(axis=0)
            away = ((inside - centre) ** 2).sum(axis=1)
            me = len(self.nodes)
            self.nodes.append((low, high, -1, -1))
            centres.append(centre)
            radii.append(np.sqrt(away.max()))
            if parent >= 0:
                a, b, left, right = self.nodes[parent]
                self.nodes[parent] = (a, b, me, right) if side == 0 else (a, b, left, me)
            if high - low > leaf and radii[-1] > 0:
                # Split half and half along the line between two far points.
                one = inside[away.argmax()]
                two = inside[((inside - one) ** 2).sum(axis=1).argmax()]
                middle = (high - low) // 2
                self.order[low:high] = rows[np.argpartition(inside @ (two - one), middle)]
                waiting += [(low, low + middle, me, 0), (low + middle, high, me, 1)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.sorted = vectors[self.order]

    def search(self, query: np.ndarray, own: int, ids: np.ndarray, k: int, limit: int) -> list[tuple[int, int]]:
        """Up to ``k`` pairs (score, -id) of at least ``limit``, best first; row id ``own`` is left out."""
        exact = query.astype(np.float64)
        slack = 1e-9 * (np.abs(exact).sum() + 1) * (np.abs(self.centres).max() + self.radii[0] + 1)
        bounds = self.centres @ exact + np.sqrt(exact @ exact) * self.radii + slack
        best: list[tuple[int, int]] = []
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < limit:
                break
            low, high, left, right = self.nodes[node]
            if left >= 0:
                heapq.heappush(waiting, (-bounds[left], left))
                heapq.heappush(waiting, (-bounds[right], right))
                continue
            scores = self.sorted[low:high] @ query
            for i in np.flatnonzero(scores >= limit):
                found = (int(scores[i]), -int(ids[self.order[low + i]]))
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                limit = max(limit, best[0][0])
        return sorted(best, reverse=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _search_shards(k: int):
    """Search sorted rows: the vectors of each shard come first, then the queries that are put to them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, vectors, ids, tree = None, [], None, None
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "width", "asks")], axis=1)
            cuts = np.flatnonzero(np.any(kinds[1:] != kinds[:-1], axis=1)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(kinds)]):
                rows = batch.slice(low, high - low)
                if rows.num_rows == 0:
                    continue
                *shard, asks = kinds[low].tolist()
                if shard != here:
                    here, vectors, tree = shard, [], None
                if not asks:
                    vectors.append((rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"))))
                    continue
                if tree is None and vectors:
                    ids, tree = np.concatenate([i for i, _ in vectors]), BallTree(np.concatenate([v for _, v in vectors]))
                    vectors = []
                if tree is None:
                    continue
                out = [(own, -minus_id, score)
                       for own, query, least in zip(rows.column("vec_id").to_pylist(), _matrix(rows.column("vector")),
                                                    rows.column("least").to_pylist())
                       for score, minus_id in tree.search(query, own, ids, k, least)]
                columns = list(zip(*out)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def _searched(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Every query against the rows that share its ``shard`` and ``width``.

    A task holds one shard and one batch of queries at a time, however many queries there are.
    """
    columns = ["shard", "width", "asks", "vec_id", "vector", "least"]
    both = rows.withColumns({"asks": F.lit(False), "least": F.lit(_NO_LIMIT)}).select(*columns).union(
        queries.withColumn("asks", F.lit(True)).select(*columns))
    return (both.repartition("shard", "width").sortWithinPartitions("shard", "width", "asks")
            .mapInArrow(_search_shards(k), "query_id long, vec_id long, score long"))


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; NULL if one is missing or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_k(spark: SparkSession, vectors: DataFrame, every: int = 100, k: int = 10,
          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` best partners of every vector whose ``vec_id`` is divisible by ``every``.

    The score is the inner product of the vectors (``embedding``), scaled and
    rounded down.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores rank by smaller ``vec_id``.  A vector is no partner of
    itself.  Vectors that are NULL or empty, or hold a component that is missing
    or not finite, take no part, nor do rows without an id; rows that share an id
    are one vector; vectors of different length are not compared.  Scores must
    fit a long.  Other columns are ignored.
    """
    ready = vectors.select(F.col("vec_id").cast("long"), scaled(F.col("embedding")).alias("vector")).where(
        "vec_id IS NOT NULL AND size(vector) > 0").dropDuplicates(["vec_id"]).withColumn("width", F.size("vector"))
    ready = stored(ready, spark, "vectors")
    shards = -(-ready.count() // shard_rows) or 1
    rows = ready.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = rows.where(F.col("vec_id") % every == 0)
    first = stored(_searched(queries.withColumn("least", F.lit(_NO_LIMIT)), rows, k), spark, "first-hits")
    limits = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    others = (queries.join(limits, "vec_id", "left")
              .withColumn("least", F.when(F.col("n") >= k, F.col("kth")).otherwise(_NO_LIMIT))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .where("other <> shard").withColumn("shard", F.col("other")).drop("other", "n", "kth"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(_searched(others, rows, k)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
