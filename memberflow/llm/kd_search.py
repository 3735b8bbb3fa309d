"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt into shards of bounded size.  A shard's tree splits at the median of its widest
dimension and keeps the tight bounding box of every node; a query visits nodes in the order of the largest
inner product their box allows and stops when that falls below its kth score so far.  Each query first
searches one shard; the kth score found there goes along to all others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.session import kept

FOUND = "query_id bigint, vec_id bigint, score bigint"


class KdTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> None:
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        low, high = [], []
        waiting = [(np.arange(len(ids)), None)]
        for rows, parent in waiting:  # grows while it is read
            node, part = len(self.rows), vectors[rows]
            low.append(part.min(0))
            high.append(part.max(0))
            self.rows.append(rows)
            self.children.append(None)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            if len(rows) > leaf_rows and (high[-1] > low[-1]).any():
                order = np.argsort(part[:, np.argmax(high[-1] - low[-1])], kind="stable")
                half = len(rows) // 2
                waiting += [(rows[order[:half]], node), (rows[order[half:]], node)]
        self.low, self.high, self.ids, self.vectors = np.array(low), np.array(high), ids, vectors

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floors: np.ndarray) -> list[list[tuple[int, int]]]:
        """Per query, up to k of (score, -vec_id), none below its floor.  ``own`` ids are left out."""
        most = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        out = []
        for query, me, floor, bound in zip(queries, own, floors, most):
            best: list[tuple[int, int]] = []
            nodes = [(-bound[0], 0)]
            while nodes and -nodes[0][0] >= floor:
                node = heapq.heappop(nodes)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(nodes, (-bound[child], child))
                    continue
                rows = self.rows[node]
                scores = self.vectors[rows] @ query
                for row in np.flatnonzero((scores >= floor) & (self.ids[rows] != me)):
                    found = (int(scores[row]), -int(self.ids[rows[row]]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
                if len(best) == k:
                    floor = max(floor, best[0][0])
            out.append(best)
        return out


def top_k(vectors: DataFrame, is_query, k: int = 5, shard_rows: int = 8192, query_rows: int = 4096,
          leaf_rows: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k best candidates of every query row: query_id, rank (from 1), vec_id, score.

    Components become ``floor(256 * x)``, so scores are exact integers.  Rows with the query's own key are
    no candidates; ties go to the smaller key.  Rows without a key, and vectors that are null, empty or hold
    null or non-finite components, take no part.  Vectors of different lengths are never compared.
    """
    wide = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & finite & (F.size(vector) > 0))
            .select(F.col(key).alias("id"), wide.alias("v"), F.size(vector).alias("dims"), is_query.alias("asks")).distinct())
    total, asking = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, math.ceil(total / shard_rows)), max(1, math.ceil(asking / query_rows))
    place = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    shard_of = rows.withColumn("shard", place(1, shards)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = rows.where("asks").withColumn("block", place(2, blocks)).withColumn("home", place(3, shards))
    keys = ["dims", "shard", "block"]

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(candidates) and len(asked):
            matrix = lambda t: np.array(t["v"].combine_chunks().flatten()).reshape(len(t), -1)
            tree = KdTree(candidates["id"].to_numpy(), matrix(candidates), leaf_rows)
            own = asked["id"].to_numpy()
            for me, best in zip(own, tree.search(matrix(asked), own, k, asked["floor"].to_numpy())):
                for score, other in best:
                    out["query_id"].append(me), out["vec_id"].append(-other), out["score"].append(score)
        return pa.table(out, pa.schema([(n, pa.int64()) for n in out]))

    def against(asked: DataFrame) -> DataFrame:
        fields = ["id", "v", *keys]
        return (shard_of.select(*fields).groupBy(*keys)
                .cogroup(asked.select(*[F.col(c).alias(c) for c in [*fields, "floor"]]).groupBy(*keys)).applyInArrow(search, FOUND))

    nothing = F.lit(float("-inf"))
    home = kept(against(queries.withColumn("shard", F.col("home")).withColumn("floor", nothing)), "nearest")
    kth = home.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).otherwise(nothing).alias("floor"))
    others = (queries.join(kth, "id", "left").withColumn("floor", F.coalesce("floor", nothing))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    found = home.unionByName(against(others)) if shards > 1 else home
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
