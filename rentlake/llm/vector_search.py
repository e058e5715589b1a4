"""Exact search for the vectors with the largest inner products.

Vectors are dealt out to shards by their id, and each shard arranges its own in
a ball tree. No vector of a ball has a larger inner product with a query than
the query has with the ball's centre, plus the query's length times the ball's
radius. A search therefore goes into the more promising half first and leaves
out balls whose bound lies below the k-th best score found so far.

Each query is first searched in its own shard. The k-th score found there is
then shared with all other shards, which start from it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.sinks.scratch import cut_lineage

#: Vectors of a ball that is not split further.
LEAF = 512
#: Vectors of a shard, and queries of a task, at most.
SHARD_ROWS = QUERY_ROWS = 1 << 17
#: Smaller shards are made only to keep all tasks busy, and not below this.
LEAST_ROWS = 4096
#: Stands for no result.
NONE = np.iinfo(np.int64).min // 2


class BallTree:
    """A ball tree over vectors in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.place = np.arange(len(ids))
        #: (first, last, centre, radius, places of both halves)
        self.nodes: list[tuple] = []
        self._grow(0, len(ids))
        self.vectors = vectors[self.place]

    def _grow(self, first: int, last: int) -> int:
        points = self.vectors[self.place[first:last]]
        centre = points.mean(axis=0)
        apart = np.linalg.norm(points - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append((first, last, centre, apart.max(), ()))
        if last - first > LEAF and apart.max() > 0:
            one = points[apart.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            middle = (last - first) // 2
            self.place[first:last] = self.place[first:last][np.argpartition(points @ (other - one), middle)]
            halves = self._grow(first, first + middle), self._grow(first + middle, last)
            self.nodes[number] = (*self.nodes[number][:4], halves)
        return number

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> pd.DataFrame:
        """The k best vectors of each query, but for its own id and those whose
        score is below its floor. Of equal scores the smaller id is better."""
        total = len(self.ids)
        lengths = np.linalg.norm(queries, axis=1)
        # score and place in one number, so that larger is better
        best = np.full((len(queries), k), NONE)

        def bound(node: int, asked: np.ndarray) -> np.ndarray:
            _, _, centre, radius, _ = self.nodes[node]
            # a little more, for what rounding may take away
            return (queries[asked] @ centre + lengths[asked] * radius) * (1 + 1e-9) + 1e-3 + 1e-9 * lengths[asked] * np.linalg.norm(centre)

        def open_(asked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return asked[bounds >= np.maximum(floor[asked], best[asked, 0] // total)]

        def visit(node: int, asked: np.ndarray) -> None:
            if not len(asked):
                return
            first, last, _, _, halves = self.nodes[node]
            if halves:
                bounds = [bound(half, asked) for half in halves]
                left = bounds[0] >= bounds[1]
                for near, far, part in ((0, 1, left), (1, 0, ~left)):
                    visit(halves[near], open_(asked[part], bounds[near][part]))
                    visit(halves[far], open_(asked[part], bounds[far][part]))
                return
            for a in range(first, last, LEAF):
                b = min(a + LEAF, last)
                place = self.place[a:b]
                found = np.rint(queries[asked] @ self.vectors[a:b].T).astype(np.int64) * total + (total - 1 - place)
                found[query_ids[asked][:, None] == self.ids[place]] = NONE
                found = np.concatenate([best[asked], found], axis=1)
                best[asked] = np.sort(np.partition(found, -k, axis=1)[:, -k:], axis=1)

        everyone = np.arange(len(queries))
        visit(0, open_(everyone, bound(0, everyone)))
        query, column = np.nonzero(best > NONE)
        found = best[query, column]
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": self.ids[total - 1 - found % total], "score": found // total})


def _arranged(rows: pd.DataFrame) -> pd.DataFrame:
    """By ascending id; of several rows with one id only that with the greatest
    vector."""
    if not rows["id"].is_unique:
        rows = rows.assign(order=rows["v"].map(tuple)).sort_values(["id", "order"]).drop_duplicates("id", keep="last")
    return rows.sort_values("id", ignore_index=True)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query:
    ``query_id, rank, vec_id, score``, ranks from 1.

    Queries are the rows for which ``is_query`` holds; all other rows than the
    query's own are searched, and of equal scores the smaller id comes first.
    Components are whole numbers, so that scores are exact (below 2^45). Vectors
    that are null or hold a null or non-finite component take no part, nor do
    rows with a null id. Of several rows with one id, that with the greatest
    vector counts. Shorter vectors are read as ending in zeros. Queries without
    any other vector have no row.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), v.alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & usable)
    total, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    shards = max(math.ceil(total / SHARD_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), total // LEAST_ROWS), 1)
    parts = max(1, math.ceil(asking / QUERY_ROWS))
    rows = rows.select("id", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(longest or 0) - F.size("v"))).alias("v"), "asks",
                       F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))

    def own_shard(group: pd.DataFrame) -> pd.DataFrame:
        group = _arranged(group)
        ids, points = group["id"].to_numpy(), np.stack(group["v"].to_numpy())
        asks = group["asks"].to_numpy(bool, na_value=False)
        return BallTree(ids, points).search(ids[asks], points[asks], np.full(asks.sum(), -np.inf), k)

    def other_shard(group: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        group, queries = _arranged(group), _arranged(queries.rename(columns={"query_id": "id", "query": "v"}))
        return BallTree(group["id"].to_numpy(), np.stack(group["v"].to_numpy())).search(
            queries["id"].to_numpy(), np.stack(queries["v"].to_numpy()), queries["floor"].to_numpy(), k)

    result = "query_id bigint, vec_id bigint, score bigint"
    nearby = cut_lineage(rows.groupBy("shard").applyInPandas(own_shard, result))
    floors = nearby.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    part = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(parts)).cast("int")
    elsewhere = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("shard"))
    queries = (rows.where("asks").select(F.col("id").alias("query_id"), F.col("v").alias("query"), elsewhere.alias("shards"))
               .join(floors, "query_id", "left")
               .select("query_id", "query", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
                       part.alias("query_part"), F.explode("shards").alias("query_shard")))
    searched = rows.select("id", "v", "shard", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = searched.groupBy("shard", "part").cogroup(queries.groupBy("query_shard", "query_part")).applyInPandas(other_shard, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (nearby.unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
