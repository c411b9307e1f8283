"""Approximate nearest neighbours with balanced posting lists.

Centroids, learnt from a bounded sample, divide the vectors into lists; a vector
near a border stands in several. A graph over the centroids, kept in memory,
finds the lists near a query, and those much farther than the nearest are left
out. Long lists are split, so that no task gets one whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.tables import kept

#: Vectors for each centroid, sampled vectors for each, and most centroids.
PER_LIST, SAMPLED_PER_LIST, MOST_LISTS = 200, 30, 8192
#: Vectors of a list that one task searches.
PER_TASK = 5000
#: A vector stands in lists up to this many times as far as the nearest, in ``COPIES`` at most.
BORDER, COPIES = 1.08, 3
#: A query looks into lists up to this many times as far as the nearest.
REACH, WIDTH = 1.3, 96


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1), 0))


@dataclass
class CentroidGraph:
    """Centroids, the neighbours of each, and some far apart where a search starts."""

    centroids: np.ndarray
    neighbours: np.ndarray
    starts: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int, rounds: int = 8, degree: int = 24) -> CentroidGraph:
        rng = np.random.default_rng(5)
        centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].astype(float)
        for _ in range(rounds):
            near = np.concatenate([_distances(sample[i : i + 4096], centroids).argmin(1) for i in range(0, len(sample), 4096)])
            size = np.bincount(near, minlength=len(centroids))
            total = np.zeros_like(centroids)
            np.add.at(total, near, sample)
            centroids = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centroids)
            # An empty list moves next to the fullest.
            empty = np.flatnonzero(size == 0)
            centroids[empty] = centroids[np.argsort(-size)[: len(empty)]] * 1.0001
        blocks = range(0, len(centroids), 1024)
        neighbours = np.concatenate([_distances(centroids[i : i + 1024], centroids).argsort(1)[:, : degree + 1] for i in blocks])
        starts = [0]
        far = _distances(centroids[:1], centroids)[0]
        while len(starts) < min(len(centroids), 64):
            starts.append(int(far.argmax()))
            far = np.minimum(far, _distances(centroids[starts[-1:]], centroids)[0])
        return cls(centroids, neighbours, np.array(starts))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids that a best-first walk finds for each vector, and their distances."""
        width, n = min(width, len(self.centroids)), len(vectors)
        found = np.tile(self.starts, (n, 1))
        away, done = _distances(vectors, self.centroids[self.starts]), np.zeros(found.shape, bool)
        while True:
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            found, away, done = (np.take_along_axis(x, order, 1) for x in (found, away, done))
            open_ = ~done & np.isfinite(away)
            active = np.flatnonzero(open_.any(1))
            if not len(active):
                return found, away
            best = open_[active].argmax(1)
            done[active, best] = True
            more = self.neighbours[found[active, best]]
            near = np.full((n, more.shape[1]), np.inf)
            ids = np.zeros(near.shape, np.int64)
            new = ~(more[:, :, None] == found[active][:, None, :]).any(2)
            gap = np.sqrt(((self.centroids[more] - vectors[active][:, None, :]) ** 2).sum(2))
            ids[active], near[active] = more, np.where(new, gap, np.inf)
            found, away = np.concatenate([found, ids], 1), np.concatenate([away, near], 1)
            done = np.concatenate([done, np.zeros(near.shape, bool)], 1)


class _Lists:
    """Lists of each vector: those it stands in, or those to look into for a query."""

    def __init__(self, shared, reach: float | None, width: int, most: int):
        self.shared, self.reach, self.width, self.most = shared, reach, width, most

    def __call__(self, parts):
        for part in parts:
            for lo in range(0, len(part), 1000):
                some = part.iloc[lo : lo + 1000]
                vectors = np.stack(some["vector"].to_numpy()).astype(float)
                found, away = self.shared.value.search(vectors, self.width)
                near = np.isfinite(away)
                if self.reach is not None:
                    near &= away <= away[:, :1] * self.reach
                near[:, self.most :] = False
                row, at = np.nonzero(near)
                yield pd.DataFrame({"vec_id": some["vec_id"].to_numpy()[row], "vector": some["vector"].to_numpy()[row], "list": found[row, at]})


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of each query, by the distance of the original components in double precision."""
    out = []
    if len(queries) and len(rows):
        vectors, ids = np.stack(rows["vector"].to_numpy()).astype(float), rows["vec_id"].to_numpy()
        asked, names = np.stack(queries["vector"].to_numpy()).astype(float), queries["vec_id"].to_numpy()
        for lo in range(0, len(asked), 256):
            part = asked[lo : lo + 256]
            rough = _distances(part, vectors)
            rough[names[lo : lo + 256, None] == ids] = np.inf
            edge = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            query, row = np.nonzero((rough <= edge[:, None] * (1 + 1e-6) + 1e-6) & np.isfinite(rough))
            out.append(pd.DataFrame({"query_id": names[lo + query], "vec_id": ids[row], "score": np.sqrt(((part[query] - vectors[row]) ** 2).sum(1))}))
    found = pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    found = found.drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"])
    return found.groupby("query_id").head(k).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """``rank``, ``vec_id`` and ``score`` (Euclidean) of each query's nearest other rows.

    Null, zero and non-finite vectors take no part, nor do those of another
    length than the commonest. Rows that repeat a ``vec_id`` count as one. Ties go
    to the smaller id. A query that finds fewer than ``k`` looks into lists
    farther away, and into all if those don't give as many either.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col(vector))).select("vec_id", F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.groupBy("vec_id", F.size("vector").alias("size")).agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = kept(rows, "vectors")
    sizes = sorted(rows.groupBy("size").count().collect(), key=lambda r: (-r["count"], r["size"]))
    empty = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], empty)
    rows, n = rows.where(F.col("size") == sizes[0]["size"]), sizes[0]["count"]
    lists = max(1, min(MOST_LISTS, n // PER_LIST))
    share = min(1.0, lists * SAMPLED_PER_LIST / n) if n > 1000 else 1.0
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("list")), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toPandas()
    if not len(sample):
        sample = rows.select("vector").limit(1).toPandas()
    shared = spark.sparkContext.broadcast(CentroidGraph.learn(np.stack(sample["vector"].to_numpy()), lists))
    schema = rows.select("vec_id", "vector").withColumn("list", F.lit(0).cast("long")).schema
    placed = kept(rows.select("vec_id", "vector").mapInPandas(_Lists(shared, BORDER, 16, COPIES), schema), "lists")
    # One row per list, and there are at most MOST_LISTS.
    counts = kept(placed.groupBy("list").agg(F.ceil(F.count("*") / PER_TASK).alias("parts")), "list-sizes")
    parts = lambda: F.broadcast(counts.toDF("list", "parts"))
    placed = placed.join(parts(), "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("parts")
    search = lambda queries, members: _nearest(queries, members, k)

    def look(asked: DataFrame) -> DataFrame:
        asked = asked.join(parts(), "list").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        near = asked.groupBy("list", "part").cogroup(placed.groupBy("list", "part"))
        return kept(near.applyInPandas(search, "query_id long, vec_id long, score double"), "found")

    queries = rows.where("asks").select("vec_id", "vector")
    found = look(queries.mapInPandas(_Lists(shared, REACH, WIDTH, WIDTH), schema))
    for everywhere in (False, True):
        enough = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= min(k, n - 1))
        queries = kept(queries.join(enough, "vec_id", "left_anti"), "short")
        if queries.isEmpty():
            break
        farther = queries.crossJoin(F.broadcast(counts.select("list"))) if everywhere else queries.mapInPandas(_Lists(shared, None, WIDTH, WIDTH), schema)
        found = found.unionByName(look(farther))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
