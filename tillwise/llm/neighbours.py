"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are clustered into lists of similar size. A vector near the border of
several clusters is stored in each of them. A query walks a graph of the centroids
and reads the lists whose centroid is at most so many times as far as the nearest.
That ratio is fitted to the vectors: where they form clusters it is small and a
query reads a list or two; where they don't, neighbours lie in many lists and it
grows until enough of them are found. Inner products are turned into distances by
adding one coordinate that gives all vectors the same length.

Before its lists are read, a query gets a least score: that of its k-th best among
a sample of the vectors stored in them. Lists then return only what reaches it, so
the rows to be ranked grow with the queries, not with queries times lists.

Identical vectors are searched once: of each group only as many ids as a result
can hold are kept, which loses nothing. Long lists are split into blocks, so
that no task gets more than `BLOCK_ROWS` vectors and `BLOCK_QUERIES` queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import prepare, read_table, saved

LIST_ROWS = 200  # distinct vectors a list is planned for
MOST_LISTS = 4096  # centroids are held in memory by every task
SAMPLE_PER_LIST = 64  # vectors the centroids are fitted on, per list
SAMPLE_NUMBERS = 1 << 25  # components of these vectors, at most
COPIES, BORDER = 4, 1.01  # lists a vector is stored in, at most, and how many times as far as the nearest
BEAM = 32  # nearest centres whose links are followed in any case
FOUND = 0.93  # share of a sample's neighbours that the lists read have to hold
BLOCK_ROWS, BLOCK_QUERIES = 5_000, 5_000
KNOWN_SHARE, KNOWN_NUMBERS = 1 / 8, 1 << 23  # share of the vectors that give each query a least score, and their components, at most


@dataclass
class CentroidGraph:
    """Cluster centres, each linked to its nearest and to a few arbitrary others, in both directions.

    The links of centre i are `links[starts[i] : starts[i + 1]]`.
    """

    centres: np.ndarray
    links: np.ndarray
    starts: np.ndarray
    entries: np.ndarray

    @classmethod
    def over(cls, centres: np.ndarray, near: int = 16, far: int = 4) -> CentroidGraph:
        n, rng = len(centres), np.random.default_rng(3)
        linked = np.zeros((n, n), bool)
        for at in range(0, n, 1024):
            nearest = np.argsort(_distances(centres[at : at + 1024], centres), axis=1, kind="stable")[:, :near]
            linked[np.arange(at, at + len(nearest))[:, None], nearest] = True
        linked[np.arange(n)[:, None], rng.integers(0, n, (n, far))] = True
        linked |= linked.T  # so that every centre can be reached
        starts = np.concatenate([[0], np.cumsum(linked.sum(1))])
        return cls(centres, np.nonzero(linked)[1], starts, np.unique(rng.integers(0, n, max(8, n // 4))))

    def within(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The centres at most `ratio` times as far from each point as the nearest: places of point and centre, and distances."""
        parts = [(at, *self._walk(points[at : at + 256], ratio)) for at in range(0, len(points), 256)]
        return tuple(np.concatenate(p) for p in zip(*((row + at, centre, distance) for at, row, centre, distance in parts), strict=True))

    def _walk(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow links from the nearest centres known until none of those within reach leads to new ones."""
        n = len(self.centres)
        distance, followed = np.full((len(points), n), np.inf), np.zeros((len(points), n), bool)
        distance[:, self.entries] = np.sqrt(np.maximum(_distances(points, self.centres[self.entries]), 0))
        beam = min(BEAM, n) - 1
        while True:
            reach = np.maximum(distance.min(1) * ratio, 1e-12)
            row, centre = np.nonzero(~followed & (distance <= np.maximum(reach, np.partition(distance, beam, axis=1)[:, beam])[:, None]) & (distance < np.inf))
            if not len(row):
                row, centre = np.nonzero(distance <= reach[:, None])
                return row, centre, distance[row, centre]
            followed[row, centre] = True
            met, degree = np.zeros_like(followed), self.starts[centre + 1] - self.starts[centre]
            place = np.arange(degree.sum()) + np.repeat(self.starts[centre] - np.cumsum(degree) + degree, degree)
            met[np.repeat(row, degree), self.links[place]] = True
            row, centre = np.nonzero(met & np.isinf(distance))
            for at in range(0, len(row), 1 << 16):
                r, c = row[at : at + (1 << 16)], centre[at : at + (1 << 16)]
                distance[r, c] = np.linalg.norm(points[r] - self.centres[c], axis=1)

    def homes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of points and of the lists that store them: the nearest, and up to COPIES in all near a border."""
        row, centre, distance = self.within(points, BORDER)
        order = np.lexsort((centre, distance, row))
        row, centre = row[order], centre[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        return row[rank < COPIES], centre[rank < COPIES]

    def reading_ratio(self, points: np.ndarray, k: int, asked: int = 8000) -> float:
        """The ratio at which some of the points find the share FOUND of their k nearest among all of them."""
        queries, k, leasts = points[:: max(1, len(points) // asked)], min(k, len(points) - 1), []
        for at in range(0, len(queries) if k else 0, 128):  # so many queries' distances to all points are in memory at once
            part = queries[at : at + 128]
            near = _nearest(_distances(part, points), k + 1)[:, 1:]
            distance = np.sqrt(np.maximum(_distances(part, self.centres), 0))
            needed = distance / np.maximum(distance.min(1, keepdims=True), 1e-12)
            row, home = self.homes(points[near.ravel()])
            least = np.full(near.size, np.inf)
            np.minimum.at(least, row, needed[row // k, home])
            leasts.append(least)
        # A small sample gets a margin, since its share may be off by about this much.
        return max(1.0, float(np.quantile(np.concatenate(leasts), min(1, FOUND + (len(queries) * k) ** -0.5)))) if leasts else 1.0


def _nearest(distances: np.ndarray, k: int) -> np.ndarray:
    """Places of the k smallest distances in each row, nearest first."""
    places = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return np.take_along_axis(places, np.argsort(np.take_along_axis(distances, places, 1), axis=1, kind="stable"), 1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def balanced_centres(points: np.ndarray, count: int, branch: int = 16) -> np.ndarray:
    """Cluster centres by repeated splitting; every part gets centres in proportion to its points."""
    count = min(count, len(points))
    if count <= 1:
        return points.mean(axis=0, keepdims=True)
    k, rng = min(branch, count), np.random.default_rng(len(points))
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(8):
        home = _distances(points, centres).argmin(axis=1)
        sizes = np.bincount(home, minlength=k)
        # An empty or tiny part starts again inside the largest one.
        centres = np.stack([points[home == i].mean(axis=0) if sizes[i] else points[rng.choice(np.flatnonzero(home == sizes.argmax()))] for i in range(k)])
    if count <= branch:
        return centres
    home = _distances(points, centres).argmin(axis=1)
    parts = [points[home == i] for i in range(k)]
    return np.concatenate([balanced_centres(p, max(1, round(count * len(p) / len(points))), branch) for p in parts if len(p)])


def fit_lists(sample: np.ndarray, count: int, near: float) -> tuple[CentroidGraph, float]:
    """About `count` centroids for a sample of vectors, and the ratio at which queries find the share `near` of all vectors closest to them.

    The ratio is fitted on a quarter of the sample that the centroids have not seen, since they lie closer to the others.
    """
    unseen = np.arange(len(sample)) % 4 == 3
    if len(sample) < 100:
        unseen[:] = True
    graph = CentroidGraph.over(balanced_centres(sample if unseen.all() else sample[~unseen], count))
    return graph, graph.reading_ratio(sample[unseen], ceil(near * unseen.sum()))


def usable(embedding: str = "embedding") -> Column:
    """True for vectors that are not null or zero and whose components are all finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(embedding).isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, is_query: Column, k: int = 20, ratio: float | None = None) -> DataFrame:
    """The k rows with the largest inner product for every query row, itself left out.

    `vectors` has vec_id and embedding; `is_query` marks the query rows. A query
    reads the lists whose centre is at most `ratio` times as far as the nearest;
    by default the ratio is fitted to a sample of the vectors. Rows with unusable vectors, or of another length than
    most, take no part. Repeated rows count once. Returns query_id, rank, vec_id
    and score, ties to the smaller vec_id; empty when there are no queries.
    """
    spark = vectors.sparkSession
    prepare(spark)
    good = vectors.where(F.col("vec_id").isNotNull() & usable()).select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks")).distinct()
    common = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("v") == common.n)
    firsts = good.withColumn("place", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    asking = good.where("asks").select("v").distinct().withColumn("asked", F.lit(True))
    distinct = firsts.groupBy("v").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = saved(distinct.join(asking, "v", "left").select("id", "v", "ids", F.coalesce("asked", F.lit(False)).alias("asked")), "distinct-vectors")

    norm2 = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = distinct.agg(F.count("*"), F.max(norm2)).first()
    count = int(np.clip(round(rows / LIST_ROWS), 1, MOST_LISTS))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(max(1, min(SAMPLE_PER_LIST * count, SAMPLE_NUMBERS // common.n)))
    sample = _levelled(np.stack(sample.select(F.col("v").cast("array<float>")).toPandas()["v"]), longest)
    centroids, fitted = fit_lists(sample, count, k / rows)
    ratio = ratio or fitted
    graph = spark.sparkContext.broadcast(centroids)

    def placed(batch: pd.DataFrame, row: np.ndarray, place: np.ndarray, **more: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"list": place, "id": batch["id"].to_numpy()[row], "v": batch["v"].to_numpy()[row], **more})

    def store(batches):
        for batch in batches:
            if len(batch):
                yield placed(batch, *graph.value.homes(_levelled(np.stack(batch["v"]), longest)))

    schema = "list long, id long, v array<double>"
    stored = saved(distinct.select("id", "v").mapInPandas(store, schema), "posting-lists")
    share = min(KNOWN_SHARE, KNOWN_NUMBERS / common.n / rows)
    picked = stored.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    picked = picked.select("list", "id", F.transform("v", lambda x: (x / float(np.sqrt(longest))).cast("float")).alias("v")).toPandas().drop_duplicates("id")
    known = spark.sparkContext.broadcast((picked["list"].to_numpy(), np.stack(picked["v"]) if len(picked) else np.zeros((0, common.n), "float32")))

    def ask(batches):
        for whole in batches:
            for at in range(0, len(whole), 50):  # a query can read many lists
                batch = whole.iloc[at : at + 50]
                points = np.stack(batch["v"])
                lengths = np.sqrt((points * points).sum(1))
                # A query's own length does not change the order of inner products.
                points = np.column_stack([points * (np.sqrt(longest) / lengths)[:, None], np.zeros(len(points))])
                row, place = graph.value.within(points, ratio)[:2]
                read = np.zeros((len(points), len(graph.value.centres)), bool)
                read[row, place] = True
                least = least_scores(points[:, :-1] / np.sqrt(longest), read, *known.value, k + 1) * lengths * np.sqrt(longest)
                yield placed(batch, row, place, least=least[row])

    asked = saved(distinct.where("asked").select("id", "v").mapInPandas(ask, f"{schema}, least double"), "list-queries")
    sizes = stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("ask_blocks")), "list")
    sizes = saved(sizes, "list-sizes")

    def spread(table: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        return table.join(sizes, "list").select(*table.columns, own_block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def compare(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asked):
            return pd.DataFrame({"ask": [], "id": [], "score": []}).astype({"ask": "int64", "id": "int64"})
        stored = stored.sort_values("id")
        v, ids, out = np.stack(stored["v"]), stored["id"].to_numpy(), []
        for at in range(0, len(asked), 256):
            part = asked.iloc[at : at + 256]
            scores = np.einsum("qd,nd->qn", np.stack(part["v"]), v)  # adds up in the same order for every pair
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            scores = np.take_along_axis(scores, best, 1)
            row, place = np.nonzero(scores >= part["least"].to_numpy()[:, None])
            out.append(pd.DataFrame({"ask": part["id"].to_numpy()[row], "id": ids[best[row, place]], "score": scores[row, place]}))
        return pd.concat(out)

    keys = ["list", "blocks", "ask_blocks"]
    left, right = spread(stored, "blocks", "ask_blocks").groupBy(*keys), spread(asked, "ask_blocks", "blocks").groupBy(*keys)
    found = left.cogroup(right).applyInPandas(compare, "ask long, id long, score double").groupBy("ask", "id").agg(F.max("score").alias("score"))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("ask").orderBy(F.desc("score"), "id"))).where(F.col("place") <= k + 1)
    named = best.join(distinct.select("id", "ids"), "id").select("ask", "score", F.explode("ids").alias("vec_id"))
    tops = named.groupBy("ask").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k + 1).alias("top"))
    queries = good.where("asks").select(F.col("vec_id").alias("query_id"), "v").join(distinct.where("asked").select("v", F.col("id").alias("ask")), "v").select("query_id", "ask")
    others = F.slice(F.filter("top", lambda t: t["vec_id"] != F.col("query_id")), 1, k)
    ranked = queries.join(tops, "ask").select("query_id", F.posexplode(others).alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def least_scores(queries: np.ndarray, read: np.ndarray, home: np.ndarray, known: np.ndarray, k: int) -> np.ndarray:
    """A score that at least k vectors in the lists read reach, per query; minus infinity where too few are known.

    `read` marks each query's lists, `home` is the list of each known vector. Queries have length 1 and known vectors
    at most that, so the error of single precision is below the amount taken off.
    """
    if len(known) < k:
        return np.full(len(queries), -np.inf)
    scores = np.where(read[:, home], queries.astype("float32") @ known.T, -np.inf)
    return np.partition(scores, len(known) - k, axis=1)[:, len(known) - k] - (known.shape[1] + 4) * 2.0**-23


def _levelled(points: np.ndarray, longest: float) -> np.ndarray:
    """Points with one more coordinate that gives all of them the longest one's length."""
    return np.column_stack([points, np.sqrt(np.maximum(longest - (points * points).sum(1), 0))])


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
