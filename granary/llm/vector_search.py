"""Find nearest vectors with an inverted multi-index.

Vectors are cut into two halves, and each half is quantised on its own: a pair
of centroids names a cell, so few centroids give many cells. For a query, cells
are visited in order of the summed inner products of its halves with their
centroids; a heap yields the pairs one by one until the cells hold a certain
share of all vectors. Vectors of visited cells are ranked by the exact inner
product in double precision.

Equal vectors are one entry that keeps its smallest ids, as many as a result
can show, so a vector repeated any number of times costs no more than another.
Spark groups the cells of each first-half centroid with the queries that visit
any of them. Large groups are cut into parts of bounded size, and so are their
queries.

Centroids are fitted on at most SAMPLE_VECTORS vectors; all vectors are indexed.
The visited share is the smallest that finds the wanted part of the true
neighbours within that sample, measured with MEASURED_QUERIES of its vectors.
Clustered vectors need a small share, vectors without clusters a large one.

Defined cases: a vector that is null, all zero, or holds null, NaN or infinite
components takes no part, as a query or as a result; neither does one with
another number of components than most. Fewer candidates than asked for are all
returned. Ties go to the smaller id. Repeated rows count once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.sources.files import input_path
from granary.sources.session import materialize

SAMPLE_VECTORS = 20_000
CENTROIDS = 64
MEASURED_QUERIES = 300
RECALL = 0.95
LEAST_VISITED = 2_000
PART_VECTORS = 10_000
PART_QUERIES = 2_000


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims).astype(np.float64)


def fit_centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids by k-means, started on points far from each other."""
    rng = np.random.default_rng(7)
    chosen = [points[rng.integers(len(points))]]
    nearest = np.full(len(points), np.inf)
    for _ in range(min(count, len(points)) - 1):
        nearest = np.minimum(nearest, ((points - chosen[-1]) ** 2).sum(1))
        if not nearest.sum():
            break
        chosen.append(points[rng.choice(len(points), p=nearest / nearest.sum())])
    centres = np.array(chosen)
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        held = np.bincount(own, minlength=len(centres))
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Non-empty cells by falling ``first[i] + second[j]`` until they hold
    ``wanted`` vectors."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    out, held = [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i] * len(second) + b[j])
        if sizes[cell]:
            out.append(cell)
            held += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))
    return out


def share_to_visit(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> float:
    """The share of all vectors that a query has to visit so that ``recall`` of
    its ``k`` nearest are among them, measured within ``points``."""
    k = min(k, len(points) - 1)
    if k < 1:
        return 1.0
    asked, cut = points[:MEASURED_QUERIES], points.shape[1] // 2
    exact = asked @ points.T
    np.fill_diagonal(exact, -np.inf)
    true = np.argpartition(-exact, k - 1, axis=1)[:, :k]
    # Cells are visited by this sum, so it also orders the vectors in them.
    reached = (asked[:, :cut] @ books[0].T)[:, _nearest(points[:, :cut], books[0])]
    reached += (asked[:, cut:] @ books[1].T)[:, _nearest(points[:, cut:], books[1])]
    before = [len(points) - np.searchsorted(np.sort(row), row[near]) for row, near in zip(reached, true, strict=True)]
    return float(np.quantile(np.concatenate(before), recall, method="higher")) / len(points)


def _assign(dims: int, books: tuple[np.ndarray, np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _matrix(batch["embedding"], dims)
        cut = dims // 2
        first, second = _nearest(points[:, :cut], books[0]), _nearest(points[:, cut:], books[1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32))],
            [*batch.schema.names, "first", "second"],
        )


def _route(
    dims: int, books: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, wanted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The cells that each query visits, a row for each first centroid."""
    for batch in slices_of(batches, 500):
        points = _matrix(batch["embedding"], dims)
        cut = dims // 2
        near, far = points[:, :cut] @ books[0].T, points[:, cut:] @ books[1].T
        rows, first, second = [], [], []
        for row, (f, s) in enumerate(zip(near, far, strict=True)):
            cells = np.sort(visited_cells(f, s, sizes, wanted))
            own, cuts = np.unique(cells // len(s), return_index=True)
            rows += [row] * len(own)
            first += own.tolist()
            second += np.split(cells % len(s), cuts[1:])
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(rows, pa.int64())) for c in batch.columns), pa.array(first, pa.int32()), pa.array(second, pa.list_(pa.int32()))],
            [*batch.schema.names, "first", "visited"],
        )


def slices_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _rank(dims: int, k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """The best ``k`` vectors for each query in the cells of a group it visits."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and vectors.num_rows:
        asked, found = queries["query_id"].to_numpy(), vectors["ids"].combine_chunks()
        scores = _matrix(queries["embedding"].combine_chunks(), dims) @ _matrix(vectors["embedding"].combine_chunks(), dims).T
        visits = np.zeros((len(asked), CENTROIDS), dtype=bool)
        visited = queries["visited"].combine_chunks()
        visits[np.repeat(np.arange(len(asked)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()] = True
        scores[~visits[:, vectors["second"].to_numpy()]] = -np.inf
        cuts, ids = found.offsets.to_numpy() - found.offsets[0].as_py(), found.flatten().to_numpy()
        most = min(k + 1, scores.shape[1])
        for query, row in zip(asked.tolist(), scores, strict=True):
            least = np.partition(row, -most)[-most]
            best = np.flatnonzero((row >= least) & (row > -np.inf))
            if not len(best):
                continue
            own = np.concatenate([ids[cuts[i] : cuts[i + 1]] for i in best])
            score = np.repeat(row[best], np.diff(cuts)[best])
            score, own = score[own != query], own[own != query]
            order = np.lexsort((own, -score))[:k]
            out["query_id"].append(np.full(len(order), query))
            out["vec_id"].append(own[order])
            out["score"].append(score[order])
    joined = {n: np.concatenate(x) if x else np.zeros(0, np.float64 if n == "score" else np.int64) for n, x in out.items()}
    return pa.table(joined)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of ``vectors``
    (vec_id, embedding) for each of ``queries`` (the same columns), without the
    query's own id. About ``recall`` of the true neighbours are found, or more."""
    columns = "query_id long, vec_id long, score double"

    def sound(df: DataFrame) -> DataFrame:
        double = F.transform("embedding", lambda x: x.cast("double"))
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)).select(
            "vec_id", double.alias("embedding")
        )

    usual = sound(vectors).groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = usual["dims"]
    same = F.size("embedding") == dims
    # The smallest ids of equal vectors, first among rows that share a hash of the id.
    part = Window.partitionBy("embedding", "salt").orderBy("vec_id")
    entries = (
        sound(vectors)
        .where(same)
        .withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
        .withColumn("n", F.dense_rank().over(part))
        .where(F.col("n") <= k + 1)
        .groupBy("embedding")
        .agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids"))
    )
    entries = materialize(entries, "vector-entries")
    count = entries.count()
    sample = entries.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).toArrow()
    points = _matrix(sample["embedding"].combine_chunks(), dims)
    books = (fit_centroids(points[:, : dims // 2], CENTROIDS), fit_centroids(points[:, dims // 2 :], CENTROIDS))
    index = materialize(
        entries.mapInArrow(partial(_assign, dims, books), "embedding array<double>, ids array<long>, first int, second int"),
        "vector-cells",
    )
    sizes = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for row in index.groupBy("first", "second").count().collect():
        sizes[row["first"], row["second"]] = row["count"]
    wanted = max(LEAST_VISITED, math.ceil(share_to_visit(points, books, k, recall) * count))
    asked = sound(queries).where(same).withColumnRenamed("vec_id", "query_id").select("query_id", "embedding")
    query_parts = asked.count() // PART_QUERIES + 1
    parts = F.element_at(F.array(*[F.lit(int(n) // PART_VECTORS + 1) for n in sizes.sum(1)]), F.col("first") + 1)
    routed = (
        asked.mapInArrow(
            partial(_route, dims, books, sizes.ravel(), wanted),
            "query_id long, embedding array<double>, first int, visited array<int>",
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("query_part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int"))
    )
    held = index.withColumn("part", F.pmod(F.xxhash64("embedding"), parts).cast("int")).withColumn(
        "query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))
    )

    def rank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _rank(dims, k, queries, vectors)

    keys = ["first", "part", "query_part"]
    found = routed.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(rank, columns)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Partitioned by query first, so that repeated rows merge without another shuffle.
    distinct = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (
        distinct.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_to_twentieths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(input_path(tables_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
