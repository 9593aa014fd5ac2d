"""The nearest vectors to each of a set of query vectors, by an inverted multi-index.

The two halves of all vectors are quantised separately, so K centroids each make K x K cells. A query visits the cells
in order of the summed distances to their two centroids, until it has met enough candidates, and compares itself
with these. How many are enough is measured: for some queries the true neighbours are looked up among all vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

#: Vectors that the centroids are fitted on at most, and rounds of fitting.
FIT_SAMPLE, FIT_ROUNDS = 20_000, 12
#: Cells are made for so many vectors on average, with this many centroids for each half at most.
CELL_ROWS, MAX_CENTROIDS = 16, 512
#: Queries that the number of candidates is measured on, and the share of their neighbours that must be among them.
MEASURED_QUERIES, RECALL = 256, 0.96
#: Vectors and queries that are compared in one step.
VECTOR_BLOCK, QUERY_BLOCK = 4096, 1024


def _directions(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, size, vector`` of all rows whose vector has a direction; the vector as packed doubles.

    Vectors are scaled by a power of two, which changes no digit, so that squares neither overflow nor vanish.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                x = np.array(values.as_py() or (), np.float64)
                if x.size and np.isfinite(x).all() and x.any():
                    found.append((key, x.size, np.ldexp(x, -np.frexp(np.abs(x).max())[1]).tobytes()))
            ids, sizes, packed = zip(*found) if found else ((),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                                             ["id", "size", "vector"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return (rows.where("id IS NOT NULL").mapInArrow(run, "id long, size int, vector binary")
            .groupBy("id").agg(F.min(F.struct("size", "vector")).alias("v")).select("id", "v.size", "v.vector"))


def _unpacked(column, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each row of ``x``, which is the same for all centroids."""
    return (centroids ** 2).sum(axis=1) - 2 * x @ centroids.T


def _centroids(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means by alternate assignment and averaging."""
    found = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(FIT_ROUNDS):
        nearest = _distances(x, found).argmin(axis=1)
        members = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, x)
        found = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], found)
    return found


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many vectors lie in each cell."""

    halves: tuple[np.ndarray, np.ndarray]
    filled: np.ndarray | None = None

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return _distances(unit[:, :cut], self.halves[0]), _distances(unit[:, cut:], self.halves[1])

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.distances(unit)
        return first.argmin(axis=1), second.argmin(axis=1)

    def traverse(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
        """All cells by increasing sum of their two distances.

        The heap holds the edge of what was visited: a pair enters once both pairs before it are done.
        """
        rows, columns = first.argsort(kind="stable").tolist(), second.argsort(kind="stable").tolist()
        first, second = first[rows].tolist(), second[columns].tolist()
        done = [0] * (len(rows) + 1)  # per row, how many of its pairs were visited
        edge = [(first[0] + second[0], 0, 0)]
        while edge:
            _, i, j = heapq.heappop(edge)
            yield rows[i], columns[j]
            done[i] = j + 1
            if j + 1 < len(columns) and (i == 0 or done[i - 1] > j + 1):
                heapq.heappush(edge, (first[i] + second[j + 1], i, j + 1))
            if i + 1 < len(rows) and done[i + 1] == j:
                heapq.heappush(edge, (first[i + 1] + second[j], i + 1, j))


def _best(scores: np.ndarray, units: np.ndarray, query: np.ndarray, ids: list[list[int]], k: int) -> list[tuple[float, int]]:
    """The ``k`` nearest of the scored vectors as (-cosine, id), ties by id. The cosine is computed anew, by itself."""
    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    near = np.flatnonzero((scores >= least - 1e-12) & np.isfinite(scores))
    exact = (units[near] * query).sum(axis=1)
    return sorted((-s, i) for s, at in zip(exact.tolist(), near.tolist()) for i in ids[at])[:k]


def _true_cells(index: DataFrame, queries: list[bytes], size: int, k: int) -> list[tuple[int, int, int]]:
    """``query, i, j``: the cells of the nearest vectors of a few queries, found by comparing them with all vectors."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _unit(np.frombuffer(b"".join(shared.value)).reshape(-1, size))
        for whole in batches:
            for at in range(0, len(whole), VECTOR_BLOCK):
                batch = whole.slice(at, VECTOR_BLOCK)
                scores = wanted @ _unit(_unpacked(batch.column(2), size)).T
                best = np.argsort(-scores, axis=1)[:, :k]
                query = np.repeat(np.arange(len(wanted)), best.shape[1])
                rows = pa.array(best.ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(scores[query, best.ravel()])],
                    ["query", "i", "j", "score"])

    found = index.select("i", "j", "vector").mapInArrow(run, "query long, i int, j int, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return [(r.query, r.i, r.j) for r in best.collect()]  # k rows for each of the few queries


def _enough_candidates(index: DataFrame, multi: MultiIndex, queries: DataFrame, size: int, k: int) -> int:
    """How many candidates a query must meet so that ``RECALL`` of the true neighbours are among them."""
    some = [bytes(r.vector) for r in queries.orderBy(F.xxhash64("vector")).limit(MEASURED_QUERIES).collect()]
    true: dict[int, list[tuple[int, int]]] = {}
    for query, i, j in _true_cells(index, some, size, k):
        true.setdefault(query, []).append((i, j))
    needed = []
    first, second = multi.distances(_unit(np.frombuffer(b"".join(some)).reshape(-1, size)))
    for query, cells in true.items():
        met, missing = 0, len(cells)
        for cell in multi.traverse(first[query], second[query]):
            met += int(multi.filled[cell])
            here = cells.count(cell)
            needed += [met] * here
            missing -= here
            if not missing:
                break
    return int(np.quantile(needed, RECALL, method="higher"))


def _visits(queries: DataFrame, multi: MultiIndex, size: int, candidates: int) -> DataFrame:
    """``i, cells, query, vector``: each query with the cells it visits, a row for each first half."""
    shared = queries.sparkSession.sparkContext.broadcast(multi)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            if not len(batch):
                continue
            first, second = index.distances(_unit(_unpacked(batch.column(1), size)))
            found = []
            for row in range(len(batch)):
                cells: dict[int, list[int]] = {}
                met = 0
                for i, j in index.traverse(first[row], second[row]):
                    if index.filled[i, j]:
                        cells.setdefault(i, []).append(j)
                        met += index.filled[i, j]
                        if met >= candidates:
                            break
                found += [(i, js, row) for i, js in cells.items()]
            halves, cells, rows = zip(*found)
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves, pa.int32()), pa.array(cells, pa.list_(pa.int32())), batch.column(0).take(taken),
                 batch.column(1).take(taken)], ["i", "cells", "query", "vector"])

    return queries.select("query", "vector").mapInArrow(run, "i int, cells array<int>, query long, vector binary")


def _blocks(rows: DataFrame, size: int, centroids: int) -> np.ndarray:
    """Into how many blocks of ``size`` rows each first half is cut."""
    counts = np.zeros(centroids, np.int64)
    for r in rows.groupBy("i").count().collect():  # one row for each centroid at most
        counts[r["i"]] = r["count"]
    return np.maximum(-(-counts // size), 1)


def _compared(index: DataFrame, visits: DataFrame, size: int, k: int, centroids: int) -> DataFrame:
    """``query, id, score``: the nearest of the candidates in each block.

    Vectors and queries of one first half are cut into blocks, and each block of the one meets each of the other.
    """
    vector_blocks, query_blocks = _blocks(index, VECTOR_BLOCK, centroids), _blocks(visits, QUERY_BLOCK, centroids)

    def of(counts: np.ndarray) -> Column:
        return F.element_at(F.lit(counts.tolist()), F.col("i") + 1)

    def every(counts: np.ndarray) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), of(counts).cast("long") - 1))

    mine = F.pmod(F.xxhash64("vector"), of(vector_blocks).cast("long"))
    left = index.select("i", mine.alias("v"), every(query_blocks).alias("q"), "j", "vector", "ids")
    mine = F.pmod(F.xxhash64("query"), of(query_blocks).cast("long"))
    right = visits.select("i", every(vector_blocks).alias("v"), mine.alias("q"), "cells", "query", "vector")

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            units, wanted = (_unit(_unpacked(t["vector"], size)) for t in (vectors, queries))
            visited = np.zeros((len(queries), centroids), bool)
            for row, cells in enumerate(queries["cells"].to_pylist()):
                visited[row, cells] = True
            scores = np.where(visited[:, vectors["j"].to_numpy()], wanted @ units.T, -np.inf)
            ids = vectors["ids"].to_pylist()
            for row, query in enumerate(queries["query"].to_pylist()):
                found += [(query, i, -s) for s, i in _best(scores[row], units, wanted[row], ids, k)]
        query, near, score = zip(*found) if found else ((),) * 3
        return pa.table({"query": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})

    keys = ("i", "v", "q")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query long, id long, score double")


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, by cosine: ``query_id, rank, vec_id, score``.

    Both tables have an id and a vector. A query never finds the vector of its own id. The nearest come first, equally
    near ones by smaller id. Vectors that are null, empty, zero or hold null or non-finite components take no part, nor
    do those whose length is not that of most vectors, or rows without an id. Of rows that share an id, one counts.

    Equal vectors are indexed once with their ``k + 1`` smallest ids, as no other copy can be among the nearest, and equal
    queries are searched for once. The centroids are fitted on ``FIT_SAMPLE`` vectors; all are indexed.
    """
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = saved(_directions(vectors, id_col, vector_col), "directions")
    sizes = usable.groupBy("size").count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return nothing
    size = sizes[0]["size"]
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = saved(usable.where(F.col("size") == size).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    asked = _directions(queries, id_col, vector_col).where(F.col("size") == size).select(F.col("id").alias("query_id"), "vector")
    asked = saved(asked, "query-vectors")
    once = saved(asked.groupBy("vector").agg(F.min("query_id").alias("query")), "distinct-queries")
    if once.isEmpty():
        return nothing

    sample = _unit(_unpacked(distinct.select("vector").orderBy(F.xxhash64("vector")).limit(FIT_SAMPLE).toArrow()["vector"], size))
    centroids = min(max(round((distinct.count() / CELL_ROWS) ** 0.5), 1), MAX_CENTROIDS, len(sample))
    cut = (size + 1) // 2
    multi = MultiIndex((_centroids(sample[:, :cut], centroids, 1), _centroids(sample[:, cut:], centroids, 2)))
    shared = spark.sparkContext.broadcast(multi)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i, j = shared.value.cells(_unit(_unpacked(batch.column(0), size)))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *batch.columns], ["i", "j", "vector", "ids"])

    index = saved(distinct.mapInArrow(filed, "i int, j int, vector binary, ids array<long>"), "multi-index")
    multi.filled = np.zeros((centroids, centroids), np.int64)
    for r in index.groupBy("i", "j").count().collect():  # one row for each cell at most
        multi.filled[r["i"], r["j"]] = r["count"]
    candidates = _enough_candidates(index, multi, once, size, k + 1)
    visits = saved(_visits(once, multi, size, candidates), "visited-cells")
    found = _compared(index, visits, size, k + 1, centroids)
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    named = asked.join(once, "vector").select("query_id", "query").join(found, "query").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return named.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
