"""Near-duplicate vectors by passes over lists sorted by random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.llm.components import connected_components
from reqlens.llm.storage import saved

#: Members of a group that are compared with each other in one task.
BLOCK = 2048
#: Passes end once a round of them adds no more than this share of all joins between vectors.
NEW_JOINS = 0.001


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, size, vector`` (packed doubles) of each distinct id whose vector has a direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, packed = [], [], []
            for key, values in zip(batch.column(0), batch.column(1)):
                x = None if values.as_py() is None else np.array(values.as_py(), np.float64)
                if x is not None and x.size and np.isfinite(x).all() and x.any():
                    unit = x / np.abs(x).max()
                    ids.append(key)
                    sizes.append(x.size)
                    packed.append((unit / np.linalg.norm(unit)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.as_py() for i in ids], batch.column(0).type), pa.array(sizes, pa.int32()),
                 pa.array(packed, pa.binary())], ["id", "size", "vector"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.where("id IS NOT NULL").mapInArrow(run, f"id {kind}, size int, vector binary").dropDuplicates(["id"])


def _sort_keys(units: DataFrame, passes: int, seed: int) -> DataFrame:
    """Each vector once per pass with its sort key: 64 concatenated one-bit hashes by random hyperplanes."""
    schema = T.StructType([T.StructField("pass", T.IntegerType()), T.StructField("key", T.LongType()),
                           *units.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                if size not in planes:
                    planes[size] = np.random.default_rng([size, seed]).standard_normal((size, passes * 64))
                x = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(-1, size)
                keys = np.packbits(x @ planes[size] > 0, axis=1).view(">u8") ^ np.uint64(1 << 63)
                for p in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), p, np.int32)), pa.array(keys[:, p].astype("<u8").view("<i8")),
                         *rows.columns], ["pass", "key", *rows.schema.names])

    return units.mapInArrow(run, schema)


def _window_links(keyed: DataFrame, threshold: float, window: int) -> DataFrame:
    """Pairs with cosine ``threshold`` or more among the ``window`` predecessors of each row in its sorted list."""
    kind = keyed.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, ids, x = None, None, None
        for batch in batches:
            lists = np.stack([batch.column("pass").to_numpy(), batch.column("size").to_numpy()], axis=1)
            cuts = [0, *(np.nonzero((lists[1:] != lists[:-1]).any(axis=1))[0] + 1).tolist(), len(lists)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, here = batch.slice(start, end - start), tuple(lists[start])
                new_ids = np.array(part.column("id").to_pylist())
                new = np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(-1, here[1])
                ids, x = (np.append(ids, new_ids), np.vstack([x, new])) if of == here else (new_ids, new)
                first = len(ids) - len(new_ids)
                found = []
                for step in range(1, min(window, len(ids) - 1) + 1):
                    at = np.arange(max(first, step), len(ids))
                    near = at[np.einsum("ij,ij->i", x[at], x[at - step]) >= threshold]
                    found += [(ids[near], ids[near - step])]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(side).tolist(), part.column("id").type) for side in zip(*found)],
                        ["a", "b"])
                of, ids, x = here, ids[-window:], x[-window:]

    order = ["pass", "size", "key", "id"]
    spread = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    found = spread.mapInArrow(run, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked_groups(units: DataFrame, threshold: float, passes: int, window: int) -> DataFrame:
    """``node, component`` of all linked vectors, by as many rounds of passes as it takes to find them."""
    groups, joins, seed = None, 0, 0
    while True:
        links = _window_links(_sort_keys(units, passes, seed), threshold, window)
        groups = saved(connected_components(links if groups is None else links.union(groups)), "vector-groups")
        before, joins, seed = joins, groups.where("node != component").count(), seed + 1
        if joins - before <= NEW_JOINS * joins:
            return groups


def _counted_links(members: DataFrame, threshold: float) -> DataFrame:
    """For each member of a group, how many others of the group it is linked to directly, copies included.

    A large group is cut into blocks of about ``BLOCK`` members, and each pair of blocks is one task's
    matrix product. Only counts leave a task, never pairs.
    """
    kind = members.schema["id"].dataType.simpleString()
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = rows.select("component", F.col("block").alias("i"), F.col("other").alias("j"), "id", "vector", "copies",
                        F.lit(True).alias("asks"), F.expr("block = other").alias("answers"))
    others = rows.where("block != other").select("component", F.col("other").alias("i"), F.col("block").alias("j"),
                                                 "id", "vector", "copies", F.lit(False).alias("asks"), F.lit(True).alias("answers"))

    def run(group: pa.Table) -> pa.Table:
        x = np.array([np.frombuffer(v) for v in group.column("vector").to_pylist()])
        asks, answers = (np.array(group.column(c).to_pylist(), bool) for c in ("asks", "answers"))
        copies = group.column("copies").to_numpy().astype(float)
        n = (x[asks] @ x[answers].T >= threshold) @ copies[answers]
        if group.column("i")[0] == group.column("j")[0]:
            n += copies[asks] * (np.einsum("ij,ij->i", x[asks], x[asks]) < threshold) - 1
        return pa.table({"id": group.column("id").filter(pa.array(asks)), "n": pa.array(np.rint(n).astype(np.int64))})

    return (asked.union(others).groupBy("component", "i", "j").applyInArrow(run, f"id {kind}, n long")
            .groupBy("id").agg(F.sum("n").alias("n_links")))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.95, passes: int = 24, window: int = 32) -> DataFrame:
    """Group vectors that are linked by steps of cosine ``threshold`` or more, in double precision.

    Vectors of equal direction are merged first. Each pass sorts the others by other random hashes and compares
    each one with ``window`` predecessors. The verified pairs of all passes together form groups. Rounds of
    ``passes`` are added until one joins almost nothing new, so larger and denser tables get more of them.
    Within a group every member's links are then counted completely. No pair below the threshold is linked.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` (the smallest id of the
    group) and ``kept`` (whether it is this row's). Vectors that are null, empty, zero or hold null or
    non-finite components, and vectors of different length, are never linked. Rows that repeat an id count as
    one vector and get the same result; a null id gets a null component and is not kept. An empty table gives
    an empty result; further columns are ignored.
    """
    units = saved(_usable(vectors, id_col, vector_col), "vectors")
    merged = saved(units.groupBy("size", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "directions")
    groups = _linked_groups(merged.select("id", "size", "vector"), threshold, passes, window)
    members = merged.join(groups.withColumnRenamed("node", "id"), "id", "left")
    counted = _counted_links(members.where("component IS NOT NULL"), threshold)
    linked = members.where("component IS NOT NULL OR copies > 1").join(counted, "id", "left").select(
        "size", "vector", F.coalesce("component", "id").alias("component"),
        F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
    found = units.join(linked, ["size", "vector"]).select(F.col("id").alias("node"), "component", "n_links")
    ids = vectors.select(F.col(id_col).alias("vec_id"))
    return ids.join(found, ids.vec_id == found.node, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.expr("component IS NULL AND vec_id IS NOT NULL OR component = vec_id"), F.lit(False)).alias("kept"))
