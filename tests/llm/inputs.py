"""Small inputs, made up for the tests, shared by the tests of the corpus operations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

#: Columns that a table may have beside id and text; their names are also used inside the operations.
CLASHING = ("doc", "kept", "digest", "run", "bits", "key", "node", "component", "component_id", "value", "term",
            "spans", "found", "anchors", "n", "word", "ids")


def documents(spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """A table of ids and texts with further columns of clashing names."""
    schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHING)
    return spark.createDataFrame([(*row, *CLASHING) for row in rows], schema)


def smallest_reachable(nodes: Iterable[int], links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node reaches, by plain union-find."""
    parent = {n: n for n in nodes}

    def root(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in parent}
