"""How quality filters interact: what each one removes, at every place in every order.

Each document fails some of the filters, and only the number of documents per set of failed filters matters. These
counts form a decision diagram for each part of the corpus: a level per filter, a branch for passing and one for
failing. Swapping two neighbouring levels gives the diagram of another order, and the path on which every filter is
passed tells what each step of that order removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
MEASURES = "words long, distinct_words long, capitals long, points long, symbols long, digest binary"
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_measures(docs: DataFrame, columns: Sequence[str], text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with counts over each whole text and its SHA-256 digest; null is read as empty.

    Words are separated by ASCII white space and compared with their case; ``points`` are code points.
    """
    rows = docs.select(*columns, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def measure(text: bytes) -> tuple[int, int, int, int, bytes]:
        words = text.split()
        return (len(words), len(set(words)), len(text) - len(text.translate(None, CAPITALS)),
                len(text) - len(text.translate(None, SYMBOLS)), hashlib.sha256(text).digest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(columns))
            found = [measure(t.as_buffer().to_pybytes()) for t in texts.cast(pa.large_binary())]
            words, distinct, capitals, symbols, digests = zip(*found) if found else ((),) * 5
            counts = [pa.array(c, pa.int64()) for c in (words, distinct, capitals)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *counts, pc.utf8_length(texts).cast(pa.int64()), pa.array(symbols, pa.int64()),
                 pa.array(digests, pa.binary())], [*columns, *names])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kept}, {MEASURES}")


class Diagram:
    """A decision diagram whose nodes carry the summed counts of the documents below them.

    Nodes are numbers; equal ones are stored once, and 0 stands for no documents at any level.
    """

    def __init__(self, counts: np.ndarray):
        """``counts`` has a row of counts for each failure mask; the lowest bit is the first filter."""
        self.levels = len(counts).bit_length() - 1
        self.weights = [np.zeros(counts.shape[1], np.int64)]
        self.branches = [(0, 0)]
        self.known: dict = {}
        row = [self._leaf(c) for c in counts]
        while len(row) > 1:  # the last filter is the highest bit, so its two halves meet first
            half = len(row) // 2
            row = [self.node(row[i], row[i + half]) for i in range(half)]
        self.root = row[0]

    def _leaf(self, counts: np.ndarray) -> int:
        return self._number(counts.tobytes(), counts, (0, 0)) if counts.any() else 0

    def node(self, passed: int, failed: int) -> int:
        if not passed and not failed:
            return 0
        return self._number((passed, failed), self.weights[passed] + self.weights[failed], (passed, failed))

    def _number(self, key, weight: np.ndarray, branches: tuple[int, int]) -> int:
        if key not in self.known:
            self.known[key] = len(self.weights)
            self.weights.append(weight)
            self.branches.append(branches)
        return self.known[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; nodes below these two stay as they are."""
        done: dict[int, int] = {}

        def changed(node: int, above: int) -> int:
            if node and node not in done:
                passed, failed = self.branches[node]
                if above:
                    done[node] = self.node(changed(passed, above - 1), changed(failed, above - 1))
                else:
                    (a, b), (c, d) = self.branches[passed], self.branches[failed]
                    done[node] = self.node(self.node(a, c), self.node(b, d))
            return done.get(node, 0)

        self.root = changed(self.root, level)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What is kept and removed at each level, along the path on which every filter is passed."""
        node = self.root
        for _ in range(self.levels):
            node, failed = self.branches[node]
            yield self.weights[node], self.weights[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose exchange with the next one leads through all orders of ``n`` things, each once."""
    if n < 2:
        return
    sweeps = cycle((range(n - 2, -1, -1), range(n - 1)))
    yield from next(sweeps)
    for i, place in enumerate(neighbour_swaps(n - 1)):
        yield place + (i + 1) % 2  # the last thing stands in front after every other sweep
        yield from next(sweeps)


def order_steps(counts: np.ndarray, letters: str) -> pd.DataFrame:
    """One row per order of the filters and step in it, from the counts (all, good, toxic) per failure mask."""
    diagram, order, found = Diagram(counts), list(letters), []
    masks = np.arange(len(counts))
    fails = {c: counts[masks >> i & 1 == 1, 0].sum() for i, c in enumerate(letters)}
    only = {c: counts[1 << i, 0] for i, c in enumerate(letters)}
    for place in (None, *neighbour_swaps(len(letters))):
        if place is not None:
            diagram.swap(place)
            order[place], order[place + 1] = order[place + 1], order[place]
        for step, (kept, removed) in enumerate(diagram.steps()):
            c = order[step]
            found.append(("".join(order), step + 1, c, kept[0], removed[0], fails[c] - removed[0], only[c], removed[1], removed[2]))
    table = pd.DataFrame(found, columns=["filter_order", "step", "letter", *STEP_COLUMNS[:-1]])
    table["shapley"] = table.groupby("letter")["removed"].transform("sum")
    return table.drop(columns="letter")


def audit(failures: DataFrame, filters: dict[str, Column], part_col: str = "part", good_col: str = "good",
          toxic_col: str = "toxic") -> DataFrame:
    """Every order of ``filters`` applied to every part, step by step.

    ``filters`` names each filter by one letter and gives the condition under which a document fails it; null means
    that it passes. ``good_col`` and ``toxic_col`` are conditions too. Returns ``part``, ``filter_order``, ``step``
    (from 1) and the numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter,
    removed earlier), ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost`` among the removed,
    and ``shapley``, the filter's ``removed`` summed over all orders.

    A null part is the part ''. Repeated rows count one by one; an empty table gives an empty result. Documents are
    counted per part and set of failed filters first, so a part reaches its task as 2^n rows at most. All orders
    are listed, so use it for up to about seven filters.
    """
    letters = "".join(filters)

    def as_bit(condition) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("long")

    mask = sum((as_bit(c) * (1 << i) for i, c in enumerate(filters.values())), F.lit(0).cast("long"))
    counted = failures.groupBy(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), F.sum(as_bit(F.col(good_col))).alias("good"), F.sum(as_bit(F.col(toxic_col))).alias("toxic"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(letters), 3), np.int64)
        counts[part["mask"]] = part[["n", "good", "toxic"]]
        steps = order_steps(counts, letters)
        steps.insert(0, "part", part["part"].iloc[0])
        return steps

    columns = ", ".join(f"{c} long" for c in STEP_COLUMNS)
    return counted.groupBy("part").applyInPandas(run, f"part string, filter_order string, step int, {columns}")


def repeats_earlier(measured: DataFrame, id_col: str = "doc_id", name: str = "repeats") -> DataFrame:
    """``measured`` with whether a row of a smaller id has the same digest; never so for null ids.

    The smallest id of each text is joined back by text and id together, so a text with very many copies is
    spread over all tasks.
    """
    first = measured.groupBy("digest").agg(F.min(id_col).alias(id_col)).withColumn("_first", F.lit(True))
    joined = measured.join(first, ["digest", id_col], "left")
    return joined.withColumn(name, F.col("_first").isNull() & F.col(id_col).isNotNull()).drop("_first")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the corpus filters for length, repetition, capitals, symbols and repeated texts, per language.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capitals A-Z. D: any of ``#$%&*|``. E: the whole
    text of a smaller ``doc_id``. ``labels`` marks documents of quality 1 and toxic ones; documents without a label
    are neither, and one with several labels is what any of them says.
    """
    measured = saved(text_measures(docs, ["doc_id", "lang"]), "text-measures")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = repeats_earlier(measured).join(marks, "doc_id", "left")
    return audit(judged, {
        "A": F.col("words") < 100,
        "B": 100 * F.col("distinct_words") < 80 * F.col("words"),
        "C": 100 * F.col("capitals") > 10 * F.col("points"),
        "D": F.col("symbols") > 0,
        "E": F.col("repeats"),
    }, part_col="lang")
