"""The best documents for each of a set of query texts, by words they share.

Every document is scored for every query, but most pairs are never looked at. Documents and queries are put into two
hierarchies whose nodes hold, per word, the largest value below them. The product of two nodes bounds the score of
each pair below; if it is under the weakest score that still counts for all these queries, the whole batch is left out.
The results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

#: Queries that are searched for together; their words and weights are sent to every task.
QUERY_BLOCK = 512
#: Numbers in the table of documents and words that a task holds at once.
TABLE_CELLS = 1 << 22
#: Documents and queries in a leaf of their hierarchies, and children of each node above.
DOC_LEAF, QUERY_LEAF, FAN_OUT = 32, 8, 4
#: One document in so many is searched first; its results are lower bounds for those of the whole search.
FIRST_SHARE = 32

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of ASCII letters and digits, lower-cased, and of all other characters."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: set[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the document's number of terms ``n``, and those in ``vocabulary`` with their counts, as packed integers."""
    number = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(sorted(vocabulary))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value
        for batch in batches:
            lengths, words, counts = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                tf = Counter(found)
                shared = sorted(known[t] for t in tf.keys() & known.keys())
                of = {known[t]: tf[t] for t in tf.keys() & known.keys()}
                lengths.append(len(found))
                words.append(np.array(shared, "<i4").tobytes())
                counts.append(np.array([of[i] for i in shared], "<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(words, pa.binary()),
                                              pa.array(counts, pa.binary())], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, n long, terms binary, counts binary")


def _documents_per_term(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term stands; tasks add up theirs before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0)), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    sums = counted.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    table = sums.toArrow()  # one row for each word of the queries at most
    found = np.zeros(size, np.int64)
    found[table["term"].to_numpy()] = table["df"].to_numpy()
    return found


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """The maxima of all nodes, level by level from the leaves to a single root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT)))
    return levels


@dataclass
class Search:
    """Queries with the best documents found so far, and the weights by which documents are scored."""

    queries: np.ndarray  # one row per query: 1 for each of its terms
    weights: np.ndarray
    n_docs: int
    n_terms: int
    k: int
    weakest: np.ndarray  # per query: documents that score less can't be among the best
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Queries that share common words, and so usually a language, come to lie together.
        common = np.argsort(self.weights, kind="stable")
        self.order = np.lexsort(self.queries[:, common[:64]].T[::-1])
        leaves = np.maximum.reduceat(self.queries[self.order], np.arange(0, len(self.order), QUERY_LEAF))
        self.query_levels = _levels(leaves)
        self.leaf_terms = [np.flatnonzero(leaf) for leaf in leaves]

    def add(self, ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, words: np.ndarray, tf: np.ndarray) -> None:
        """Search a block of documents. ``rows``, ``words`` and ``tf`` list the terms of each by position in the block."""
        m = 50 + 50 * lengths * self.n_docs // self.n_terms
        scores = self.weights[words] * (1_000_000_000 * tf // (1000 * tf + 20 * m[rows]))
        table = np.zeros((len(ids), len(self.weights)))
        table[rows, words] = scores  # whole numbers below 2^53, so all sums are exact
        commonest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(commonest, rows, self.weights[words])
        order = np.argsort(commonest, kind="stable")
        table, ids = table[order], ids[order]
        doc_levels = _levels(np.maximum.reduceat(table, np.arange(0, len(ids), DOC_LEAF)))
        bounds = [[d @ q.T for q in self.query_levels] for d in doc_levels]
        self._visit(ids, table, bounds, len(doc_levels) - 1, 0, len(self.query_levels) - 1, 0)

    def _visit(self, ids: np.ndarray, table: np.ndarray, bounds: list[list[np.ndarray]], doc_level: int, doc: int,
               query_level: int, query: int) -> None:
        """Compare the documents and queries below two nodes, unless their bound rules them out.

        As a method it leaves no reference cycle, so each block's tables are freed before the next one's are made.
        """
        leaf = slice(query * QUERY_LEAF * FAN_OUT ** query_level, (query + 1) * QUERY_LEAF * FAN_OUT ** query_level)
        bound = bounds[doc_level][query_level][doc, query]
        if bound <= 0 or bound < self.weakest[self.order[leaf]].min():
            return
        if not doc_level and not query_level:
            docs = slice(doc * DOC_LEAF, (doc + 1) * DOC_LEAF)
            self._compare(ids[docs], table[docs], self.order[leaf], self.leaf_terms[query])
        elif doc_level >= query_level:
            below = range(doc * FAN_OUT, min((doc + 1) * FAN_OUT, len(bounds[doc_level - 1][query_level])))
            for child in sorted(below, key=lambda c: -bounds[doc_level - 1][query_level][c, query]):
                self._visit(ids, table, bounds, doc_level - 1, child, query_level, query)
        else:
            for child in range(query * FAN_OUT, min((query + 1) * FAN_OUT, len(self.query_levels[query_level - 1]))):
                self._visit(ids, table, bounds, doc_level, doc, query_level - 1, child)

    def _compare(self, ids: np.ndarray, table: np.ndarray, queries: np.ndarray, words: np.ndarray) -> None:
        scores = table[:, words] @ self.queries[queries][:, words].T
        for q, column in zip(queries.tolist(), scores.T):
            good = (column > 0) & (column >= self.weakest[q])
            if good.any():
                self.found.setdefault(q, []).append((column[good], ids[good]))
                if sum(len(s) for s, _ in self.found[q]) >= 2 * self.k:
                    self._shorten(q)

    def _shorten(self, q: int) -> None:
        scores, ids = map(np.concatenate, zip(*self.found[q]))
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[q] = [(scores[best], ids[best])]
        if len(best) == self.k:
            self.weakest[q] = max(self.weakest[q], scores[best[-1]])

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of the best documents found."""
        for q in self.found:
            self._shorten(q)
        parts = [(np.full(len(ids), q), ids, scores) for q, [(scores, ids)] in self.found.items()]
        return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, int),) * 3


def _best(counted: DataFrame, search: Search) -> DataFrame:
    """``query, id, score, rank``: the best documents of all tasks."""
    shared = counted.sparkSession.sparkContext.broadcast(search)
    rows_at_once = max(DOC_LEAF, min(1024, TABLE_CELLS // len(search.weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        own = Search(s.queries, s.weights, s.n_docs, s.n_terms, s.k, s.weakest.copy())
        for whole in batches:
            for at in range(0, len(whole), rows_at_once):
                batch = whole.slice(at, rows_at_once)
                sizes = [len(x) // 4 for x in batch.column(2).to_pylist()]
                own.add(batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.repeat(np.arange(len(batch)), sizes),
                        _unpacked(batch.column(2)), _unpacked(batch.column(3)).astype(np.int64))
        query, ids, scores = own.best()
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, pa.int64()),
                                          pa.array(scores.astype(np.int64))], ["query", "id", "score"])

    found = counted.where("id IS NOT NULL AND length(terms) > 0").mapInArrow(run, "query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k)


def _search_block(docs: DataFrame, texts: list[str | None], k: int, id_col: str, text_col: str) -> DataFrame:
    wanted = [set(terms(t)) for t in texts]
    vocabulary = sorted(set().union(*wanted))
    counted = saved(term_counts(docs, set(vocabulary), id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _documents_per_term(counted, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    number = {t: i for i, t in enumerate(vocabulary)}
    queries = np.zeros((len(texts), len(vocabulary)))
    for row, words in zip(queries, wanted):
        row[[number[t] for t in words]] = 1
    search = Search(queries, weights, n_docs, n_terms, k, np.zeros(len(texts)))
    some = _best(counted.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0), search).where(F.col("rank") == k)
    for query, _, score, _ in some.collect():  # one row per query of the block at most
        search.weakest[query] = score
    return _best(counted, search)


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are lower-cased words. Of N documents with terms, a term that df of them hold weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document scores w * (10^9 tf div (1000 tf + 20 m)) for each different
    term of the query, where m = 50 + 50 n N div L compares its length n with the mean L / N. Only scores above 0 count;
    equal ones go to the smaller id.

    Null and empty texts have no terms: such documents match nothing, such queries have no result. Documents
    without an id count in the statistics but are never returned, and repeated rows are ranked one by one. Equal
    rows of ``queries`` are one query. Queries are searched for in blocks of ``QUERY_BLOCK``.
    """
    listed = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).cast("string").alias("text")).distinct()
    listed = saved(listed, "queries")
    blocks = math.ceil(listed.count() / QUERY_BLOCK)
    kind = listed.schema["item_id"].dataType
    result = docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for i in range(blocks):
        block = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        if not any(terms(r.text) for r in block):
            continue
        ids = docs.sparkSession.createDataFrame([(q, r.item_id) for q, r in enumerate(block)], f"query int, item_id {kind.simpleString()}")
        found = _search_block(docs, [r.text for r in block], k, id_col, text_col)
        result = result.union(found.join(F.broadcast(ids), "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    return result
