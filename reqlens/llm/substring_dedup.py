"""Removing passages that already stood earlier in the corpus, byte by byte."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

#: Bytes that a repeated passage has at least.
MIN_BYTES = 100
#: Bytes of an anchor; each window of MIN_BYTES is filed under the anchor in it that has the smallest hash. Common
#: strings come last in this order, so that a phrase of many documents does not bring all of them together.
ANCHOR = 16
#: A string is common if it stands in so many of about so many texts. This only decides how windows are spread.
COMMON_TEXTS, COMMON_SAMPLE = 10, 2_000
#: Common strings are known by so many bits of their hash, which keeps their table in a processor's cache.
COMMON_BITS = 21
#: Bits of the hash under which anchors are sent. Rare collisions only mean that more segments are compared.
SENT_BITS = np.uint64((1 << 48) - 1)
#: Windows in a segment at most, and bytes that are indexed together (more only if one anchor has more).
SEGMENT_WINDOWS = 1024
INDEX_BYTES = 1 << 20
#: A byte that UTF-8 never has; it separates segments in an index.
SEPARATOR = b"\xff"


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _hashes(text: bytes) -> np.ndarray:
    """The hash of each string of ``ANCHOR`` bytes in a text that has at least as many."""
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).copy()
    grams = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (eight[8:] + np.uint64(0x632BE5AB)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COMMON_BITS)).view(np.int64)


def common_strings(texts: DataFrame) -> np.ndarray:
    """Which strings of ``ANCHOR`` bytes are common, as a table over the first bits of their hashes.

    ``texts`` has ``doc_id`` and ``text`` in bytes. About ``COMMON_SAMPLE`` whole texts are looked at, chosen by a hash
    of the id, however large the table is. They are counted in one task, which holds one text batch and the table.
    """
    every = max(texts.count() // COMMON_SAMPLE, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << COMMON_BITS, np.int32)
        for batch in batches:
            for text in batch.column(0):
                n[np.unique(_short(_hashes(text.as_py())))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n >= COMMON_TEXTS).astype(np.int32))], ["string"])

    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).where(F.length("text") >= MIN_BYTES)
    found = chosen.select("text").repartition(1).mapInArrow(run, "string int").toArrow()
    common = np.zeros(1 << COMMON_BITS, bool)
    common[found["string"].to_numpy()] = True
    return common


def _twice_at_most(values: np.ndarray) -> np.ndarray:
    """``values`` sorted, with two of each at most."""
    values = np.sort(values)
    return values[np.append([True, True], values[2:] != values[:-2])[:len(values)]]


def _anchors(text: bytes, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each anchor's occurrences, and for each window the hash that it is filed under."""
    if len(text) < MIN_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = _hashes(text)
    last = np.flatnonzero(common[_short(grams)])
    grams >>= np.uint64(1)
    grams[last] |= np.uint64(1 << 63)
    width = MIN_BYTES - ANCHOR + 1
    windows = _slide(grams, width, np.minimum)
    around = np.zeros(len(windows) + 2 * (width - 1), np.uint64)
    around[width - 1:width - 1 + len(windows)] = windows
    return grams[_slide(around, width, np.maximum) == grams] & SENT_BITS, windows & SENT_BITS


def _segments(text: bytes, wanted: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``hash, first window, windows`` of each run of windows filed under one of the ``wanted`` anchors."""
    windows = _anchors(text, common)[1]
    starts = np.concatenate(([0], np.nonzero(windows[1:] != windows[:-1])[0] + 1))
    ends = np.append(starts[1:], len(windows))
    keep = np.isin(windows[starts], wanted)
    for key, start, end in zip(windows[starts[keep]].view("<i8").tolist(), starts[keep].tolist(), ends[keep].tolist()):
        for at in range(start, end, SEGMENT_WINDOWS):
            yield key, at, min(end - at, SEGMENT_WINDOWS)


def _sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of a circular text in the order of their first 128 bytes, their ranks, and where the first 8
    bytes differ from the suffix before."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | np.roll(text, -i)
    order = np.argsort(key, kind="stable")
    differs = np.append(True, key[order][1:] != key[order][:-1])
    at = np.maximum.accumulate(np.where(differs, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = at
    depth = 8
    while depth < MIN_BYTES:
        tied = np.nonzero(~(np.append(at[1:] != at[:-1], True) & (at == np.arange(n))))[0]
        if not len(tied):
            break
        block = order[tied]
        pair = rank[block] * n + rank[(block + depth) % n]
        by = np.argsort(pair, kind="stable")
        block, pair = block[by], pair[by]
        order[tied] = block
        new = np.append(True, pair[1:] != pair[:-1])
        at[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank[block] = at[tied]
        depth *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return order, place, differs


def repeated_classes(text: np.ndarray, length: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and whether each one shares fewer than ``length`` bytes with the one before.

    Works through intervals of the sorted suffixes breadth-first: an interval holds all suffixes that begin
    with one string, and stepping back in the Burrows-Wheeler transform gives the intervals of the strings
    that are one byte longer. An interval's end is where a common prefix of just that length ends, so
    these lengths are found in increasing order. Only intervals with a new end are extended, and the search
    stops at ``length``. It starts from the intervals of eight bytes, which sorting has given already.
    """
    order, place, ends = _sorted_suffixes(text)
    n = len(text)
    back = place[order - 1]
    first = text[order]
    ended = np.append(ends, True)
    low = np.nonzero(ends)[0]
    high = np.append(low[1:], n)
    tag = np.full(n + 2, -1)
    used = 0
    for _ in range(8, length):
        if not len(low):
            break
        sizes = high - low
        owner = np.repeat(np.arange(used, used + len(low)), sizes)
        members = np.arange(len(owner)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        used += len(low)
        to = back[members]
        tag[to + 1] = owner
        letter = first[to]
        begins = (tag[to] != owner) | (first[to - 1] != letter)
        stops = (tag[to + 2] != owner) | (first[(to + 1) % n] != letter)
        low, high = np.sort(to[begins]), np.sort(to[stops]) + 1
        fresh = ~ended[high]
        low, high = low[fresh], high[fresh]
        ended[high] = True
    return order, ended[:-1]


def _repeats_itself(data: bytes, n: int) -> bool:
    """Whether one of the ``n`` windows of a segment may occur in it twice.

    The bytes that all windows share would then stand in the segment twice.
    """
    return n >= MIN_BYTES or data.find(data[n - 1:MIN_BYTES], n) >= 0


def _repeats(segments: list[tuple]) -> Iterator[tuple]:
    """``doc_id, start, end`` of the passages in ``segments`` that also start earlier in one of them.

    A segment is ``anchor, doc_id, first window, windows, bytes``. Equal segments are indexed once, at their
    first place: each later one repeats it as a whole. Equal windows have one anchor, so an anchor's only
    segment is left out of the index unless it repeats itself.
    """
    distinct: dict[bytes, tuple] = {}
    for key, doc, at, n, data in sorted(segments, key=lambda s: s[1:3]):
        if data in distinct and distinct[data][:2] != (doc, at):
            yield doc, at, at + n - 1 + MIN_BYTES
        else:
            distinct.setdefault(data, (doc, at, n, key))
    variants = Counter(place[3] for place in distinct.values())
    distinct = {data: place for data, place in distinct.items()
                if variants[place[3]] > 1 or _repeats_itself(data, place[2])}
    if not distinct:
        return
    text = np.frombuffer(SEPARATOR.join([*distinct, b""]), np.uint8)
    starts = np.cumsum([0, *(len(d) + 1 for d in distinct)])
    never = len(text)
    when = np.full(len(text), never)
    for (_, _, n, _), start in zip(distinct.values(), starts.tolist()):
        when[start:start + n] = np.arange(start, start + n)
    order, apart = repeated_classes(text)
    times = when[order]
    earliest = np.minimum.reduceat(times, np.nonzero(apart)[0])[np.cumsum(apart) - 1]
    again = np.zeros(len(text) + 1, bool)
    again[order] = (times != never) & (times > earliest)
    edges = np.nonzero(np.diff(again.astype(np.int8), prepend=0))[0].reshape(-1, 2)
    places = list(distinct.values())
    for start, end in edges.tolist():
        i = int(np.searchsorted(starts, start, "right")) - 1
        doc, at = places[i][:2]
        yield doc, at + start - int(starts[i]), at + end - 1 - int(starts[i]) + MIN_BYTES


def _found(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    doc, start, end = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(doc, kind), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                      ["doc", "start", "end"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of 100 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at an earlier byte of the same one; strings never cross
    documents, and all are judged on the texts as given. Returns one row per row of ``docs``: ``doc_id``,
    ``n_bytes``, ``removed`` (an array of ``start, end`` in bytes, in order, without overlap or contact) and
    ``kept``, the remaining bytes, which may cut a character. Null counts as empty. Rows that repeat an id are
    taken as one document; a null id is neither compared nor changed. An empty table gives an empty result;
    further columns are ignored.

    Windows of 100 bytes are filed under an anchor that their own bytes choose, so equal ones meet wherever
    they stand. Only windows whose anchor occurs more than once are sent on, in segments of neighbours, and
    each task indexes the segments of some anchors at a time (``repeated_classes``). Anchors are rare strings where a
    window has any (``common_strings``), so a phrase with other text around it brings nothing together. Equal segments of one
    partition are merged before they are sent, so a passage that many documents share is sent once by each; of
    its further copies, only the places are sent, as one row for neighbouring segments.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast(
        "binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(common_strings(texts))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                # Two in one document are enough to tell that an anchor is repeated.
                found = [_twice_at_most(_anchors(t, common.value)[0]) for t in part.column(1).to_pylist()]
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                hashes = np.concatenate(found).view("<i8")
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(hashes)], ["doc", "anchor"])

    filed = saved(texts.where("doc_id IS NOT NULL").mapInArrow(anchors, f"doc {kind}, anchor long"), "anchors")
    repeated = filed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = filed.join(repeated, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    marked = texts.join(wanted, texts.doc_id == wanted.doc, "left").select("doc_id", "text", "anchors")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple[int, bytes], tuple] = {}
        for batch in batches:
            again = []
            for doc, text, anchors in zip(*(c.to_pylist() for c in batch.columns)):
                for key, at, n in _segments(text, np.array(anchors, "<i8").view("<u8"), common.value) if anchors else ():
                    data = text[at:at + n - 1 + MIN_BYTES]
                    known = first.setdefault((key, data), (doc, at, n))
                    if known[:2] != (doc, at):
                        later = max(known, (doc, at, n))
                        first[key, data] = min(known, (doc, at, n))
                        if again and again[-1][2] == later[0] and again[-1][3] + again[-1][4] == later[1]:
                            later = (later[0], again[-1][3], again.pop()[4] + later[2])
                        again.append((None, None, *later))
            yield _sent(again, batch.column(0).type)
        rows = [(key, data, *place) for (key, data), place in first.items()]
        for i in range(0, len(rows), 20_000):
            yield _sent(rows[i:i + 20_000], batch.column(0).type)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last, of = [], 0, None, None
        for batch in batches:
            of = batch.column("doc").type
            out = []
            for key, data, doc, at, n in zip(*(c.to_pylist() for c in batch.columns)):
                if data is None:
                    out.append((doc, at, at + n - 1 + MIN_BYTES))
                    continue
                if key != last and size >= INDEX_BYTES:
                    out += _repeats(waiting)
                    waiting, size = [], 0
                waiting.append((key, doc, at, n, data))
                size, last = size + len(data), key
            yield _found(out, of)
        if waiting:
            yield _found(list(_repeats(waiting)), of)

    sent = marked.mapInArrow(segments, f"anchor long, data binary, doc {kind}, at int, n int")
    spread = F.coalesce("anchor", F.xxhash64("doc", "at"))
    found = sent.repartition(spread).sortWithinPartitions("anchor").mapInArrow(indexed, f"doc {kind}, start int, end int")
    removed = found.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    result = texts.join(removed, texts.doc_id == removed.doc, "left").select("doc_id", "text", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for span in sorted(found or (), key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                cuts = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
                spans.append(merged)
                kept.append(b"".join(text[i:j] for i, j in zip(cuts[::2], cuts[1::2])))
            sizes = pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return result.mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def _sent(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 5
    types = (pa.int64(), pa.binary(), kind, pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "data", "doc", "at", "n"])
