"""Repeated passages against a table of all strings of 100 bytes."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from reqlens.llm.substring_dedup import COMMON_TEXTS, MIN_BYTES, _anchors, common_strings, remove_repeats
from tests.llm.inputs import documents


def plain_removal(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - MIN_BYTES + 1):
            window = data[at:at + MIN_BYTES]
            if window in seen:
                covered[at:at + MIN_BYTES] = b"\1" * MIN_BYTES
            seen.add(window)
        runs = [r for r in bytes(covered).split(b"\0") if r]
        out[i] = (len(data), sum(map(len, runs)), len(runs), bytes(b for b, c in zip(data, covered) if not c))
    return out


def test_removal_equals_a_table_of_all_strings(spark):
    rng = random.Random(3)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdefgh éß😀") for _ in range(n))

    passages = [noise(n) for n in (98, 99, 100, 101, 300, 2500)]
    rows = [(1, None), (2, ""), (3, "x" * 99), (4, "x" * 100), (5, "x" * 500), (6, "ab" * 300), (7, "ba" * 120),
            (8, passages[5]), (9, passages[5]), (10, passages[5][:1200])]
    for i in range(20, 90):
        parts = [noise(rng.randrange(150)) for _ in range(4)]
        for _ in range(3):
            parts.insert(rng.randrange(len(parts)), rng.choice(passages))
        rows.append((i, "".join(parts)))
    rng.shuffle(rows)
    found = remove_repeats(documents(spark, rows).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
            for r in found} == plain_removal(rows)
    assert len(found) == len(rows)


def test_a_phrase_of_a_third_of_all_documents_brings_them_not_together(spark):
    rng = random.Random(5)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdefghijkl ") for _ in range(n))

    phrase, passage = noise(80), noise(160)
    rows = [(i, noise(300) + (phrase if i % 3 == 0 else "") + noise(200)) for i in range(300)]
    rows += [(i, noise(120) + phrase + passage + noise(90)) for i in range(300, 300 + 2 * COMMON_TEXTS)]
    docs = documents(spark, rows)
    common = common_strings(docs.select("doc_id", F.col("text").cast("binary").alias("text")))

    def together(known) -> int:
        return max(Counter(a for _, text in rows[:300] for a in set(_anchors(text.encode(), known)[0].tolist())).values())

    assert together(common) < COMMON_TEXTS and together(common & False) >= 90
    found = remove_repeats(docs.repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
            for r in found} == plain_removal(rows)


def test_null_ids_stay_as_they_are(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(400))
    found = remove_repeats(documents(spark, [(None, text), (None, text), (1, "short")])).collect()
    assert sorted(len(r.kept) for r in found) == [5, 400, 400]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
