"""Exact duplicates against a plain grouping."""

from __future__ import annotations

import hashlib
import re

from reqlens.llm.exact_dedup import exact_duplicates
from tests.llm.inputs import documents


def test_groups_equal_a_plain_grouping(spark):
    rows = [(5, None), (3, ""), (4, " \n"), (9, "a b"), (8, "ab"), (7, "a  b"), (6, "a\x0b\tb"), (10, "a\u00a0b"),
            (11, "Ab"), (12, "😀 x"), (13, "😀x "), (14, "long " * 20_000), (15, "long" * 20_000)]
    rows += [(100 + i, "copy  of one text" if i == 250 else "copy of one text") for i in range(400)]
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(bare.encode()).hexdigest())
                for bare, members in groups.items() for _, i in members}
    found = exact_duplicates(documents(spark, rows).repartition(40)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_repeated_rows_are_counted_and_stay(spark):
    found = exact_duplicates(documents(spark, [(1, "x"), (1, "x"), (2, "x"), (None, "y")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found if r.doc_id) == [
        (1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert [r.kept for r in found if r.doc_id is None] == [True]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
