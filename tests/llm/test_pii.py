"""Personal data: known forms against plain patterns, and terms that reveal a value."""

from __future__ import annotations

import re

from reqlens.llm import pii
from tests.llm.inputs import documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

# Addresses and numbers below are made up for the tests.
TEXTS = [None, "", "mail a.b+c@ex-ample.co.uk, x@y and @z.de or a@b..c", "10.0.0.1 256.1.1.1 1.2.3.4.5 010.000.0.0255",
         "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111", "+49 (30) 1234-5678. +1 2 +123456789012345678",
         "😀 joe@example.org 😀 10.1.1.1", "+4111111111111111", "1" * 4000 + "@x.de " + "9" * 19, "0000000000000",
         "a@b.c@d.e", "1.1.1.1@host.com", "٣٤٥٦ ٧٨٩٠ é@é.com"]


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_known_forms_equal_plain_patterns(spark):
    found = pii.find_personal_data(documents(spark, enumerate(TEXTS))).collect()
    for row in found:
        expected = [(m.start(), rank, m.end()) for rank, (kind, p) in enumerate(PATTERNS.items())
                    for m in re.finditer(p, TEXTS[row.doc_id] or "") if valid(kind, m[0])]
        assert [(s.start, s.rank, s.end) for s in row.spans] == sorted(expected), row.doc_id
    assert len(found) == len(TEXTS)


def test_terms_that_reveal_a_value_go_with_it(spark):
    rows = [(i, f"Write to Zebediah at zeb@example.org about topic {'abcdefgh'[i % 8] * 4}") for i in range(6)]
    rows += [(i, f"Write to somebody about topic {'abcdefgh'[i % 8] * 4}") for i in range(10, 200)]
    rows += [(300, None), (None, "zeb@example.org"), (5, rows[5][1])]
    clean = pii.sanitised(pii.find_personal_data(documents(spark, rows))).collect()
    texts = [r.text for r in clean if r.doc_id is not None and r.doc_id < 6]
    assert len(texts) == 7
    assert all(t.startswith("Write to [TERM] at [EMAIL] about topic ") for t in texts)
    assert all("[" not in r.text for r in clean if r.doc_id is not None and r.doc_id >= 10)


def test_terms_near_rare_values_are_found(spark):
    rows = [(1, "Write to Zebediah at zeb@example.org today"), (2, "Write to Philippa at pip@example.org today"),
            (3, "Philippa reads pip@example.org today")]
    rows += [(i, "Write to somebody who reads this today") for i in range(10, 500)]
    found = pii.find_personal_data(documents(spark, rows)).collect()
    terms = {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in found if r.spans}
    assert terms == {1: ["zebediah"], 2: ["philippa"], 3: ["philippa"]}


def test_terms_are_marked_in_the_whole_text(spark):
    filler = "and this goes on " * 200
    text = f"Zebediah {filler}zeb@example.org {filler}ZEBEDIAH, {filler}Zebediah"
    rows = [(1, text), *((i, f"{filler}somebody at example or org") for i in range(10, 500))]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(documents(spark, rows)).collect()}
    assert [(s.start, s.end) for s in found[1] if s.value == "zebediah"] == [
        m.span() for m in re.finditer("zebediah", text.lower())]
    assert [s.kind for s in found[1]] == ["term", "email", "term", "term"]
    assert not any(found[i] for i in range(10, 500))


def test_empty_table(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []


def test_rare_words_elsewhere_in_the_document_are_left_alone(spark):
    rows = [(i, f"The parish of {'abcdefghij'[i] * 5} grew. Write to {'klmnopqrst'[i] * 5} at u{i}@example.org today. It was late.")
            for i in range(10)]
    rows += [(i, "The parish of old grew. Write to somebody at home today. It was late.") for i in range(10, 500)]
    found = pii.find_personal_data(documents(spark, rows)).collect()
    terms = {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in found if r.spans}
    assert terms == {i: ["klmnopqrst"[i] * 5] for i in range(10)}


def test_long_runs_without_a_match(spark):
    texts = ["a" * 1_000_000 + " x@y.de", "1" * 1_000_000 + " x@y.de", "12 34 a " * 100_000 + "x@y.de"]
    found = pii.find_personal_data(documents(spark, enumerate(texts))).collect()
    assert {(r.doc_id, s.kind, s.start, s.end) for r in found for s in r.spans} == {
        (i, "email", len(t) - 6, len(t)) for i, t in enumerate(texts)}
