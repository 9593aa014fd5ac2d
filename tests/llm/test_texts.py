"""Languages, addresses, encodings, personal data, secrets and mixing. All inputs are made up for the tests."""

from __future__ import annotations

import base64
import json
import random

import pytest
from tokenizers import Tokenizer

from reqlens.llm import bpe, jobs, language_id, mixing, pii, secret_scan, url_filter

WORDS = {"en": "the of and with that this from have they which", "de": "der die und mit nicht das ist auch sich ein",
         "fr": "le la les des une dans pour que avec sur", "es": "el los las una por para como más pero sus"}


def prose(lang, rng, n):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(lang := rng.choice(list(WORDS)), rng, rng.randint(4, 60)), lang) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumn("held_out", language_id.held_out(docs.doc_id)).withColumn("score", docs.lang)
    found = language_id.predict(docs, language_id.fit(docs.where("NOT held_out"))).where("held_out").collect()
    assert 50 < len(found) < 150
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_and_models_without_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 +-", None), (4, "the and", "en"), (4, "the and", "en"), (None, "of", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict(docs, language_id.fit(docs)).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "en", "en"]
    unlabelled = docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang IS NULL")
    assert {r.lang_pred for r in language_id.predict(docs, language_id.fit(unlabelled)).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), language_id.fit(docs.limit(0))).count() == 0


def test_address_rules(spark):
    cases = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
             "http://Example.COM/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
             "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"), "http://x.net/en/": ("x.net", "/en/", None, "allow"),
             "http://x.com": ("x.com", "", None, "allow"), "a://b://com/": ("b:", "//com/", None, "allow")}
    pages = spark.createDataFrame([*enumerate(cases), (0, None)], "page_id long, url string")
    pages = pages.withColumn("host", pages.url).withColumn("keys", pages.url)
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    found = url_filter.judge(pages, rules).collect()
    assert len(found) == len(cases) + 1
    assert {tuple(r) for r in found} == {(i, *want) for i, want in enumerate(cases.values())}
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_cascade_has_no_errors_over_its_universe(spark):
    keys = spark.range(20_000).selectExpr("concat('k', id) AS key", "id")
    cascade = url_filter.build_cascade(keys.where("id % 7 = 0"), keys)
    hashed = keys.select("id", *url_filter._hashes(keys.key)).toArrow()
    found = cascade.contains(*(hashed.column(i).to_numpy() for i in (1, 2)))
    assert len(cascade) > 1
    assert (found == (hashed.column(0).to_numpy() % 7 == 0)).all()


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(spark):
    tokenizer = jobs.tokenizer_json()
    whole = Tokenizer.from_str(tokenizer)
    texts = [None, "", " ", "It's  the\n\n end.  <|endoftext|> a<|endoftext|>", "naïve 日本語 👩‍👩‍👧 \u00a0x\u2003\u2003y 12³½", "x" * 5000,
             "the the the they'll", "\x00\x1f\u200b\u0301e", "  two  spaces  ", "the the the they'll"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumn("token_ids", docs.text).withColumn("word", docs.text)
    found = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).sort("doc_id").collect()
    for text, r in zip(texts, found, strict=True):
        assert r.token_ids == whole.encode(text or "", add_special_tokens=False).ids
        assert r.decoded == (text or "")
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer), tokenizer).count() == 0


CARD = "4111 1111 1111 1111"


def spans(row):
    return [(s.kind, row.text[s.start:s.end]) for s in row.spans]


def test_known_forms_of_personal_data(spark):
    texts = [f"é a.b+c@mail.example.org, {CARD}; 4111111111111112 and 10.0.0.255 or 10.0.0.256",
             "+1 (386) 555-3733 +12", "1.2.3.4.5.6.7.8 x@y a@b.c%d@e.f", None, "", "0001.2.3.004"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = pii.find_personal_data(docs).sort("doc_id")
    rows = found.collect()
    assert spans(rows[0]) == [("email", "a.b+c@mail.example.org"), ("card", CARD), ("ip", "10.0.0.255")]
    assert spans(rows[1]) == [("phone", "+1 (386) 555-3733")]
    assert spans(rows[2]) == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("email", "a@b.c"), ("email", "%d@e.f")]
    assert [spans(r) for r in rows[3:]] == [[], [], [("ip", "0001.2.3.004")]]
    clean = {r.doc_id: r.text for r in pii.sanitised(found).collect()}
    assert clean[0] == "é [EMAIL], [CARD]; 4111111111111112 and [IP] or 10.0.0.256"
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_terms_that_reveal_a_person_are_found_and_common_ones_are_not(spark):
    texts = [f"Yesterday the manager Quillfeather ({i}) wrote: q.f@example.org about the plan" for i in range(4)]
    texts += [f"the manager wrote about the plan number {i}" for i in range(60)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    terms = {value for r in found for kind, value in spans(r) if kind == "term"}
    assert terms == {"Quillfeather", "Yesterday"}
    assert all(not r.spans for r in found if r.doc_id >= 4)


def der(tag, content):
    size = len(content)
    return bytes([tag, size] if size < 128 else [tag, 0x82, *size.to_bytes(2)]) + content


def test_secrets_are_confirmed_by_their_structure():
    rng = random.Random(4)
    key = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2b\x65\x70")) + der(4, rng.randbytes(200)))
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    folded = base64.encodebytes(key).decode().strip()
    kinds = lambda text: [k for k, _, _ in secret_scan.find_secrets(text)]
    assert kinds(f"é {folded} end") == ["key"] and kinds(key.hex()) == ["hex", "key"]
    assert kinds(base64.b64encode(key[:-1]).decode()) == [] and kinds(base64.b64encode(rng.randbytes(90)).decode()) == []
    assert kinds(f"x {header}.e30.c2ln y") == ["signed"] and kinds("eyJhbGciOiJub2.e30.x") == []
    assert secret_scan.find_secrets('API_key": "abcdefghijkl" AKIAABCDEFGHIJKLMN ' + "0f" * 8) == [
        ("assign", 0, 23), ("access", 25, 43), ("hex", 44, 60)]
    assert kinds("to\u212aen=abcdefghijklmnop password=short") == [] and kinds(None) == [] and kinds("a" * 100_000) == ["hex"]


def test_secret_spans_of_a_table(spark):
    docs = spark.createDataFrame([(1, "token=abcdefghijkl", "s"), (2, None, "s"), (1, "token=abcdefghijkl", "s")],
                                 "doc_id long, text string, secrets string")
    assert [len(r.secrets) for r in secret_scan.scan(docs).collect()] == [1, 0, 1]
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_mixing_meets_the_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["web"] * 8 + ["books", None]), rng.choice("aab"), rng.randint(0, 50), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long, sampled string")
    target = spark.createDataFrame([("web", 0.5), ("books", 0.25), (None, 0.25)], "value string, share double")
    found = mixing.mix(docs, ["source", "lang"], exponent=0.5, targets={"source": target}).toPandas()
    found["expected"] = found.n_tokens * found.probability
    shares = found.groupby("source", dropna=False).expected.sum() / found.expected.sum()
    assert shares["web"] == pytest.approx(0.5) and shares["books"] == pytest.approx(0.25)
    present = found.groupby("lang").n_tokens.sum() ** 0.5
    assert (found.groupby("lang").expected.sum() / found.expected.sum()).tolist() == pytest.approx((present / present.sum()).tolist())
    assert found.probability.max() == pytest.approx(1) and len(found) == 3000
    assert found.sampled.sum() == pytest.approx(found.probability.sum(), rel=0.15)
    assert mixing.mix(docs.limit(0), ["source"]).count() == 0
    assert mixing.mix(docs.withColumn("n_tokens", docs.n_tokens * 0), ["source"]).where("sampled").count() == 0
