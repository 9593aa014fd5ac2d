"""Search terms in URLs: decoding, spellings, repeated parameters."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

from reqlens import jobs
from reqlens.operators.searches import search_terms
from reqlens.sources.request_log import normalize_requests
from tests.conftest import data_dir
from tests.fixtures import raw_frame

URLS = ["/a?search=Open+Access", "/a?search=open%20%20access&search=OPEN%09ACCESS#x", "/b?x=1&search=caf%C3%A9&search=B",
        "/b?search=caf%C3%89", "/b?search=caf%E9+x", "/c?search=100%", "/c?search=%zz+1", "/c?search=%+1", "/d?search=", "/d?search=+%20",
        "/e?xsearch=no", "/e#?search=no", "/e?a?search=no", "/f?search=a=b?c", "/g?search=%EF%BF%BD", "/g?search=�%C3",
        "/h?Search=no", "search=no", "", "/i?search=　wide space ", "/j?search=%2B%26", "/k?search=%00", "/l?search=İ"]


def term_of(text: str) -> str:
    plain = text
    if not re.search("%(?![0-9A-Fa-f]{2})", text):
        try:
            plain = unquote_to_bytes(text.replace("+", " ")).decode()
        except UnicodeDecodeError:
            pass
    return re.sub(r"\s+", " ", plain.lower()).strip(" ")


def brute_force(log) -> dict:
    counts, keys = defaultdict(int), defaultdict(set)
    for url, key, weight in log.select("url", "api_key", "weight").collect():
        pieces = url.split("#")[0].partition("?")[2].split("&")
        for term in {term_of(p[7:]) for p in pieces if p.startswith("search=")} - {""}:
            counts[term] += weight
            keys[term] |= {key} - {""}
    return {t: (n, len(keys[t])) for t, n in counts.items()}


def test_spellings_and_broken_escapes(spark):
    rows = [("10:00:00", key, "anon_1_200", "", url, "", "", 1.0, 200.0, 3) for url in URLS for key in ("", "k", "k", url)]
    log = normalize_requests(raw_frame(spark, rows))
    found = {r.term: (r.request_count, r.key_count) for r in search_terms(log).collect()}
    assert found == brute_force(log) and found["open access"] == (24, 3)


def test_sample_logs(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    found = {r.term: (r.request_count, r.key_count) for r in jobs.search_terms(spark, tables).collect()}
    assert found == brute_force(jobs.all_requests(spark, tables)) != {}
