"""Exact, near and passage duplicates against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from reqlens.llm import embedding_dedup, exact_dedup, simhash, substring_dedup
from reqlens.llm.components import _large_star, _small_star, connected_components

SCHEMA = "doc_id long, text string, kept string, bits string, run int"


def frame(spark, texts):
    """Documents with further columns whose names clash with those of intermediate tables."""
    return spark.createDataFrame([(i, t, "x", "y", 7) for i, t in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "onetwo"), (7, "One two "),
       (8, "é" * 30_000), (9, "w " * 20_000), (4, "One two")]


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_chain_a_star_and_noise(spark):
    rng = random.Random(5)
    chain = list(range(100, 180))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(200, 260)), (3, 3), (None, 4), (5, 6), (6, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == components({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_round_reads_each_link_once_for_both_directions(spark, capsys):
    links = spark.createDataFrame([(2, 1), (3, 2)], "u long, v long")
    _small_star(_large_star(links)).explain()
    assert "Union" not in capsys.readouterr().out


def test_exact_duplicates_match_brute_force(spark):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, ODD).repartition(20)).collect()}
    bare = [(i, t or "", re.sub(r"[\x20\x09-\x0D]", "", t or "")) for i, t in ODD]
    for i, _, key in bare:
        group = [(-len(t), j) for j, t, k in bare if k == key]
        r = rows[i]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), i == min(group)[1])
        assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force():
    for _, text in ODD + [(0, "ÀB c D e f g h É i"), (0, "a b c"), (0, "a\x0bb\x1cc d")]:
        assert simhash.fingerprint(text and text.encode()) % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("limit", [2, 64])
def test_fingerprint_links_connect_exactly_the_near_ones(spark, monkeypatch, max_bits, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    rng = random.Random(limit)
    values = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        values |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = [tuple(r) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "bits long"), max_bits).collect()]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits]
    assert {tuple(sorted(f)) for f in found} <= set(near)
    assert components(signed, found) == components(signed, near)


def test_near_duplicate_groups(spark):
    found = simhash.near_duplicates(frame(spark, ODD))
    assert found.columns == ["doc_id", "fingerprint", "component_id"] and found.count() == len(ODD)
    groups = {r.doc_id: r for r in found.collect()}
    assert [groups[i].component_id for i in (1, 2, 3, 5, 7)] == [1, 1, 1, 4, 4]
    assert groups[2].fingerprint == "0" * 16
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def slow_removal(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at:at + 100] |= data[at:at + 100] in seen
            seen.add(data[at:at + 100])
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    shared = ["".join(rng.choices("abcdé ", k=k)) for k in (99, 100, 130, 700)]
    texts = {i: "".join(rng.choice([*shared, "".join(rng.choices("xyz ", k=60)), "ab" * 80])
                        for _ in range(rng.randint(0, 6))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "ü" * 3000, 63: shared[3], 64: shared[3]}
    docs = frame(spark, texts.items()).repartition(7)
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == slow_removal(texts)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in found.values())
    assert substring_dedup.remove_repeats(frame(spark, [])).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size in (1, 1, 1, 2, 2, 3, 40):
        center = rng.standard_normal(16)
        rows += [center + rng.standard_normal(16) * 0.03 for _ in range(size)]
    rows = [(i, x.tolist(), i) for i, x in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [float("inf")] * 16]
    data = rows + [(100 + i, x, 0) for i, x in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(data, "vec_id long, embedding array<double>, component long")).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = [(i, j) for i in range(len(x)) for j in range(len(x)) if i != j and x[i] @ x[j] >= 0.95]
    label = components(range(len(x)), near)
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id) == (sum(a == i for a, _ in near), label[i])
        assert found[i].kept == (label[i] == i)
    assert all(found[100 + i].n_links == 0 and found[100 + i].kept for i in range(len(odd)))
    assert len(found) == len(data)


def test_large_vector_groups_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 7)
    data = [(i, [1.0, i / 1000]) for i in range(30)] + [(99, [-1.0, 0.0]), (98, [2.0, 0.0]), (98, [2.0, 0.0])]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    assert sorted((r.vec_id, r.n_links) for r in found.collect()) == [*((i, 30) for i in range(30)), (98, 30), (98, 30), (99, 0)]
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
