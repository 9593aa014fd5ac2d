"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash

from reqlens.llm import components, simhash
from reqlens.llm.components import connected_components
from reqlens.llm.storage import saved
from tests.llm.inputs import documents, smallest_reachable


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(100, None), (7, ""), (8, " \n\t"), (9, "ONE two"), (10, "one TWO"), (11, "É é\u00a0x Ω"), (12, "É É\u00a0x Ω")]
    for i in range(20, 60, 4):
        text = [rng.choice(words) for _ in range(400)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(text)), (i + 2, " ".join([*text, "end"])),
                 (i + 3, " ".join(["start", *text[1:]]))]
    rows.append(rows[-1])
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    close = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    group = smallest_reachable(prints, close)
    assert sorted(map(tuple, found)) == sorted((i, f"{prints[i]:016x}", group[i]) for i, _ in rows)
    assert len(set(group.values())) < len(prints) - 10


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_keys_lose_no_link(spark, max_bits):
    rng = random.Random(max_bits)
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    low = rng.getrandbits(32)
    crowd = {low | rng.getrandbits(32) << 32 for _ in range(300)}
    crowd |= {c ^ 1 << rng.randrange(32, 64) for c in list(crowd)[:80]}
    crowd |= {c ^ 1 << rng.randrange(32, 64) ^ 1 << rng.randrange(32) for c in list(crowd)[:80]}
    links = simhash.links(spark.createDataFrame([(signed(c),) for c in crowd], "bits long"), max_bits)
    labelled = connected_components(links).collect()
    close = [(signed(a), signed(b)) for a, b in itertools.combinations(crowd, 2) if (a ^ b).bit_count() <= max_bits]
    expected = smallest_reachable({n for pair in close for n in pair}, close)
    assert {r.node: r.component for r in labelled} == expected


@pytest.fixture()
def written_plans(monkeypatch):
    """The plans of all tables that are stored on the way."""
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, name)

    monkeypatch.setattr(simhash, "saved", noted)
    monkeypatch.setattr(components, "saved", noted)
    return plans


@pytest.mark.parametrize("max_bits", [1, 2])
def test_the_index_of_fingerprints_is_never_gathered_in_the_driver(spark, written_plans, max_bits):
    links = simhash.links(spark.range(100).toDF("bits"), max_bits)
    plans = [*written_plans, links._jdf.queryExecution().executedPlan().toString()]
    assert len(plans) == 2 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_links_and_groups_are_never_gathered_in_the_driver(spark, written_plans):
    found = simhash.near_duplicates(documents(spark, [(1, "a b c"), (2, "a b c"), (3, None)]))
    connected_components(spark.createDataFrame([(1, 2), (2, 3)], "x long, y long"))
    plans = [*written_plans, found._jdf.queryExecution().executedPlan().toString()]
    assert "SortMergeJoin" in plans[-1] and not any("Broadcast" in p for p in plans)


def test_more_than_two_bits_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.links(spark.createDataFrame([(1,)], "bits long"), 3)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 300)]
    star = [(1000, i) for i in range(1001, 1200)]
    odd = [(5, 5), (None, 3), (4, None), (101, 100)]
    found = connected_components(spark.createDataFrame(path + star + odd, "x long, y long")).collect()
    nodes = {n for pair in path + star for n in pair}
    assert {r.node: r.component for r in found} == smallest_reachable(nodes, path + star)
    assert len(found) == len(nodes)
