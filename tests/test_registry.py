"""Registry listing, lookup, and edit validation and application."""

from __future__ import annotations

import datetime as dt

import pytest

from reqlens.operators import registry
from reqlens.sources import schemas

UTC = dt.timezone.utc


def when(h: int) -> dt.datetime:
    return dt.datetime(2025, 6, 1, h, tzinfo=UTC)


@pytest.fixture()
def keys(spark):
    # Made-up registry rows for the test; key 'kX' sits on two ids (re-issued).
    rows = [
        (1, "kA", "a@x.org", "Alice", "Org A", True, 10, 100, None, when(1), None, False),
        (2, "kB", "", "", "Org B", False, 20, 200, "", when(3), when(5), None),
        (3, "kX", "old@x.org", "Old", None, None, None, None, None, None, None, None),
        (7, "kX", "new@x.org", "  New  ", "Org X", False, 30, 300, None, when(2), None, True),
    ]
    return spark.createDataFrame(rows, schemas.REGISTRY)


def edits_frame(spark, bodies):
    rows = [(i + 1, when(t), b) for i, (t, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.KEY_EDITS)


def test_list_count_and_by_key(spark, keys):
    assert [r.id for r in registry.list_api_keys(keys).collect()] == [2, 7, 1, 3]
    assert registry.count_api_keys(keys).first().key_count == 4
    by_key = {r.api_key: r.id for r in registry.registry_by_key(keys).collect()}
    assert by_key == {"kA": 1, "kB": 2, "kX": 7}
    empty = spark.createDataFrame([], schemas.REGISTRY)
    assert registry.count_api_keys(empty).first().key_count == 0


def test_user_profile_fallbacks(spark, keys):
    def profile(k):
        r = registry.user_profile(keys, k).collect()
        assert len(r) == 1
        return r[0].display_name, r[0].contact

    assert profile("kA") == ("Alice", "a@x.org")
    assert profile("kB") == ("Unknown", "kB")
    assert profile("kX") == ("  New  ", "new@x.org")
    assert profile("nope") == ("Unknown User", "nope")


def test_rejected_reasons(spark):
    # Made-up edit bodies covering each rejection rule.
    bodies = [
        (1, '{"id": 1, "name": "unterminated'),
        (1, "[1, 2]"),
        (1, '"text"'),
        (1, '{"name": "Nameless"}'),
        (1, '{"id": 0, "name": "x"}'),
        (1, '{"id": "12", "name": "x"}'),
        (1, '{"id": 1.5, "name": "x"}'),
        (1, '{"id": null, "name": "x"}'),
        (1, '{"id": 3}'),
        (1, '{"id": 3, "note": "only unknown members"}'),
        (1, '{"id": 3, "name": 5}'),
        (1, '{"id": 3, "max_per_second": "10"}'),
        (1, '{"id": 3, "max_per_second": 99999999999}'),
        (1, '{"id": 3, "max_per_second": 2.5}'),
        (1, '{"id": 3, "name": null}'),
        (1, '{"id": 999, "max_per_second": 5}'),
        (1, '{"id": 3, "name": "x"} trailing text'),
        (1, '{"id": 3, "name": "x"}{"id": 4}'),
        (1, ' {"id": 3, "name": "x"}\n'),
    ]
    out = {r.edit_id: r.reason for r in registry.rejected_key_edits(edits_frame(spark, bodies)).collect()}
    assert out == {
        1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "missing_id", 5: "missing_id",
        6: "missing_id", 7: "missing_id", 8: "missing_id", 9: "no_fields", 10: "no_fields",
        11: "bad_value", 12: "bad_value", 13: "bad_value", 14: "bad_value",
        17: "invalid_json", 18: "invalid_json",
    }


def test_apply_edits_absent_null_order_and_idempotence(spark, keys):
    # Made-up edits: arrival time decides, not edit_id; a null sets NULL; absent leaves alone.
    bodies = [
        (9, '{"id": 1, "name": "Late"}'),
        (4, '{"id": 1, "name": "Early", "max_per_second": 11}'),
        (5, '{"id": 2, "max_per_second": null}'),
        (6, '{"id": 7, "name": "  Spaced \\u00e9  ", "extra": 1}'),
        (7, '{"id": 404, "name": "nobody"}'),
        (8, '{"id": 3, "name": 12}'),
        (2, '{"id": 3, "name": null}'),
    ]
    edits = edits_frame(spark, bodies)
    out = {r.id: r for r in registry.apply_key_edits(keys, edits).collect()}
    assert (out[1].name, out[1].max_per_second) == ("Late", 11)
    assert (out[2].name, out[2].max_per_second) == ("", None)
    assert out[7].name == "  Spaced é  " and out[7].max_per_second == 30
    assert out[3].name is None
    assert set(out) == {1, 2, 3, 7}
    again = registry.apply_key_edits(registry.apply_key_edits(keys, edits), edits)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_snapshot_never_overwrites_its_source(spark, keys, scratch_dir):
    with pytest.raises(ValueError):
        registry.write_registry_snapshot(keys, scratch_dir + "/reg", scratch_dir + "/reg/")


def test_patch_table_highest_seq_wins_per_field(spark, keys):
    # Made-up patches: absent (flag off), explicit NULL, repeated and unknown ids.
    patches = spark.createDataFrame([
        (1, 5, True, "Five", False, None),
        (1, 9, False, "ignored", True, 99),
        (1, 3, True, "Three", True, 33),
        (2, 1, True, None, False, None),
        (0, 2, True, "zero id", False, None),
        (7, 4, False, None, False, None),
        (404, 6, True, "nobody", False, None),
    ], "id bigint, seq bigint, set_name boolean, name string, set_max_per_second boolean, max_per_second int")
    out = {r.id: (r.name, r.max_per_second) for r in registry.patch_api_keys(keys, patches).collect()}
    assert out[1] == ("Five", 99)
    assert out[2] == (None, 20)
    assert out[7] == ("  New  ", 30)
    assert set(out) == {1, 2, 3, 7}
    reasons = {(r.id, r.seq): r.reason for r in registry.rejected_patches(patches).collect()}
    assert reasons == {(0, 2): "missing_id", (7, 4): "no_fields"}


def test_the_last_of_repeated_members_counts(spark, keys):
    # Made-up edit bodies that name a member twice.
    bodies = [(1, '{"id": 1, "name": "First", "name": "Last"}'), (2, '{"id": 2, "id": 7, "max_per_second": 5}'),
              (3, '{"id": 2, "name": "x", "name": null}'), (4, '{"id": 3, "name": "x", "name": "y"} z')]
    edits = edits_frame(spark, bodies)
    assert [(r.edit_id, r.reason) for r in registry.rejected_key_edits(edits).collect()] == [(4, "invalid_json")]
    found = {r.id: (r.name, r.max_per_second) for r in registry.apply_key_edits(keys, edits).collect()}
    assert found == {1: ("Last", 10), 2: (None, 20), 3: ("Old", None), 7: ("  New  ", 5)}
