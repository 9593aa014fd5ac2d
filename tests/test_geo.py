"""Geolocation: freshness, fail answers, the lookups still to make, and labels."""

from __future__ import annotations

import datetime as dt

from reqlens.operators import geo
from reqlens.sources import schemas
from tests.fixtures import AS_OF, golden_log

UTC = dt.timezone.utc


def answer(ip, status, minutes_before, city="", country="C", org="", isp="I", region="R"):
    t = dt.datetime(2024, 1, 2, 12, 2, 30, tzinfo=UTC) - dt.timedelta(minutes=minutes_before)
    return (ip, status, None, country if status == "success" else None, None, None,
            region if status == "success" else None, city if status == "success" else None, None, None, None,
            None, isp if status == "success" else None, org if status == "success" else None, None, t)


def test_fresh_fail_stale_and_missing(spark):
    # Made-up lookup answers around the as_of instant.
    lookups = spark.createDataFrame([
        answer("10.0.0.1", "success", 10, city="Town"),
        answer("10.0.0.1", "success", 70, city="Old town"),
        answer("10.0.0.2", "fail", 5),
        answer("10.0.0.9", "success", 61),
        answer("10.0.0.7", "success", -5),
    ], schemas.IP_LOOKUPS)
    log = golden_log(spark)
    enriched = {r.ip: (r.geo_status, r.city) for r in geo.geo_enrich(log, lookups, AS_OF, "hour").collect()}
    assert enriched == {"10.0.0.1": ("success", "Town"), "10.0.0.2": ("fail", None),
                        "10.0.0.9": (None, None), "10.0.0.7": (None, None)}
    needing = {r.ip for r in geo.ips_needing_lookup(log, lookups, AS_OF, "hour").collect()}
    assert needing == {"10.0.0.9", "10.0.0.7"}
    labels = {r.bucket: (r.display_name, r.details) for r in geo.anonymous_labels(log, lookups, AS_OF, "hour").collect()}
    assert labels["anon_1"] == ("10.0.0.2", "IP address")
    assert labels["anon_9"] == ("anon_9", "Multiple IPs")
    assert labels["anon_20"] == ("10.0.0.9", "IP address")
    profile = geo.bucket_profile(log, lookups, "anon_1", AS_OF, "hour").collect()
    assert [(r.display_name, r.details) for r in profile] == [("10.0.0.2", "Anonymous User Group")]


def test_labels_join_network_and_location(spark):
    lookups = spark.createDataFrame([
        answer("10.0.0.2", "success", 1, city="Town", country="Land", org="", isp="Net"),
        answer("10.0.0.9", "success", 1, city="", country="", org=" ", isp="Net"),
    ], schemas.IP_LOOKUPS)
    log = golden_log(spark)
    labels = {r.bucket: r.details for r in geo.anonymous_labels(log, lookups, AS_OF, "hour").collect()}
    assert labels["anon_1"] == "Net • Town, Land"
    assert labels["anon_20"] == " "
    profile = geo.bucket_profile(log, lookups, "anon_1", AS_OF, "hour").first()
    assert profile.details == "Net • Town, R, Land"


def test_location_table_takes_the_newest_answer_of_all_loads(spark, scratch_dir):
    rows = [answer("a", "success", 50, city="One"), answer("a", "fail", 20), answer("b", "success", 30),
            answer("a", "success", 40, city="Two"), answer("b", "success", 30)]
    path = scratch_dir + "/locations"
    for i in (0, 2, 4, 0):
        geo.write_ip_locations(spark.createDataFrame(rows[i:i + 2], schemas.IP_LOOKUPS), path, str(i))
    stored = geo.read_ip_locations(spark, path)
    expected = geo.current_ip_locations(spark.createDataFrame(rows, schemas.IP_LOOKUPS))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.ip: r.status for r in stored.collect()} == {"a": "fail", "b": "success"}
