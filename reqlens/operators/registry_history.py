"""The key registry over time: which name and limit a key had when, and its traffic under each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.operators.history import latest_before
from reqlens.operators.registry import parse_key_edits, registry_by_key
from reqlens.operators.window import keyed

#: Stands for the unknown beginning of each registry row's first version.
BEGINNING = "0001-01-01 00:00:00"


def registry_versions(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per registry row and span in which its name and limit stayed the same.

    ``valid_from`` is NULL for the first version and ``valid_to`` for the last. Edits received at one moment take
    effect together; those that set what was there already begin no version.
    """
    fields = ("name", "max_per_second")

    def sent(field: str):
        return F.max_by(F.struct(field), F.when(F.col(f"set_{field}"), F.col("edit_id"))).alias(field)

    def given(field: str):
        return F.when(F.col(f"any_{field}"), F.col(field)).alias(field)

    changes = (parse_key_edits(edits).where("reason IS NULL").groupBy("id", F.col("received_at").alias("valid_from"))
               .agg(*map(sent, fields), *[F.max(f"set_{f}").alias(f"any_{f}") for f in fields])
               .select("id", "valid_from", *map(given, fields))
               .join(registry.select("id"), "id", "left_semi"))
    first = registry.select("id", F.lit(None).cast("timestamp").alias("valid_from"), *[F.struct(f).alias(f) for f in fields])
    in_order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    held = first.union(changes).select(
        "id", "valid_from", *[F.last(f, ignorenulls=True).over(in_order)[f].alias(f) for f in fields])
    state = F.struct(*fields)
    begun = held.withColumn("same", F.lag(state).over(in_order).eqNullSafe(state)).where("NOT same")
    versions = begun.withColumn("valid_to", F.lead("valid_from").over(in_order))
    return versions.join(registry.select("id", "api_key"), "id").select("id", "api_key", *fields, "valid_from", "valid_to")


def registry_history(versions: DataFrame, log: DataFrame) -> DataFrame:
    """``versions`` with the requests sent under each, in total and in the busiest clock second.

    A key's traffic belongs to its newest registry row.
    """
    newest = registry_by_key(versions.select("api_key", "id").distinct()).where("api_key <> ''")
    begun = versions.join(newest, ["api_key", "id"]).select(
        "api_key", F.coalesce("valid_from", F.lit(BEGINNING).cast("timestamp")).alias("at"), "id", "valid_from")
    rows = latest_before(keyed(log).select("api_key", "ts", "weight"), begun, "api_key", "at", "version")
    used = rows.where("version IS NOT NULL").select("version.id", "version.valid_from", "weight", F.unix_seconds("ts").alias("second"))
    seconds = used.groupBy("id", "valid_from", "second").agg(F.sum("weight").alias("n"))
    traffic = seconds.groupBy("id", "valid_from").agg(
        F.sum("n").alias("request_count"), F.max("n").alias("peak_per_second"))
    traffic = traffic.select(F.col("id").alias("_id"), F.col("valid_from").alias("_from"), "request_count", "peak_per_second")
    same = (versions["id"] == traffic["_id"]) & versions["valid_from"].eqNullSafe(traffic["_from"])
    return versions.join(traffic, same, "left").select(
        *versions.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("request_count", "peak_per_second")])
