"""The API-key registry: listing, counting, lookup by key, and applying edits.

Edits arrive as JSON bodies. Each is validated with Spark's VARIANT functions
(``try_parse_json`` and ``schema_of_variant``), which tell an absent member from
an explicit ``null`` and a number from a string, without any Python UDF.
The registry is never updated in place: applying edits yields a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.functions.labels import blank_to_null
from reqlens.operators.window import check_api_key
from reqlens.sources.schemas import REGISTRY_COLUMNS

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def list_api_keys(registry: DataFrame) -> DataFrame:
    """Every registry row unchanged, newest ``created_at`` first (NULL last), then id."""
    return registry.select(*REGISTRY_COLUMNS).orderBy(
        F.col("created_at").desc_nulls_last(), F.col("id").asc())


def count_api_keys(registry: DataFrame) -> DataFrame:
    """One row: the number of registry rows (a key on two ids counts twice)."""
    return registry.agg(F.count(F.lit(1)).alias("key_count"))


def registry_by_key(registry: DataFrame) -> DataFrame:
    """One row per exact api_key string; the row with the highest id supplies every column."""
    others = [c for c in registry.columns if c != "api_key"]
    latest = F.max_by(F.struct(*others), F.col("id")).alias("r")
    return registry.groupBy("api_key").agg(latest).select("api_key", *[F.col(f"r.{c}").alias(c) for c in others])


def owner_details(registry: DataFrame) -> DataFrame:
    """name, email and organization per key ('' as NULL), the highest id winning."""
    return registry_by_key(registry.select("api_key", "id", "name", "email", "organization")).select(
        "api_key",
        blank_to_null(F.col("name")).alias("name"),
        blank_to_null(F.col("email")).alias("email"),
        blank_to_null(F.col("organization")).alias("organization"),
    )


def user_profile(registry: DataFrame, api_key: str) -> DataFrame:
    """Exactly one row naming a key for its drill-down header."""
    key = check_api_key(api_key)
    spark = registry.sparkSession
    probe = spark.range(0, 1, 1, 1).select(F.lit(key).alias("api_key"))
    found = (registry_by_key(registry.where(F.col("api_key") == F.lit(key)))
             .select("api_key", "name", "email", F.lit(True).alias("found")))
    row = probe.join(found, "api_key", "left")
    display = (F.when(~F.coalesce(F.col("found"), F.lit(False)), F.lit("Unknown User"))
               .otherwise(F.coalesce(blank_to_null(F.col("name")), F.lit("Unknown"))))
    contact = F.coalesce(blank_to_null(F.col("email")), F.col("api_key"))
    return row.select("api_key", display.alias("display_name"), contact.alias("contact"))


def _last_members(body: Column) -> Column:
    """A JSON object with repeated members as a variant that has the last value of each."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    members = F.map_entries(F.from_json(body, "map<string,variant>", strict))
    last = F.filter(members, lambda m, i: ~F.exists(
        F.slice(members, i + 2, F.size(members)), lambda later: later["key"] == m["key"]))
    return F.to_variant_object(F.map_from_entries(last))


def parse_key_edits(edits: DataFrame) -> DataFrame:
    """Validate each edit body and extract its members.

    Output: edit_id, received_at, body, reason (NULL when valid), id,
    set_name, name, set_max_per_second, max_per_second.
    """
    v = F.coalesce(F.try_parse_json("body"), _last_members(F.col("body")))
    parsed = edits.select("edit_id", "received_at", "body", v.alias("v"))

    def member(name: str):
        return F.expr(f"variant_get(v, '$.{name}')")

    def kind(name: str):
        return F.expr(f"schema_of_variant(variant_get(v, '$.{name}'))")

    keys = F.expr("json_object_keys(body)")
    # The parser stops after the first value; wrapping the body in [ ] and
    # counting elements rejects any text after it.
    single_value = F.expr("json_array_length(concat('[', body, ']'))") == 1
    is_object = (F.col("v").isNotNull()
                 & F.expr("schema_of_variant(v)").startswith("OBJECT")
                 & F.coalesce(single_value, F.lit(False)))
    id_kind = kind("id")
    id_value = F.expr("try_variant_get(v, '$.id', 'bigint')")
    id_ok = id_kind.isin(*_INT_TYPES) & (F.coalesce(id_value, F.lit(0)) != 0)
    has_name = F.coalesce(F.array_contains(keys, "name"), F.lit(False))
    has_mps = F.coalesce(F.array_contains(keys, "max_per_second"), F.lit(False))
    name_kind = kind("name")
    mps_kind = kind("max_per_second")
    mps_long = F.expr("try_variant_get(v, '$.max_per_second', 'bigint')")
    name_ok = name_kind.isin("STRING", "VOID")
    mps_ok = (mps_kind == "VOID") | (mps_kind.isin(*_INT_TYPES) & mps_long.between(INT_MIN, INT_MAX))
    reason = (
        F.when(~is_object, "invalid_json")
        .when(~id_ok, "missing_id")
        .when(~(has_name | has_mps), "no_fields")
        .when((has_name & ~name_ok) | (has_mps & ~mps_ok), "bad_value")
    )
    return parsed.select(
        "edit_id", "received_at", "body",
        reason.alias("reason"),
        id_value.alias("id"),
        has_name.alias("set_name"),
        F.expr("try_variant_get(v, '$.name', 'string')").alias("name"),
        has_mps.alias("set_max_per_second"),
        mps_long.cast("int").alias("max_per_second"),
    )


def rejected_key_edits(edits: DataFrame) -> DataFrame:
    """Edits that cannot be applied, with the first reason that applies."""
    return (parse_key_edits(edits).where(F.col("reason").isNotNull())
            .select("edit_id", "received_at", "body", "reason"))


def edit_patches(edits: DataFrame) -> DataFrame:
    """Reduce valid edits to one patch per registry id.

    Per id and field, the last edit carrying that field wins, in order of
    received_at then edit_id. ``name_order``/``mps_order`` keep the winning
    order key so patches from later batches merge correctly (``merge_patches``).
    """
    valid = parse_key_edits(edits).where(F.col("reason").isNull())
    order = F.struct("received_at", "edit_id")
    return valid.groupBy("id").agg(
        F.max(F.when(F.col("set_name"), order)).alias("name_order"),
        F.max_by(F.col("name"), F.when(F.col("set_name"), order)).alias("name"),
        F.max(F.when(F.col("set_max_per_second"), order)).alias("mps_order"),
        F.max_by(F.col("max_per_second"), F.when(F.col("set_max_per_second"), order)).alias("max_per_second"),
    )


def merge_patches(patches: DataFrame) -> DataFrame:
    """One patch per id out of several; per field the latest order wins, whichever comes first or repeats."""
    return patches.groupBy("id").agg(
        F.max("name_order").alias("name_order"),
        F.max_by("name", "name_order").alias("name"),
        F.max("mps_order").alias("mps_order"),
        F.max_by("max_per_second", "mps_order").alias("max_per_second"),
    )


def apply_patches(registry: DataFrame, patches: DataFrame) -> DataFrame:
    """The registry with patched fields replaced; every other value unchanged."""
    p = patches.select(
        "id",
        F.col("name_order").isNotNull().alias("_set_name"),
        F.col("name").alias("_name"),
        F.col("mps_order").isNotNull().alias("_set_mps"),
        F.col("max_per_second").alias("_mps"),
    )
    joined = registry.join(p, "id", "left")
    cols = []
    for c in REGISTRY_COLUMNS:
        if c == "name":
            cols.append(F.when(F.coalesce(F.col("_set_name"), F.lit(False)), F.col("_name"))
                        .otherwise(F.col("name")).alias("name"))
        elif c == "max_per_second":
            cols.append(F.when(F.coalesce(F.col("_set_mps"), F.lit(False)), F.col("_mps"))
                        .otherwise(F.col("max_per_second")).alias("max_per_second"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def apply_key_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """The registry after applying every valid edit in arrival order."""
    return apply_patches(registry, edit_patches(edits))


def rejected_patches(patches: DataFrame) -> DataFrame:
    """Pre-parsed patches (id, seq, set_name, name, set_max_per_second, max_per_second) that cannot apply."""
    reason = (F.when(F.coalesce(F.col("id"), F.lit(0)) == 0, "missing_id")
              .when(~(F.coalesce(F.col("set_name"), F.lit(False))
                      | F.coalesce(F.col("set_max_per_second"), F.lit(False))), "no_fields"))
    return patches.withColumn("reason", reason).where(F.col("reason").isNotNull())


def patch_api_keys(registry: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply pre-parsed patches: per id and field the highest ``seq`` carrying it wins.

    A set flag with a NULL value writes NULL; a cleared flag leaves the field
    alone. Patches with a missing or zero id, or no field, change nothing.
    """
    valid = patches.where((F.coalesce(F.col("id"), F.lit(0)) != 0)
                          & (F.coalesce(F.col("set_name"), F.lit(False))
                             | F.coalesce(F.col("set_max_per_second"), F.lit(False))))
    name_seq = F.when(F.col("set_name"), F.col("seq"))
    mps_seq = F.when(F.col("set_max_per_second"), F.col("seq"))
    reduced = valid.groupBy("id").agg(
        F.max(name_seq).alias("name_order"),
        F.max_by(F.col("name"), name_seq).alias("name"),
        F.max(mps_seq).alias("mps_order"),
        F.max_by(F.col("max_per_second"), mps_seq).alias("max_per_second"),
    )
    return apply_patches(registry, reduced)


def write_registry_snapshot(registry: DataFrame, path: str, source_path: str | None = None) -> None:
    """Write a registry snapshot to a new folder; refuses the folder being read."""
    if source_path is not None and path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("a registry snapshot must not overwrite the registry it was read from")
    registry.select(*REGISTRY_COLUMNS).write.mode("errorifexists").parquet(path)
