"""Export a report as JSON lines stamped with its period and generation time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.functions.timecols import instant, to_micros

# ISO-8601 in UTC with a 'Z' suffix; the writer and reader both use UTC.
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stamp_report(report: DataFrame, period: str, generated_at) -> DataFrame:
    return report.withColumns({
        "period": F.lit(str(period)),
        "generated_at": instant(to_micros(generated_at)),
    })


def stamped_schema(report_schema: T.StructType) -> T.StructType:
    """The schema of an export: the report's columns plus period and generated_at."""
    return T.StructType(report_schema.fields + [
        T.StructField("period", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
    ])


def export_report(report: DataFrame, path: str, period: str, generated_at) -> None:
    """Write JSON lines to ``path``, replacing any earlier output there."""
    (stamp_report(report, period, generated_at)
     .write.mode("overwrite")
     .option("timeZone", "UTC")
     .option("timestampFormat", ISO_UTC)
     .json(path))


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with an explicit schema; absent fields read as NULL."""
    return (spark.read.schema(schema)
            .option("timeZone", "UTC")
            .option("timestampFormat", ISO_UTC)
            .json(path))
