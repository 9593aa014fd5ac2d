"""Stored tables made of parts: one for each load or micro-batch that wrote rows.

A part that is written again replaces itself and leaves the others alone, so loads may share dates, bring
late rows and be repeated. Readers combine the parts: they take all rows, add sums, or pick the newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on rows per written file, so one task's output stays splittable.
MAX_ROWS_PER_FILE = 2_000_000


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_part(df: DataFrame, path: str, part, *partitions: str, sort: tuple = ()) -> None:
    """Write ``df`` as the part called ``part``, below the folders of any other ``partitions``.

    Rows are sorted by ``sort`` inside each file.
    """
    (df.withColumn("part", F.lit(str(part)))
     .sortWithinPartitions(*partitions, "part", *sort)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
     .partitionBy(*partitions, "part")
     .parquet(path))


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all parts; none if nothing was written yet or no part has any."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
