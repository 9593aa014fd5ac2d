"""Streaming readers with explicit schemas.

The file source streams the files of a folder in arrival order. A table
stored as one Parquet file is streamed from its folder with a file-name
filter, since the source needs a folder to watch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reqlens.sources import schemas

# Files in a micro-batch at most, so that one batch stays small however many files are waiting.
FILES_PER_BATCH = 256


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_raw_requests(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The raw request log as a stream."""
    return stream_parquet(spark, path, schemas.RAW_REQUESTS, max_files_per_trigger)


def stream_key_edits(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Registry edit requests as a stream."""
    return stream_parquet(spark, path, schemas.KEY_EDITS, max_files_per_trigger)
