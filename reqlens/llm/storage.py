"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only in local mode without that setting."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = tempfile.mkdtemp(prefix="reqlens-llm-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and return it read back.

    This cuts the lineage: a lost executor costs no recomputation before this point, and several readers
    share one computation. The files stay until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/reqlens-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_in_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``saved``, with rows of equal ``key`` together, so that grouping or joining by it moves only the other side."""
    spark = df.sparkSession
    table = f"{name}-{uuid.uuid4().hex}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.format("parquet").option("path", f"{checkpoint_dir(spark)}/reqlens-llm/{table}")
     .bucketBy(buckets, key).saveAsTable(table))
    return spark.table(table)
