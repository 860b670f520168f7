"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes its rows under ``<root>/batch_id=<id>`` with overwrite: when a
batch is replayed after a failure (its id is not yet committed in the checkpoint), it
replaces its own earlier partial output, so nothing is applied twice. Readers see all
batches as one table with a ``batch_id`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_ID = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) the output of micro-batch ``batch_id`` under ``root``."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_ID}={batch_id}")


def write_counts(counts: DataFrame, root: str, batch_id: int) -> None:
    """As :func:`write_batch`, for the few rows that a micro-batch adds up to: one small file.

    The counts are shuffled to the task that writes them. With ``coalesce`` that task would
    also finish the aggregation of every partition, with a hash table for each.
    """
    write_batch(counts.repartition(1), root, batch_id)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch outputs under ``root`` with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root).select(*full.fieldNames())
