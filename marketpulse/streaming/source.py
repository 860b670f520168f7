"""File stream sources and the run-until-caught-up trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from marketpulse.session import ROCKSDB, STATE_ROW_COUNT_KEY, STATE_STORE_KEY
from marketpulse.sources.tables import table_file, table_path

STATE_SETTINGS = {STATE_STORE_KEY: ROCKSDB, STATE_ROW_COUNT_KEY: "false"}


def table_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern under which the files of landing table ``name`` appear.

    A table stored as a folder of part files is that folder. A table of a single file is
    picked by its name from the landing folder, as a stream cannot read a file path.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table_path(base_dir, name), None
    return base_dir, table_file(name)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with the declared ``schema``.

    ``file_glob`` keeps only file names matching it (one table of a shared landing
    folder). Files are picked up in modification-time order; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block keep their state on disk and don't count its rows, unless the session sets this itself.

    Spark's own defaults hold the whole state in the executors' heap, and look every row up
    once more when it is written, only to report how many rows there are.
    """
    added = {key: value for key, value in STATE_SETTINGS.items() if key not in spark.conf.getAll}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in one or more micro-batches, then stop.

    The checkpoint lets a later run resume exactly where this one stopped.
    """
    with state_on_disk(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
