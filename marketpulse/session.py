"""Session helpers: building a session and locating the shared work folder.

Jobs that write tables, CSV folders or streaming checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at storage every executor can reach; only a local-mode session without it gets a fresh
folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keeps the state of streams on disk, so that it can outgrow an executor's memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def build_session(
    master: str = "local[*]",
    app_name: str = "marketpulse",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(STATE_STORE_KEY, ROCKSDB)
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in local
    mode, a fresh folder is created and registered as the checkpoint folder; on a cluster
    an unset value is an error, since a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="marketpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def source_key(base_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of inputs apart."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def versions_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder that holds all versions of table ``name`` derived from input ``base_dir``."""
    return f"{shared_dir(spark)}/marketpulse/tables/{source_key(base_dir)}/{name}"


def table_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """A fresh location for a new version of table ``name`` derived from input ``base_dir``.

    No version is ever overwritten: frames that read an earlier one stay valid, and a write
    that fails leaves the earlier ones as they are. Names of versions sort by time.
    """
    return f"{versions_dir(spark, base_dir, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, base_dir: str, name: str, marker: str = "_SUCCESS") -> str | None:
    """Location of the newest complete version of a table: one that holds ``marker``."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(f"{versions_dir(spark, base_dir, name)}/*/{marker}")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return max((f.getPath().toString().removesuffix(f"/{marker}") for f in files or []), default=None)


_results: ContextVar[list[str] | None] = ContextVar("results", default=None)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``: an intermediate result, or a stream's checkpoint and sinks."""
    path = f"{shared_dir(spark)}/marketpulse/runs/{name}-{uuid.uuid4().hex[:12]}"
    made = _results.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the intermediate results that jobs wrote in it.

    Write or collect what the block computes before it ends: frames from inside it can't be
    read afterwards. Published tables (:func:`table_dir`) stay.
    """
    token = _results.set([])
    try:
        yield
    finally:
        made = _results.get()
        _results.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
