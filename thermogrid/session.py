"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC dates, adaptive execution (runtime re-planning, skew-join splitting,
# partition coalescing) and Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "thermogrid", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def on_one_machine(master: str) -> bool:
    """True for masters that run driver and executors in one process."""
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir` (or set with setCheckpointDir).

    Jobs that cut lineage or stage tables write below it, so every executor and a restarted driver see the same
    files. On a cluster it must be configured; only a session on this one machine gets a temporary folder instead.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        if not on_one_machine(spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the cluster")
        folder = tempfile.mkdtemp(prefix="thermogrid-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/thermogrid/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a table below the shared folder and read back, for results too large or too often replaced to checkpoint."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Cut the lineage of a small, reused intermediate result.

    The rows are written to the cluster's shared folder and read back, so a lost executor never forces the upstream
    plan to run again.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def input_version(spark: SparkSession, *tables: DataFrame) -> str:
    """Identifies the stored state of input tables by the names, sizes and change times of their files.

    Work derived from inputs is kept with this value and reused only while it is the same. Spark gathers it from the tables' file metadata, so
    the driver asks for no file itself, however many there are.
    """
    states = []
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        state = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
        states.append(files.agg(F.count(F.lit(1)), state).first())
    return hashlib.sha256(repr([tuple(s) for s in states]).encode()).hexdigest()
