"""Reading the text tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermogrid.session import new_run_folder


# Rows that a Python worker holds at once. Texts can be long, and several workers share an executor's memory.
ROWS_AT_ONCE = "1000"


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents; from now on the session passes rows to Python workers in batches fit for texts."""
    _bound_batches(spark)
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared folder and read it back, so that neither a lost executor nor a second use runs
    the plan behind it again."""
    _bound_batches(df.sparkSession)
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_bytes(path: str) -> bytes:
    """Content of a tokenizer file. `path` is a file, or a name in the folder TOKENIZER_DIR. It is read once on the
    driver and travels to the tasks with the job, so executors need no copy of the file."""
    if not os.path.isabs(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, "rb") as f:
        return f.read()
