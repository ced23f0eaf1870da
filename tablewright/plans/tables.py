"""Where plans read their tables and write their results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table `name` from a folder of `<name>.parquet` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (`spark.checkpoint.dir`).

    When the setting is in the session's configuration but the SparkContext
    has no checkpoint folder yet, the SparkContext is pointed at it, so that
    `DataFrame.checkpoint` writes there too.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise ValueError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save `df` to the shared checkpoint folder and continue from the saved rows."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame, job: str, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """Write `df` to a new folder of the session's shared checkpoint folder and
    continue from the written rows, so that a lost executor costs no recomputation
    and later steps read only the columns they need.

    Spark reads thousands of rows of a file at once. Rows of many megabytes need
    `rows_per_file`, which bounds what a task holds however much it reads."""
    return replace_table(df, work_folder(df.sparkSession, job), compression, rows_per_file)


def replace_table(df: DataFrame, folder: str, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """Write `df` as Parquet to `folder`, in place of what it held, and return the written rows."""
    writer = df.write.mode("overwrite").option("compression", compression)
    writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, under the session's checkpoint folder.

    The checkpoint folder (`spark.checkpoint.dir`) is the shared location a
    cluster gives every executor, so results written here survive the loss of
    any executor. Each call returns a folder no earlier run has used.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/tablewright/{job}-{uuid.uuid4().hex}"
