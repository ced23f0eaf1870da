"""Structured Streaming versions of the table-preparation jobs.

Every job reads its input with `readStream`, writes with a checkpoint and
runs with `trigger(availableNow=True)`: it processes everything that has
arrived, stops, and on the next run resumes from the checkpoint, so a stop
at any point neither loses nor repeats a row.

* Stateless jobs (filter, enrichment by a fixed table, union of streams)
  append to a folder through Spark's file sink, which commits each
  micro-batch exactly once.
* Whole-row de-duplication, the distinct-key counts and keep-first per key
  keep what they have seen in Spark's state store (`dropDuplicates`, a
  streaming `min` aggregation); no watermark is used, so late rows are still
  caught. For large state, run with the RocksDB state store provider.
* Keyed first-of, running counts and sequence labels write through
  `foreachBatch` into tables partitioned by the micro-batch id or by key
  bucket. A micro-batch that is replayed after a failure overwrites exactly
  what its first attempt wrote, so replays are idempotent. Keep-first merges
  only the keys whose first row changed, rewriting the key buckets they fall
  in; larger, rarer batches or more buckets help.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import label
from tablewright.operators.combine import union_tables
from tablewright.operators.sequence import add_row_number
from tablewright.sources.keyed_table import merge_by_key, pick_per_key
from tablewright.sources.uploads import parse_visit_lines

BATCH = "batch_id"


def exact_glob(path: str) -> str:
    """A glob matching exactly `path`; a file stream source accepts a single
    file only through a glob, and a folder works the same way."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the parquet file or folder at `path`; new files are picked up."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(exact_glob(path))


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def append_to_folder(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Append a stream to a parquet folder, exactly once per micro-batch."""
    _run(
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )


def filter_stream(stream: DataFrame, condition: str | Column, folder: str, checkpoint: str) -> None:
    """Keep the rows where `condition` is TRUE and append them to `folder`."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    append_to_folder(stream.where(cond), folder, checkpoint)


def enrich_stream(
    stream: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Column,
    how: str,
    columns: Sequence[str | Column],
    folder: str,
    checkpoint: str,
) -> None:
    """Join each streamed row with a fixed table and append the result.

    Inner, left outer, left semi and left anti joins of a stream with a fixed
    table need no state; Spark broadcasts the table when it measures it small.
    """
    joined = stream.join(table, on, how).select(*columns)
    append_to_folder(joined, folder, checkpoint)


def union_streams(
    left: DataFrame,
    right: DataFrame,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    folder: str,
    checkpoint: str,
) -> None:
    """Stack two streams by position under the left side's `t1_` names."""
    append_to_folder(union_tables(left, right, left_columns, right_columns), folder, checkpoint)


def distinct_stream(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Emit each distinct row once, when first seen, and append it to `folder`."""
    append_to_folder(stream.dropDuplicates(), folder, checkpoint)


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run `handler(batch, batch_id)` on every micro-batch, resuming from `checkpoint`."""
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler))


def keep_first_per_key(
    stream: DataFrame, key: str, order: Sequence[str], table: str, checkpoint: str
) -> None:
    """Keep, per key, the row that is smallest by `order` (then by the other
    columns), in a keyed table updated in place after every micro-batch.

    A streaming aggregation holds each key's current first row in the state
    store (a `min` over a struct, output mode "update"), so a micro-batch
    emits only the keys whose first row changed, and only those are merged
    into the table. A late row still wins when it is smaller than the
    stored one.
    """
    spark = stream.sparkSession
    firsts = pick_per_key(stream, key, order, keep="smallest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(spark, batch, table, key, order, keep="smallest")

    _run(
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def running_key_counts(stream: DataFrame, key: str, state: str, checkpoint: str) -> None:
    """Maintain running counts of rows and of distinct keys over a stream.

    Two streaming queries share the source: one counts the rows of each
    micro-batch, the other keeps the keys seen so far in Spark's state store
    (`dropDuplicates` on the key, no watermark) and counts the keys each
    micro-batch sees for the first time. Each writes one row per micro-batch
    under `state/rows/batch_id=N` or `state/keys/batch_id=N`, replaced if the
    batch is replayed, so the totals survive stops and restarts; per batch
    the work is proportional to the batch, not to the keys seen before.
    """
    spark = stream.sparkSession

    def write_count(part: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            counted = spark.createDataFrame([(batch.count(),)], "n long")
            counted.write.mode("overwrite").parquet(f"{state}/{part}/{BATCH}={batch_id}")

        return handle

    keys = stream.select(key).dropDuplicates([key])
    for_each_batch(stream.select(key), write_count("rows"), f"{checkpoint}/rows")
    for_each_batch(keys, write_count("keys"), f"{checkpoint}/keys")


def read_key_counts(spark: SparkSession, state: str) -> DataFrame:
    """One row: total_rows, deduped_rows, dropped_rows, from the running counts."""

    parts = [spark.createDataFrame([("rows", 0), ("keys", 0)], "part string, n long")]
    for part in ("rows", "keys"):
        counts = _read_or_none(spark, f"{state}/{part}")
        if counts is not None:
            parts.append(counts.select(F.lit(part).alias("part"), "n"))
    every = parts[0]
    for more in parts[1:]:
        every = every.unionByName(more)
    totals = every.agg(
        F.sum(F.when(F.col("part") == "rows", F.col("n"))).cast("long").alias("total_rows"),
        F.sum(F.when(F.col("part") == "keys", F.col("n"))).cast("long").alias("deduped_rows"),
    )
    return totals.withColumn("dropped_rows", F.col("total_rows") - F.col("deduped_rows"))


def label_stream(
    stream: DataFrame,
    order: Sequence[str],
    prefix: str,
    digits: int,
    name: str,
    folder: str,
    checkpoint: str,
) -> None:
    """Give streamed rows gap-free labels in order of arrival.

    Micro-batches are labelled in the order they arrive; inside a batch rows
    are numbered by `order`. Batch N writes `folder/batch_id=N` and its number
    of rows beside the checkpoint, and starts after the rows of batches before N.
    """
    spark = stream.sparkSession
    label(F.lit(1), prefix, digits)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sizes = _read_or_none(spark, f"{checkpoint}-sizes")
        before = 0 if sizes is None else sizes.where(F.col(BATCH) < batch_id).agg(F.sum("n")).first()[0] or 0
        batch = batch.persist()
        try:
            numbered = add_row_number(batch, list(order), "__n")
            labelled = numbered.withColumn(name, label(F.col("__n") + F.lit(before), prefix, digits))
            labelled.drop("__n").write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")
            size = spark.createDataFrame([(batch.count(),)], "n long")
            size.write.mode("overwrite").parquet(f"{checkpoint}-sizes/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    for_each_batch(stream, handle, checkpoint)


def typed_upload_stream(
    uploads: DataFrame, lines: DataFrame, good: str, quarantine: str, state: str, checkpoint: str
) -> None:
    """Type the lines of visit files as registrations and lines arrive, in any order.

    `uploads` is a stream of upload registrations, `lines` a stream of file
    lines. A file can be judged once its registration and its header have both
    arrived; until then its lines wait under `state/waiting`. Registrations and
    headers are kept under `state/files`. Micro-batch N writes good rows to
    `good/batch_id=N` and bad lines, with their raw text, to
    `quarantine/batch_id=N`, each line once; a replay writes the same folders
    again. Rows without an upload id belong to no file and are left out.
    """
    spark = uploads.sparkSession
    arriving = uploads.select("upload_id", "kind", F.lit(True).alias("registration")).unionByName(
        lines.select("upload_id", "line_no", "line", F.lit(False).alias("registration")), allowMissingColumns=True
    )
    line_columns = ["upload_id", "line_no", "line"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("upload_id").isNotNull()).persist()
        about_file = F.col("registration") | (F.col("line_no") == 1)
        batch.where(about_file).write.mode("overwrite").parquet(f"{state}/files/{BATCH}={batch_id}")
        files = spark.read.schema(batch.schema).parquet(f"{state}/files")
        registered = files.where("registration").select("upload_id", "kind")
        headers = files.where("not registration").select(line_columns)

        data = batch.where("not registration and line_no > 1").select(line_columns)
        if batch_id:
            data = data.unionByName(spark.read.schema(data.schema).parquet(f"{state}/waiting/{BATCH}={batch_id - 1}"))
        known = registered.join(headers, "upload_id", "left_semi")
        waiting = data.join(known, "upload_id", "left_anti")
        waiting.write.mode("overwrite").parquet(f"{state}/waiting/{BATCH}={batch_id}")

        parsed = parse_visit_lines(registered, headers.unionByName(data)).persist()
        for status, folder in (("ok", good), ("bad", quarantine)):
            rows = parsed.where(F.col("status") == status)
            rows = rows.drop("raw") if status == "ok" else rows
            rows.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")
        parsed.unpersist()
        batch.unpersist()

    for_each_batch(arriving, handle, checkpoint)
