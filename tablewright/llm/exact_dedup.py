"""Exact de-duplication of a stream of documents with state that never expires.

New files are fingerprinted as they arrive. A second stream keeps one state
entry per digest in Spark's RocksDB state store, on disk and saved with the
stream's checkpoint: the digest, how many documents have it, the smallest
document id seen with it (the document that stays, whatever the order of
arrival) and that document's locator, the file and row where its content lies.
Both streams resume from their checkpoints, so a stop neither loses nor repeats
a document. On a hit the whole normalised text of the document is compared with
the located one; a document that only shares the digest stays by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.plans.tables import saved, work_folder
from tablewright.streaming.jobs import table_stream

#: State on disk; many small stores should not reserve space for logs ahead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Every run of ASCII white space becomes one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _located(files: DataFrame, *columns: Column) -> DataFrame:
    return files.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), *columns)


def add_documents(
    spark: SparkSession, path: str, folder: str, id_col: str = "doc_id", text_col: str = "text", files: int | None = None
) -> None:
    """Take in the parquet files that are new at `path`, at most `files` per micro-batch.

    `folder` holds the streams' checkpoints and what they found; pass the same
    folder again when more files have arrived.
    """
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    for name, value in STATE_SETTINGS.items():
        session.conf.set(name, value)
    marks = _located(
        table_stream(session, path, files),
        col(id_col).alias("id"),
        F.sha2(normalised(col(text_col)), 256).alias("digest"),
    )
    prints = f"{folder}/prints"
    _run(marks.writeStream.format("parquet").option("path", prints).option("checkpointLocation", f"{folder}/prints-log"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")).alias("first")
    held = session.readStream.schema(marks.schema).parquet(prints).groupBy("digest").agg(first, F.count("*").alias("copies"))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/state/batch={batch}")

    _run(held.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state-log").foreachBatch(keep))


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def judged_documents(
    spark: SparkSession, path: str, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Say of every document taken in whether it stays.

    Returns one row per row of the files: the id column, `keep_id`,
    `group_size`, `kept` and `text_sha256` (of the normalised text). Of rows
    that repeat the smallest id one stays; a row without an id stays only if
    no equal text has one. Missing texts count as empty, which are equal. Other
    columns of the files are not read.
    """
    prints = spark.read.parquet(f"{folder}/prints")
    state = spark.read.parquet(f"{folder}/state").groupBy(F.col("digest").alias("d"))
    state = state.agg(F.max_by(F.struct("first", "copies"), "batch").alias("s")).select("d", "s.first", "s.copies")
    known = saved(prints.join(state, F.col("digest") == F.col("d")).drop("d"), "known-documents")

    hits = known.where("copies > 1").select("file", "row", "first")
    texts = _located(spark.read.parquet(path), normalised(col(text_col)).alias("content"))
    hits = saved(texts.join(hits, ["file", "row"]), "hits")
    stays = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    staying = hits.where(stays).select("first", F.col("content").alias("kept_content"))
    differs = (
        hits.join(staying, "first").where("content <> kept_content").select("file", "row", F.lit(True).alias("differs"))
    )
    lost = hits.join(differs, ["file", "row"]).groupBy("first").agg(F.count("*").alias("lost"))
    alone = F.col("differs").isNotNull()
    return (
        known.join(differs, ["file", "row"], "left")
        .join(lost, "first", "left")
        .select(
            F.col("id").alias(id_col),
            F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
            F.when(alone, F.lit(1)).otherwise(F.col("copies") - F.coalesce("lost", F.lit(0))).alias("group_size"),
            (alone | stays).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among `documents`, taken in as a stream of files."""
    path, folder = f"{tables_dir.rstrip('/')}/documents.parquet", work_folder(spark, "exact-dedup")
    add_documents(spark, path, folder)
    return judged_documents(spark, path, folder)
