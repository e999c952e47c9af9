"""Continuous ingest of uploaded files.

Each arriving file carries whole uploads: their lines together with the
upload's file row (name, time, account, header). Every micro-batch is
parsed with the batch ingest rules; typed rows go to
``<out>/records/batch_id=<n>/attempt=<a>`` and damaged lines to
``<out>/quarantine/batch_id=<n>/attempt=<a>``, a fresh attempt folder per
write. A marker under ``<out>/complete`` follows once both are written. The
file source logs which files each batch covers before running it, so a batch
replayed after a stop covers the same files; readers keep one marked attempt
of each batch, so no file is lost or counted twice, and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aulametrics.session import new_attempt_id
from aulametrics.sources import uploads

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("uploaded_by", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_upload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_upload_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query writing typed rows and the quarantine under ``out``."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}/attempt={new_attempt_id()}"
        # Each line has its file's header beside it, so there is no file table to build and join.
        uploads.write_ingested(uploads.classify_lines(None, batch), f"{out}/records/{part}", f"{out}/quarantine/{part}")
        batch.sparkSession.range(0, 1, 1, 1).write.parquet(f"{out}/complete/{part}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _complete_attempts(spark: SparkSession, out: str, table: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/{table}")
    # One row per micro-batch: a marked attempt.
    complete = spark.read.parquet(f"{out}/complete").groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(complete, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def ingested_records(spark: SparkSession, out: str) -> DataFrame:
    """The typed rows of every micro-batch, each batch counted once."""
    return _complete_attempts(spark, out, "records")


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The damaged lines of every micro-batch, each batch counted once."""
    return _complete_attempts(spark, out, "quarantine")
