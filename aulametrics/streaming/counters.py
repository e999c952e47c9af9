"""Counters kept current while records arrive as a stream.

Records are read with ``readStream`` in arrival order. A re-delivered copy
of a record (same ``record_id``) adds nothing: the stream keeps the ids it
has counted in its state store. Rows are never dropped for lateness (no
watermark), so late rows count in their own month or band. Counts are
grouped aggregates in update mode; each micro-batch writes the rows whose
count changed to ``<table>/batch_id=<n>/attempt=<a>``, a fresh folder per
write, so a batch replayed after a restart adds a second, identical attempt
and nothing is overwritten. Readers take each key's row from the latest
batch and attempt. The checkpoint makes a restart resume exactly.

The id state grows with the number of distinct records counted; on a
cluster, run these with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so it lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aulametrics.functions import month_label, strip
from aulametrics.operators.family import in_band
from aulametrics.schema import ABSENT, ACCESS_BANDS, FAMILY
from aulametrics.session import new_attempt_id
from aulametrics.sources.records import store_schema


def read_record_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records arriving as Parquet files in ``landing``, oldest file first."""
    reader = spark.readStream.schema(store_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _band(hour):
    band = F.lit(None).cast("string")
    for name, lo, hi in reversed(ACCESS_BANDS):
        band = F.when(in_band(hour, lo, hi), F.lit(name)).otherwise(band)
    return band


def family_access_band_counts(stream: DataFrame) -> DataFrame:
    """Running family accesses per time-of-day band (hour 0 in no band)."""
    rows = stream.select("record_id", strip("tipo_usuario").alias("tipo_usuario"), "timestamp").where(
        (F.col("tipo_usuario") == FAMILY) & F.col("timestamp").isNotNull()
    )
    # Copies are identical, so filtering before de-duplication keeps only
    # the ids of family rows in state.
    return (
        rows.dropDuplicates(["record_id"])
        .select(_band(F.hour("timestamp")).alias("franja_horaria"))
        .where(F.col("franja_horaria").isNotNull())
        .groupBy("franja_horaria")
        .agg(F.count(F.lit(1)).alias("accesos"))
    )


def monthly_request_counts(stream: DataFrame) -> DataFrame:
    """Running dated rows per calendar month of their event."""
    return (
        stream.select("record_id", "timestamp")
        .where(F.col("timestamp").isNotNull())
        .dropDuplicates(["record_id"])
        .groupBy(month_label("timestamp").alias("mes"))
        .agg(F.count(F.lit(1)).alias("solicitudes"))
    )


def absence_counts(stream: DataFrame) -> DataFrame:
    """Running rows marked exactly 'ausente' (after trimming) per student id."""
    return (
        stream.select("record_id", "id_estudiante", strip("estado_asistencia").alias("estado_asistencia"))
        .where((F.col("estado_asistencia") == ABSENT) & F.col("id_estudiante").isNotNull())
        .dropDuplicates(["record_id"])
        .groupBy("id_estudiante")
        .agg(F.count(F.lit(1)).alias("ausencias"))
    )


def write_updates(counts: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query writing each micro-batch's changed counts to ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table}/batch_id={batch_id}/attempt={new_attempt_id()}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, table: str, keys: list[str], value: str) -> DataFrame:
    """Each key's count from the latest batch (and attempt) that changed it."""
    updates = spark.read.parquet(table)
    return updates.groupBy(*keys).agg(F.max_by(value, F.struct("batch_id", "attempt")).alias(value))


def band_table(spark: SparkSession, table: str) -> DataFrame:
    """The four bands with their current counts, 0 for a band never seen."""
    current = latest_counts(spark, table, ["franja_horaria"], "accesos")
    names = F.array(*[F.lit(name) for name, _, _ in ACCESS_BANDS])
    counts = current.agg(F.map_from_entries(F.collect_list(F.struct("franja_horaria", "accesos"))).alias("_m"))
    return counts.select(F.explode(names).alias("franja_horaria"), "_m").select(
        "franja_horaria", F.coalesce(F.col("_m")[F.col("franja_horaria")], F.lit(0)).cast("bigint").alias("accesos")
    )


def absence_table(spark: SparkSession, table: str, more_than: int = 3) -> DataFrame:
    """Students whose current absence count exceeds ``more_than``."""
    current = latest_counts(spark, table, ["id_estudiante"], "ausencias")
    return current.where(F.col("ausencias") > more_than)
