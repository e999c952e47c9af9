"""Loading uploaded files into the records store, exactly once.

The records table stays where it is; what uploads add lies beside it, in a
folder that holds for every load a fresh attempt:

* ``data/attempt=<a>/``: the typed rows of the load, numbered from 0;
* ``quarantine/attempt=<a>/``: its damaged lines;
* ``ledger/attempt=<a>/``: the uploads it covers and the numbers it used up,
  written last.

A load counts from the moment its ledger entry exists, so one that stops midway
leaves nothing visible and nothing to delete. Two loads at once may both write an
upload; it counts only in the load whose entry came first by the file system's
clock, and no later entry can change that. Record ids follow from the ledger:
each load's rows come after the records table's ids and those of the loads before
it. So loading the same files again adds nothing, no id is given twice, none ever
changes, and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulametrics.schema import RECORD_COLUMN_NAMES, RECORD_COLUMNS
from aulametrics.session import new_attempt_id, new_work_dir
from aulametrics.sources import uploads
from aulametrics.sources.records import read_records, read_table

STORE_COLUMNS = ["origin", "record_id", "upload_id", "line_no", *RECORD_COLUMN_NAMES]
NO_LEDGER = "upload_id bigint, numbers bigint, attempt string, committed_at timestamp"


def init_store(spark: SparkSession, store: str, records: DataFrame) -> None:
    """Prepare a folder for the uploads that are to join the table ``records``.

    Keeps the table's largest record id, above which uploaded records are
    numbered; no record is copied. Preparing a folder again changes nothing.
    """
    highest = records.agg(F.coalesce(F.max("record_id"), F.lit(0)).alias("highest")).coalesce(1)
    highest.write.mode("ignore").parquet(f"{store}/start")


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """(``upload_id``, ``attempt``, ``first_id``) of every loaded upload: the load in
    which it counts, and the record id of that load's row number 0."""
    (highest,) = spark.read.parquet(f"{store}/start").first()
    try:
        entries = spark.read.parquet(f"{store}/ledger").select("*", F.col("_metadata.file_modification_time").alias("committed_at"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        entries = spark.createDataFrame([], NO_LEDGER)
    order = F.struct("committed_at", "attempt")
    # One row per load, not per upload or record.
    loads = entries.groupBy("attempt").agg(F.min("committed_at").alias("committed_at"), F.max("numbers").alias("numbers"))
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.select("attempt", (F.lit(highest + 1) + F.coalesce(F.sum("numbers").over(before), F.lit(0))).alias("first_id"))
    counting = entries.where(F.col("upload_id").isNotNull()).groupBy("upload_id").agg(F.min_by("attempt", order).alias("attempt"))
    return counting.join(loads, "attempt")


def _counting(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The rows of ``data`` or ``quarantine`` that count."""
    entries = ledger(spark, store)
    if entries.isEmpty():
        schema = "number bigint, " * (table == "data") + "upload_id bigint, line_no bigint"
        columns = [f"`{c}` {t.simpleString()}" for c, t in RECORD_COLUMNS] if table == "data" else ["reason string", "raw string"]
        return spark.createDataFrame([], ", ".join([schema, *columns, "attempt string", "first_id bigint"]))
    return spark.read.parquet(f"{store}/{table}").join(entries, ["attempt", "upload_id"])


def read_store(spark: SparkSession, store: str, records: DataFrame) -> DataFrame:
    """The records table as it is, copies included, and every loaded upload's records."""
    own = {"origin": F.lit("store"), "record_id": F.col("record_id"), "upload_id": F.lit(None).cast("bigint"), "line_no": F.lit(None).cast("bigint")}
    own |= {c: (F.col(c) if c in records.columns else F.lit(None)).cast(t) for c, t in RECORD_COLUMNS}
    added = _counting(spark, store, "data").withColumns({"origin": F.lit("upload"), "record_id": F.col("first_id") + F.col("number")})
    return records.select(*[value.alias(c) for c, value in own.items()]).unionByName(added.select(*STORE_COLUMNS))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The damaged lines of every loaded upload."""
    return _counting(spark, store, "quarantine").select("upload_id", "line_no", "reason", "raw")


def write_load(spark: SparkSession, store: str, files: DataFrame, lines: DataFrame) -> str:
    """Write the records and damaged lines of ``files``, and return the attempt's name. They do not count yet."""
    attempt = new_attempt_id()
    classified = uploads.classify_lines(files, lines.join(files.select("upload_id"), "upload_id", "left_semi"))
    uploads.write_ingested(
        classified, f"{store}/data/attempt={attempt}", f"{store}/quarantine/attempt={attempt}",
        lambda rows: rows.select(F.monotonically_increasing_id().alias("number"), "*"))
    return attempt


def commit_load(spark: SparkSession, store: str, files: DataFrame, attempt: str) -> None:
    """Let a written load count, for those of ``files`` that no other load covered first."""
    rows = spark.read.parquet(f"{store}/data/attempt={attempt}")
    numbers = rows.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    files.select("upload_id", F.lit(numbers).cast("bigint").alias("numbers")).coalesce(1).write.parquet(f"{store}/ledger/attempt={attempt}")


def load_uploads(spark: SparkSession, store: str, files: DataFrame, lines: DataFrame) -> int:
    """Add the records of the uploads that are not loaded yet; return how many uploads this load added."""
    pending = files.join(ledger(spark, store), "upload_id", "left_anti")
    if pending.isEmpty():
        return 0
    attempt = write_load(spark, store, pending, lines)
    commit_load(spark, store, pending, attempt)
    return ledger(spark, store).where(F.col("attempt") == attempt).count()


def records_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load every uploaded file beside the records table, load them again (which
    adds nothing) and return all rows."""
    store, records = store or new_work_dir(spark, "records_store"), read_records(spark, tables_dir)
    init_store(spark, store, records)
    files, lines = read_table(spark, tables_dir, "upload_files"), read_table(spark, tables_dir, "upload_lines")
    load_uploads(spark, store, files, lines)
    load_uploads(spark, store, files, lines)
    return read_store(spark, store, records)
