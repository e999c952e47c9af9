"""The records store: reading it and cleaning it once for every analysis.

The store holds one row per delivered record. A record can be delivered
more than once; a re-delivered row is an exact copy, ``record_id`` included.
Cleaning keeps one row per ``record_id``, removes outer Unicode white space
from text, turns NaN measures into NULL and leaves everything else alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulametrics.functions import nan_to_null, strip
from aulametrics.schema import STORE_COLUMNS

STORE_TABLE = "school_records"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records store as delivered, copies included."""
    return read_table(spark, tables_dir, STORE_TABLE)


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Raise a clear error naming the columns an operator needs but ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs the column(s) {', '.join(missing)}, which the input lacks")


def clean_column(name: str, dtype: T.DataType, missing_text: str | None = None) -> Column:
    """The cleaned form of one store column."""
    if isinstance(dtype, T.StringType):
        text = strip(name)
        if missing_text is not None:
            text = F.coalesce(text, F.lit(missing_text))
        return text.alias(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(name).alias(name)
    return F.col(name)


def clean_records(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    deduplicate: bool = True,
    missing_text: str | None = None,
) -> DataFrame:
    """One row per ``record_id`` with trimmed text and NaN as NULL.

    ``columns`` limits the result to ``record_id`` plus those columns. Since
    copies are identical, a ``distinct`` over the kept columns leaves exactly
    one row per record: the shuffle carries only the needed columns, and a
    filter a caller puts on the result is pushed below the shuffle (which a
    ``dropDuplicates(["record_id"])`` would block). Cleaning is idempotent.

    With ``deduplicate=False`` copies are kept, for an operator that removes
    them itself inside a shuffle it needs anyway. ``missing_text="nan"``
    turns missing text into that string, as a pandas ``astype(str)`` would,
    so that missing names count as present and "nan" ranks as a value.
    """
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    wanted = list(raw.columns) if columns is None else ["record_id"] + [c for c in columns if c != "record_id"]
    require_columns(raw, wanted, "clean_records")
    cleaned = raw.select(*[clean_column(c, types[c], missing_text) for c in wanted])
    return cleaned.distinct() if deduplicate else cleaned


def store_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in STORE_COLUMNS])


DATE_FIELDS = ["fecha_registro", "timestamp", "fecha"]
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """A text as TIMESTAMP_NTZ: ISO dates and date-times per value, then each
    of ``formats`` (Spark datetime patterns) in turn; NULL if none fits.

    The time zone plays no part, so no value moves across a daylight-saving
    gap, and a bad value becomes NULL instead of failing the job.
    """
    iso = F.when(text.rlike(ISO_DATE_TIME), F.replace(text, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))
    parsed = iso
    for fmt in formats:
        valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
        parsed = F.coalesce(parsed, F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt))))
    return parsed


def parse_dates(df: DataFrame, formats: Sequence[str] = (), columns: Sequence[str] = DATE_FIELDS) -> DataFrame:
    """Parse whichever of the date columns exist and are text; others are left alone."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parsed = {
        c: parse_timestamp(strip(c), formats)
        for c in columns
        if c in types and isinstance(types[c], T.StringType)
    }
    return df.withColumns(parsed) if parsed else df
