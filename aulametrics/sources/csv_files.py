"""Reading uploaded CSV files straight from a folder.

Each file is one upload: its first record is the header, the others are
records. Records end at a line break outside double quotes, so a quoted field may
span lines. A quoted field ends at a quote before a comma or a line break; a quote
that opens no such field is damage and costs its own line only. The result has the
shape of the upload tables, so every upload analysis applies.

A large file is read by many tasks, a piece each, though only its beginning tells
whether a line starts inside quotes. So each line first says what it does to either
state: set it, keep it or turn it round. What the lines of a piece do together is
one such rule again, and the rules of a file's pieces, in order, give the state at
the start of each piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aulametrics.sources.uploads import BOM

# All from an opening quote up to the next single one; two quotes in a row are text.
QUOTED = r'"(?:[^"]++|"")*+'
FIELD_END = r"(?=,|\r?\z)"
OPEN = QUOTED + r"\z"
WHOLE_FIELDS = rf'(?:(?!{OPEN})(?>{QUOTED}"{FIELD_END}|[^,]*+),)*+'
# A line that starts outside quotes and may end inside them.
OPENS = rf"\A{WHOLE_FIELDS}{OPEN}"
# A line that starts inside quotes: it holds the next single quote, which
# ends the field if it stands at a field's end; another field may open after it.
HAS_SINGLE = r'\A(?:[^"]++|"")*+"'
CLOSES = HAS_SINGLE + FIELD_END
REOPENS = rf"{HAS_SINGLE},{WHOLE_FIELDS}{OPEN}"

PIECE = ["_path", "_piece"]


def _odd(number: Column) -> Column:
    return number % 2 == 1


def _chained(rows: DataFrame, window: WindowSpec, sets: Column, turns: Column) -> DataFrame:
    """What the rows of a window's frame do to a state, one after another.

    A row either ``sets`` the state (else NULL) or keeps it, or ``turns`` it round.
    ``_sets`` and ``_turns`` say the same of all of them together.
    """
    rows = rows.withColumns({"_set": sets, "_turn": turns.cast("int")})
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_turned", F.sum("_turn").over(so_far))
    rows = rows.withColumn("_last", F.last(F.when(F.col("_set").isNotNull(), F.struct("_set", "_turned")), ignorenulls=True).over(so_far))
    since = F.col("_turned") - F.col("_last._turned")
    return rows.withColumns({"_sets": F.col("_last._set") != _odd(since), "_turns": _odd(F.col("_turned"))}).drop("_set", "_turn", "_turned", "_last")


def numbered_records(text: DataFrame) -> DataFrame:
    """(``_path``, ``record``, ``line``) of the CSV records in lines of text.

    ``text`` has a file's ``_path``, the number of the ``_piece`` a line is in, its
    ``_place`` in the piece, and its ``value``. Records count from 0 in each file.
    """
    value, in_order = F.col("value"), Window.partitionBy(*PIECE).orderBy("_place")
    backwards = Window.partitionBy(*PIECE).orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, -1)
    later_pieces = Window.partitionBy("_path").orderBy(F.desc("_piece")).rowsBetween(Window.unboundedPreceding, -1)
    pieces_before = Window.partitionBy("_path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)

    # An open quote counts only if the next single quote in the file ends a field.
    lines = text.withColumn("_closes", F.when(value.rlike(HAS_SINGLE), value.rlike(CLOSES)))
    next_closes = lines.groupBy(*PIECE).agg(F.min_by("_closes", F.when(F.col("_closes").isNotNull(), F.col("_place"))).alias("_first"))
    next_closes = next_closes.select(*PIECE, F.last("_first", ignorenulls=True).over(later_pieces).alias("_later"))
    lines = lines.withColumn("_next", F.last("_closes", ignorenulls=True).over(backwards)).join(next_closes, PIECE)
    may_open = F.coalesce("_next", "_later", F.lit(False))
    from_outside = may_open & value.rlike(OPENS)
    from_inside = F.col("_closes").isNull() | (may_open & value.rlike(REOPENS))
    lines = lines.withColumns({"_outside": from_outside, "_inside": from_inside})
    lines = _chained(lines, in_order, F.when(F.col("_outside") == F.col("_inside"), F.col("_outside")), F.col("_outside") & ~F.col("_inside"))

    pieces = lines.groupBy(*PIECE).agg(F.max_by(F.struct("_sets", "_turns"), "_place").alias("_all"))
    pieces = _chained(pieces, Window.partitionBy("_path").orderBy("_piece"), F.col("_all._sets"), F.col("_all._sets").isNull() & F.col("_all._turns"))
    ends_inside = F.coalesce("_sets", "_turns")  # a file starts outside quotes
    begins = pieces.select(*PIECE, F.coalesce(F.lag(ends_inside).over(Window.partitionBy("_path").orderBy("_piece")), F.lit(False)).alias("_begins"))
    after = F.coalesce("_sets", F.col("_turns") != F.col("_begins"))
    lines = lines.join(begins, PIECE).select(*PIECE, "_place", "value", "_begins", after.alias("_after"))
    lines = lines.withColumn("_before", F.coalesce(F.lag("_after").over(in_order), "_begins"))

    # A record starts with each line that begins outside quotes.
    starts = F.count_if(~F.col("_before"))
    counts = lines.groupBy(*PIECE).agg(starts.alias("_starts")).select(*PIECE, F.coalesce(F.sum("_starts").over(pieces_before), F.lit(0)).alias("_earlier"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("_count", starts.over(so_far)).join(counts, PIECE).withColumn("record", F.col("_earlier") + F.col("_count") - 1)
    alone = ~F.col("_before") & ~F.col("_after")
    several = lines.where(~alone).groupBy("_path", "record").agg(F.array_sort(F.collect_list(F.struct("_piece", "_place", "value"))).alias("_lines"))
    records = lines.where(alone).select("_path", "record", "value").unionByName(
        several.select("_path", "record", F.array_join(F.col("_lines.value"), "\n").alias("value")))
    return records.select("_path", "record", F.regexp_replace("value", r"\r\z", "").alias("line"))


def read_csv_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The files under ``path`` as (files, lines) tables.

    ``files`` has one row per file (``upload_id``, ``file_name``,
    ``uploaded_at`` as the file's modification time, ``uploaded_by`` NULL and
    ``header``); ``lines`` one row per record after the header. The upload id
    is a 64-bit hash of the file path. A file of one line break is an upload with
    an empty header and no lines; Spark does not list files without a byte.
    """
    text = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_place"),
        "value",
        F.col("_metadata.file_size").alias("_size"),
    )
    records = numbered_records(text.drop("_size"))
    # Spark leaves out a byte-order mark; a file that has one is three bytes longer than its lines and their
    # breaks, of which the last may be missing. Sizes of compressed files do not tell.
    beyond_lines = F.max("_size") - F.sum(F.octet_length("value") + 1)
    marks = text.groupBy("_path").agg(F.when(beyond_lines.isin(2, 3), BOM).otherwise("").alias("_mark"))
    found = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"))
    headers = records.where("record = 0").join(marks, "_path").select("_path", F.concat("_mark", "line").alias("_header"))
    files = found.join(headers, "_path", "left").select(
        F.xxhash64("_path").alias("upload_id"),
        F.regexp_extract("_path", r"([^/]*)$", 1).alias("file_name"),
        "uploaded_at",
        F.lit(None).cast("string").alias("uploaded_by"),
        F.coalesce("_header", F.lit("")).alias("header"),
    )
    lines = records.where("record > 0").select(F.xxhash64("_path").alias("upload_id"), F.col("record").cast("bigint").alias("line_no"), "line")
    return files, lines
