"""Uploaded CSV files: one row per file (``upload_files``, with its header
line) and one row per CSV record after the header (``upload_lines``).

Each file is read with its own header. A line is well-formed when it reads
as one CSV record (fields split at commas outside double quotes; a doubled
quote inside quotes is one quote) with as many fields as the header has
names. Well-formed lines become typed school records; the others go to a
quarantine with the reason. All parsing is done with built-in string and
array functions, so it runs in the JVM with whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions import strip
from aulametrics.schema import (
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    KNOWN_UPLOAD_COLUMNS,
    MEASURE_COLUMNS,
    NA_TOKENS,
    RECORD_COLUMN_NAMES,
)

BOM = "\ufeff"

# One CSV field after a leading comma: runs of characters other than comma
# and quote, or quoted sections. Possessive quantifiers keep the match
# linear and free of deep recursion on long lines.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'
# A quoted section whose inner doubled quotes stand for one quote each.
QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'

# Accepted forms of typed fields; group 1 is the part that is cast.
INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.0)?$"
DECIMAL_PATTERN = r"^([+-]?[0-9]+(\.[0-9]+)?)$"
DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?)$"
BIGINT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

REJECT_REASONS = ["empty", "unclosed_quote", "field_count"]


def header_names(header: Column) -> Column:
    """Names of a header line: split at commas, a leading byte-order mark dropped."""
    return F.split(F.regexp_replace(header, "^" + BOM, ""), ",", -1)


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV record (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop the quotes of quoted sections and turn doubled inner quotes into one."""
    return F.replace(F.regexp_replace(field, QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"'))


def field_value(value: Column) -> Column:
    """A field's text: NULL for a missing-value token, else without outer white space."""
    return F.when(~value.isin(*NA_TOKENS), strip(value))


def field_values(line: Column) -> Column:
    """The fields of a CSV record, unquoted, missing-value tokens as NULL and
    trimmed. Only fields holding a quote go through the unquoting pattern."""
    unquoted = F.transform(split_fields(line), lambda f: F.when(f.contains('"'), unquote(f)).otherwise(f))
    return F.transform(unquoted, field_value)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def quote_count(line: Column) -> Column:
    return _count(line, '"')


def field_count(line: Column) -> Column:
    """Number of fields of a record with balanced quotes: one more than the
    commas left once the quoted sections are removed."""
    return _count(F.regexp_replace(line, r'"[^"]*+"', ""), ",") + 1


def classify_lines(files: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Every upload line with its file's header names, its field values and,
    for a damaged line, the first reason that applies.

    Lines whose upload has no file row are judged against an empty header.
    ``files`` is None if every line comes with its file's ``header``; lines are
    then judged where they are, without a join. One that has no ``upload_id``
    belongs to no file, as in the join.
    """
    positions = [F.array_position("_names", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in RECORD_COLUMN_NAMES]
    if files is None:
        header = F.when(F.col("upload_id").isNotNull(), F.col("header"))
        joined = lines.select("upload_id", "line_no", "line", header_names(header).alias("_names")).select("*", *positions)
    else:
        # Position of each record column in the file's header (0 if absent),
        # computed once per file rather than once per line.
        names = files.select("upload_id", header_names(F.col("header")).alias("_names")).select("*", *positions)
        joined = lines.join(names, "upload_id", "left")
    n_names = F.coalesce(F.size("_names"), F.lit(0))
    reason = (
        F.when(F.length("line") == 0, "empty")
        .when(quote_count(F.col("line")) % 2 == 1, "unclosed_quote")
        .when(field_count(F.col("line")) != n_names, "field_count")
    )
    return joined.select(
        "upload_id",
        "line_no",
        "line",
        "_names",
        *[f"_pos_{c}" for c in RECORD_COLUMN_NAMES],
        reason.alias("reason"),
    )


def _with_values(classified: DataFrame) -> DataFrame:
    return classified.withColumn("_values", field_values(F.col("line")))


def _field(name: str) -> Column:
    # ``get`` is 0-based and gives NULL for a column the file lacks (position 0).
    return F.get(F.col("_values"), F.col(f"_pos_{name}") - 1)


def typed_value(name: str, text: Column) -> Column:
    """Type one record field by the fixed schema; unparseable values become NULL.

    The accepted form is matched and extracted in one step; a text that does
    not match extracts as '' and casts to NULL.
    """
    if name in INTEGER_COLUMNS:
        return F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast("bigint")
    if name in MEASURE_COLUMNS:
        return F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")
    if name in DATE_COLUMNS:
        stamp = F.regexp_extract(text, DATE_PATTERN, 1)
        return F.replace(stamp, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
    return text


def typed_records(classified: DataFrame, null_cells: bool = False) -> DataFrame:
    """The typed records of the well-formed lines of ``classify_lines``' output.

    ``null_cells`` adds the number of the line's fields without a value, those
    of columns that are not part of a record included.
    """
    ok = _with_values(classified.where(F.col("reason").isNull()))
    typed = {c: typed_value(c, _field(c)) for c in RECORD_COLUMN_NAMES}
    more = []
    if null_cells:
        unreadable = [(_field(c).isNotNull() & typed[c].isNull()).cast("int") for c in INTEGER_COLUMNS + MEASURE_COLUMNS + DATE_COLUMNS]
        more = [reduce(add, unreadable, F.size(F.filter("_values", lambda value: value.isNull()))).alias("null_cells")]
    return ok.select("upload_id", "line_no", *[value.alias(c) for c, value in typed.items()], *more)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The damaged lines of ``classify_lines``' output, with the reason and raw text."""
    return classified.where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "reason", F.col("line").alias("raw")
    )


def write_ingested(
    classified: DataFrame,
    records_path: str,
    quarantine_path: str,
    shape: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Write the typed records, as ``shape`` arranges them, and the damaged
    lines of ``classify_lines``' output. Telling them apart is cheap, so each
    table reads the lines anew and none are held in memory."""
    shape(typed_records(classified)).write.parquet(records_path)
    rejected_lines(classified).write.parquet(quarantine_path)


# Day, month and year, in that order, optionally with a time after one space.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{2}:[0-9]{2}(?::[0-9]{2})?))?$"


def day_first_timestamp(text: Column) -> Column:
    """A text such as '5/3/2024' or '05/03/2024 14:02' as TIMESTAMP_NTZ, the day
    always first; NULL for any other text and for dates that do not exist."""
    day, month, year, time = (F.regexp_extract(text, DAY_FIRST_PATTERN, k) for k in range(1, 5))
    date = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    whole = F.when(time == "", date).otherwise(F.concat_ws(" ", date, time))
    return F.when(text.rlike(DAY_FIRST_PATTERN), whole.try_cast("timestamp_ntz"))


def upload_date_recovery(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every date of a well-formed line that the fixed schema leaves NULL, with
    its text and what that gives when read day first; NULL if still unreadable.

    Covers the date columns of a record and ``fecha``, where the file has them.
    """
    names = [*DATE_COLUMNS, "fecha"]
    ok = _with_values(classify_lines(files, lines).where(F.col("reason").isNull()))
    cells = [F.struct(F.lit(c).alias("columna"), F.get("_values", F.array_position("_names", F.lit(c)).cast("int") - 1).alias("texto")) for c in names]
    dates = ok.select("upload_id", "line_no", F.inline(F.array(*cells)))
    unread = dates.where(F.col("texto").isNotNull() & typed_value(DATE_COLUMNS[0], F.col("texto")).isNull())
    return unread.withColumn("valor", day_first_timestamp(F.col("texto")))


def recovered_dates(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The dates of ``upload_date_recovery`` that can be read day first."""
    return upload_date_recovery(files, lines).where(F.col("valor").isNotNull()).withColumnRenamed("valor", "fecha")


def upload_ingest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed school records, one per well-formed upload line; columns a file
    lacks are NULL and unknown columns are ignored. Repeated lines stay."""
    return typed_records(classify_lines(files, lines))


def upload_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The quarantine: every line ``upload_ingest`` does not accept, with the reason."""
    return rejected_lines(classify_lines(files, lines))


def upload_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per uploaded file: accepted records, header columns and rejected lines."""
    counts = (
        classify_lines(files, lines)
        .groupBy("upload_id")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("registros"),
            F.count_if(F.col("reason").isNotNull()).alias("rechazados"),
        )
    )
    return (
        files.select(
            "upload_id", "file_name", "uploaded_at", F.size(F.split("header", ",", -1)).cast("bigint").alias("columnas")
        )
        .join(counts, "upload_id", "left")
        .select(
            "upload_id",
            "file_name",
            "uploaded_at",
            F.coalesce("registros", F.lit(0)).cast("bigint").alias("registros"),
            "columnas",
            F.coalesce("rechazados", F.lit(0)).cast("bigint").alias("rechazados"),
        )
        .orderBy("upload_id")
    )


def upload_schema_inference(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The inferred type of every column of every file, from its field values.

    The type is the first of bigint, double and boolean that every
    non-missing field satisfies, else string; a column without values is
    double. Fields are exploded to (file, position) cells and reduced with a
    partial aggregate, so a very long file is combined map-side.
    """
    cells = (
        _with_values(classify_lines(files, lines).where(F.col("reason").isNull()))
        .select("upload_id", F.posexplode("_values").alias("_pos", "v"))
        .where(F.col("v").isNotNull())
    )
    v = F.col("v")
    stats = cells.groupBy("upload_id", (F.col("_pos") + 1).cast("int").alias("posicion")).agg(
        F.bool_and(v.rlike(BIGINT_PATTERN) & v.try_cast("bigint").isNotNull()).alias("_bigint"),
        F.bool_and(v.rlike(FLOAT_PATTERN)).alias("_double"),
        F.bool_and(F.lower(v).isin("true", "false")).alias("_boolean"),
    )
    columns = files.select("upload_id", F.posexplode(header_names(F.col("header"))).alias("_pos", "columna")).select(
        "upload_id", (F.col("_pos") + 1).cast("int").alias("posicion"), "columna"
    )
    tipo = (
        F.when(F.col("_bigint").isNull(), "double")
        .when(F.col("_bigint"), "bigint")
        .when(F.col("_double"), "double")
        .when(F.col("_boolean"), "boolean")
        .otherwise("string")
    )
    return (
        columns.join(stats, ["upload_id", "posicion"], "left")
        .select("upload_id", "posicion", "columna", tipo.alias("tipo"))
        .orderBy("upload_id", "posicion")
    )


def upload_preview(files: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` first well-formed lines of each file, raw text unchanged.

    ``row_number() <= n`` lets Spark keep only the first lines of each file
    before the window's shuffle.
    """
    ok = classify_lines(files, lines).where(F.col("reason").isNull()).select("upload_id", "line_no", "line")
    first = Window.partitionBy("upload_id").orderBy("line_no")
    return (
        ok.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") <= n)
        .drop("_rn")
        .orderBy("upload_id", "line_no")
    )


def upload_header_check(files: DataFrame) -> DataFrame:
    """Per file: header names that are not known columns, known columns the
    header lacks (the optional ``fecha`` aside), and whether a name repeats."""
    names = header_names(F.col("header"))
    known = F.array(*[F.lit(c) for c in KNOWN_UPLOAD_COLUMNS])
    required = F.array(*[F.lit(c) for c in KNOWN_UPLOAD_COLUMNS if c != "fecha"])
    return files.select(
        "upload_id",
        F.array_sort(F.filter(names, lambda n: ~F.array_contains(known, n))).alias("desconocidas"),
        F.array_sort(F.filter(required, lambda k: ~F.array_contains(names, k))).alias("faltantes"),
        (F.size(names) != F.size(F.array_distinct(names))).alias("repetidas"),
    ).orderBy("upload_id")


def repeated_upload_lines(lines: DataFrame) -> DataFrame:
    """Lines that repeat, byte for byte, an earlier line of the same file,
    with the first line number holding that text.

    The first occurrence is found with a partial aggregate per (file, text)
    and joined back, for texts that occur more than once; a text repeated very often is a skewed join key, which
    adaptive execution splits, where a window would hold it in one task.
    """
    firsts = lines.groupBy("upload_id", "line").agg(F.min("line_no").alias("primera_linea"), F.count("*").alias("_n"))
    firsts = firsts.where(F.col("_n") > 1).drop("_n")
    return (
        lines.join(firsts, ["upload_id", "line"])
        .where(F.col("line_no") > F.col("primera_linea"))
        .select("upload_id", "line_no", "primera_linea")
        .orderBy("upload_id", "line_no")
    )


DUPLICATE_KEYS = ["id_estudiante", "tipo_usuario", "timestamp", "materia"]


def upload_duplicate_records(typed: DataFrame, store: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Uploaded records that repeat a record already in the store.

    ``typed`` is ``upload_ingest``'s output and ``store`` the cleaned store.
    Two records match when they agree on every column of ``keys`` (person,
    role, event time and subject by default), all non-null. The store side
    is reduced to the uploaded keys and to one row per key (smallest record id and number of matches)
    before the join, so the join's keys are unique on that side; the event
    time in the key spreads a very active student over many join partitions.
    """
    keys = keys or DUPLICATE_KEYS
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    uploaded = typed.where(present).select(*keys).distinct()
    store_keys = store.where(present).join(uploaded, keys, "left_semi").groupBy(*keys).agg(
        F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("coincidencias")
    )
    return (
        typed.where(present)
        .join(store_keys, keys)
        .select("upload_id", "line_no", "record_id", "coincidencias")
        .orderBy("upload_id", "line_no")
    )


def file_reuploads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For every uploaded file, the earliest upload with the same content.

    Contents are equal if headers, line numbers and lines are. A file is known
    by its header, its number of lines and two 64-bit sums of line hashes, which
    do not depend on the order of rows; so a large file is summed up in many
    tasks, and no text is shuffled.
    """
    content = lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_sum"),
        F.bit_xor(F.xxhash64("line", "line_no")).alias("_other_sum"),
    )
    known = files.select("upload_id", "uploaded_at", "header").join(content, "upload_id", "left").fillna(0, ["lineas", "_sum", "_other_sum"])
    same = ["header", "lineas", "_sum", "_other_sum"]
    first = known.groupBy(*same).agg(F.min_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("primera_subida"))
    return known.join(first, same).select(
        "upload_id", "primera_subida", (F.col("upload_id") != F.col("primera_subida")).alias("repetida"), "lineas"
    )
