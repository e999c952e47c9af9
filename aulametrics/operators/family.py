"""Family engagement: consults of student profiles and access times.

Family rows are those whose ``tipo_usuario`` is exactly 'familiar'; a family
row carries the id of the student it concerns. Several operators need, per
student id, whether it appears on a student row and on a family row. That
is one grouped aggregate with ``bool_or`` flags rather than a join of two
id sets, so a very frequent id is combined map-side and never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions import exact_mean_of_sums, exact_sums, month_label, percent, round_half_even
from aulametrics.schema import ABSENT, ACCESS_BANDS, FAMILY, STUDENT
from aulametrics.sources.records import require_columns

ROLE_ID_COLUMNS = ["id_estudiante", "tipo_usuario"]
ACCESS_COLUMNS = ["tipo_usuario", "timestamp"]


def _is(role: str):
    return F.col("tipo_usuario") == F.lit(role)


def student_flags(records: DataFrame) -> DataFrame:
    """Per non-null student id: ``es_estudiante`` (on some student row) and
    ``con_consultas`` (on some family row)."""
    require_columns(records, ROLE_ID_COLUMNS, "student_flags")
    return (
        records.where(F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(
            F.coalesce(F.bool_or(_is(STUDENT)), F.lit(False)).alias("es_estudiante"),
            F.coalesce(F.bool_or(_is(FAMILY)), F.lit(False)).alias("con_consultas"),
        )
    )


def family_consults(records: DataFrame) -> DataFrame:
    """Family rows per student id, whether or not the id has a student row."""
    require_columns(records, ROLE_ID_COLUMNS, "family_consults")
    return (
        records.where(_is(FAMILY) & F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(F.count(F.lit(1)).alias("consultas"))
        .orderBy("id_estudiante")
    )


def students_without_consult(records: DataFrame) -> DataFrame:
    """Distinct ids on student rows that appear on no family row."""
    return (
        student_flags(records)
        .where(F.col("es_estudiante") & ~F.col("con_consultas"))
        .select("id_estudiante")
        .orderBy("id_estudiante")
    )


def family_coverage(records: DataFrame) -> DataFrame:
    """One row: ids consulted by family, student ids never consulted, all student ids."""
    flags = student_flags(records)
    return flags.agg(
        F.count_if("con_consultas").alias("estudiantes_con_consultas"),
        F.count_if(F.col("es_estudiante") & ~F.col("con_consultas")).alias("estudiantes_sin_interaccion"),
        F.count_if("es_estudiante").alias("total_estudiantes"),
    )


def _family_accesses(records: DataFrame) -> DataFrame:
    require_columns(records, ACCESS_COLUMNS, "family accesses")
    return records.where(_is(FAMILY) & F.col("timestamp").isNotNull())


def in_band(hour, lower: int, upper: int, closed: str = "right"):
    """Whether ``hour`` falls in the band between two edges, closed on one side."""
    if closed == "right":
        return (hour > lower) & (hour <= upper)
    if closed == "left":
        return (hour >= lower) & (hour < upper)
    raise ValueError("closed must be 'right' or 'left'")


def family_access_bands(records: DataFrame, closed: str = "right") -> DataFrame:
    """Family accesses per time-of-day band, always four rows, largest first.

    The band edges are 0, 6, 12, 18 and 24 hours. By default bands are
    right-closed (hours 1-6, 7-12, 13-18, 19-23), so an access at hour 0 is
    in no band; ``closed="left"`` gives 0-5, 6-11, 12-17 and 18-23. The four
    counts come from one global aggregate and are unpivoted, so empty bands
    appear with 0 without a join.
    """
    hour = F.hour("timestamp")
    counts = _family_accesses(records).agg(
        *[F.count_if(in_band(hour, lo, hi, closed)).alias(f"_b{i}") for i, (_, lo, hi) in enumerate(ACCESS_BANDS)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("franja_horaria"), F.col(f"_b{i}").alias("accesos"), F.lit(i).alias("_ord"))
            for i, (name, _, _) in enumerate(ACCESS_BANDS)
        ]
    )
    return (
        counts.select(F.inline(rows))
        .orderBy(F.desc("accesos"), "_ord")
        .select("franja_horaria", "accesos")
    )


def family_access_by_hour(records: DataFrame) -> DataFrame:
    """Family accesses per hour of the day, all 24 hours listed."""
    hour = F.hour("timestamp")
    counts = _family_accesses(records).agg(*[F.count_if(hour == h).alias(f"_h{h}") for h in range(24)])
    rows = F.array(*[F.struct(F.lit(h).alias("hora"), F.col(f"_h{h}").alias("accesos")) for h in range(24)])
    return counts.select(F.inline(rows)).orderBy("hora")


def family_consults_by_month(records: DataFrame) -> DataFrame:
    """Per month: family accesses and distinct students they concern."""
    require_columns(records, ACCESS_COLUMNS + ["id_estudiante"], "family_consults_by_month")
    return (
        _family_accesses(records)
        .groupBy(month_label("timestamp").alias("mes"))
        .agg(F.count(F.lit(1)).alias("consultas"), F.count_distinct("id_estudiante").alias("estudiantes"))
        .orderBy("mes")
    )


def family_coverage_by_group(records: DataFrame) -> DataFrame:
    """Per class group: its students and how many of them have a family consult.

    A student belongs to every group on one of its student rows. Per student
    the set of groups is collected (bounded by the number of groups) together
    with its family flag, then exploded and counted per group; no join.
    """
    require_columns(records, ROLE_ID_COLUMNS + ["grupo_id"], "family_coverage_by_group")
    per_student = (
        records.where(F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(
            F.collect_set(F.when(_is(STUDENT), F.col("grupo_id"))).alias("_groups"),
            F.coalesce(F.bool_or(_is(FAMILY)), F.lit(False)).alias("_family"),
        )
    )
    return (
        per_student.select(F.explode("_groups").alias("grupo_id"), "_family")
        .groupBy("grupo_id")
        .agg(F.count(F.lit(1)).alias("estudiantes"), F.count_if("_family").alias("con_consultas"))
        .withColumn("porcentaje", percent("con_consultas", "estudiantes"))
        .orderBy("grupo_id")
    )


def grades_by_family_engagement(records: DataFrame) -> DataFrame:
    """Mean grade and attendance on student rows, for students whose family
    consults and for those whose family never does.

    Per student the parts of an exact mean are carried, so the class means
    equal the means over all of the class's student rows.
    """
    require_columns(records, ROLE_ID_COLUMNS + ["nota", "asistencia"], "grades_by_family_engagement")
    student_row = _is(STUDENT)
    per_student = (
        records.where(F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(
            F.coalesce(F.bool_or(student_row), F.lit(False)).alias("_student"),
            F.coalesce(F.bool_or(_is(FAMILY)), F.lit(False)).alias("con_consultas"),
            *exact_sums(F.when(student_row, F.col("nota")), "_nota"),
            *exact_sums(F.when(student_row, F.col("asistencia")), "_asis"),
        )
        .where("_student")
    )
    return (
        per_student.groupBy("con_consultas")
        .agg(
            F.count(F.lit(1)).alias("estudiantes"),
            round_half_even(exact_mean_of_sums("_nota"), 2).alias("promedio_nota"),
            round_half_even(exact_mean_of_sums("_asis"), 2).alias("asistencia_promedio"),
        )
        .orderBy("con_consultas")
    )


def family_response_to_absences(records: DataFrame, within_seconds: int = 604_800) -> DataFrame:
    """Every absence with the student's first family consult after it, if that
    came within ``within_seconds``; a consult at the same instant is no answer.

    One student can hold a large share of all rows, so no task scans a whole
    student: rows meet by student and hour, and an absence without an answer in
    its own hour takes the first consult of a later hour. A student's hours are
    bounded by the time span, however many rows there are.
    """
    require_columns(records, ACCESS_COLUMNS + ["record_id", "id_estudiante", "estado_asistencia"], "family_response_to_absences")
    absent = F.coalesce(F.col("estado_asistencia") == F.lit(ABSENT), F.lit(False))
    rows = records.where(F.col("id_estudiante").isNotNull() & F.col("timestamp").isNotNull() & (absent | _is(FAMILY))).select(
        "record_id",
        "id_estudiante",
        F.col("timestamp").alias("ausencia"),
        F.when(_is(FAMILY), F.col("timestamp")).alias("_consult"),
        absent.alias("_absent"),
        F.date_trunc("hour", "timestamp").alias("_hour"),
        # Counts down, so that what comes later stands before the current row.
        F.expr("timestampdiff(MICROSECOND, timestamp, TIMESTAMP_NTZ'2000-01-01 00:00:00')").alias("_down"),
    )
    later_rows = Window.partitionBy("id_estudiante", "_hour").orderBy("_down").rangeBetween(Window.unboundedPreceding, -1)
    answered = rows.withColumn("_same_hour", F.min("_consult").over(later_rows)).where("_absent")
    later_hours = Window.partitionBy("id_estudiante").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("id_estudiante", "_hour").agg(F.min("_consult").alias("_first")).select(
        "id_estudiante", "_hour", F.min("_first").over(later_hours).alias("_later_hour")
    )
    consult = F.coalesce("_same_hour", "_later_hour")
    in_time = consult <= F.col("ausencia") + F.make_dt_interval(secs=F.lit(within_seconds))
    return answered.join(hours, ["id_estudiante", "_hour"]).select(
        "record_id", "id_estudiante", "ausencia", F.when(in_time, consult).alias("consulta")
    )
