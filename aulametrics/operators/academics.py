"""Grades, failures, attendance and absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions import exact_mean, month_label, percent, round_half_even
from aulametrics.schema import ABSENT, FAMILY, PASSING_GRADE, STUDENT
from aulametrics.sources.records import require_columns

GROUP_GRADE_COLUMNS = ["grupo_id", "nota"]
SUBJECT_FAILURE_COLUMNS = ["materia", "nota"]
ATTENDANCE_COLUMNS = ["id_estudiante", "asistencia"]
ABSENCE_COLUMNS = ["id_estudiante", "estado_asistencia"]
GROUP_SUBJECT_COLUMNS = ["grupo_id", "materia", "nota"]
RANK_COLUMNS = ["grupo_id", "id_estudiante", "nota"]
STREAK_COLUMNS = ["id_estudiante", "timestamp", "estado_asistencia"]
GRADE_CHANGE_COLUMNS = ["id_estudiante", "materia", "nota", "timestamp"]
GROUP_MONTH_COLUMNS = ["grupo_id", "timestamp", "asistencia", "estado_asistencia"]
SUMMARY_COLUMNS = ["id_estudiante", "nota", "asistencia", "estado_asistencia", "tipo_usuario"]
GRADE_BOOK_COLUMNS = ["id_estudiante", "materia", "nota"]
HISTOGRAM_COLUMNS = ["materia", "nota"]


def _fails(passing: float = PASSING_GRADE):
    # A missing grade is not a failure but still counts as a row.
    return F.count_if(F.col("nota") < F.lit(passing))


def group_grade_mean(records: DataFrame) -> DataFrame:
    """Mean grade per class group, highest first (all roles, out-of-scale grades kept)."""
    require_columns(records, GROUP_GRADE_COLUMNS, "group_grade_mean")
    return (
        records.where(F.col("grupo_id").isNotNull())
        .groupBy("grupo_id")
        .agg(round_half_even(exact_mean("nota"), 2).alias("promedio_nota"))
        .orderBy(F.desc_nulls_last("promedio_nota"), "grupo_id")
    )


def subject_failure_rate(records: DataFrame, passing: float = PASSING_GRADE) -> DataFrame:
    """Per subject: failing rows, all rows and the failure percentage, highest first."""
    require_columns(records, SUBJECT_FAILURE_COLUMNS, "subject_failure_rate")
    return (
        records.where(F.col("materia").isNotNull())
        .groupBy("materia")
        .agg(_fails(passing).alias("reprobados"), F.count(F.lit(1)).alias("total_estudiantes"))
        .withColumn("porcentaje_reprobacion", percent("reprobados", "total_estudiantes"))
        .orderBy(F.desc("porcentaje_reprobacion"), "materia")
    )


def student_attendance_mean(records: DataFrame) -> DataFrame:
    """Mean attendance percentage per student id, ordered by id."""
    require_columns(records, ATTENDANCE_COLUMNS, "student_attendance_mean")
    return (
        records.where(F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(round_half_even(exact_mean("asistencia"), 2).alias("asistencia_promedio"))
        .orderBy("id_estudiante")
    )


def recurrent_absences(records: DataFrame, more_than: int = 3) -> DataFrame:
    """Students with more than ``more_than`` rows marked exactly 'ausente', most first."""
    require_columns(records, ABSENCE_COLUMNS, "recurrent_absences")
    return (
        records.where((F.col("estado_asistencia") == ABSENT) & F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(F.count(F.lit(1)).alias("ausencias"))
        .where(F.col("ausencias") > more_than)
        .orderBy(F.desc("ausencias"), "id_estudiante")
    )


def group_subject_failure(records: DataFrame, passing: float = PASSING_GRADE) -> DataFrame:
    """Failure rate per (class group, subject) pair."""
    require_columns(records, GROUP_SUBJECT_COLUMNS, "group_subject_failure")
    return (
        records.where(F.col("grupo_id").isNotNull() & F.col("materia").isNotNull())
        .groupBy("grupo_id", "materia")
        .agg(_fails(passing).alias("reprobados"), F.count(F.lit(1)).alias("total"))
        .withColumn("porcentaje_reprobacion", percent("reprobados", "total"))
        .orderBy(F.desc("porcentaje_reprobacion"), "grupo_id", "materia")
    )


def failure_rollup(records: DataFrame, passing: float = PASSING_GRADE) -> DataFrame:
    """Failures per (group, subject) with subtotals per group, per subject and overall.

    The rows are counted per cell once; a ``cube`` over those few cells adds
    them up, so each subtotal is by construction the sum of its cells.
    """
    require_columns(records, GROUP_SUBJECT_COLUMNS, "failure_rollup")
    level = F.grouping_id("grupo_id", "materia")
    return (
        records.where(F.col("grupo_id").isNotNull() & F.col("materia").isNotNull())
        .groupBy("grupo_id", "materia")
        .agg(_fails(passing).alias("_fails"), F.count(F.lit(1)).alias("_rows"))
        .cube("grupo_id", "materia")
        .agg(level.alias("_level"), F.sum("_fails").alias("reprobados"), F.sum("_rows").alias("total"))
        .select(
            F.when(F.col("_level") == 0, "grupo_materia")
            .when(F.col("_level") == 1, "grupo")
            .when(F.col("_level") == 2, "materia")
            .otherwise("total")
            .alias("nivel"),
            "grupo_id",
            "materia",
            "reprobados",
            "total",
            percent("reprobados", "total").alias("porcentaje"),
        )
        .orderBy("nivel", "grupo_id", "materia")
    )


def student_rank_in_group(records: DataFrame) -> DataFrame:
    """Rank students inside each class group by their mean grade (ties share a rank).

    A student's rank is 1 plus the number of students of the group with a
    higher rounded mean. Rounded means take few distinct values, so the
    ranks are computed on the (group, mean) histogram, whose size is bounded
    by the grade scale rather than by the number of students, and joined
    back. A window over each whole group would put every student of a large
    group into one task.
    """
    require_columns(records, RANK_COLUMNS, "student_rank_in_group")
    means = (
        records.where(F.col("grupo_id").isNotNull() & F.col("id_estudiante").isNotNull() & F.col("nota").isNotNull())
        .groupBy("grupo_id", "id_estudiante")
        .agg(round_half_even(exact_mean("nota"), 2).alias("promedio_nota"))
    )
    higher_first = Window.partitionBy("grupo_id").orderBy(F.desc("promedio_nota")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        means.groupBy("grupo_id", "promedio_nota")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("puesto", F.coalesce(F.sum("_n").over(higher_first), F.lit(0)) + F.lit(1))
        .drop("_n")
    )
    return (
        means.join(ranks, ["grupo_id", "promedio_nota"])
        .select("grupo_id", "id_estudiante", "promedio_nota", F.col("puesto").cast("bigint"))
        .orderBy("grupo_id", "puesto", "id_estudiante")
    )


def absence_streaks(records: DataFrame, chunk: str = "hour", with_copies: bool = False) -> DataFrame:
    """Each student's longest run of consecutive 'ausente' rows in time order.

    Rows are ordered by (timestamp, record_id). A window over each student's
    whole history would put a very active student into one task, so the
    history is cut into time chunks (``chunk`` is a ``date_trunc`` unit).
    Each chunk is scanned on its own and summarised as its length, its
    leading and trailing absence runs and its longest inner run; the
    summaries, whose number per student is bounded by the time span, are
    then chained in order to join runs that cross chunk borders.

    ``with_copies=True`` accepts cleaned records that still hold re-delivered
    copies: copies share student and time, so they meet in the shuffle by
    (student, chunk) that the scan needs anyway and are dropped there,
    saving a separate de-duplicating shuffle.
    """
    require_columns(records, STREAK_COLUMNS + ["record_id"], "absence_streaks")
    rows = records.where(
        F.col("id_estudiante").isNotNull() & F.col("timestamp").isNotNull() & F.col("estado_asistencia").isNotNull()
    ).select(
        "id_estudiante",
        "timestamp",
        "record_id",
        F.date_trunc(chunk, "timestamp").alias("_chunk"),
        (F.col("estado_asistencia") == ABSENT).alias("_absent"),
    )
    if with_copies:
        rows = rows.repartition("id_estudiante", "_chunk").distinct()
    in_chunk = Window.partitionBy("id_estudiante", "_chunk").orderBy("timestamp", "record_id")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.withColumn("_rn", F.row_number().over(in_chunk)).withColumn(
        "_last_break", F.max(F.when(~F.col("_absent"), F.col("_rn"))).over(so_far)
    )
    summaries = scanned.groupBy("id_estudiante", "_chunk").agg(
        F.count(F.lit(1)).alias("_len"),
        F.count_if("_absent").alias("_absences"),
        F.min(F.when(~F.col("_absent"), F.col("_rn"))).alias("_first_break"),
        F.max(F.when(~F.col("_absent"), F.col("_rn"))).alias("_final_break"),
        F.max(F.when(F.col("_absent"), F.col("_rn") - F.coalesce(F.col("_last_break"), F.lit(0)))).alias("_inner"),
    )
    summaries = summaries.select(
        "id_estudiante",
        "_chunk",
        "_len",
        "_absences",
        F.coalesce(F.col("_inner"), F.lit(0)).alias("_inner"),
        # Absences before the first present row, or the whole chunk.
        F.coalesce(F.col("_first_break") - 1, F.col("_len")).alias("_prefix"),
        # Absences after the last present row; NULL marks an all-absent chunk.
        (F.col("_len") - F.col("_final_break")).alias("_suffix"),
    )
    order = Window.partitionBy("id_estudiante").orderBy("_chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    chained = (
        summaries.withColumn("_len_before", F.coalesce(F.sum("_len").over(before), F.lit(0)))
        .withColumn(
            "_break",
            F.last(
                F.when(F.col("_suffix").isNotNull(), F.struct(F.col("_suffix").alias("suffix"), (F.col("_len_before") + F.col("_len")).alias("end"))),
                ignorenulls=True,
            ).over(before),
        )
        # Run entering this chunk: the trailing run of the last chunk with a
        # present row plus every all-absent chunk after it.
        .withColumn(
            "_carry",
            F.when(
                F.col("_break").isNull(), F.col("_len_before")
            ).otherwise(F.col("_break.suffix") + F.col("_len_before") - F.col("_break.end")),
        )
        .withColumn("_best", F.greatest(F.col("_inner"), F.col("_carry") + F.col("_prefix")))
    )
    return (
        chained.groupBy("id_estudiante")
        .agg(F.max("_best").cast("bigint").alias("racha_max"), F.sum("_absences").cast("bigint").alias("ausencias"))
        .orderBy(F.desc("racha_max"), "id_estudiante")
    )


def grade_change(records: DataFrame) -> DataFrame:
    """Per student and subject with two or more dated grades: first and latest grade.

    ``min_by``/``max_by`` are ordinary partial aggregates, so a student with
    very many rows is combined map-side rather than sorted in one task.
    """
    require_columns(records, GRADE_CHANGE_COLUMNS + ["record_id"], "grade_change")
    order = F.struct("timestamp", "record_id")
    return (
        records.where(
            F.col("id_estudiante").isNotNull()
            & F.col("materia").isNotNull()
            & F.col("nota").isNotNull()
            & F.col("timestamp").isNotNull()
        )
        .groupBy("id_estudiante", "materia")
        .agg(
            F.min_by("nota", order).alias("primera_nota"),
            F.max_by("nota", order).alias("ultima_nota"),
            F.count(F.lit(1)).alias("notas"),
        )
        .where(F.col("notas") >= 2)
        .select(
            "id_estudiante",
            "materia",
            "primera_nota",
            "ultima_nota",
            round_half_even(F.col("ultima_nota") - F.col("primera_nota"), 2).alias("cambio"),
            "notas",
        )
        .orderBy("id_estudiante", "materia")
    )


def attendance_by_group_month(records: DataFrame) -> DataFrame:
    """Mean attendance, rows and absences per class group and calendar month."""
    require_columns(records, GROUP_MONTH_COLUMNS, "attendance_by_group_month")
    return (
        records.where(F.col("grupo_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("grupo_id", month_label("timestamp").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("filas"),
            round_half_even(exact_mean("asistencia"), 2).alias("asistencia_promedio"),
            F.count_if(F.col("estado_asistencia") == ABSENT).alias("ausencias"),
        )
        .orderBy("grupo_id", "mes")
    )


def student_summary(records: DataFrame, passing: float = PASSING_GRADE) -> DataFrame:
    """One line per student id: rows, mean grade and attendance, absences, failures, family consults.

    The lines come in no particular order: sorting them all would compute them
    twice, once to find the bounds of the sort's partitions.
    """
    require_columns(records, SUMMARY_COLUMNS, "student_summary")
    return (
        records.where(F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            round_half_even(exact_mean("nota"), 2).alias("promedio_nota"),
            round_half_even(exact_mean("asistencia"), 2).alias("asistencia_promedio"),
            F.count_if(F.col("estado_asistencia") == ABSENT).alias("ausencias"),
            _fails(passing).alias("reprobadas"),
            F.count_if(F.col("tipo_usuario") == FAMILY).alias("consultas_familiares"),
        )
    )


def student_subject_grades(records: DataFrame, passing: float = PASSING_GRADE) -> DataFrame:
    """Grade book: per student and subject, rows, grades, mean grade and failures."""
    require_columns(records, GRADE_BOOK_COLUMNS, "student_subject_grades")
    return (
        records.where(F.col("id_estudiante").isNotNull() & F.col("materia").isNotNull())
        .groupBy("id_estudiante", "materia")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.count("nota").alias("notas"),
            round_half_even(exact_mean("nota"), 2).alias("promedio_nota"),
            _fails(passing).alias("reprobadas"),
        )
        .orderBy("id_estudiante", "materia")
    )


def grade_histogram(records: DataFrame, width: float = 0.5) -> DataFrame:
    """Rows per subject and grade bin of ``width`` points, by the bin's lower edge."""
    require_columns(records, HISTOGRAM_COLUMNS, "grade_histogram")
    edge = F.floor(F.col("nota") * F.lit(1.0 / width)) / F.lit(1.0 / width)
    return (
        records.where(F.col("materia").isNotNull() & F.col("nota").isNotNull())
        .groupBy("materia", edge.cast("double").alias("desde"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .orderBy("materia", "desde")
    )


def subject_grade_trend(records: DataFrame, passing: float = PASSING_GRADE) -> DataFrame:
    """Per subject and calendar month of the grade: grades, mean grade,
    failures and the failure percentage, to follow a subject over the year."""
    require_columns(records, ["materia", "timestamp", "nota"], "subject_grade_trend")
    return (
        records.where(F.col("materia").isNotNull() & F.col("timestamp").isNotNull() & F.col("nota").isNotNull())
        .groupBy("materia", month_label("timestamp").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("notas"),
            round_half_even(exact_mean("nota"), 2).alias("promedio_nota"),
            _fails(passing).alias("reprobadas"),
        )
        .withColumn("porcentaje_reprobacion", percent("reprobadas", "notas"))
        .orderBy("materia", "mes")
    )


def students_at_risk(
    records: DataFrame,
    min_attendance: float = 80.0,
    max_failure_percent: float = 50.0,
    passing: float = PASSING_GRADE,
) -> DataFrame:
    """Students whose own rows show low attendance or mostly failing grades.

    Over the rows whose ``tipo_usuario`` is exactly 'estudiante', per student
    id: mean attendance, graded rows, failures, failure percentage and
    absences. A student is listed when the mean attendance is below
    ``min_attendance`` or the failure percentage is at least
    ``max_failure_percent``; ``motivo`` says which ('asistencia', 'notas' or
    'ambos'). One partial aggregate per student, so a very active student
    is combined map-side.
    """
    require_columns(records, ["id_estudiante", "tipo_usuario", "nota", "asistencia", "estado_asistencia"],
                    "students_at_risk")
    per_student = (
        records.where((F.col("tipo_usuario") == STUDENT) & F.col("id_estudiante").isNotNull())
        .groupBy("id_estudiante")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            exact_mean("asistencia").alias("asistencia_promedio"),
            F.count("nota").alias("notas"),
            _fails(passing).alias("reprobadas"),
            F.count_if(F.col("estado_asistencia") == ABSENT).alias("ausencias"),
        )
        .withColumn("porcentaje_reprobacion", percent("reprobadas", "notas"))
    )
    low_attendance = F.coalesce(F.col("asistencia_promedio") < F.lit(min_attendance), F.lit(False))
    failing = (F.col("notas") > 0) & (100.0 * F.col("reprobadas") >= F.lit(max_failure_percent) * F.col("notas"))
    motivo = F.when(low_attendance & failing, "ambos").when(low_attendance, "asistencia").when(failing, "notas")
    return (
        per_student.withColumn("motivo", motivo)
        .where(F.col("motivo").isNotNull())
        .withColumn("asistencia_promedio", round_half_even("asistencia_promedio", 2))
        .select("id_estudiante", "filas", "asistencia_promedio", "notas", "reprobadas", "porcentaje_reprobacion",
                "ausencias", "motivo")
        .orderBy("id_estudiante")
    )
