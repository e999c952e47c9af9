"""The full report of each uploaded file, for all files in one plan.

Every section is an aggregate grouped by file, so a thousand small files cost
as many Spark jobs as one, and a very large file is summed up in many tasks.
A file's header decides which sections it has. Sections of one row (or of a
fixed number of rows) start from the table of files, so that a file without
records has them too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions import exact_mean, month_label, pearson, percent, round_half_even
from aulametrics.operators.family import in_band
from aulametrics.operators.stats import MATRIX_COLUMNS, correlation_aggregates, correlation_cells, describe_measure
from aulametrics.operators.users import PROFILE_COLUMNS, skill_mentions
from aulametrics.plans.report import SECTIONS, stack_section, summary_figures
from aulametrics.schema import ABSENT, ACCESS_BANDS, FAMILY, PASSING_GRADE, STUDENT
from aulametrics.sources.uploads import header_names

FILE = "upload_id"


def has_column(name: str) -> Column:
    """Whether a file's header, split into ``names``, has a column."""
    return F.array_contains("names", name)


def sections_present(files: DataFrame) -> DataFrame:
    """(``upload_id``, ``seccion``) of the sections whose columns a file has."""
    present = []
    for name, needed, _ in SECTIONS:
        if name == "profile_completeness":  # uses those of its columns that are there
            has_all = F.arrays_overlap("names", F.array(*[F.lit(c) for c in needed]))
        else:
            has_all = reduce(lambda both, c: both & has_column(c), needed, F.lit(True))
        present.append(F.when(has_all, F.lit(name)))
    return files.select(FILE, F.explode(F.array_compact(F.array(*present))).alias("seccion"))


def counted(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per file and non-null ``key``."""
    return rows.where(F.col(key).isNotNull()).groupBy(FILE, key).agg(F.count(F.lit(1)).alias(name))


def largest(counts: DataFrame, key: str, name: str, k: int) -> DataFrame:
    """Each file's ``k`` keys with the highest counts; ties go to the key sorting first."""
    rank = Window.partitionBy(FILE).orderBy(F.desc(name), key)
    return counts.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k).drop("_rank")


def with_share(counts: DataFrame, name: str, share: str, digits: int = 2) -> DataFrame:
    """Add each count's percentage of all counts of its file."""
    return counts.withColumn(share, percent(F.col(name), F.sum(name).over(Window.partitionBy(FILE)), digits))


def file_figures(files: DataFrame, typed: DataFrame) -> dict[str, DataFrame]:
    """The sections whose number of rows is fixed, from one aggregate over each file."""
    hour, family_access = F.hour("timestamp"), (F.col("tipo_usuario") == FAMILY) & F.col("timestamp").isNotNull()
    bands = [F.count_if(family_access & in_band(hour, low, high)).alias(f"_b{i}") for i, (_, low, high) in enumerate(ACCESS_BANDS)]
    figures = typed.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("total_registros"), F.sum("null_cells").alias("valores_nulos"), *bands, *correlation_aggregates(MATRIX_COLUMNS),
        round_half_even(pearson("nota", "asistencia"), 4).alias("_correlation"), *summary_figures())
    flags = typed.where(F.col("id_estudiante").isNotNull()).groupBy(FILE, "id_estudiante").agg(
        F.coalesce(F.bool_or(F.col("tipo_usuario") == FAMILY), F.lit(False)).alias("consulted"),
        F.coalesce(F.bool_or(F.col("tipo_usuario") == STUDENT), F.lit(False)).alias("student"))
    coverage = flags.groupBy(FILE).agg(
        F.count_if("consulted").alias("estudiantes_con_consultas"),
        F.count_if(F.col("student") & ~F.col("consulted")).alias("estudiantes_sin_interaccion"), F.count_if("student").alias("total_estudiantes"))
    every = files.join(figures, FILE, "left")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    band_rows = F.array(*[F.struct(F.lit(name).alias("franja_horaria"), count(f"_b{i}").alias("accesos")) for i, (name, _, _) in enumerate(ACCESS_BANDS)])
    cells = F.filter(correlation_cells(MATRIX_COLUMNS), lambda cell: F.array_contains("names", cell["columna_x"]) & F.array_contains("names", cell["columna_y"]))
    return {
        "dataset_overview": every.select(
            FILE, count("total_registros").alias("total_registros"), F.size("names").alias("columnas"), count("valores_nulos").alias("valores_nulos")),
        "family_coverage": files.select(FILE).join(coverage, FILE, "left").fillna(0),
        "family_access_bands": every.select(FILE, F.inline(band_rows)),
        "grade_attendance_corr": every.select(FILE, F.col("_correlation").alias("correlacion")),
        "correlation_matrix": every.select(FILE, F.inline(cells)),
        "executive_summary": every.select(
            FILE, F.when(has_column("tipo_usuario"), count("total_estudiantes")).alias("total_estudiantes"),
            "promedio_general", "asistencia_promedio", "correlacion"),
    }


def keyed_sections(files: DataFrame, typed: DataFrame) -> dict[str, DataFrame]:
    """The sections with a row for each key that a file's records have."""
    date = F.col("fecha_registro")
    weeks = typed.where(date.isNotNull()).withColumn("semana", F.concat(F.year(date), F.lit("-S"), F.weekofyear(date)))
    # Columns that a file lacks do not make its profiles incomplete.
    complete = reduce(lambda both, c: both & (F.col(c).isNotNull() | ~has_column(c)), PROFILE_COLUMNS, F.lit(True))
    profiles = typed.select(FILE, *PROFILE_COLUMNS).join(files, FILE).select(FILE, complete.alias("completado"))
    support = counted(typed, "tipo_apoyo", "solicitudes")
    groups, students = (typed.where(F.col(c).isNotNull()).groupBy(FILE, c) for c in ("grupo_id", "id_estudiante"))
    return {
        "weekly_signups": counted(weeks, "semana", "usuarios_nuevos"),
        "user_type_share": with_share(counted(typed.withColumnRenamed("tipo_usuario", "tipo"), "tipo", "cantidad"), "cantidad", "porcentaje"),
        "profile_completeness": with_share(counted(profiles, "completado", "cantidad"), "cantidad", "porcentaje"),
        "top_skills": largest(counted(skill_mentions(typed, FILE), "habilidad", "frecuencia"), "habilidad", "frecuencia", 10),
        "family_consults": counted(typed.where(F.col("tipo_usuario") == FAMILY), "id_estudiante", "consultas"),
        "group_grade_mean": groups.agg(round_half_even(exact_mean("nota"), 2).alias("promedio_nota")),
        "subject_failure_rate": typed.where(F.col("materia").isNotNull()).groupBy(FILE, "materia").agg(
            F.count_if(F.col("nota") < PASSING_GRADE).alias("reprobados"), F.count(F.lit(1)).alias("total_estudiantes")).withColumn(
            "porcentaje_reprobacion", percent("reprobados", "total_estudiantes")),
        "student_attendance_mean": students.agg(round_half_even(exact_mean("asistencia"), 2).alias("asistencia_promedio")),
        "recurrent_absences": counted(typed.where(F.col("estado_asistencia") == ABSENT), "id_estudiante", "ausencias").where("ausencias > 3"),
        "top_support_types": largest(with_share(support, "solicitudes", "porcentaje"), "tipo_apoyo", "solicitudes", 3),
        "top_support_mix": with_share(largest(support, "tipo_apoyo", "solicitudes", 3), "solicitudes", "porcentaje_top", 1),
        "monthly_requests": counted(typed.withColumn("mes", month_label("timestamp")), "mes", "solicitudes"),
        "group_describe": groups.agg(*describe_measure("nota"), *describe_measure("asistencia")),
    }


def stacked(sections: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """All sections as long rows in one table."""
    return reduce(DataFrame.unionByName, [stack_section(name, section, by) for name, section in sections.items()])


def upload_report(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Every section of the report for every uploaded file.

    ``typed`` holds the records of ``uploads.typed_records`` with their
    ``null_cells``; it should be a written table, since each section reads it.
    Returns (``upload_id``, ``seccion``, ``clave``, ``metrica``, ``valor``): one row
    per row and measure of a section, where ``clave`` joins the section's keys by '|'.
    """
    files = files.select(FILE, header_names(F.col("header")).alias("names"))
    rows = stacked(file_figures(files, typed) | keyed_sections(files, typed), [FILE])
    return rows.join(sections_present(files), [FILE, "seccion"]).select(FILE, "seccion", "clave", "metrica", "valor")
