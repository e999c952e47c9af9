"""The full report and its executive summary over one cleaned table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulametrics.functions import exact_mean, pearson, round_half_even
from aulametrics.operators import academics, family, quality, stats, support, users
from aulametrics.schema import STUDENT


def summary_figures() -> list[Column]:
    """Student rows, mean grade (2 decimals), mean attendance (1 decimal) and
    their correlation (4 decimals, then 2)."""
    return [
        F.count_if(F.col("tipo_usuario") == STUDENT).alias("total_estudiantes"),
        round_half_even(exact_mean("nota"), 2).alias("promedio_general"),
        round_half_even(exact_mean("asistencia"), 1).alias("asistencia_promedio"),
        round_half_even(round_half_even(pearson("nota", "asistencia"), 4), 2).alias("correlacion"),
    ]


def executive_summary(records: DataFrame) -> DataFrame:
    """The headline figures of a table in one pass; a figure is NULL where its column is absent."""
    absent = {"tipo_usuario": "string", "nota": "double", "asistencia": "double"}
    absent = {c: F.lit(None).cast(t) for c, t in absent.items() if c not in records.columns}
    summary = records.withColumns(absent).agg(*summary_figures())
    return summary.withColumn("total_estudiantes", F.lit(None).cast("bigint")) if "tipo_usuario" in absent else summary


def present_correlations(records: DataFrame) -> DataFrame:
    """The correlation matrix of those of its columns that the table has."""
    return stats.correlation_matrix(records, [c for c in stats.MATRIX_COLUMNS if c in records.columns])


# Report sections in order: name, columns required, operator.
SECTIONS: list[tuple[str, list[str], Callable[[DataFrame], DataFrame]]] = [
    ("dataset_overview", [], quality.dataset_overview),
    ("weekly_signups", ["fecha_registro"], users.weekly_signups),
    ("user_type_share", ["tipo_usuario"], users.user_type_share),
    ("profile_completeness", users.PROFILE_COLUMNS, users.profile_completeness),
    ("top_skills", ["habilidades"], users.top_skills),
    ("family_consults", ["id_estudiante", "tipo_usuario", "timestamp"], family.family_consults),
    ("family_coverage", ["id_estudiante", "tipo_usuario", "timestamp"], family.family_coverage),
    ("family_access_bands", ["timestamp", "tipo_usuario"], family.family_access_bands),
    ("group_grade_mean", ["grupo_id", "nota"], academics.group_grade_mean),
    ("subject_failure_rate", ["materia", "nota"], academics.subject_failure_rate),
    ("student_attendance_mean", ["id_estudiante", "asistencia"], academics.student_attendance_mean),
    ("recurrent_absences", ["id_estudiante", "estado_asistencia"], academics.recurrent_absences),
    ("top_support_types", ["tipo_apoyo"], support.top_support_types),
    ("top_support_mix", ["tipo_apoyo"], support.top_support_mix),
    ("monthly_requests", ["timestamp"], support.monthly_requests),
    ("group_describe", ["grupo_id", "nota", "asistencia"], stats.group_describe),
    ("grade_attendance_corr", ["nota", "asistencia"], stats.grade_attendance_corr),
    ("correlation_matrix", ["nota", "asistencia"], present_correlations),
    ("executive_summary", [], executive_summary),
]


def full_report(records: DataFrame) -> dict[str, DataFrame]:
    """Every report section whose columns exist, in report order, over one
    cleaned table, with all its rows. Sections lacking a column are skipped. The caller should
    pass a table that is written or persisted, since each section scans it."""
    out: dict[str, DataFrame] = {}
    for name, needed, operator in SECTIONS:
        if name == "profile_completeness":
            present = [c for c in needed if c in records.columns]
            if not present:
                continue
            frame = records
            for c in set(needed) - set(present):
                frame = frame.withColumn(c, F.lit(""))
            out[name] = operator(frame)
            continue
        if any(c not in records.columns for c in needed):
            continue
        out[name] = operator(records)
    return out


# Columns that identify a row of a section rather than measure something.
KEY_COLUMNS = {
    "semana", "tipo", "completado", "habilidad", "id_estudiante", "franja_horaria", "grupo_id", "materia",
    "tipo_apoyo", "mes", "columna_x", "columna_y",
}


def stack_section(name: str, section: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One section as long rows (seccion, clave, metrica, valor): the key
    columns joined by '|' (empty for one-row sections) and every measure as
    a double. The columns ``by``, which tell tables apart, come first."""
    keys = [c for c in section.columns if c in KEY_COLUMNS]
    measures = [
        c for c, t in section.dtypes
        if c not in {*KEY_COLUMNS, *by} and t in {"bigint", "int", "double", "float", "smallint", "tinyint"}
    ]
    clave = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    wide = section.select(*by, clave.alias("clave"), *[F.col(m).cast(T.DoubleType()).alias(m) for m in measures])
    long = wide.unpivot([*by, "clave"], measures, "metrica", "valor")
    return long.select(*by, F.lit(name).alias("seccion"), "clave", "metrica", "valor")


def stacked_report(records: DataFrame) -> DataFrame:
    """The full report as one table of (numero, seccion, clave, metrica, valor)
    rows; ``numero`` is the section's place in the report, from 1."""
    places = {name: i for i, (name, _, _) in enumerate(SECTIONS, 1)}
    sections = [
        stack_section(name, df).select(F.lit(places[name]).alias("numero"), "*") for name, df in full_report(records).items()
    ]
    out = sections[0]
    for more in sections[1:]:
        out = out.unionByName(more)
    return out
