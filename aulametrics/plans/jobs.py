"""One job per analysis: read the tables under ``tables_dir``, clean what
is needed and run the operator.

Each job reads only the columns its operator uses, so the de-duplicating
shuffle of the records carries those columns alone, and filters reach the
Parquet scan.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from aulametrics.operators import academics, activity, family, households as homes, outcomes, quality, release, risk, stats, support, users
from aulametrics.plans import report, upload_reports
from aulametrics.session import new_work_dir, settle
from aulametrics.sources import upload_matching, uploads
from aulametrics.sources.records import clean_records, read_records, read_table


def _clean(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return clean_records(read_records(spark, tables_dir), columns)


def _with_copies(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Cleaned records with their copies, for operators that remove them more cheaply."""
    return clean_records(read_records(spark, tables_dir), columns, deduplicate=False)


def _uploads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "upload_files"), read_table(spark, tables_dir, "upload_lines")


def write_clean_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the records store once and write the cleaned table as Parquet.

    Later analyses read the written table instead of cleaning again. Without
    ``out_path`` the table goes to a fresh folder under the cluster's
    checkpoint folder; an existing ``out_path`` is never replaced (the write
    fails instead).
    """
    path = out_path or new_work_dir(spark, "clean_records")
    clean_records(read_records(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# Grades and attendance.
def group_grade_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.group_grade_mean(_clean(spark, tables_dir, academics.GROUP_GRADE_COLUMNS))


def subject_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.subject_failure_rate(_clean(spark, tables_dir, academics.SUBJECT_FAILURE_COLUMNS))


def student_attendance_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.student_attendance_mean(_clean(spark, tables_dir, academics.ATTENDANCE_COLUMNS))


def recurrent_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.recurrent_absences(_clean(spark, tables_dir, academics.ABSENCE_COLUMNS))


def group_subject_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.group_subject_failure(_clean(spark, tables_dir, academics.GROUP_SUBJECT_COLUMNS))


def failure_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.failure_rollup(_clean(spark, tables_dir, academics.GROUP_SUBJECT_COLUMNS))


def student_rank_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.student_rank_in_group(_clean(spark, tables_dir, academics.RANK_COLUMNS))


def absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.absence_streaks(_with_copies(spark, tables_dir, academics.STREAK_COLUMNS), with_copies=True)


def grade_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.grade_change(_clean(spark, tables_dir, academics.GRADE_CHANGE_COLUMNS))


def attendance_by_group_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.attendance_by_group_month(_clean(spark, tables_dir, academics.GROUP_MONTH_COLUMNS))


def student_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.student_summary(_clean(spark, tables_dir, academics.SUMMARY_COLUMNS))


def student_subject_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.student_subject_grades(_clean(spark, tables_dir, academics.GRADE_BOOK_COLUMNS))


def grade_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.grade_histogram(_clean(spark, tables_dir, academics.HISTOGRAM_COLUMNS))


def subject_grade_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academics.subject_grade_trend(_clean(spark, tables_dir, ["materia", "timestamp", "nota"]))


def students_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["id_estudiante", "tipo_usuario", "nota", "asistencia", "estado_asistencia"]
    return academics.students_at_risk(_clean(spark, tables_dir, cols))


# Users, profiles and skills.
def weekly_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.weekly_signups(_clean(spark, tables_dir, ["fecha_registro"]))


def weekly_signups_iso_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.weekly_signups(_clean(spark, tables_dir, ["fecha_registro"]), iso_year=True)


def weekly_signups_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.weekly_signups(_clean(spark, tables_dir, ["fecha_registro", "tipo_usuario"]), by_role=True)


def user_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_type_share(_clean(spark, tables_dir, ["tipo_usuario"]))


def profile_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.profile_completeness(_with_copies(spark, tables_dir, users.PROFILE_COLUMNS), with_copies=True)


def profile_completeness_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _with_copies(spark, tables_dir, users.PROFILE_COLUMNS + ["tipo_usuario"])
    return users.profile_completeness(records, by_role=True, with_copies=True)


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.top_skills(_clean(spark, tables_dir, users.SKILL_COLUMNS))


def skills_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.skills_by_role(_clean(spark, tables_dir, users.SKILL_COLUMNS + ["tipo_usuario"]))


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.skill_pairs(_clean(spark, tables_dir, users.SKILL_COLUMNS))


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.approx_top_skills(_clean(spark, tables_dir, users.SKILL_COLUMNS))


def role_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.role_value_audit(_clean(spark, tables_dir, ["tipo_usuario"]))


def signup_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["id_estudiante", "tipo_usuario", "fecha_registro", "timestamp"]
    return users.signup_cohort_activity(_clean(spark, tables_dir, cols))


# Family engagement.
def family_consults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.family_consults(_clean(spark, tables_dir, family.ROLE_ID_COLUMNS))


def students_without_consult(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.students_without_consult(_clean(spark, tables_dir, family.ROLE_ID_COLUMNS))


def family_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.family_coverage(_clean(spark, tables_dir, family.ROLE_ID_COLUMNS))


def family_access_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.family_access_bands(_clean(spark, tables_dir, family.ACCESS_COLUMNS))


def family_access_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.family_access_by_hour(_clean(spark, tables_dir, family.ACCESS_COLUMNS))


def family_consults_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.family_consults_by_month(_clean(spark, tables_dir, family.ACCESS_COLUMNS + ["id_estudiante"]))


def family_coverage_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.family_coverage_by_group(_clean(spark, tables_dir, family.ROLE_ID_COLUMNS + ["grupo_id"]))


def grades_by_family_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = family.ROLE_ID_COLUMNS + ["nota", "asistencia"]
    return family.grades_by_family_engagement(_clean(spark, tables_dir, cols))


# Support requests.
def top_support_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.top_support_types(_clean(spark, tables_dir, ["tipo_apoyo"]))


def top_support_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.top_support_mix(_clean(spark, tables_dir, ["tipo_apoyo"]))


def monthly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.monthly_requests(_clean(spark, tables_dir, ["timestamp"]))


def monthly_requests_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.monthly_requests_by_type(_clean(spark, tables_dir, ["timestamp", "tipo_apoyo"]))


def support_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.support_by_role(_clean(spark, tables_dir, ["tipo_usuario", "tipo_apoyo"]))


def support_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.support_by_group(_clean(spark, tables_dir, ["grupo_id", "tipo_apoyo"]))


# Statistics.
def group_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_describe(_clean(spark, tables_dir, ["grupo_id", "nota", "asistencia"]))


def subject_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.subject_describe(_clean(spark, tables_dir, ["materia", "nota"]))


def grade_attendance_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.grade_attendance_corr(_clean(spark, tables_dir, ["nota", "asistencia"]))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_matrix(_clean(spark, tables_dir, stats.MATRIX_COLUMNS))


def group_grade_attendance_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_grade_attendance_corr(_clean(spark, tables_dir, ["grupo_id", "nota", "asistencia"]))


def grade_attendance_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.grade_attendance_regression(_clean(spark, tables_dir, ["nota", "asistencia"]))


def approx_group_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_group_quantiles(_clean(spark, tables_dir, ["grupo_id", "nota", "asistencia"]))


# Activity over time.
def monthly_active_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_active_students(_clean(spark, tables_dir, ["id_estudiante", "timestamp"]))


def monthly_active_students_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _clean(spark, tables_dir, ["id_estudiante", "timestamp"])
    return activity.monthly_active_students(records, approx=True)


def approx_distinct_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_distinct_students(_clean(spark, tables_dir, ["id_estudiante", "tipo_usuario"]))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_arrivals(_clean(spark, tables_dir, ["loaded_at", "timestamp"]))


# Data quality and the report.
def clean_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_clean_records(spark, tables_dir)


def column_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_quality(read_records(spark, tables_dir))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dataset_overview(_with_copies(spark, tables_dir), with_copies=True)


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivered_records(read_records(spark, tables_dir))


def full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report section, stacked, over a cleaned table written once."""
    return report.stacked_report(write_clean_records(spark, tables_dir))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.executive_summary(_clean(spark, tables_dir, ["tipo_usuario", "nota", "asistencia"]))


# Uploaded files.
def upload_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the typed records to ``<out_path>/records`` and the damaged lines,
    with the reason, to ``<out_path>/quarantine``; return the written records.

    Without ``out_path`` a fresh folder under the checkpoint folder is used.
    """
    out = out_path or new_work_dir(spark, "upload_ingest")
    uploads.write_ingested(uploads.classify_lines(*_uploads(spark, tables_dir)), f"{out}/records", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records")


def upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full report of every uploaded file. The typed records are written
    once, since each section reads them."""
    files, lines = _uploads(spark, tables_dir)
    path = new_work_dir(spark, "typed_uploads")
    uploads.typed_records(uploads.classify_lines(files, lines), null_cells=True).write.parquet(path)
    return upload_reports.upload_report(files, spark.read.parquet(path))


def upload_date_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_date_recovery(*_uploads(spark, tables_dir))


def recovered_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.recovered_dates(*_uploads(spark, tables_dir))


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_rejects(*_uploads(spark, tables_dir))


def upload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_summary(*_uploads(spark, tables_dir))


def upload_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_schema_inference(*_uploads(spark, tables_dir))


def upload_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_preview(*_uploads(spark, tables_dir))


def upload_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_header_check(read_table(spark, tables_dir, "upload_files"))


def upload_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = upload_ingest(spark, tables_dir)
    return uploads.upload_duplicate_records(typed, _clean(spark, tables_dir, uploads.DUPLICATE_KEYS))


def repeated_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.repeated_upload_lines(read_table(spark, tables_dir, "upload_lines"))


# People, labels and early warnings.
def people_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.people_directory(_clean(spark, tables_dir, ["loaded_at", "id_estudiante", "tipo_usuario", *users.PROFILE_COLUMNS]))


def label_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_spellings(_clean(spark, tables_dir, quality.LABEL_COLUMNS))


def family_response_to_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family.family_response_to_absences(
        _clean(spark, tables_dir, ["id_estudiante", "tipo_usuario", "timestamp", "estado_asistencia"])
    )


def attendance_decline_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.attendance_decline_by_student(_clean(spark, tables_dir, risk.DECLINE_COLUMNS))


def failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.failure_risk_model(_clean(spark, tables_dir, risk.RISK_COLUMNS))


def file_reuploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.file_reuploads(*_uploads(spark, tables_dir))


def upload_id_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _clean(spark, tables_dir, ["id_estudiante", *upload_matching.PERSON_COLUMNS])
    return upload_matching.upload_id_recovery(uploads.upload_ingest(*_uploads(spark, tables_dir)), store)


def upload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _uploads(spark, tables_dir)
    store = _clean(spark, tables_dir, upload_matching.MEASURES + upload_matching.LABELS)
    return upload_matching.upload_drift(files, uploads.upload_ingest(files, lines), store)


# Households, outcomes and the release for research.
def households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return homes.households(_clean(spark, tables_dir, homes.HOUSEHOLD_COLUMNS))


def support_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.support_outcomes(_clean(spark, tables_dir, outcomes.OUTCOME_COLUMNS))


def subject_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.subject_difficulty(_clean(spark, tables_dir, outcomes.DIFFICULTY_COLUMNS))


def research_release(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write the release for researchers and return the written table.

    Without ``secret`` a random one is drawn and forgotten: nobody can undo the
    pseudonyms, and those of two releases don't agree.
    """
    clean = _clean(spark, tables_dir, release.RELEASE_COLUMNS)
    return settle(release.research_release(clean, secret or secrets.token_bytes(32)), "research_release")
