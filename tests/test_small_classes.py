"""Analyses over a table of six made-up records, with results worked out by hand."""

import pytest

from aulametrics.operators import academics, activity, family, support, users
from aulametrics.sources.records import clean_records
from tests.records import records, ts

COLUMNS = ["id_estudiante", "tipo_usuario", "grupo_id", "materia", "nota", "asistencia", "estado_asistencia",
           "tipo_apoyo", "timestamp", "fecha_registro", "email"]
ROWS = [
    (1, "estudiante", 601, "Artes", 2.0, 80.0, "presente", "beca", "2024-01-05", "2024-01-02", "e"),
    (1, "estudiante", 601, "Artes", 4.0, 90.0, "ausente", "beca", "2024-01-20", "2024-01-02", "e"),
    (2, "estudiante", 601, "Física", 3.0, 70.0, "presente", "tutoría", "2024-02-01", "2024-01-09", None),
    (1, "familiar", 601, "Artes", None, None, None, "beca", "2024-02-03", "2024-01-09", "e"),
    (3, "estudiante", 602, "Física", 1.5, 60.0, "ausente", None, "2024-02-10", "2024-01-09", "e"),
    (3, "docente", None, "Física", 5.0, None, None, None, None, None, "e"),
]

EXPECTED = {
    academics.attendance_by_group_month: [
        (601, "2024-01", 2, 85.0, 1), (601, "2024-02", 2, 70.0, 0), (602, "2024-02", 1, 60.0, 1)],
    academics.grade_histogram: [
        ("Artes", 2.0, 1), ("Artes", 4.0, 1), ("Física", 1.5, 1), ("Física", 3.0, 1), ("Física", 5.0, 1)],
    academics.group_subject_failure: [
        (602, "Física", 1, 1, 100.0), (601, "Artes", 1, 3, 33.33), (601, "Física", 0, 1, 0.0)],
    academics.student_subject_grades: [
        (1, "Artes", 3, 2, 3.0, 1), (2, "Física", 1, 1, 3.0, 0), (3, "Física", 2, 2, 3.25, 1)],
    academics.subject_grade_trend: [("Artes", "2024-01", 2, 3.0, 1, 50.0), ("Física", "2024-02", 2, 2.25, 1, 50.0)],
    activity.monthly_active_students: [("2024-01", 1, 2), ("2024-02", 3, 3)],
    family.family_consults_by_month: [("2024-02", 1, 1)],
    family.family_coverage_by_group: [(601, 2, 1, 50.0), (602, 1, 0, 0.0)],
    support.monthly_requests_by_type: [("2024-01", "beca", 2), ("2024-02", "beca", 1), ("2024-02", "tutoría", 1)],
    support.support_by_role: [
        ("estudiante", "beca", 2, 66.67), ("estudiante", "tutoría", 1, 33.33), ("familiar", "beca", 1, 100.0)],
    users.signup_cohort_activity: [("2024-01", "2024-01", 0, 1), ("2024-01", "2024-02", 1, 3)],
}


@pytest.fixture(scope="module")
def clean(spark):
    rows = [dict(zip(COLUMNS, row)) | {"nombre": "n", "telefono": "t", "direccion": "d"} for row in ROWS]
    for row in rows:
        row.update({c: row[c] and ts(row[c]) for c in ["timestamp", "fecha_registro"]})
    return clean_records(records(spark, rows))


@pytest.mark.parametrize("analysis", EXPECTED, ids=lambda f: f.__name__)
def test_analysis(clean, analysis):
    assert [tuple(r) for r in analysis(clean).collect()] == EXPECTED[analysis]


def test_support_by_group(clean):
    got = support.support_by_group(clean).select("grupo_id", "tipo_apoyo", "solicitudes")
    assert [tuple(r) for r in got.collect()] == [(601, "beca", 3), (601, "tutoría", 1)]


def test_analyses_by_role(clean):
    signups = users.weekly_signups(clean, by_role=True).collect()
    assert [tuple(r) for r in signups] == [
        ("2024-S1", "estudiante", 2), ("2024-S2", "estudiante", 2), ("2024-S2", "familiar", 1)]
    profiles = users.profile_completeness(clean, by_role=True).collect()
    assert [tuple(r) for r in profiles] == [
        ("docente", True, 1, 100.0), ("estudiante", True, 3, 75.0), ("estudiante", False, 1, 25.0),
        ("familiar", True, 1, 100.0)]
