"""The full report: sections follow the columns present, and the stacked
form carries every section's numbers."""

import tempfile

import pytest

from aulametrics.plans import jobs, report
from aulametrics.sources.records import clean_records
from tests.records import records, ts


def _sample(spark):
    rows = []
    for i in range(12):
        rows.append({
            "id_estudiante": i % 4, "tipo_usuario": ["estudiante", "familiar", "docente"][i % 3],
            "nombre": "n", "email": "e", "telefono": "t", "direccion": None if i == 0 else "d",
            "fecha_registro": ts("2024-01-01 00:00:00"), "timestamp": ts(f"2024-0{1 + i % 3}-05 0{i % 10}:00:00"),
            "grupo_id": 600 + i % 2, "materia": ["Artes", "Física"][i % 2], "nota": 2.0 + i * 0.25,
            "asistencia": 60.0 + i * 3, "estado_asistencia": "ausente" if i % 4 == 0 else "presente",
            "habilidades": "a, b", "tipo_apoyo": ["beca", "tutoría", None][i % 3],
        })
    return clean_records(records(spark, rows))


def test_sections_follow_the_columns_present(spark):
    clean = _sample(spark)
    full = report.full_report(clean)
    assert list(full) == [name for name, _, _ in report.SECTIONS]
    partial = report.full_report(clean.drop("materia", "direccion", "email"))
    assert "subject_failure_rate" not in partial and "profile_completeness" in partial
    assert {r.id_estudiante: r.consultas for r in full["family_consults"].collect()} == {k: 1 for k in range(4)}


def test_stacked_report_carries_each_section(spark):
    clean = _sample(spark)
    stacked = report.stacked_report(clean)
    sections = {r.seccion for r in stacked.select("seccion").distinct().collect()}
    with_rows = {name for name, df in report.full_report(clean).items() if df.limit(1).count() > 0}
    assert sections == with_rows and "recurrent_absences" not in with_rows
    (summary,) = report.executive_summary(clean).collect()
    got = {r.metrica: r.valor for r in stacked.where("seccion = 'executive_summary'").collect()}
    assert got["total_estudiantes"] == summary.total_estudiantes
    assert got["promedio_general"] == pytest.approx(summary.promedio_general)
    bands = {r.clave: r.valor for r in stacked.where("seccion = 'family_access_bands'").collect()}
    assert set(bands) == {"Madrugada", "Mañana", "Tarde", "Noche"}


def test_clean_table_write_never_replaces_a_path(spark, data_dir):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception):
        jobs.write_clean_records(spark, f"{data_dir}/sf0.001", target)
    written = jobs.write_clean_records(spark, f"{data_dir}/sf0.001", f"{target}/clean")
    assert written.count() == written.select("record_id").distinct().count()
