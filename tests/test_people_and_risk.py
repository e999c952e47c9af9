"""The directory, label spellings, answers to absences and early warnings on small tables worked out by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from aulametrics.operators import family, risk, users
from aulametrics.plans import jobs
from aulametrics.sources.records import clean_records
from tests.records import records, ts


def test_each_detail_comes_from_the_latest_row_that_has_it(spark):
    person = {"id_estudiante": 1, "tipo_usuario": "familiar"}
    clean = clean_records(records(spark, [
        {**person, "record_id": 1, "loaded_at": ts("2024-01-01 00:00:00"), "nombre": "Old", "email": "old@x.org", "telefono": "1"},
        {**person, "record_id": 3, "loaded_at": ts("2024-01-02 00:00:00"), "nombre": "New", "email": "  "},
        {**person, "record_id": 2, "loaded_at": ts("2024-01-02 00:00:00"), "nombre": "Tie", "telefono": "2"},
        {"record_id": 4, "id_estudiante": 1, "tipo_usuario": "Familiar", "loaded_at": ts("2024-01-03 00:00:00")},
        {"record_id": 5, "tipo_usuario": "familiar", "loaded_at": ts("2024-01-03 00:00:00"), "nombre": "No id"},
    ]))
    got = {r.tipo_usuario: tuple(r)[2:6] + (r.registros,) for r in users.people_directory(clean).collect()}
    assert got == {"familiar": ("New", "old@x.org", "2", None, 3), "Familiar": (None, None, None, None, 1)}


def test_directory_counts_copies_once_and_shuffles_texts_once(spark):
    person = {"id_estudiante": 1, "tipo_usuario": "familiar"}
    rows = [
        {**person, "record_id": 1, "nombre": " Ana ", "email": "ana@x.example"}, {**person, "record_id": 2, "nombre": ""},
        {**person, "record_id": 3, "id_estudiante": None}, {**person, "record_id": 4, "tipo_usuario": None},
        {"record_id": 5, "id_estudiante": 1, "tipo_usuario": ""},
    ]
    directory = users.people_directory(clean_records(records(spark, rows + rows[:3], partitions=3)))
    assert sorted(tuple(r)[:4] + (r.registros,) for r in directory.collect()) == [
        (1, "", None, None, 1), (1, "familiar", "Ana", "ana@x.example", 2)]
    assert users.people_directory(clean_records(records(spark, []))).count() == 0
    # Texts are dealt out by person only, not also by their own values to find copies.
    shuffles = re.findall(r"Exchange hashpartitioning\(.*", directory._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not any("direccion" in keys for keys in shuffles)


def test_first_consult_within_a_week_answers(spark):
    start = dt.datetime(2024, 3, 1, 10, 30)
    week, second = dt.timedelta(days=7), dt.timedelta(seconds=1)

    def row(record_id, student, when, absent):
        return {"record_id": record_id, "id_estudiante": student, "timestamp": when,
                **({"estado_asistencia": "ausente", "tipo_usuario": "estudiante"} if absent else {"tipo_usuario": "familiar"})}

    clean = clean_records(records(spark, [
        row(1, 1, start, True), row(2, 1, start, True), row(3, 1, start, False), row(4, 1, start + week, False),
        row(5, 2, start, True), row(6, 2, start + week + second, False),
        row(7, 3, start, True), row(8, 3, start + second, False), row(9, 3, start + 2 * second, False), row(10, 3, start - second, False),
        row(11, 4, start, True), row(12, None, start, True),
    ]))
    got = {r.record_id: r.consulta for r in family.family_response_to_absences(clean).collect()}
    assert got == {1: start + week, 2: start + week, 5: None, 7: start + second, 11: None}


def test_risk_learns_from_earlier_months_only(spark, data_dir):
    clean = clean_records(spark.read.parquet(f"{data_dir}/sf0.01/school_records.parquet")).cache()
    got = risk.failure_risk_model(clean).toPandas().set_index("record_id").sort_index()
    graded = got[got.reprueba.notna()]
    latest = clean.agg(F.max(F.date_trunc("month", "timestamp"))).first()[0]
    recent = F.col("timestamp") >= F.add_months(F.lit(latest), -2)
    earlier = clean.where(~recent & F.col("nota").isNotNull()).agg(F.avg((F.col("nota") < 3).cast("int"))).first()[0]
    assert len(got) == clean.where(recent).count() and len(graded) >= 200
    failed = graded.reprueba.astype(float)
    assert ((graded.probabilidad - failed) ** 2).mean() <= 0.9 * ((earlier - failed) ** 2).mean()
    changed = clean.withColumn("nota", F.when(recent, 1.0).otherwise(F.col("nota")))
    again = risk.failure_risk_model(changed).toPandas().set_index("record_id").sort_index()
    assert again.probabilidad.tolist() == pytest.approx(got.probabilidad.tolist()) and again.reprueba.all()


def test_no_earlier_grade_gives_no_chance(spark):
    clean = clean_records(records(spark, [{"record_id": 1, "timestamp": ts("2024-01-01 00:00:00"), "nota": 2.0, "asistencia": 200.0}]))
    assert [(r.probabilidad, r.reprueba) for r in risk.failure_risk_model(clean).collect()] == [(None, True)]
    assert risk.attendance_decline_by_student(clean).count() == 0 and risk.failure_risk_model(clean.limit(0)).count() == 0


def test_very_large_values_count_in_means_by_engagement(spark):
    clean = clean_records(records(spark, [
        {"record_id": i, "id_estudiante": 1, "tipo_usuario": "estudiante", "nota": v} for i, v in enumerate([1e23, 1.0])]))
    assert family.grades_by_family_engagement(clean).first().promedio_nota == pytest.approx(5e22)


def test_jobs_read_the_tables(spark, data_dir):
    assert jobs.failure_risk_model(spark, f"{data_dir}/sf0.001").count() > 0
