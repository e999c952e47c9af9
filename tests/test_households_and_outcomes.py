"""Households, the release for research, subject difficulty and checks of uploads, against plain Python."""

import hashlib
import hmac
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulametrics.functions import WHITESPACE
from aulametrics.operators import households, outcomes, release
from aulametrics.plans import jobs
from aulametrics.sources import upload_matching
from aulametrics.sources.records import clean_records, read_records
from tests.records import records, ts


def comparable(row, column):
    text = (row[column] or "").lower()
    return "".join(c for c in text if c not in WHITESPACE) if column == "telefono" else text


def expected_homes(rows):
    """By merging sets of students, one detail at a time."""
    home = {r.id_estudiante: {r.id_estudiante} for r in rows if r.id_estudiante is not None and r.tipo_usuario in ("estudiante", "familiar")}
    seen = {}
    for r in rows:
        if r.id_estudiante is None or r.tipo_usuario not in ("estudiante", "familiar"):
            continue
        for column in ("email", "telefono", "direccion"):
            if value := comparable(r, column):
                one, other = home[seen.setdefault((column, value), r.id_estudiante)], home[r.id_estudiante]
                if one is not other:
                    one |= other
                    for student in other:
                        home[student] = one
    return {student: (min(own), len(own)) for student, own in home.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_households_equal_merged_sets(spark, data_dir, scale):
    clean = clean_records(read_records(spark, f"{data_dir}/{scale}"), households.HOUSEHOLD_COLUMNS)
    got = households.households(clean).collect()
    assert {r.id_estudiante: (r.hogar, r.estudiantes) for r in got} == expected_homes(clean.collect()) and len(got) > 10


def test_households_chain_and_ignore_teachers(spark):
    who = {"tipo_usuario": "familiar"}
    clean = clean_records(records(spark, [
        {**who, "id_estudiante": 5, "email": "A@x.org"}, {**who, "id_estudiante": 4, "email": "a@X.org", "telefono": "+57 1 2"},
        {**who, "id_estudiante": 9, "telefono": "+5712", "direccion": "Calle 1"}, {"tipo_usuario": "estudiante", "id_estudiante": 7, "direccion": "calle 1"},
        {"tipo_usuario": "docente", "id_estudiante": 3, "direccion": "Calle 1"}, {**who, "id_estudiante": 2, "email": "", "telefono": " "},
        {**who, "id_estudiante": 1, "email": "+5712", "direccion": "Calle  1"}, {**who, "email": "a@x.org"}]))
    got = {r.id_estudiante: (r.hogar, r.estudiantes) for r in households.households(clean).collect()}
    assert got == {**{k: (4, 4) for k in (4, 5, 7, 9)}, 2: (2, 1), 1: (1, 1)}
    assert households.households(clean.limit(0)).count() == 0


def test_release_withholds_rare_combinations(spark):
    def row(student, group, year, role="estudiante"):
        return {"id_estudiante": student, "grupo_id": group, "tipo_usuario": role, "timestamp": year and ts(f"{year}-05-01 00:00:00"), "nota": 4.0}

    rows = [row(k, 601, 2024) for k in (1, 2, 3, 3)] + [row(k, 602, 2024) for k in (1, 2, 2)] + [row(k, None, None, None) for k in (1, 2, 3)]
    clean = clean_records(records(spark, [*rows, row(None, 602, 2024)]))
    got = release.research_release(clean, b"made-up key", least_students=3)
    names = {k: hmac.new(b"made-up key", str(k).encode(), hashlib.sha256).hexdigest() for k in (1, 2, 3)}
    assert Counter((r.seudonimo, r.grupo_id, r.anio) for r in got.collect()) == Counter(
        [(names[k], 601, 2024) for k in (1, 2, 3, 3)] + [(names[k], None, None) for k in (1, 2, 3)])
    assert not {"id_estudiante", "nombre", "email", "record_id", "timestamp"} & set(got.columns)
    with pytest.raises(ValueError):
        release.research_release(clean, b"")


def test_release_job_keeps_no_rare_combination(spark, data_dir):
    got = jobs.research_release(spark, f"{data_dir}/sf0.01", b"made-up key " * 9)
    assert got.groupBy(*release.TRAITS).agg(F.count_distinct("seudonimo").alias("n")).where("n < 5").count() == 0 < got.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_difficulty_equals_least_squares(spark, data_dir, scale):
    clean = clean_records(read_records(spark, f"{data_dir}/{scale}"), outcomes.DIFFICULTY_COLUMNS)
    rows = clean.dropna().toPandas()
    students, subjects = (rows[c].astype("category").cat for c in ("id_estudiante", "materia"))
    design = np.zeros((len(rows), len(students.categories) + len(subjects.categories)))
    design[np.arange(len(rows)), students.codes] = 1
    design[np.arange(len(rows)), len(students.categories) + subjects.codes.astype(int)] = 1
    fit = np.linalg.lstsq(design, rows.nota, rcond=None)[0][len(students.categories):]
    got = {r.materia: r for r in outcomes.subject_difficulty(clean).collect()}
    assert set(got) == set(subjects.categories)
    shift = rows.nota.mean() - fit[subjects.codes].mean()
    assert [got[m].nota_ajustada for m in subjects.categories] == pytest.approx((fit + shift).tolist(), abs=1e-7)
    assert {m: r.notas for m, r in got.items()} == rows.materia.value_counts().to_dict()


def test_unlinked_subjects_are_adjusted_apart(spark):
    grades = [(1, "a", 5.0), (1, "b", 4.0), (2, "b", 2.0), (3, "c", 1.0), (3, "c", 2.0), (None, "a", 1.0), (4, None, 1.0), (4, "d", None)]
    clean = clean_records(records(spark, [{"id_estudiante": s, "materia": m, "nota": n} for s, m, n in grades]))
    got = {r.materia: r.nota_ajustada for r in outcomes.subject_difficulty(clean).collect()}
    assert got == pytest.approx({"a": 11 / 3 + 2 / 3, "b": 11 / 3 - 1 / 3, "c": 1.5})
    assert outcomes.subject_difficulty(clean.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lost_ids_equal_a_search_through_the_store(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    store = clean_records(read_records(spark, folder)).where("id_estudiante is not null").collect()
    fits = defaultdict(set)

    def pairs(row):
        details = [(c, comparable(row, c)) for c in upload_matching.PERSON_COLUMNS]
        return combinations([d for d in details if d[1]], 2)

    for row in store:
        for pair in pairs(row):
            fits[pair].add(row.id_estudiante)
    expected = {}
    for row in jobs.upload_ingest(spark, folder).where("id_estudiante is null").collect():
        found = set().union(*(fits[p] for p in pairs(row)))
        expected[row.upload_id, row.line_no] = (min(found) if len(found) == 1 else None, len(found))
    got = {(r.upload_id, r.line_no): (r.id_recuperado, r.candidatos) for r in jobs.upload_id_recovery(spark, folder).collect()}
    assert got == expected and got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_equals_plain_distances(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    store = clean_records(read_records(spark, folder)).toPandas()
    typed = jobs.upload_ingest(spark, folder).toPandas()
    got = {(r.upload_id, r.columna): r for r in jobs.upload_drift(spark, folder).collect()}
    files = spark.read.parquet(f"{folder}/upload_files.parquet").toPandas().upload_id
    assert len(got) == 6 * len(files)
    for upload in files:
        for column in upload_matching.MEASURES + upload_matching.LABELS:
            one, other = typed[typed.upload_id == upload][column].dropna(), store[column].dropna()
            row = got[upload, column]
            assert row.valores == len(one)
            if not len(one) or not len(other):
                assert row.distancia is None
            elif column in upload_matching.MEASURES:
                gaps = [abs((one <= x).mean() - (other <= x).mean()) for x in {*one, *other}]
                assert row.distancia == pytest.approx(max(gaps), abs=1e-9)
            else:
                a, b = one.value_counts(normalize=True), other.value_counts(normalize=True)
                assert row.distancia == pytest.approx(a.sub(b, fill_value=0).abs().sum() / 2, abs=1e-9)
