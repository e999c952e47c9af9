"""Uploaded files read from a folder, their written tables, headline figures and
recovered dates. All uploads here are made up for the tests, the damaged ones too."""

import datetime as dt
import pathlib
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from aulametrics.operators import users
from aulametrics.plans import jobs, report, upload_reports
from aulametrics.schema import RECORD_COLUMN_NAMES
from aulametrics.sources import csv_files, uploads
from aulametrics.sources.records import clean_records
from aulametrics.streaming import upload_ingest
from tests.records import records
from tests.test_uploads import FULL, frames

SHORT = "id_estudiante,nombre,tipo_usuario,nota,asistencia,materia,habilidades,timestamp"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_an_open_quote_costs_its_own_line_only(spark):
    folder = pathlib.Path(_scratch())
    lines = ['1,"Ana, María",x', '2,"open,x', '3,"two\nlines",x', '4,"said ""no""",x', "", '5,"cut', '6,"",x', '7,plain,"x"']
    (folder / "a.csv").write_text("a,b,c\n" + "\n".join(lines) + "\n")
    files, read = csv_files.read_csv_folder(spark, str(folder))
    assert files.first().header == "a,b,c"
    assert [(r.line_no, r.line) for r in read.orderBy("line_no").collect()] == list(enumerate(lines, 1))


def _whole_text_records(text):
    """The records of a CSV text by one pattern over all of it."""
    field = r'(?:"(?:[^"]++|"")*+"(?=[,\n]|\r\n|\r?\Z)|[^,\n]*+)'
    return [r.removesuffix("\r") for r in re.findall(rf"\n({field}(?:,{field})*+)", "\n" + re.sub(r"\r?\n\Z", "", text))]


def test_pieces_of_a_file_give_the_records_of_the_whole(spark):
    """Made-up texts of many quotes, commas and line breaks, some of them damaged, read in pieces of a few bytes."""
    pick, folder = random.Random(4), pathlib.Path(_scratch())
    parts = ['"', '""', ",", "\n", "a", "é", '"x\ny"', ',"', '",', '"\n', "\r\n"]
    texts = {f"{k}.csv": "".join(pick.choice(parts) for _ in range(pick.randint(1, 60))) for k in range(150)}
    texts |= {"break.csv": "\n", "long.csv": 'a,"' + "b\n" * 500 + '",c\n1,2\n"3\n4"\n'}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16b")
        files, lines = csv_files.read_csv_folder(spark, str(folder))
        names = {r.upload_id: (r.file_name, r.header) for r in files.collect()}
        got = {name: [header] for name, header in names.values()}
        for r in lines.orderBy("upload_id", "line_no").collect():
            found = got[names[r.upload_id][0]]
            assert r.line_no == len(found)
            found.append(r.line)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == {name: _whole_text_records(text) or [""] for name, text in texts.items()}


def test_written_records_and_quarantine_hold_every_line_once(spark, data_dir):
    tables, out = f"{data_dir}/sf0.001", _scratch() + "/out"
    typed = jobs.upload_ingest(spark, tables, out).select("upload_id", "line_no")
    damaged = spark.read.parquet(f"{out}/quarantine").select("upload_id", "line_no")
    lines = spark.read.parquet(f"{tables}/upload_lines.parquet").select("upload_id", "line_no")
    both = typed.unionByName(damaged)
    assert both.exceptAll(lines).count() == 0 and lines.exceptAll(both).count() == 0


def _upload_reports(spark, files, lines):
    typed = uploads.typed_records(uploads.classify_lines(files, lines), null_cells=True)
    return upload_reports.upload_report(files, typed)


def test_report_of_small_files(spark):
    files, lines = frames(spark, {
        1: (SHORT + ",nota_extra", ["1,A,estudiante,4.0,90,Artes,x,2024-01-01,NA", "2,B,estudiante,2.0,70,Artes,x,2024-01-01,",
                                    "3,C,familiar,,80,Artes,x,pendiente,7", "3,cut"]),
        2: ("id_estudiante,nota", ["1,3.5", "2,4.0"]),
        3: (FULL, []),
    })
    got = {}
    for r in _upload_reports(spark, files, lines).collect():
        got.setdefault((r.upload_id, r.seccion), {})[r.clave, r.metrica] = r.valor
    summary = ["total_estudiantes", "promedio_general", "asistencia_promedio", "correlacion"]
    assert [[got[k, "executive_summary"]["", m] for m in summary] for k in (1, 2, 3)] == [[2, 3.0, 80.0, 1.0], [None, 3.75, None, None], [0, None, None, None]]
    # Missing are two grades or notes, one date that cannot be read and one grade.
    overview = ["total_registros", "columnas", "valores_nulos"]
    assert [[got[k, "dataset_overview"]["", m] for m in overview] for k in (1, 2, 3)] == [[3, 9, 4], [2, 2, 0], [0, 15, 0]]
    assert {s for k, s in got if k == 2} == {"dataset_overview", "executive_summary"}
    assert got[3, "family_access_bands"] == {(band, "accesos"): 0 for band in ["Madrugada", "Mañana", "Tarde", "Noche"]}
    assert set(got[3, "family_coverage"].values()) == {0} and len(got[3, "correlation_matrix"]) == 16
    assert len(got[1, "correlation_matrix"]) == 9 and (3, "weekly_signups") not in got
    assert got[1, "profile_completeness"] == {("true", "cantidad"): 3, ("true", "porcentaje"): 100.0}


def test_report_of_each_file_equals_the_report_of_its_table(spark, data_dir):
    """One file of each kind of header, against the single-table operators."""
    files, lines = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("upload_files", "upload_lines"))
    kinds = {}
    for row in files.orderBy("upload_id").collect():
        kinds.setdefault(len(row.header.split(",")), row)
    chosen = [row.upload_id for row in kinds.values()]
    files, lines = (t.where(F.col("upload_id").isin(chosen)) for t in (files, lines))
    got = {}
    for r in _upload_reports(spark, files, lines).where("seccion != 'dataset_overview'").collect():
        got.setdefault(r.upload_id, {})[r.seccion, r.clave, r.metrica] = r.valor
    assert len(chosen) >= 3
    typed = uploads.upload_ingest(files, lines)
    for row in kinds.values():
        present = [c for c in RECORD_COLUMN_NAMES if c in row.header.lstrip("\ufeff").split(",")]
        table = typed.where(F.col("upload_id") == row.upload_id).select(*present)
        expected = {(r.seccion, r.clave, r.metrica): r.valor for r in report.stacked_report(table).collect() if r.seccion != "dataset_overview"}
        assert got[row.upload_id].keys() == expected.keys()
        assert all(v == pytest.approx(expected[k], abs=0.0101 if k[0] == "group_describe" else 1e-9) for k, v in got[row.upload_id].items())


def test_dates_in_other_formats_are_recovered(spark):
    files, lines = frames(spark, {1: ("timestamp,fecha_registro", [
        "05/03/2024 14:02,05/03/2024", "2024-03-05,pendiente", "30/02/2024,", "x"])})
    got = uploads.recovered_dates(files, lines).orderBy("columna").collect()
    assert [(r.line_no, r.columna, r.texto, r.fecha) for r in got] == [
        (1, "fecha_registro", "05/03/2024", dt.datetime(2024, 3, 5)),
        (1, "timestamp", "05/03/2024 14:02", dt.datetime(2024, 3, 5, 14, 2))]


def test_every_unread_date_is_listed(spark):
    texts = ["5/3/2024", "05/03/2024 14:02:11", "05/03/2024  14:02", "31/31/2024", "2024-02-30", "pendiente", "5/3/24", "2024-03-05T01:02:03", "NA", ' "1/2/2023" ', "01/01/2024 24:00"]
    files, lines = frames(spark, {1: ("\ufefffecha,x", [f"{t},1" for t in texts]), 2: ("FECHA", ["1/1/2024"])})
    got = {r.texto: r.valor for r in uploads.upload_date_recovery(files, lines).collect()}
    assert got == {
        "5/3/2024": dt.datetime(2024, 3, 5), "05/03/2024 14:02:11": dt.datetime(2024, 3, 5, 14, 2, 11), "1/2/2023": dt.datetime(2023, 2, 1),
        **{t: None for t in ["05/03/2024  14:02", "31/31/2024", "2024-02-30", "pendiente", "5/3/24", "01/01/2024 24:00"]}}


def test_equal_contents_are_one_upload(spark):
    files, lines = frames(spark, {1: ("a,b", ["1,2", "3,4"]), 2: ("a,b", ["3,4", "1,2"]), 3: ("a,b", ["1,2", "3,4"]), 4: ("a", []), 5: ("a", []), 6: ("a,b", ["1,2"])})
    got = {r.upload_id: (r.primera_subida, r.repetida, r.lineas) for r in uploads.file_reuploads(files, lines).collect()}
    assert got == {1: (1, False, 2), 2: (2, False, 2), 3: (1, True, 2), 4: (4, False, 0), 5: (4, True, 0), 6: (6, False, 1)}


def test_a_half_written_attempt_is_ignored(spark):
    out = _scratch()
    for table in ["records", "quarantine"]:
        spark.range(3).write.parquet(f"{out}/{table}/batch_id=0/attempt=a1")
    spark.range(1).write.parquet(f"{out}/complete/batch_id=0/attempt=a1")
    spark.range(2).write.parquet(f"{out}/records/batch_id=0/attempt=a2")
    assert upload_ingest.ingested_records(spark, out).count() == 3


def test_report_over_the_short_form_skips_only_what_it_lacks(spark):
    clean = clean_records(records(spark, [
        {"id_estudiante": i, "nota": 2.0 + i, "asistencia": 80.0 + i} for i in range(3)])).select(
        "id_estudiante", "nombre", "nota", "asistencia", "materia", "habilidades", "timestamp")
    sections = report.full_report(clean)
    assert {"dataset_overview", "correlation_matrix", "executive_summary"} <= set(sections)
    assert "group_grade_mean" not in sections and "user_type_share" not in sections
    assert tuple(sections["executive_summary"].first()) == (None, 3.0, 81.0, 1.0)
    assert sections["correlation_matrix"].count() == 9


def test_frequent_skills_among_more_skills_than_are_tracked(spark):
    raw = records(spark, [{"habilidades": f"Lectura, única {i}"} for i in range(3000)])
    got = users.approx_top_skills(clean_records(raw), tracked=1024).collect()
    assert [(r.habilidad, abs(r.frecuencia - 3000) <= 6) for r in got] == [("lectura", True)]


def test_roles_match_whatever_the_form_of_their_accents(spark):
    raw = records(spark, [{"tipo_usuario": t} for t in ["estudiánte", "FAMILIAR", "acudiente"]])
    got = {r.valor: r.rol_probable for r in users.role_value_audit(clean_records(raw)).collect()}
    assert got == {"estudiánte": "estudiante", "FAMILIAR": "familiar", "acudiente": None}
