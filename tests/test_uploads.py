"""Parsing of uploaded CSV lines: quoting, field counts, missing-value
tokens, typing and the quarantine. The lines are made up for the tests."""

import datetime as dt

from aulametrics.sources import uploads

FULL = ("id_estudiante,nombre,email,telefono,direccion,tipo_usuario,fecha_registro,timestamp,grupo_id,"
        "materia,nota,asistencia,estado_asistencia,habilidades,tipo_apoyo")
SHORT = "\ufeffid_estudiante,nombre,tipo_usuario,nota,asistencia,materia,habilidades,timestamp,NOTA"


def frames(spark, lines_by_file):
    files = spark.createDataFrame(
        [(uid, f"f{uid}.csv", dt.datetime(2024, 1, uid), "u", header) for uid, (header, _) in lines_by_file.items()],
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, uploaded_by string, header string",
    )
    lines = spark.createDataFrame(
        [(uid, i + 1, line) for uid, (_, ls) in lines_by_file.items() for i, line in enumerate(ls)],
        "upload_id bigint, line_no bigint, line string",
    )
    return files, lines


def test_quotes_tokens_and_types(spark):
    full_line = ('1000062.0, Ana ,a@x.example,+57 300,"Calle 1, #2",familiar,2024-02-30,2024-03-05T14:02:11,'
                 '608.0,Artes,"3,5",95%,presente,"a, ""b"", c",NA')
    files, lines = frames(spark, {
        1: (FULL, [full_line, "", '1,"open,x', "1,2,3"]),
        2: (SHORT, ['7,Luz,estudiante,4.5,-0.5,Ética,"x,y",05/03/2024,9',
                    "7,Luz,estudiante,4.5,,Ética,,2024-03-05,9"]),
        3: ("a,b", ["1,2"]),
    })
    typed = {(r.upload_id, r.line_no): r for r in uploads.upload_ingest(files, lines).collect()}
    r = typed[(1, 1)]
    assert (r.id_estudiante, r.nombre, r.direccion, r.grupo_id) == (1000062, "Ana", "Calle 1, #2", 608)
    assert r.fecha_registro is None and r.timestamp == dt.datetime(2024, 3, 5, 14, 2, 11)
    assert (r.nota, r.asistencia, r.habilidades, r.tipo_apoyo) == (None, None, 'a, "b", c', None)
    r = typed[(2, 1)]
    assert (r.nota, r.asistencia, r.habilidades, r.timestamp, r.email) == (4.5, -0.5, "x,y", None, None)
    assert typed[(2, 2)].asistencia is None and typed[(2, 2)].timestamp == dt.datetime(2024, 3, 5)
    assert (3, 1) in typed
    rejects = {(r.upload_id, r.line_no): r.reason for r in uploads.upload_rejects(files, lines).collect()}
    assert rejects == {(1, 2): "empty", (1, 3): "unclosed_quote", (1, 4): "field_count"}
    summary = {r.upload_id: (r.registros, r.columnas, r.rechazados) for r in uploads.upload_summary(files, lines).collect()}
    assert summary == {1: (1, 15, 3), 2: (2, 9, 0), 3: (1, 2, 0)}


def test_schema_inference(spark):
    files, lines = frames(spark, {1: ("a,b,c,d,e,f", ["1, 2.5,true,x,NA,1e3", "-3,7,FALSE,4,,2"])})
    got = [(r.posicion, r.columna, r.tipo) for r in uploads.upload_schema_inference(files, lines).collect()]
    assert got == [(1, "a", "bigint"), (2, "b", "double"), (3, "c", "boolean"), (4, "d", "string"),
                   (5, "e", "double"), (6, "f", "double")]


def test_header_check_and_preview(spark):
    files, lines = frames(spark, {1: (SHORT, ["x"] + [f"{i},n,r,1,1,m,h,2024-01-01,1" for i in range(7)])})
    (check,) = uploads.upload_header_check(files).collect()
    assert check.desconocidas == ["NOTA"] and check.repetidas is False
    assert check.faltantes == ["direccion", "email", "estado_asistencia", "fecha_registro", "grupo_id",
                               "telefono", "tipo_apoyo"]
    assert [r.line_no for r in uploads.upload_preview(files, lines).collect()] == [2, 3, 4, 5, 6]


def test_repeated_lines_point_to_the_first(spark):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (1, 4, "a"), (2, 1, "a"), (1, 5, "A")],
                                  "upload_id bigint, line_no bigint, line string")
    got = [tuple(r) for r in uploads.repeated_upload_lines(lines).collect()]
    assert got == [(1, 3, 1), (1, 4, 1)]


def test_csv_folder_reader_splits_records_outside_quotes(spark, tmp_path):
    from aulametrics.sources import csv_files

    # Made-up files: a quoted line break, CRLF endings, a byte-order mark,
    # no final line break, an empty line and a quote left open at the end.
    (tmp_path / "a.csv").write_text('\ufeffid_estudiante,nombre\r\n1,"Ana\nMaría"\r\n2,Luis\r\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text('nombre,nota\nx,1\n\ny,"2', encoding="utf-8")
    files, lines = csv_files.read_csv_folder(spark, str(tmp_path))
    by_name = {r.file_name: r for r in files.collect()}
    assert by_name["a.csv"].header == "\ufeffid_estudiante,nombre"
    got = {(by_name_of(by_name, r.upload_id), r.line_no, r.line) for r in lines.collect()}
    assert got == {("a.csv", 1, '1,"Ana\nMaría"'), ("a.csv", 2, "2,Luis"), ("b.csv", 1, "x,1"), ("b.csv", 2, ""),
                   ("b.csv", 3, 'y,"2')}
    typed = {r.nombre for r in uploads.upload_ingest(files, lines).collect()}
    assert typed == {"Ana\nMaría", "Luis", "x"}
    reasons = sorted(r.reason for r in uploads.upload_rejects(files, lines).collect())
    assert reasons == ["empty", "unclosed_quote"]


def by_name_of(files, upload_id):
    return next(name for name, r in files.items() if r.upload_id == upload_id)


def test_upload_duplicate_records_match_the_store(spark):
    from aulametrics.sources.records import clean_records
    from tests.records import records, ts

    when = ts("2024-01-02 10:00:00")
    store = clean_records(records(spark, [
        {"record_id": 7, "id_estudiante": 1, "tipo_usuario": " estudiante", "timestamp": when, "materia": "Artes"},
        {"record_id": 3, "id_estudiante": 1, "tipo_usuario": "estudiante", "timestamp": when, "materia": "Artes"},
        {"record_id": 9, "id_estudiante": 2, "tipo_usuario": "estudiante", "timestamp": when, "materia": None},
    ]))
    line = "{i},N,a@x,+57,C,estudiante,2024-01-01,2024-01-02 10:00:00,601,{m},3.5,90,presente,x,beca"
    files, lines = frames(spark, {1: (FULL, [line.format(i=1, m="Artes"), line.format(i=1, m="Ética"),
                                             line.format(i=2, m="")])})
    got = [tuple(r) for r in uploads.upload_duplicate_records(uploads.upload_ingest(files, lines), store).collect()]
    assert got == [(1, 1, 3, 2)]
