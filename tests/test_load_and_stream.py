"""Exactly-once behaviour of the records loader and of the streaming jobs
across re-runs, stops and replayed micro-batches."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from aulametrics.operators import academics, family, support
from aulametrics.plans import load
from aulametrics.sources import uploads
from aulametrics.sources.records import clean_records
from aulametrics.streaming import counters, upload_ingest
from tests.records import records, ts
from tests.test_uploads import FULL, frames


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _upload_frames(spark):
    line = "{i},N,a@x,+57,C,estudiante,2024-01-01,2024-01-02 10:00:00,601,Artes,3.5,90,presente,x,beca"
    return frames(spark, {1: (FULL, [line.format(i=i) for i in range(3)] + ["bad"]),
                          2: (FULL, [line.format(i=9)]), 3: (FULL, [])})


def _uploaded(spark, store, seed):
    """The record id of every (upload, line) in the store; fails if one is there twice."""
    rows = load.read_store(spark, store, seed).where("origin = 'upload'").select("upload_id", "line_no", "record_id").collect()
    found = {(r.upload_id, r.line_no): r.record_id for r in rows}
    assert len(found) == len(rows)
    return found


def test_loader_is_idempotent_and_survives_a_stop(spark):
    store = _scratch() + "/store"
    seed = records(spark, [{"record_id": 5, "id_estudiante": 1}, {"record_id": 5, "id_estudiante": 1},
                           {"record_id": 9, "id_estudiante": 2}])
    load.init_store(spark, store, seed)
    load.init_store(spark, store, seed)
    files, lines = _upload_frames(spark)
    first = files.where("upload_id = 1")
    # A load that stops before its ledger entry is invisible.
    stopped = load.write_load(spark, store, first, lines)
    assert load.read_store(spark, store, seed).where("origin = 'upload'").count() == 0
    assert load.load_uploads(spark, store, first, lines) == 1
    before = _uploaded(spark, store, seed)
    assert load.load_uploads(spark, store, first, lines) == 0
    assert load.load_uploads(spark, store, files, lines) == 2
    # The first one goes on after all: the upload it wrote is loaded by now.
    load.commit_load(spark, store, first, stopped)
    rows = load.read_store(spark, store, seed)
    assert rows.where("origin = 'store'").count() == 3
    after = _uploaded(spark, store, seed)
    assert len(after) == len(set(after)) == 4 and before.items() <= after.items()
    assert len(set(after.values())) == 4 and min(after.values()) > 9
    assert [tuple(r) for r in load.read_quarantine(spark, store).select("upload_id", "reason").collect()] == [
        (1, "field_count")]


def test_two_loads_at_once_add_each_upload_once(spark):
    """Uploads known by hashes of 64 bits, one of them in both loads."""
    store, seed = _scratch() + "/store", records(spark, [{"record_id": 5, "id_estudiante": 1}])
    load.init_store(spark, store, seed)
    ids = {1: -2**63, 2: 2**63 - 1, 3: 17}
    files, lines = (t.replace(ids, subset=["upload_id"]) for t in _upload_frames(spark))
    one, other = files.where(F.col("upload_id") != 17), files.where(F.col("upload_id") > 0)
    slow, fast = load.write_load(spark, store, one, lines), load.write_load(spark, store, other, lines)
    load.commit_load(spark, store, other, fast)
    before = _uploaded(spark, store, seed)
    load.commit_load(spark, store, one, slow)
    after = _uploaded(spark, store, seed)
    assert len(before) == 1 and before.items() <= after.items()
    assert len(after) == len(set(after.values())) == 4 and load.load_uploads(spark, store, files, lines) == 0


def _stage(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _replay_last_batch(checkpoint):
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    # Forget that the last batch was committed, as after a stop between the
    # sink write and the commit; the local file system keeps a checksum too.
    for name in [str(commits[-1]), f".{commits[-1]}.crc"]:
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_streaming_counters_match_batch_after_restart_and_replay(spark):
    root = _scratch()
    landing = f"{root}/landing"
    rows = [
        {"record_id": 1, "tipo_usuario": "familiar", "timestamp": ts("2024-01-01 08:00:00"),
         "estado_asistencia": "ausente", "id_estudiante": 7},
        {"record_id": 2, "tipo_usuario": " familiar", "timestamp": ts("2024-01-01 00:10:00"),
         "estado_asistencia": "ausente", "id_estudiante": 7},
        {"record_id": 3, "tipo_usuario": "estudiante", "timestamp": ts("2024-02-01 20:00:00"),
         "estado_asistencia": "ausente", "id_estudiante": 7},
    ]
    later = [
        rows[0],  # a copy of a record already counted
        {"record_id": 4, "tipo_usuario": "familiar", "timestamp": ts("2023-06-01 22:00:00"),
         "estado_asistencia": " ausente", "id_estudiante": 7, "loaded_at": dt.datetime(2024, 9, 1)},
        {"record_id": 5, "tipo_usuario": "familiar", "timestamp": None, "id_estudiante": 8},
    ]
    _stage(records(spark, rows[:2]), landing)
    _stage(records(spark, rows[2:]), landing)
    jobs = {
        "bands": (counters.family_access_band_counts, lambda t: counters.band_table(spark, t)),
        "months": (counters.monthly_request_counts, lambda t: counters.latest_counts(spark, t, ["mes"], "solicitudes")),
        "absences": (counters.absence_counts, lambda t: counters.absence_table(spark, t)),
    }

    def run(name):
        build, _ = jobs[name]
        stream = counters.read_record_stream(spark, landing, max_files_per_trigger=1)
        counters.write_updates(build(stream), f"{root}/{name}/table", f"{root}/{name}/checkpoint").awaitTermination()

    for name in jobs:
        run(name)
    _stage(records(spark, later[:1]), landing)
    _stage(records(spark, later[1:]), landing)
    for name in jobs:
        _replay_last_batch(f"{root}/{name}/checkpoint")
        run(name)
        run(name)
    everything = clean_records(records(spark, rows + later))
    expected = {
        "bands": family.family_access_bands(everything),
        "months": support.monthly_requests(everything),
        "absences": academics.recurrent_absences(everything, more_than=3),
    }
    for name, (_, read) in jobs.items():
        got = sorted(map(tuple, read(f"{root}/{name}/table").collect()), key=str)
        assert got == sorted(map(tuple, expected[name].collect()), key=str), name
    absences = counters.latest_counts(spark, f"{root}/absences/table", ["id_estudiante"], "ausencias")
    assert [tuple(r) for r in absences.collect()] == [(7, 4)]


def test_streaming_upload_ingest_matches_batch(spark):
    root = _scratch()
    files, lines = _upload_frames(spark)
    arrivals = lines.join(files, "upload_id").select(*[f.name for f in upload_ingest.ARRIVAL_SCHEMA.fields])
    for uid in [1, 2]:
        _stage(arrivals.where(F.col("upload_id") == uid), f"{root}/landing")

    def run():
        stream = upload_ingest.read_upload_stream(spark, f"{root}/landing", max_files_per_trigger=1)
        upload_ingest.start_upload_ingest(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()

    run()
    _replay_last_batch(f"{root}/checkpoint")
    run()
    got = sorted(map(tuple, upload_ingest.ingested_records(spark, f"{root}/out").collect()), key=str)
    assert got == sorted(map(tuple, uploads.upload_ingest(files, lines).collect()), key=str)
    quarantine = upload_ingest.ingested_quarantine(spark, f"{root}/out").collect()
    assert [(r.upload_id, r.line_no, r.reason) for r in quarantine] == [(1, 4, "field_count")]


def test_streamed_lines_are_read_once_for_each_table(spark):
    """The lines are made up: one has no upload, one upload has no header, one line comes twice."""
    root = _scratch()
    files, lines = _upload_frames(spark)
    arrivals = lines.union(lines.where("upload_id = 2")).join(files, "upload_id").select(*upload_ingest.ARRIVAL_SCHEMA.fieldNames())
    odd = spark.createDataFrame([
        (None, "f", None, "u", "a,b", 1, "1,2"), (None, "f", None, "u", "a,b", 2, ""), (5, "f", None, "u", None, 1, "1,2"),
    ], upload_ingest.ARRIVAL_SCHEMA)
    _stage(arrivals.union(odd), f"{root}/landing")
    stream = upload_ingest.read_upload_stream(spark, f"{root}/landing")
    query = upload_ingest.start_upload_ingest(stream, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    got = upload_ingest.ingested_records(spark, f"{root}/out").select("upload_id", "line_no").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 1)]
    quarantine = upload_ingest.ingested_quarantine(spark, f"{root}/out").select("upload_id", "line_no", "reason").collect()
    assert {tuple(r) for r in quarantine} == {(1, 4, "field_count"), (None, 1, "field_count"), (None, 2, "empty"), (5, 1, "field_count")}
    # The typed records and the quarantine take one reading each.
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2 * (len(got) + len(quarantine))
