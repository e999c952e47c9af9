"""Operators without a simple SQL form, checked against plain-Python
computations over small generated tables."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from aulametrics.operators import academics, activity, stats, users
from aulametrics.sources.records import clean_records
from tests.records import records


def _streak_rows(seed: int) -> list[dict]:
    rnd = random.Random(seed)
    out = []
    start = dt.datetime(2024, 1, 1)
    for student in [1, 2, 3, None]:
        for _ in range(rnd.randint(0, 60)):
            # Several rows per hour and repeated timestamps cross chunk borders.
            when = start + dt.timedelta(minutes=rnd.randint(0, 60 * 30))
            state = rnd.choice(["ausente", "ausente", "presente", "Ausente", None])
            out.append({"id_estudiante": student, "timestamp": when if rnd.random() > 0.05 else None,
                        "estado_asistencia": state})
    return out


def _streaks(rows: list[dict]) -> list[tuple]:
    by_student = defaultdict(list)
    for rid, r in enumerate(rows, start=1):
        if r["id_estudiante"] is not None and r["timestamp"] is not None and r["estado_asistencia"] is not None:
            by_student[r["id_estudiante"]].append((r["timestamp"], rid, r["estado_asistencia"] == "ausente"))
    out = []
    for student, items in by_student.items():
        best = run = 0
        for _, _, absent in sorted(items):
            run = run + 1 if absent else 0
            best = max(best, run)
        out.append((student, best, sum(a for _, _, a in items)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", ["hour", "day", "minute"])
def test_absence_streaks_match_a_sequential_scan(spark, seed, chunk):
    rows = _streak_rows(seed)
    got = academics.absence_streaks(clean_records(records(spark, rows, partitions=3)), chunk=chunk)
    assert sorted(tuple(r) for r in got.collect()) == _streaks(rows)


def test_skill_pairs_match_all_pairs_per_row(spark):
    rnd = random.Random(7)
    vocab = ["a", "B", "c ", "d", "é", ""]
    lists = [", ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6))) for _ in range(80)] + [None, "x"]
    raw = records(spark, [{"habilidades": h} for h in lists])
    counts = Counter()
    for h in lists:
        if h is None:
            continue
        items = sorted({x.strip().lower() for x in h.split(",")} - {""})
        counts.update(itertools.combinations(items, 2))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [((r.skill_a, r.skill_b), r.filas) for r in users.skill_pairs(clean_records(raw)).collect()]
    assert got == expected


def test_skills_by_role_ranks_within_each_role(spark):
    raw = records(spark, [{"tipo_usuario": "r1", "habilidades": "b, a, a"}, {"tipo_usuario": "r2", "habilidades": "c"},
                          {"tipo_usuario": None, "habilidades": "z"}])
    got = [tuple(r) for r in users.skills_by_role(clean_records(raw)).collect()]
    assert got == [("r1", 1, "a", 2), ("r1", 2, "b", 1), ("r2", 1, "c", 1)]


def test_approx_top_skills_keeps_every_frequent_item(spark):
    rnd = random.Random(3)
    vocab = [f"s{i}" for i in range(300)]
    lists = [", ".join(rnd.choice(vocab[:20] if rnd.random() < 0.7 else vocab) for _ in range(5)) for _ in range(400)]
    raw = records(spark, [{"habilidades": h} for h in lists])
    mentions = Counter(x.strip().lower() for h in lists for x in h.split(","))
    total = sum(mentions.values())
    got = {r.habilidad: r.frecuencia for r in users.approx_top_skills(clean_records(raw)).collect()}
    for item, n in mentions.items():
        if n >= 0.01 * total:
            assert abs(got[item] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert item not in got


def test_approx_distinct_and_quantiles_stay_within_bounds(spark):
    rnd = random.Random(5)
    rows = [{"tipo_usuario": rnd.choice(["a", "b"]), "id_estudiante": rnd.randint(1, 3000), "grupo_id": 1,
             "nota": round(rnd.uniform(1, 5), 2), "asistencia": round(rnd.uniform(50, 100), 1),
             "timestamp": dt.datetime(2024, rnd.randint(1, 3), 1)} for _ in range(6000)]
    clean = clean_records(records(spark, rows))
    exact = defaultdict(set)
    for r in rows:
        exact[r["tipo_usuario"]].add(r["id_estudiante"])
    for r in activity.approx_distinct_students(clean).collect():
        assert abs(r.estudiantes - len(exact[r.tipo_usuario])) <= 0.05 * len(exact[r.tipo_usuario])
    (q,) = stats.approx_group_quantiles(clean).collect()
    notas = sorted(r["nota"] for r in rows)
    for p, value in [(0.25, q.nota_p25), (0.5, q.nota_p50), (0.75, q.nota_p75)]:
        ranks = [i for i, v in enumerate(notas) if v == value]
        assert ranks and min(abs(i - p * len(notas)) for i in ranks) <= 0.01 * len(notas) + 1
    months = {r.mes: r.estudiantes for r in activity.monthly_active_students(clean, approx=True).collect()}
    for mes, n in months.items():
        truth = len({r["id_estudiante"] for r in rows if f"{r['timestamp']:%Y-%m}" == mes})
        assert abs(n - truth) <= 0.05 * truth


def test_results_do_not_depend_on_partitioning(spark):
    rows = _streak_rows(11)
    for r, g in zip(rows, itertools.cycle([1, 2, 3])):
        r.update(grupo_id=g, nota=round(random.Random(len(r)).uniform(1, 5), 2))
    one = clean_records(records(spark, rows, partitions=1))
    many = clean_records(records(spark, rows, partitions=7))
    for op in [academics.absence_streaks, academics.student_rank_in_group, stats.group_describe]:
        assert sorted(map(tuple, op(one).collect()), key=str) == sorted(map(tuple, op(many).collect()), key=str)
