"""Hand-derived results on small tables with missing, padded and repeated values."""

import math

import pytest

from aulametrics.functions import exact_mean, scaled_quantiles
from aulametrics.operators import academics, activity, family, stats, support, users
from aulametrics.plans import report
from aulametrics.sources.records import clean_records
from tests.records import records, ts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_strip_removes_unicode_white_space(spark):
    raw = records(spark, [{"nombre": "\t a \n"}, {"nombre": " 　 "}, {"nombre": None}])
    assert sorted(rows(clean_records(raw, ["nombre"]).select("nombre")), key=str) == [("",), ("a",), (None,)]


def test_cleaning_is_idempotent_and_keeps_one_row_per_record(spark):
    raw = records(spark, [{"nota": float("nan"), "materia": " Artes "}, {"nota": 3.0}])
    copies = raw.unionByName(raw)
    once = clean_records(copies)
    twice = clean_records(once)
    assert once.count() == 2
    assert sorted(rows(once), key=str) == sorted(rows(twice), key=str)
    assert {r["nota"] for r in once.collect()} == {None, 3.0}


def test_profile_completeness_counts_blank_as_present(spark):
    people = [{"email": "a"}, {"email": "  "}, {"email": None}]
    for p in people:
        p.update(nombre="n", telefono="t", direccion="d")
    out = users.profile_completeness(clean_records(records(spark, people)))
    assert rows(out) == [(True, 2, 66.67), (False, 1, 33.33)]


def test_user_type_share_leaves_out_missing_roles(spark):
    raw = records(spark, [{"tipo_usuario": r} for r in ["a", "a", "b", None]])
    assert rows(users.user_type_share(clean_records(raw))) == [("a", 2, 66.67), ("b", 1, 33.33)]


def test_group_grade_mean_skips_nan_and_missing_groups(spark):
    raw = records(
        spark,
        [
            {"grupo_id": 1, "nota": 4.0},
            {"grupo_id": 1, "nota": float("nan")},
            {"grupo_id": 2, "nota": None},
            {"grupo_id": None, "nota": 5.0},
        ],
    )
    assert rows(academics.group_grade_mean(clean_records(raw))) == [(1, 4.0), (2, None)]


DATES = ["2021-01-01", "2024-01-02", "2024-12-30", "2024-01-08", "2024-03-04", None]


def test_weekly_signups_pair_calendar_year_and_iso_week(spark):
    raw = records(spark, [{"fecha_registro": ts(d) if d else None} for d in DATES])
    got = rows(users.weekly_signups(clean_records(raw)))
    assert got == [("2021-S53", 1), ("2024-S1", 2), ("2024-S2", 1), ("2024-S10", 1)]


def test_weekly_signups_iso_year(spark):
    raw = records(spark, [{"fecha_registro": ts(d) if d else None} for d in DATES])
    got = rows(users.weekly_signups(clean_records(raw), iso_year=True))
    assert got == [("2020-S53", 1), ("2024-S1", 1), ("2024-S2", 1), ("2024-S10", 1), ("2025-S1", 1)]


def test_family_access_bands_are_right_closed(spark):
    times = ["2024-01-01 00:30:00", "2024-01-01 06:59:00", "2024-01-01 07:00:00", "2024-01-01 12:59:00",
             "2024-01-01 18:59:00"]
    raw = records(spark, [{"tipo_usuario": "familiar", "timestamp": ts(t)} for t in times]
                  + [{"tipo_usuario": "Familiar", "timestamp": ts("2024-01-01 20:00:00")}])
    got = rows(family.family_access_bands(clean_records(raw)))
    assert got == [("Mañana", 2), ("Madrugada", 1), ("Tarde", 1), ("Noche", 0)]
    hours = dict(rows(family.family_access_by_hour(clean_records(raw))))
    assert len(hours) == 24 and hours[0] == 1 and sum(hours.values()) == 5


def test_missing_grade_is_no_failure_but_counts(spark):
    raw = records(spark, [{"materia": "m", "nota": n} for n in [2.99, 3.0, None]])
    assert rows(academics.subject_failure_rate(clean_records(raw))) == [("m", 1, 3, 33.33)]


def test_monthly_requests_count_dated_rows(spark):
    raw = records(spark, [{"timestamp": ts(t) if t else None} for t in
                          ["2024-01-05 10:00:00", "2024-01-20 10:00:00", "2024-03-01 00:00:00", None]])
    assert rows(support.monthly_requests(clean_records(raw))) == [("2024-01", 2), ("2024-03", 1)]


def test_family_coverage_and_students_without_consult(spark):
    raw = records(
        spark,
        [{"tipo_usuario": "estudiante", "id_estudiante": i} for i in [1, 1, 2, None]]
        + [{"tipo_usuario": "familiar", "id_estudiante": i} for i in [1, 1, 9]],
    )
    clean = clean_records(raw)
    assert rows(family.students_without_consult(clean)) == [(2,)]
    assert rows(family.family_coverage(clean)) == [(2, 1, 2)]
    assert rows(family.family_consults(clean)) == [(1, 2), (9, 1)]


def test_mean_rounds_half_to_even_on_the_scaled_value(spark):
    raw = records(spark, [{"id_estudiante": 1, "asistencia": a} for a in [0.12, 0.13]])
    assert rows(academics.student_attendance_mean(clean_records(raw))) == [(1, 0.12)]


def test_top_support_types_and_mix(spark):
    kinds = ["a"] * 4 + ["b"] * 2 + ["d", "c"]
    raw = records(spark, [{"tipo_apoyo": k} for k in kinds])
    clean = clean_records(raw)
    assert rows(support.top_support_types(clean)) == [("a", 4, 50.0), ("b", 2, 25.0), ("c", 1, 12.5)]
    assert rows(support.top_support_mix(clean)) == [("a", 4, 57.1), ("b", 2, 28.6), ("c", 1, 14.3)]


def test_group_describe_statistics(spark):
    raw = records(spark, [{"grupo_id": 1, "nota": n, "asistencia": 50.0} for n in [1.0, 2.0, 3.0, 4.0, None]]
                  + [{"grupo_id": 2, "nota": 3.0, "asistencia": 90.0}])
    out = {r["grupo_id"]: r for r in stats.group_describe(clean_records(raw)).collect()}
    g1 = out[1]
    assert (g1.nota_count, g1.nota_mean, g1.nota_std, g1.nota_min) == (4, 2.5, 1.29, 1.0)
    assert (g1.nota_p25, g1.nota_p50, g1.nota_p75, g1.nota_max) == (1.75, 2.5, 3.25, 4.0)
    assert out[2].nota_std is None and out[2].nota_count == 1


def test_correlation_uses_complete_pairs(spark):
    pairs = [(1.0, 1.0), (2.0, 3.0), (4.0, 4.0), (9.0, None), (None, 7.0)]
    raw = records(spark, [{"nota": x, "asistencia": y} for x, y in pairs])
    assert rows(stats.grade_attendance_corr(clean_records(raw))) == [(0.9286,)]


@pytest.mark.parametrize("pairs", [[(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], [(1.0, 2.0)], []])
def test_correlation_is_null_without_variance_or_pairs(spark, pairs):
    raw = records(spark, [{"nota": x, "asistencia": y} for x, y in pairs])
    assert rows(stats.grade_attendance_corr(clean_records(raw))) == [(None,)]


def test_constant_column_split_over_partitions_has_no_correlation(spark):
    raw = records(spark, [{"nota": 89.3, "asistencia": float(i)} for i in range(44)], partitions=4)
    assert rows(stats.grade_attendance_corr(clean_records(raw))) == [(None,)]
    matrix = {(r[0], r[1]): r[2] for r in rows(stats.correlation_matrix(clean_records(raw), ["nota", "asistencia"]))}
    assert matrix == {("nota", "nota"): None, ("nota", "asistencia"): None,
                      ("asistencia", "nota"): None, ("asistencia", "asistencia"): 1.0}


def test_exact_zero_correlation_is_reported(spark):
    raw = records(spark, [{"nota": x, "asistencia": y, "tipo_usuario": "estudiante"}
                          for x, y in [(1.0, 1.0), (2.0, 2.0), (3.0, 1.0)]])
    (summary,) = report.executive_summary(clean_records(raw)).collect()
    assert summary.correlacion == 0.0 and summary.total_estudiantes == 3


def test_top_skills_count_every_mention(spark):
    raw = records(spark, [{"habilidades": "SQL, sql,"}, {"habilidades": "Ética"}, {"habilidades": None}])
    assert rows(users.top_skills(clean_records(raw))) == [("sql", 2), ("", 1), ("ética", 1)]


def test_recurrent_absences_compare_exactly(spark):
    raw = records(
        spark,
        [{"id_estudiante": 1, "estado_asistencia": "ausente"}] * 4
        + [{"id_estudiante": 2, "estado_asistencia": "ausente"}] * 3
        + [{"id_estudiante": 2, "estado_asistencia": "Ausente"}, {"id_estudiante": 3, "estado_asistencia": " ausente\t"}],
    )
    assert rows(academics.recurrent_absences(clean_records(raw))) == [(1, 4)]


def test_role_value_audit_folds_case_and_accents(spark):
    values = ["FAMILIAR", "Estudiánte", "acudiente", "", "docente", "familiar"]
    raw = records(spark, [{"tipo_usuario": v} for v in values])
    got = sorted(rows(users.role_value_audit(clean_records(raw))))
    assert got == [("", 1, None), ("Estudiánte", 1, "estudiante"), ("FAMILIAR", 1, "familiar"), ("acudiente", 1, None)]


def test_late_arrivals_boundaries(spark):
    raw = records(
        spark,
        [
            {"timestamp": ts("2024-01-01 00:00:00"), "loaded_at": ts("2024-01-08 00:00:00")},
            {"timestamp": ts("2024-01-01 00:00:00"), "loaded_at": ts("2024-01-08 00:00:01")},
            {"timestamp": ts("2024-01-10 00:00:00"), "loaded_at": ts("2024-01-08 12:00:00")},
            {"timestamp": None, "loaded_at": ts("2024-01-09 00:00:00")},
        ],
    )
    assert rows(activity.late_arrivals(clean_records(raw))) == [("2024-01", 4, 1, 1, 7)]


def test_grade_change_breaks_time_ties_by_record_id(spark):
    t = ts("2024-01-01 10:00:00")
    raw = records(
        spark,
        [
            {"id_estudiante": 1, "materia": "m", "nota": 2.0, "timestamp": t},
            {"id_estudiante": 1, "materia": "m", "nota": 3.0, "timestamp": t},
            {"id_estudiante": 1, "materia": "m", "nota": 4.5, "timestamp": ts("2023-12-01 00:00:00")},
            {"id_estudiante": 2, "materia": "m", "nota": 4.0, "timestamp": t},
        ],
    )
    assert rows(academics.grade_change(clean_records(raw))) == [(1, "m", 4.5, 3.0, -1.5, 3)]


def test_student_rank_shares_ranks_on_ties(spark):
    grades = {10: [4.0], 11: [4.0], 12: [3.0, 3.5], 13: [2.0]}
    raw = records(spark, [{"grupo_id": 1, "id_estudiante": s, "nota": n} for s, ns in grades.items() for n in ns])
    got = rows(academics.student_rank_in_group(clean_records(raw)))
    assert got == [(1, 10, 4.0, 1), (1, 11, 4.0, 1), (1, 12, 3.25, 3), (1, 13, 2.0, 4)]


def test_failure_rollup_subtotals_add_up(spark):
    raw = records(spark, [{"grupo_id": g, "materia": m, "nota": n}
                          for g, m, n in [(1, "a", 2.0), (1, "b", 4.0), (2, "a", 1.0), (2, "a", 3.0)]])
    out = {(r.nivel, r.grupo_id, r.materia): (r.reprobados, r.total) for r in
           academics.failure_rollup(clean_records(raw)).collect()}
    assert out[("total", None, None)] == (2, 4)
    assert out[("grupo", 2, None)] == (1, 2)
    assert out[("materia", None, "a")] == (2, 3)
    assert len(out) == 3 + 2 + 2 + 1


def test_regression_recovers_a_line(spark):
    raw = records(spark, [{"asistencia": x, "nota": 0.5 + 0.03 * x} for x in [60.0, 70.0, 80.0, 90.0]])
    (fit,) = stats.grade_attendance_regression(clean_records(raw)).collect()
    assert fit.pares == 4 and math.isclose(fit.pendiente, 0.03) and math.isclose(fit.intercepto, 0.5)
    assert math.isclose(fit.r2, 1.0)


def test_left_closed_bands_and_missing_text_option(spark):
    times = ["2024-01-01 00:30:00", "2024-01-01 05:59:00", "2024-01-01 06:00:00", "2024-01-01 23:00:00"]
    raw = records(spark, [{"tipo_usuario": "familiar", "timestamp": ts(t)} for t in times])
    got = dict(rows(family.family_access_bands(clean_records(raw), closed="left")))
    assert got == {"Madrugada": 2, "Mañana": 1, "Tarde": 0, "Noche": 1}
    people = [{"email": None, "nombre": "n", "telefono": "t", "direccion": "d"}]
    out = users.profile_completeness(clean_records(records(spark, people), missing_text="nan"))
    assert rows(out) == [(True, 1, 100.0)]


def test_parse_dates_per_value_and_given_formats(spark):
    from aulametrics.sources.records import parse_dates

    df = spark.createDataFrame([("2024-01-15",), ("2024-01-15 10:00:00",), ("2024-02-30",), ("15/01/2024",), (None,)],
                               "fecha_registro string")
    got = [r[0] for r in parse_dates(df).collect()]
    assert got == [ts("2024-01-15 00:00:00"), ts("2024-01-15 10:00:00"), None, None, None]
    with_format = [r[0] for r in parse_dates(df, formats=["dd/MM/yyyy"]).collect()]
    assert with_format[3] == ts("2024-01-15 00:00:00")


def test_describe_with_sketch_quartiles(spark):
    raw = records(spark, [{"grupo_id": 1, "nota": float(n), "asistencia": 1.0} for n in range(1, 101)])
    (row,) = stats.describe_by(clean_records(raw), "grupo_id", ["nota"], approx=True).collect()
    assert abs(row.nota_p50 - 50.5) <= 1.0 and row.nota_count == 100


def test_students_at_risk_reasons(spark):
    raw = records(
        spark,
        [{"tipo_usuario": "estudiante", "id_estudiante": 1, "asistencia": 70.0, "nota": 2.0}]
        + [{"tipo_usuario": "estudiante", "id_estudiante": 2, "asistencia": 95.0, "nota": n} for n in [2.0, 4.0]]
        + [{"tipo_usuario": "estudiante", "id_estudiante": 3, "asistencia": 79.99, "nota": 4.0}]
        + [{"tipo_usuario": "estudiante", "id_estudiante": 4, "asistencia": 90.0, "nota": 3.0}]
        + [{"tipo_usuario": "familiar", "id_estudiante": 4, "asistencia": 10.0, "nota": 1.0}],
    )
    got = [(r.id_estudiante, r.motivo) for r in academics.students_at_risk(clean_records(raw)).collect()]
    assert got == [(1, "ambos"), (2, "notas"), (3, "asistencia")]


def test_means_and_quartiles_keep_large_and_fine_values(spark):
    rows = spark.createDataFrame([(1e13, 1.0049), (1.0, 1.0149)], "large double, fine double")
    assert rows.agg(exact_mean("large")).first()[0] == (1e13 + 1) / 2
    assert rows.agg(scaled_quantiles("fine", [0.25])[0]).first()[0] == 1.01
    huge = spark.createDataFrame([(1e30,), (1.0,)], "x double")
    assert huge.agg(exact_mean("x")).first()[0] == 5e29
    assert huge.agg(scaled_quantiles("x", [1.0])[0]).first()[0] == pytest.approx(1e30)


def test_mean_sums_only_huge_values_in_floating_point(spark):
    values = {1: [1.005, 2.0, None], 2: [1e30, 1.0], 3: [None], 4: [1e22], 5: [math.inf, 1.0], 6: [math.nan, 1.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k int, v double")
    means = df.groupBy("k").agg(exact_mean("v").alias("mean"))
    got = dict(map(tuple, means.collect()))
    assert math.isnan(got.pop(6)) and got == {1: 1.5025, 2: 5e29, 3: None, 4: 1e22, 5: math.inf}
    assert "avg(" not in means._jdf.queryExecution().executedPlan().toString()


def test_students_at_risk_compares_before_rounding(spark):
    rows = spark.createDataFrame(
        [(1, "estudiante", 5.0, 79.99, "presente"), (1, "estudiante", 5.0, 80.0, "presente"), (2, "estudiante", 5.0, 80.0, "presente")],
        "id_estudiante long, tipo_usuario string, nota double, asistencia double, estado_asistencia string")
    assert [r.id_estudiante for r in academics.students_at_risk(rows).collect()] == [1]


def test_student_summary_is_shuffled_for_copies_and_students_only(spark):
    rows = [
        {"record_id": 1, "id_estudiante": 2, "nota": 2.5, "asistencia": 80.0, "estado_asistencia": " ausente", "tipo_usuario": "estudiante"},
        {"record_id": 2, "id_estudiante": 2, "nota": float("nan"), "tipo_usuario": "familiar"},
        {"record_id": 3, "id_estudiante": 1}, {"record_id": 4, "nota": 1.0},
    ]
    summary = academics.student_summary(clean_records(records(spark, rows + rows[:2], partitions=3), academics.SUMMARY_COLUMNS))
    assert sorted(map(tuple, summary.collect())) == [(1, 1, None, None, 0, 0, 0), (2, 2, 2.5, 80.0, 1, 1, 1)]
    plan = summary._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 2 and "rangepartitioning" not in plan
