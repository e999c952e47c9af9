"""Early warnings that compare the latest months with the time before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions import exact_mean
from aulametrics.schema import ABSENT, PASSING_GRADE
from aulametrics.sources.records import require_columns

DECLINE_COLUMNS = ["id_estudiante", "timestamp", "asistencia"]
RISK_COLUMNS = ["id_estudiante", "timestamp", "asistencia", "estado_asistencia", "nota"]


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def in_latest_months(dated: DataFrame, months: int) -> Column:
    """Whether a row's ``timestamp`` is in the latest calendar month of ``dated`` or the ones just before it."""
    latest = dated.agg(F.max(_month_number(F.col("timestamp")))).scalar()
    return _month_number(F.col("timestamp")) > latest - months


def attendance_decline_by_student(records: DataFrame, months: int = 3, least_fall: float = 1e-6) -> DataFrame:
    """Students whose mean attendance in the latest months is below their own
    earlier mean, largest fall first."""
    require_columns(records, DECLINE_COLUMNS, "attendance_decline_by_student")
    rows = records.where(F.col("id_estudiante").isNotNull() & F.col("timestamp").isNotNull() & F.col("asistencia").isNotNull())
    rows = rows.withColumn("_recent", in_latest_months(rows, months))
    before, recent = F.when(~F.col("_recent"), F.col("asistencia")), F.when(F.col("_recent"), F.col("asistencia"))
    means = rows.groupBy("id_estudiante").agg(
        exact_mean(before).alias("asistencia_anterior"),
        exact_mean(recent).alias("asistencia_reciente"),
        F.count(before).alias("filas_anteriores"),
        F.count(recent).alias("filas_recientes"),
    )
    fall = F.col("asistencia_anterior") - F.col("asistencia_reciente")
    return (
        means.withColumn("descenso", fall)
        .where(F.col("descenso") > least_fall)
        .select("id_estudiante", "asistencia_anterior", "asistencia_reciente", "descenso", "filas_anteriores", "filas_recientes")
        .orderBy(F.desc("descenso"), "id_estudiante")
    )


def failure_risk_model(records: DataFrame, months: int = 3, band: float = 5.0, weight: float = 20.0) -> DataFrame:
    """The chance that the grade of each record of the latest months fails,
    learned from the records before them.

    Earlier grades are grouped by attendance, in bands of ``band`` percent, and
    by whether the student was marked absent. A group's share of failing grades
    is the chance of its records, drawn towards its band's share by ``weight``
    imagined grades, and that towards the share of all; so a rare combination says
    little. The model is one small table, whose size does not depend on the data.
    Grades of the latest months are never read to learn.
    """
    require_columns(records, ["record_id", *RISK_COLUMNS], "failure_risk_model")
    dated = records.where(F.col("timestamp").isNotNull())
    rows = dated.select(
        "record_id",
        "id_estudiante",
        (F.col("nota") < PASSING_GRADE).alias("reprueba"),
        # Band -1 holds records without an attendance figure.
        F.coalesce(F.floor(F.least(F.greatest("asistencia", F.lit(0.0)), F.lit(100.0)) / band).cast("int"), F.lit(-1)).alias("_band"),
        F.coalesce(F.lower("estado_asistencia") == ABSENT, F.lit(False)).alias("_absent"),
        in_latest_months(dated, months).alias("_recent"),
    )
    # Every pair of band and mark has a row, whether or not earlier records show it.
    cells = records.sparkSession.range(-1, int(100 // band) + 1).select(
        F.col("id").cast("int").alias("_band"), F.explode(F.array(F.lit(False), F.lit(True))).alias("_absent")
    )
    graded = rows.where(~F.col("_recent") & F.col("reprueba").isNotNull())
    seen = graded.groupBy("_band", "_absent").agg(F.count_if("reprueba").alias("_fails"), F.count(F.lit(1)).alias("_grades"))
    cells = cells.join(seen, ["_band", "_absent"], "left").fillna(0)

    def drawn(fails: Column, grades: Column, towards: Column) -> Column:
        return (fails + F.lit(weight) * towards) / (grades + F.lit(weight))

    of_all, of_band = Window.partitionBy(), Window.partitionBy("_band")
    share = F.try_divide(F.sum("_fails").over(of_all), F.sum("_grades").over(of_all))
    in_band = drawn(F.sum("_fails").over(of_band), F.sum("_grades").over(of_band), share)
    model = cells.select("_band", "_absent", drawn(F.col("_fails"), F.col("_grades"), in_band).alias("probabilidad"))
    return rows.where("_recent").join(F.broadcast(model), ["_band", "_absent"]).select(
        "record_id", "id_estudiante", "probabilidad", "reprueba"
    )
