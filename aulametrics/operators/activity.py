"""Activity over time: active students per month, distinct people per role,
and how late records reach the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.functions import month_label
from aulametrics.sources.records import require_columns

SECONDS_PER_DAY = 86_400
# HyperLogLog sketches with 2^14 buckets: relative standard error about 0.8%.
SKETCH_LG_K = 14
LATE_AFTER_SECONDS = 7 * SECONDS_PER_DAY


def approx_distinct(c: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct values of ``c`` from a HyperLogLog sketch.

    Each task builds a fixed-size sketch per group and only sketches are
    shuffled and merged, so memory does not grow with the number of ids and
    no (group, id) pairs are shuffled.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def monthly_active_students(records: DataFrame, approx: bool = False) -> DataFrame:
    """Distinct student ids and rows per calendar month of ``timestamp``;
    with ``approx`` the distinct count is a sketch estimate."""
    require_columns(records, ["id_estudiante", "timestamp"], "monthly_active_students")
    distinct = approx_distinct("id_estudiante") if approx else F.count_distinct("id_estudiante")
    return (
        records.where(F.col("timestamp").isNotNull() & F.col("id_estudiante").isNotNull())
        .groupBy(month_label("timestamp").alias("mes"))
        .agg(distinct.alias("estudiantes"), F.count(F.lit(1)).alias("filas"))
        .orderBy("mes")
    )


def approx_distinct_students(records: DataFrame) -> DataFrame:
    """Per non-null user type: exact rows and a sketch estimate of distinct student ids."""
    require_columns(records, ["id_estudiante", "tipo_usuario"], "approx_distinct_students")
    return (
        records.where(F.col("tipo_usuario").isNotNull())
        .groupBy("tipo_usuario")
        .agg(F.count(F.lit(1)).alias("filas"), approx_distinct("id_estudiante").alias("estudiantes"))
        .orderBy("tipo_usuario")
    )


def late_arrivals(records: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival month: rows, undated rows, rows arriving more than
    ``late_after_seconds`` after their event, and the largest delay in whole days."""
    require_columns(records, ["loaded_at", "timestamp"], "late_arrivals")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("loaded_at"))
    return (
        records.groupBy(month_label("loaded_at").alias("mes_llegada"))
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_if(F.col("timestamp").isNull()).alias("sin_fecha"),
            F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).alias("tardias"),
            F.max(F.floor(delay_us / F.lit(SECONDS_PER_DAY * 1_000_000))).cast("bigint").alias("retraso_max_dias"),
        )
        .orderBy("mes_llegada")
    )
