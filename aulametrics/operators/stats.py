"""Summary statistics, quantiles, correlation and regression of grades and attendance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.functions import exact_mean, has_variance, pearson, round_half_even, scaled_quantiles
from aulametrics.sources.records import require_columns

QUARTILES = [0.25, 0.5, 0.75]
MATRIX_COLUMNS = ["id_estudiante", "grupo_id", "nota", "asistencia"]


def describe_measure(m: str, approx: bool = False) -> list[Column]:
    """count, mean, sample std, min, p25, p50, p75 and max of ``m``; all but
    the count rounded half-even to 2 decimals. Quartiles interpolate
    linearly between order statistics (1, 2, 3, 4 gives 1.75, 2.5, 3.25)."""
    if approx:
        q = F.percentile_approx(m, QUARTILES, 10000)
        quartiles = [round_half_even(F.element_at(q, i + 1), 2) for i in range(len(QUARTILES))]
    else:
        quartiles = scaled_quantiles(m, QUARTILES, 2)

    def r2(c: Column) -> Column:
        return round_half_even(c, 2)

    return [
        F.count(m).alias(f"{m}_count"),
        r2(exact_mean(m)).alias(f"{m}_mean"),
        r2(F.stddev_samp(m)).alias(f"{m}_std"),
        r2(F.min(m)).alias(f"{m}_min"),
        *[q.alias(f"{m}_p{int(x * 100)}") for q, x in zip(quartiles, QUARTILES)],
        r2(F.max(m)).alias(f"{m}_max"),
    ]


def describe_by(records: DataFrame, key: str, measures: Sequence[str], approx: bool = False) -> DataFrame:
    """Eight summary statistics of each measure per non-null ``key``.

    Exact quartiles hold one counter per distinct value of a group; for a
    continuous measure with very many distinct values ``approx=True`` takes
    them from a fixed-size quantile sketch instead.
    """
    require_columns(records, [key, *measures], "describe_by")
    aggs = [a for m in measures for a in describe_measure(m, approx)]
    return records.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).orderBy(key)


def group_describe(records: DataFrame) -> DataFrame:
    """Statistics of grades and attendance per class group."""
    return describe_by(records, "grupo_id", ["nota", "asistencia"])


def subject_describe(records: DataFrame) -> DataFrame:
    """Statistics of grades per subject."""
    return describe_by(records, "materia", ["nota"])


def grade_attendance_corr(records: DataFrame) -> DataFrame:
    """Pearson correlation of grade and attendance over complete pairs, to 4 decimals."""
    require_columns(records, ["nota", "asistencia"], "grade_attendance_corr")
    return records.agg(round_half_even(pearson("nota", "asistencia"), 4).alias("correlacion"))


def group_grade_attendance_corr(records: DataFrame) -> DataFrame:
    """Grade-attendance correlation within each class group."""
    require_columns(records, ["grupo_id", "nota", "asistencia"], "group_grade_attendance_corr")
    return (
        records.where(F.col("grupo_id").isNotNull())
        .groupBy("grupo_id")
        .agg(
            F.regr_count("nota", "asistencia").alias("pares"),
            round_half_even(pearson("nota", "asistencia"), 4).alias("correlacion"),
        )
        .orderBy("grupo_id")
    )


def correlation_aggregates(columns: Sequence[str]) -> list[Column]:
    """The correlation of each unordered pair of ``columns``, as ``_c<i>_<j>``."""
    aggs = []
    for i, x in enumerate(columns):
        aggs.append(F.when(has_variance(x, x), F.lit(1.0)).alias(f"_c{i}_{i}"))
        aggs += [pearson(y, x).alias(f"_c{i}_{j}") for j, y in enumerate(columns) if i < j]
    return aggs


def correlation_cells(columns: Sequence[str]) -> Column:
    """An array with a (columna_x, columna_y, correlacion) of every ordered pair, from ``correlation_aggregates``."""
    return F.array(*[
        F.struct(F.lit(x).alias("columna_x"), F.lit(y).alias("columna_y"), F.col(f"_c{min(i, j)}_{max(i, j)}").alias("correlacion"))
        for i, x in enumerate(columns) for j, y in enumerate(columns)])


def correlation_matrix(records: DataFrame, columns: Sequence[str] = MATRIX_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, unrounded.

    One aggregate computes each unordered pair once; the result is mirrored
    and unpivoted to k*k rows. The diagonal is 1.0 when the column has at
    least two distinct values, else NULL.
    """
    require_columns(records, columns, "correlation_matrix")
    return records.agg(*correlation_aggregates(columns)).select(F.inline(correlation_cells(columns)))


def grade_attendance_regression(records: DataFrame) -> DataFrame:
    """Least-squares line ``nota = intercepto + pendiente * asistencia`` and its r²."""
    require_columns(records, ["nota", "asistencia"], "grade_attendance_regression")
    y, x = F.col("nota"), F.col("asistencia")
    fit = (F.regr_count(y, x) >= 2) & has_variance(x, y)
    r = pearson(y, x)
    return records.agg(
        F.regr_count(y, x).alias("pares"),
        F.when(fit, F.regr_slope(y, x)).alias("pendiente"),
        F.when(fit, F.regr_intercept(y, x)).alias("intercepto"),
        F.when(fit, r * r).alias("r2"),
    )


def approx_group_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of grade and attendance per class group from a bounded-memory
    sketch: each returned value is one of the group's values whose rank is
    within n / ``accuracy`` of the exact rank."""
    require_columns(records, ["grupo_id", "nota", "asistencia"], "approx_group_quantiles")
    aggs = []
    for m in ["nota", "asistencia"]:
        q = F.percentile_approx(m, QUARTILES, accuracy)
        aggs.append(F.count(m).alias(f"{m}_count"))
        aggs.extend(F.element_at(q, i + 1).alias(f"{m}_p{int(x * 100)}") for i, x in enumerate(QUARTILES))
    return records.where(F.col("grupo_id").isNotNull()).groupBy("grupo_id").agg(*aggs).orderBy("grupo_id")
