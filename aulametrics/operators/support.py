"""Support requests: which kinds are asked for, by whom and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions import month_label, percent
from aulametrics.operators.users import frequency_share
from aulametrics.sources.records import require_columns


def top_support_types(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested support types, each as a share of all requests.

    The share's total is taken before the cut, over every non-null type.
    """
    require_columns(records, ["tipo_apoyo"], "top_support_types")
    return frequency_share(records, "tipo_apoyo", "solicitudes", "porcentaje").limit(k)


def top_support_mix(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested support types as shares of those ``k`` alone."""
    top = top_support_types(records, k)
    among = F.sum("solicitudes").over(Window.partitionBy())
    return top.select(
        "tipo_apoyo", "solicitudes", percent(F.col("solicitudes"), among, 1).alias("porcentaje_top")
    ).orderBy(F.desc("solicitudes"), "tipo_apoyo")


def monthly_requests(records: DataFrame) -> DataFrame:
    """Dated rows per calendar month, with or without a support type."""
    require_columns(records, ["timestamp"], "monthly_requests")
    return (
        records.where(F.col("timestamp").isNotNull())
        .groupBy(month_label("timestamp").alias("mes"))
        .agg(F.count(F.lit(1)).alias("solicitudes"))
        .orderBy("mes")
    )


def monthly_requests_by_type(records: DataFrame) -> DataFrame:
    """Support requests per calendar month and support type."""
    require_columns(records, ["timestamp", "tipo_apoyo"], "monthly_requests_by_type")
    return (
        records.where(F.col("timestamp").isNotNull() & F.col("tipo_apoyo").isNotNull())
        .groupBy(month_label("timestamp").alias("mes"), "tipo_apoyo")
        .agg(F.count(F.lit(1)).alias("solicitudes"))
        .orderBy("mes", "tipo_apoyo")
    )


def support_by_role(records: DataFrame) -> DataFrame:
    """Requests per (user type, support type) and their share within the user type."""
    require_columns(records, ["tipo_usuario", "tipo_apoyo"], "support_by_role")
    counts = (
        records.where(F.col("tipo_usuario").isNotNull() & F.col("tipo_apoyo").isNotNull())
        .groupBy("tipo_usuario", "tipo_apoyo")
        .agg(F.count(F.lit(1)).alias("solicitudes"))
    )
    within = F.sum("solicitudes").over(Window.partitionBy("tipo_usuario"))
    return counts.withColumn("porcentaje", percent(F.col("solicitudes"), within)).orderBy(
        "tipo_usuario", F.desc("solicitudes"), "tipo_apoyo"
    )


def support_by_group(records: DataFrame) -> DataFrame:
    """Requests per (class group, support type) and their rate over all of the group's rows.

    The group totals come from the same aggregate (the NULL support type is
    kept as a cell and dropped afterwards), so no join is needed.
    """
    require_columns(records, ["grupo_id", "tipo_apoyo"], "support_by_group")
    cells = (
        records.where(F.col("grupo_id").isNotNull())
        .groupBy("grupo_id", "tipo_apoyo")
        .agg(F.count(F.lit(1)).alias("solicitudes"))
        .withColumn("filas_grupo", F.sum("solicitudes").over(Window.partitionBy("grupo_id")))
    )
    return (
        cells.where(F.col("tipo_apoyo").isNotNull())
        .withColumn("porcentaje", percent("solicitudes", "filas_grupo"))
        .orderBy("grupo_id", F.desc("solicitudes"), "tipo_apoyo")
    )
