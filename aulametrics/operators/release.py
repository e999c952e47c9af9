"""Records that can be given to researchers without giving students away."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.sources.records import require_columns

RELEASE_COLUMNS = ["id_estudiante", "tipo_usuario", "grupo_id", "timestamp", "materia", "nota", "asistencia", "estado_asistencia", "tipo_apoyo"]
TRAITS = ["tipo_usuario", "grupo_id", "anio"]
BLOCK = 64  # bytes that SHA-256 takes in at once


def keyed_hash(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, as lowercase hexadecimal digits.

    Whoever lacks the secret can't test a guess, as they could with a plain
    hash. Spark's plans hold two values derived from the secret, so treat
    the logs of a job that uses this like the secret itself.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def research_release(records: DataFrame, secret: bytes, least_students: int = 5) -> DataFrame:
    """Records under pseudonyms, without personal data.

    A record stays only if at least ``least_students`` different students have
    records with its role, class group and year, NULL being a value like any
    other. Pseudonyms agree between releases made with the same ``secret``.
    """
    require_columns(records, RELEASE_COLUMNS, "research_release")
    if not secret:
        raise ValueError("research_release needs a secret that is not empty")
    rows = records.where(F.col("id_estudiante").isNotNull()).withColumn("anio", F.year("timestamp").cast("bigint"))
    students = rows.groupBy(*TRAITS).agg(F.count_distinct("id_estudiante").alias("_students"))
    common = students.where(F.col("_students") >= least_students).select(*[F.col(c).alias(f"_{c}") for c in TRAITS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS]
    return rows.join(common, same, "left_semi").select(
        keyed_hash(F.col("id_estudiante").cast("string"), secret).alias("seudonimo"),
        *TRAITS, "materia", "nota", "asistencia", "estado_asistencia", "tipo_apoyo")
