"""Builders of small record tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aulametrics.sources.records import store_schema

FIELDS = [f.name for f in store_schema().fields]


def records(spark: SparkSession, rows: list[dict], partitions: int | None = None) -> DataFrame:
    """A raw store table; unspecified columns are NULL and record ids are numbered."""
    full = []
    for i, row in enumerate(rows):
        values = {"record_id": i + 1, "loaded_at": dt.datetime(2024, 1, 1)}
        values.update(row)
        full.append(tuple(values.get(f) for f in FIELDS))
    df = spark.createDataFrame(full, store_schema())
    return df.repartition(partitions) if partitions else df


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
