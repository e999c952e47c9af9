"""Uploaded records held against the records store before they are loaded."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.operators.households import comparable
from aulametrics.session import settle

PERSON_COLUMNS = ["nombre", "email", "telefono"]
MEASURES = ["nota", "asistencia"]
LABELS = ["tipo_usuario", "materia", "estado_asistencia", "tipo_apoyo"]
WIDEST = 1000.0  # values beyond it share the outermost slices


def upload_id_recovery(typed: DataFrame, store: DataFrame) -> DataFrame:
    """The student that each uploaded record without an id is about.

    A stored record fits if at least two of name, e-mail and phone agree, so
    both sides meet on pairs of details. The id is recovered if all stored
    records that fit are about one student.
    """

    def people(rows: DataFrame, *keep: str) -> DataFrame:
        return rows.select(*keep, *[comparable(c).alias(c) for c in PERSON_COLUMNS])

    def two_details() -> Column:
        pairs = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(f"{a} {b}").alias("kind"), F.col(a).alias("a"), F.col(b).alias("b")))
                 for a, b in combinations(PERSON_COLUMNS, 2)]
        return F.explode(F.array_compact(F.array(*pairs))).alias("pair")

    lost = people(typed.where(F.col("id_estudiante").isNull()), "upload_id", "line_no")
    known = people(store.where(F.col("id_estudiante").isNotNull()), "id_estudiante").select("id_estudiante", two_details()).distinct()
    wanted = lost.select(*PERSON_COLUMNS).distinct().select(*PERSON_COLUMNS, two_details())
    found = wanted.join(known, "pair").groupBy(*PERSON_COLUMNS).agg(
        F.count_distinct("id_estudiante").alias("candidatos"), F.min("id_estudiante").alias("_id"))
    found = found.withColumnsRenamed({c: f"_{c}" for c in PERSON_COLUMNS})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERSON_COLUMNS]
    return lost.join(found, same, "left").select(
        "upload_id", "line_no", F.when(F.col("candidatos") == 1, F.col("_id")).alias("id_recuperado"),
        F.coalesce("candidatos", F.lit(0)).cast("bigint").alias("candidatos"))


def value_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each value of the compared columns occurs, by ``keys``: measures in ``number``, labels in ``label``."""
    cells = [F.struct(F.lit(c).alias("columna"), F.col(c).alias("number"), F.lit(None).cast("string").alias("label")) for c in MEASURES]
    cells += [F.struct(F.lit(c).alias("columna"), F.lit(None).cast("double").alias("number"), F.col(c).alias("label")) for c in LABELS]
    return rows.select(*keys, F.inline(F.array(*cells))).where("number is not null or label is not null").groupBy(
        *keys, "columna", "number", "label").agg(F.count(F.lit(1)).alias("n"))


def with_rank(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts of numbers with ``up_to``, how many values are no larger. Slices of
    the number line are counted first, so no task has to see all numbers."""
    sliced = counts.withColumn("slice", F.floor(F.greatest(F.least("number", F.lit(WIDEST)), F.lit(-WIDEST))))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "slice").agg(F.sum("n").alias("_n")).select(*keys, "slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "slice").orderBy("number")
    return sliced.join(slices, [*keys, "slice"]).withColumn("up_to", F.col("_before") + F.sum("n").over(inside)).drop("slice", "_before")


def upload_drift(files: DataFrame, typed: DataFrame, store: DataFrame) -> DataFrame:
    """How far the values of each uploaded file are from the store's, column by column.

    For measures it is the largest gap between the two shares of values up to
    some number (Kolmogorov and Smirnov's distance), for labels half the sum of
    the gaps between shares (total variation). Between two numbers of a file only
    the store's share moves, so gaps are largest at a number of the file or just below it;
    and labels that a file lacks make up what is left of the store. So only
    values that a file has are compared.
    """
    # Several steps read the counts, so they are written once.
    own, stored = settle(value_counts(typed, "upload_id"), "upload_values"), settle(value_counts(store), "stored_values")
    own_sizes = own.groupBy("upload_id", "columna").agg(F.sum("n").alias("valores"))
    stored_sizes = stored.groupBy("columna").agg(F.sum("n").alias("stored"))
    sizes = files.select("upload_id", F.explode(F.array(*[F.lit(c) for c in MEASURES + LABELS])).alias("columna")).join(
        own_sizes, ["upload_id", "columna"], "left").join(stored_sizes, "columna", "left")

    numbers = own.where("number is not null").select("upload_id", "columna", "number", "n")
    every = stored.where("number is not null").select("columna", "number", "n").unionByName(
        numbers.select("columna", "number", F.lit(0).cast("bigint").alias("n"))).groupBy("columna", "number").agg(F.sum("n").alias("n"))
    every = with_rank(every, "columna").withColumnsRenamed({"n": "stored_n", "up_to": "stored_up_to"})
    labels = own.where("label is not null").select("upload_id", "columna", "label", "n").join(
        stored.where("label is not null").select("columna", "label", F.col("n").alias("stored_n")), ["columna", "label"], "left")

    share, stored_share = F.col("up_to") / F.col("valores"), F.col("stored_up_to") / F.col("stored")
    below = (F.col("up_to") - F.col("n")) / F.col("valores") - (F.col("stored_up_to") - F.col("stored_n")) / F.col("stored")
    keys = ["upload_id", "columna"]
    gaps = with_rank(numbers, *keys).join(every, ["columna", "number"]).join(sizes, keys).where("stored > 0").groupBy(*keys).agg(
        F.max(F.greatest(F.abs(share - stored_share), F.abs(below))).alias("distancia"))
    known = F.coalesce("stored_n", F.lit(0)) / F.col("stored")
    gaps = gaps.unionByName(labels.join(sizes, keys).where("stored > 0").groupBy(*keys).agg(
        ((F.sum(F.abs(F.col("n") / F.col("valores") - known) - known) + 1) / 2).alias("distancia")))
    return sizes.join(gaps, keys, "left").select(*keys, F.coalesce("valores", F.lit(0)).cast("bigint").alias("valores"), "distancia")
