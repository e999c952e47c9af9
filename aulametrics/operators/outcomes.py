"""Fair comparisons: grades before and after support, and subjects apart from who takes them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.functions import exact_mean
from aulametrics.sources.records import require_columns

OUTCOME_COLUMNS = ["id_estudiante", "timestamp", "tipo_apoyo", "nota"]
DIFFICULTY_COLUMNS = ["id_estudiante", "materia", "nota"]


def support_outcomes(records: DataFrame, least_gain: float = 1e-6) -> DataFrame:
    """Per kind of support, students' mean grade before and after they first asked for it.

    Only students with grades on both sides count, and each weighs the same.
    """
    require_columns(records, OUTCOME_COLUMNS, "support_outcomes")
    dated = records.where(F.col("id_estudiante").isNotNull() & F.col("timestamp").isNotNull())
    first = dated.where(F.col("tipo_apoyo").isNotNull()).groupBy("id_estudiante", "tipo_apoyo").agg(F.min("timestamp").alias("_first"))
    grades = dated.where(F.col("nota").isNotNull()).select("id_estudiante", "timestamp", "nota")
    sides = grades.join(first, "id_estudiante").groupBy("id_estudiante", "tipo_apoyo").agg(
        exact_mean(F.when(F.col("timestamp") < F.col("_first"), F.col("nota"))).alias("_before"),
        exact_mean(F.when(F.col("timestamp") > F.col("_first"), F.col("nota"))).alias("_after"))
    return sides.where("_before is not null and _after is not null").groupBy("tipo_apoyo").agg(
        F.count(F.lit(1)).alias("estudiantes"),
        F.avg("_before").alias("nota_antes"),
        F.avg("_after").alias("nota_despues"),
        F.count_if(F.col("_after") - F.col("_before") > least_gain).alias("mejoran"))


def linked_sets(linked: np.ndarray) -> list[np.ndarray]:
    """The members of each connected set, from a square matrix of who is linked to whom."""
    left, sets = np.ones(len(linked), dtype=bool), []
    while left.any():
        own = np.zeros(len(linked), dtype=bool)
        new = np.arange(len(linked)) == np.argmax(left)
        while new.any():
            own |= new
            new = linked[new].any(axis=0) & ~own
        left &= ~own
        sets.append(np.flatnonzero(own))
    return sets


def subject_difficulty(records: DataFrame) -> DataFrame:
    """Each subject's mean grade, plain and adjusted for how strong its students are.

    A grade is taken as a student's level plus a subject's effect, by least
    squares over all grades. Spark removes the levels: what is left is one
    equation a subject, whose coefficients say how much each two subjects
    share students. That small system is solved here; it grows with the number
    of subjects alone. Subjects that no chain of students links are
    adjusted each set by itself.
    """
    require_columns(records, DIFFICULTY_COLUMNS, "subject_difficulty")
    graded = records.select(*DIFFICULTY_COLUMNS).dropna()
    subjects = graded.groupBy("materia").agg(F.count(F.lit(1)).alias("notas"), exact_mean("nota").alias("promedio_nota"))
    cells = graded.groupBy("id_estudiante", "materia").agg(F.count(F.lit(1)).alias("n"), F.sum("nota").alias("total"))
    # A student has at most one cell a subject.
    students = cells.groupBy("id_estudiante").agg(F.collect_list(F.struct("materia", "n", "total")).alias("own"), F.sum("n").alias("grades"))
    pairs = students.select("own", "grades", F.explode("own").alias("a")).select("grades", "a", F.explode("own").alias("b"))
    shared = pairs.groupBy(F.col("a.materia").alias("a"), F.col("b.materia").alias("b")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("grades")).alias("n"),
        F.sum(F.col("a.n") * F.col("b.total") / F.col("grades")).alias("total")).toPandas()

    names = sorted(set(shared["a"]))
    place = {name: k for k, name in enumerate(names)}
    a, b = shared["a"].map(place).to_numpy(dtype=int), shared["b"].map(place).to_numpy(dtype=int)
    n, total = np.zeros((len(names), len(names))), np.zeros((len(names), len(names)))
    n[a, b], total[a, b] = shared["n"], shared["total"]
    grades, sums = n.sum(axis=1), total.sum(axis=0)
    surplus = sums - total.sum(axis=1)  # over what its students get on average
    adjusted = np.zeros(len(names))
    for own in linked_sets(n > 0):
        free = own[1:]  # effects are relative to the first subject's
        scale = 1 / np.sqrt(grades[free])
        system = (np.diag(grades[free]) - n[np.ix_(free, free)]) * np.outer(scale, scale)
        adjusted[free] = scale * np.linalg.solve(system, scale * surplus[free])
        adjusted[own] += (sums[own].sum() - grades[own] @ adjusted[own]) / grades[own].sum()
    effects = records.sparkSession.createDataFrame(list(zip(names, adjusted.tolist())), "materia string, nota_ajustada double")
    return subjects.join(effects, "materia").select("materia", "notas", "promedio_nota", "nota_ajustada")
