"""Students who share contact details, gathered into households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.functions import WHITESPACE
from aulametrics.operators.components import components
from aulametrics.schema import FAMILY, STUDENT
from aulametrics.sources.records import require_columns

HOUSEHOLD_COLUMNS = ["id_estudiante", "tipo_usuario", "email", "telefono", "direccion"]


def comparable(detail: str) -> Column:
    """A contact detail in lower case, a phone number also without white space; NULL if nothing is left."""
    text = F.lower(detail)
    return F.nullif(F.translate(text, WHITESPACE, "") if detail == "telefono" else text, F.lit(""))


def households(records: DataFrame) -> DataFrame:
    """Every student with the household that shared contact details put them in.

    Two students are linked by an e-mail address, a phone number or a postal
    address that student or family rows of both carry, and links chain.
    A detail links each of its students to the smallest one alone, so a
    detail that very many share costs a link each and no pairs.
    """
    require_columns(records, HOUSEHOLD_COLUMNS, "households")
    people = records.where(F.col("id_estudiante").isNotNull() & F.col("tipo_usuario").isin(STUDENT, FAMILY))
    details = F.array(*[F.struct(F.lit(c).alias("kind"), comparable(c).alias("value")) for c in ["email", "telefono", "direccion"]])
    shared = people.select("id_estudiante", F.explode(details).alias("detail")).where("detail.value is not null").distinct()
    first = shared.groupBy("detail").agg(F.min("id_estudiante").alias("b"))
    links = shared.join(first, "detail").select(F.col("id_estudiante").alias("a"), "b")
    found = components(links).select(F.col("key").alias("id_estudiante"), F.col("class").alias("hogar"))
    homes = people.select("id_estudiante").distinct().join(found, "id_estudiante", "left").select(
        "id_estudiante", F.coalesce("hogar", "id_estudiante").alias("hogar"))
    return homes.join(homes.groupBy("hogar").agg(F.count(F.lit(1)).alias("estudiantes")), "hogar").select(
        "id_estudiante", "hogar", "estudiantes")
