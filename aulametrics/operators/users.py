"""Sign-ups, roles, profile completeness and skills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions import month_label, percent, strip
from aulametrics.schema import KNOWN_ROLES
from aulametrics.sources.records import require_columns

PROFILE_COLUMNS = ["nombre", "email", "telefono", "direccion"]
SKILL_COLUMNS = ["habilidades"]


def _week_label(year: Column, week: Column) -> Column:
    return F.concat(year.cast("string"), F.lit("-S"), week.cast("string"))


def weekly_signups(records: DataFrame, iso_year: bool = False, by_role: bool = False) -> DataFrame:
    """Rows per sign-up week, labelled 'yyyy-S<week>' with the unpadded ISO week.

    By default the year is the calendar year of the date, so 2024-12-30 is
    '2024-S1' and joins the first week of 2024; ``iso_year=True`` uses the
    ISO week-numbering year instead ('2025-S1'). Rows are counted, not people.
    """
    needed = ["fecha_registro"] + (["tipo_usuario"] if by_role else [])
    require_columns(records, needed, "weekly_signups")
    date = F.col("fecha_registro")
    year = F.extract(F.lit("YEAROFWEEK"), date) if iso_year else F.year(date)
    keys = [year.alias("_year"), F.weekofyear(date).alias("_week")]
    rows = records.where(date.isNotNull())
    if by_role:
        rows = rows.where(F.col("tipo_usuario").isNotNull())
        keys.append(F.col("tipo_usuario"))
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("usuarios_nuevos"))
    cols = [_week_label(F.col("_year"), F.col("_week")).alias("semana")]
    if by_role:
        cols.append("tipo_usuario")
    return out.orderBy("_year", "_week", *(["tipo_usuario"] if by_role else [])).select(*cols, "usuarios_nuevos")


def frequency_share(df: DataFrame, key: str, count_name: str, share_name: str) -> DataFrame:
    """Rows per non-null ``key`` and each key's share of all non-null rows,
    largest first. The total is taken over the aggregated table, whose size
    is the number of distinct keys, not the number of rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn(share_name, percent(F.col(count_name), total)).orderBy(F.desc(count_name), key)


def user_type_share(records: DataFrame) -> DataFrame:
    """Rows and percentage of every user type, case and accents kept, largest first."""
    require_columns(records, ["tipo_usuario"], "user_type_share")
    return frequency_share(records.select(F.col("tipo_usuario").alias("tipo")), "tipo", "cantidad", "porcentaje")


def _complete() -> Column:
    # An empty string counts as present; only NULL is missing.
    cond = F.lit(True)
    for c in PROFILE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def profile_completeness(records: DataFrame, by_role: bool = False, with_copies: bool = False) -> DataFrame:
    """Rows whose name, e-mail, phone and address are all present, and the rest.

    With ``by_role`` the percentages are within each non-null user type. With
    ``with_copies`` the input may hold re-delivered copies; they are removed
    once each row is reduced to its answer, so no profile text is shuffled.
    """
    require_columns(records, PROFILE_COLUMNS + (["tipo_usuario"] if by_role else []), "profile_completeness")
    keys = (["tipo_usuario"] if by_role else []) + ["completado"]
    rows = records.where(F.col("tipo_usuario").isNotNull()) if by_role else records
    rows = rows.select(*(["record_id"] if with_copies else []), *keys[:-1], _complete().alias("completado"))
    rows = rows.distinct() if with_copies else rows
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cantidad"))
    whole = Window.partitionBy(*keys[:-1])
    return counts.withColumn("porcentaje", percent(F.col("cantidad"), F.sum("cantidad").over(whole))).orderBy(
        *keys[:-1], F.desc("cantidad"), "completado"
    )


def skill_mentions(records: DataFrame, *keep: str) -> DataFrame:
    """One row per skill mention: ``habilidades`` split at every comma, each
    item stripped of outer Unicode white space and lower-cased. Repeats and
    empty items are mentions too."""
    require_columns(records, SKILL_COLUMNS + list(keep), "skill_mentions")
    return records.where(F.col("habilidades").isNotNull()).select(
        *keep, F.explode(F.split("habilidades", ",", -1)).alias("_item")
    ).select(*keep, F.lower(strip("_item")).alias("habilidad"))


def top_skills(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned skills; ties go to the item sorting first."""
    return (
        skill_mentions(records)
        .groupBy("habilidad")
        .agg(F.count(F.lit(1)).alias("frecuencia"))
        .orderBy(F.desc("frecuencia"), "habilidad")
        .limit(k)
    )


def skills_by_role(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned skills within each non-null user type, ranked 1..k.

    ``row_number() <= k`` lets Spark keep only the top rows of each type
    before the window's shuffle.
    """
    counts = (
        skill_mentions(records.where(F.col("tipo_usuario").isNotNull()), "tipo_usuario")
        .groupBy("tipo_usuario", "habilidad")
        .agg(F.count(F.lit(1)).alias("frecuencia"))
    )
    rank = Window.partitionBy("tipo_usuario").orderBy(F.desc("frecuencia"), "habilidad")
    return (
        counts.withColumn("puesto", F.row_number().over(rank))
        .where(F.col("puesto") <= k)
        .select("tipo_usuario", "puesto", "habilidad", "frecuencia")
        .orderBy("tipo_usuario", "puesto")
    )


def skill_pairs(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` skill pairs held by most rows.

    A row's skill set is its distinct, non-empty, lower-cased items; every
    unordered pair of it counts the row once. Each skill is paired with those
    after it one at a time, so a long list never holds all its pairs at once.
    """
    require_columns(records, SKILL_COLUMNS, "skill_pairs")
    items = F.transform(F.split("habilidades", ",", -1), lambda x: F.lower(strip(x)))
    items = F.array_sort(F.array_distinct(F.filter(items, lambda x: x != F.lit(""))))
    sets = records.where(F.col("habilidades").isNotNull()).select(items.alias("_set"))
    firsts = sets.select("_set", F.posexplode("_set").alias("_i", "skill_a"))
    pairs = firsts.select("skill_a", F.explode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("skill_b"))
    return (
        pairs.groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("filas"))
        .orderBy(F.desc("filas"), "skill_a", "skill_b")
        .limit(k)
    )


def approx_top_skills(records: DataFrame, support: float = 0.01, tracked: int = 16384) -> DataFrame:
    """Skills with about ``support`` of all mentions or more, with their estimated counts.

    One pass keeps a frequent-items sketch of at most ``tracked`` skills per
    task, whatever the vocabulary. An estimate is off by at most a few
    mentions in ``tracked``; the list holds the skills whose estimate reaches
    0.95 of ``support``, so that none at the threshold is missed.
    """
    most = int(1 / (0.9 * support)) + 1
    sketch = skill_mentions(records).agg(
        F.expr(f"approx_top_k(habilidad, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    return (
        sketch.select("_total", F.inline("_top").alias("habilidad", "frecuencia"))
        .where(F.col("frecuencia") >= F.lit(0.95 * support) * F.col("_total"))
        .select("habilidad", "frecuencia")
        .orderBy(F.desc("frecuencia"), "habilidad")
    )


def role_value_audit(records: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """User-type values other than the known roles, with the known role they
    equal once case and accents are ignored (NULL if none)."""
    require_columns(records, ["tipo_usuario"], "role_value_audit")
    roles = roles or KNOWN_ROLES
    value = F.col("tipo_usuario")
    folded = F.collate(F.col("valor"), "UNICODE_CI_AI")
    probable = F.lit(None).cast("string")
    for role in reversed(roles):
        probable = F.when(folded == F.lit(role), F.lit(role)).otherwise(probable)
    return (
        records.where(value.isNotNull() & ~value.isin(*roles))
        .groupBy(value.alias("valor"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .withColumn("rol_probable", probable)
        .orderBy(F.desc("filas"), "valor")
    )


def signup_cohort_activity(records: DataFrame) -> DataFrame:
    """Distinct people (id, role) of each sign-up month active in each event month."""
    cols = ["id_estudiante", "tipo_usuario", "fecha_registro", "timestamp"]
    require_columns(records, cols, "signup_cohort_activity")
    rows = records.where(F.col("id_estudiante").isNotNull() & F.col("tipo_usuario").isNotNull()
                         & F.col("fecha_registro").isNotNull() & F.col("timestamp").isNotNull())
    months = (F.year("timestamp") * 12 + F.month("timestamp")) - (F.year("fecha_registro") * 12 + F.month("fecha_registro"))
    return (
        rows.select(
            month_label("fecha_registro").alias("cohorte"),
            month_label("timestamp").alias("mes"),
            months.cast("int").alias("meses_desde"),
            "id_estudiante",
            "tipo_usuario",
        )
        .distinct()
        .groupBy("cohorte", "mes", "meses_desde")
        .agg(F.count(F.lit(1)).alias("personas"))
        .orderBy("cohorte", "mes")
    )


def people_directory(records: DataFrame) -> DataFrame:
    """The latest known name, e-mail, phone and address of every person.

    A person is a student id with a user type. Each of the four comes on its
    own from the person's latest row that has it (neither NULL nor empty), so a
    later gap never hides an earlier value.

    Details and rows are aggregated apart. A maximum is the same with a record's
    copies as without, so Spark drops the removal of copies below it, and each
    task's rows are combined before any text is shuffled. Only the count needs
    every record once, and for that the ids will do.
    """
    require_columns(records, [*PROFILE_COLUMNS, "record_id", "loaded_at", "id_estudiante", "tipo_usuario"], "people_directory")
    person = ["id_estudiante", "tipo_usuario"]
    known = records.where(F.col("id_estudiante").isNotNull() & F.col("tipo_usuario").isNotNull())
    latest = [F.max(F.when(F.col(c) != "", F.struct("loaded_at", "record_id", c)))[c].alias(c) for c in PROFILE_COLUMNS]
    details = known.groupBy(*person).agg(*latest, F.max("loaded_at").alias("ultima_llegada"))
    rows = known.select(*person, "record_id").distinct().groupBy(*person).agg(F.count(F.lit(1)).alias("registros"))
    return details.join(rows, person)
