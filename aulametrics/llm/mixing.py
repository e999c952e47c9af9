"""Mix sources to target weights by pivotal dependent rounding.

A source's documents should be copied ``target / size`` times on average,
which is rarely whole. Everyone gets the whole part; the fraction is settled
by pivotal rounding. Two documents meet, each holding a mass of words between
none and its size, and mass moves at random from one to the other until one of
them is empty or full. That one is decided, the other meets the next document.
No step changes the source's total or anyone's expected copies, so every
source comes within one document of its target.

The meetings form a reduction tree: documents meet in groups of ``GROUP``, one
undecided document remains of each, and those meet in the next level's groups.
Decisions then flow back down by a join on the group. All of it is built-in
Spark expressions, and chance comes from hashes, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.llm.quality_rules import words_of
from aulametrics.session import settle

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
GROUP = 64


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: its documents, ``source_size`` and ``target``.

    Sources in code-point order, null last, have the weights in turn. They
    divide ``share`` times the size of the whole; a source's target stops at
    ``MOST_COPIES`` times its own size, and what it leaves is divided among
    the others by weight until none is above.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    # The window ranks one row per source, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    sources = settle(sources.withColumn("weight", weight), "mix-sources")
    limit = MOST_COPIES * F.col("source_size")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:  # each pass caps at least one source more, or is the last
        full = limit <= F.lit(level) * F.col("weight")
        n, taken, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not free:
            break
        level, capped = (wanted - (taken or 0)) / free, n
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))


def chance(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") / F.lit(float(2**53))


def meet(documents: Column) -> Column:
    """Pivotal rounding over an array of (key, size, mass): a struct of the
    document left ``open`` and the array ``decided`` of (key, full)."""
    nobody = F.struct(F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("size"), F.lit(0.0).alias("mass"))
    start = F.struct(nobody.alias("open"), F.expr("cast(array() as array<struct<key: bigint, full: boolean>>)").alias("decided"))

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        give = F.least(old["mass"], new["size"] - new["mass"])
        take = F.least(new["mass"], old["size"] - old["mass"])
        # Giving with odds take : give leaves both expectations as they were.
        gives = chance(old["key"], new["key"]) * (give + take) < take
        moved = F.when(gives, give).otherwise(-take)
        old_mass, new_mass = old["mass"] - moved, new["mass"] + moved
        old_done = F.when(gives, old["mass"] <= new["size"] - new["mass"]).otherwise(new["mass"] > old["size"] - old["mass"])
        open_ = F.struct(
            F.when(old_done, new["key"]).otherwise(old["key"]).alias("key"),
            F.when(old_done, new["size"]).otherwise(old["size"]).alias("size"),
            F.when(old_done, new_mass).otherwise(old_mass).alias("mass"),
        )
        done = F.struct(F.when(old_done, old["key"]).otherwise(new["key"]).alias("key"),
                        F.when(old_done, ~gives).otherwise(gives).alias("full"))
        return F.struct(open_.alias("open"), F.concat(state["decided"], F.array(done)).alias("decided"))

    return F.aggregate(documents, start, step)


def decide(open_: DataFrame) -> DataFrame:
    """(``key``, ``full``) for every row of (``source``, ``key``, ``size``, ``mass``, ``groups``).

    ``groups`` is how many groups the row's source has at this level. The
    recursion is as deep as the logarithm of the largest source.
    """
    group = F.pmod(F.xxhash64("key", "groups"), F.col("groups"))
    met = open_.groupBy("source", "groups", group.alias("group")).agg(
        meet(F.array_sort(F.collect_list(F.struct("key", "size", "mass")))).alias("met"))
    met = settle(met, "mix-groups")
    decided = met.select(F.explode("met.decided").alias("d")).select("d.key", "d.full").where("key != 0")
    left = met.select("source", "met.open.*", "groups")
    last = left.where("groups = 1").select("key", (chance(F.col("key")) * F.col("size") < F.col("mass")).alias("full"))
    above = left.where("groups > 1").withColumn("groups", F.ceil(F.col("groups") / GROUP))
    if above.isEmpty():
        return decided.unionByName(last)
    return decided.unionByName(last).unionByName(decide(above))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id``, ``key`` (a hash of id and text), ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``copies``. A null text
    has size 0 and is never copied. Rows equal in id, text and source are
    settled together: all get the same number of copies.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = settle(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), document_key().alias("key"),
        F.size(words_of(text)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sized, weights, share).select("source", "documents", "source_size", "target")
    planned = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = settle(planned.withColumn("whole", F.floor(rate)).withColumn("rest", rate - F.floor(rate)), "mix-plan")
    rows = planned.where("size > 0 and rest > 0").groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("rest")).alias("mass"),
        F.ceil(F.max("documents") / GROUP).alias("groups"))
    return planned.join(decide(rows), "key", "left").select(
        "doc_id", "key", "size", "source_size", "target",
        (F.col("whole") + F.coalesce(F.col("full"), F.lit(False)).cast("int")).alias("copies"))


def document_key() -> Column:
    """A hash that stands for a document's id, source and text."""
    return F.xxhash64(F.col("doc_id").cast("string"), F.lit("/"), F.col("source").cast("string"), F.lit("/"), "text")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    copies = mix(docs, weights, share).groupBy(F.col("key").alias("_key")).agg(F.max("copies").alias("_copies"))
    taken = docs.select(F.struct("*").alias("row"), document_key().alias("_key")).join(copies, "_key")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select("row.*")
