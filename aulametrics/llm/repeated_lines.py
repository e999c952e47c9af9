"""Remove lines that many documents share, such as menus, notices and footers.

Lines are compared by a key: without white space around them and with A to Z in
lower case. Every document reports the hash of each of its keys once, so a hash
is counted once per document; sums are formed before anything is shuffled. Lines
whose hash is in too many documents are found by a join, their positions come
back to their document, and the text is put together from what lies between them.

Hashes have 64 bits: among 10^12 lines and 10^9 shared keys, about 50 lines would
be taken for another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.session import settle

LEAST_DOCUMENTS = 10
BLANK = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_hashes(text: Column) -> Column:
    """The hash of every line's key in order, null for an empty key."""
    lines = F.split(F.translate(text, CAPITALS, CAPITALS.lower()), "\n")
    return F.transform(lines, lambda line: F.when(F.btrim(line, F.lit(BLANK)) != "", F.xxhash64(F.btrim(line, F.lit(BLANK)))))


def between(lines: Column, dropped: Column) -> Column:
    """The lines at positions other than ``dropped``, which are sorted and count from 0."""
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda k: F.slice(
        lines, F.get(edges, k) + 2, F.get(edges, k + 1) - F.get(edges, k) - 1)))


def without_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Drop every line whose key is found in ``least_documents`` documents or more.

    Returns ``row`` (all columns as they came, whatever their names), ``kept``
    (the other lines joined by line feeds), ``n_lines`` and ``n_dropped``. A row is
    a document, also one that repeats another. Null and empty texts have one empty
    line; a line without a key is never dropped, and a text that loses every line
    becomes empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows that are equal in both keys have the same text, and so lose the same lines.
    keys = [F.xxhash64(F.col("doc_id").cast("string"), text).alias("key"), F.hash(text).alias("key_2")]
    hashed = settle(docs.select(*keys, line_hashes(text).alias("hashes")), "line-hashes")
    documents = hashed.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
    shared = settle(documents.groupBy("hash").count().where(F.col("count") >= least_documents).select("hash"), "shared-lines")
    lines = hashed.select("key", "key_2", F.posexplode("hashes").alias("position", "hash"))
    dropped = lines.join(shared, "hash").groupBy("key", "key_2").agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), *keys).join(dropped, ["key", "key_2"], "left")
    lines = F.split("text", "\n")
    return rows.select(
        "row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(between(lines, F.col("dropped")), "\n")).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"), F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))
