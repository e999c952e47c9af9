"""The corpus operators applied to the tables of a folder.

Each job takes (spark, tables_dir), reads ``documents`` whole and returns one
row per document, or one per match where it says so.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.llm import decontamination, language_model, mixing, near_duplicates, personal_data, quality_classifier
from aulametrics.llm import quality_rules, repeated_lines, sharding, token_files, toxicity
from aulametrics.session import new_work_dir

LIKELY = 0.7
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is held out from learning: one part in ``parts`` by a checksum of its id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % parts == part, F.lit(False))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is toxic, with disguised words restored first."""
    held_out = _held_out(3, 1)
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return _scored(toxicity.score_toxicity(docs, labels, ~held_out), held_out)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    taken = mixing.mix(_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the token files written for the corpus."""
    files = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), new_work_dir(spark, "tokens"),
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_files.read_token_files(files)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot; shards differ by one row at most."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers and accounts in each text."""
    return personal_data.personal_data(_table(spark, tables_dir, "documents"))


def document_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each text and whether rules weighed by their reliability keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, one row per pair."""
    return decontamination.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is of good quality, learned from labelled documents."""
    held_out = _held_out(4, 2)
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return _scored(quality_classifier.score_quality(docs, labels, ~held_out), held_out)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of each text under a model of the corpus, beside plain word frequencies."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"), _held_out(5, 1))


def lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each text has and loses because many documents share them, and a checksum of the rest."""
    return repeated_lines.without_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
