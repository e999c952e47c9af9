"""Turn a table of documents into token files for training a language model.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and
works on all that the step before it kept; all but the last return the columns
of ``documents``. ``run`` applies them, writing each result as a table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aulametrics.llm.decontamination import without_items
from aulametrics.llm.mixing import mixed
from aulametrics.llm.near_duplicates import without_near_duplicates
from aulametrics.llm.quality_rules import keep_good
from aulametrics.llm.token_files import read_token_files, write_token_files
from aulametrics.session import new_work_dir, settle


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the weighed quality rules reject."""
    return keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def documents_without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    return mixed(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files, and return where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("benchmark decontamination", documents_without_benchmark),
    ("source mix", mixed_sources),
    ("token files", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the folder's ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
