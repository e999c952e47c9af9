"""Group the spelling variants of words by a dictionary of pairs of trie nodes.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. A forward trie has a node for every beginning of a word, a reversed trie
one for every ending. So a word with the letter at place i skipped is the pair of
the nodes on both sides of i, and a whole word is such a pair at each of its
places. Words that share a pair with a letter skipped in both differ by a
replacement; where only one skips a letter, it has one more. Equal pairs of numbers
give exactly the near words, without comparing words.

A node's number is a 64-bit hash of the letters on its path, so nodes are numbered
where their words are, without a table of all nodes. The words of one pair differ
in one letter, so there are never more than letters in ``LETTERS``, however many
words there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.llm.words import in_pieces, mix, ragged
from aulametrics.session import settle

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 7, 2
DOMINANT = 10  # times as many occurrences make a near word the usual form
_BASE = np.uint64(0x9E3779B97F4A7C15)
PAIRS = "id long, n long, start long, end long, skips boolean, first boolean"


def counted_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``n``) of the words that are long and frequent enough, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found: Counter[str] = Counter()
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                found.update(long_words((text or b"").lower().decode()))  # of bytes, this changes A to Z alone
            yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    long_words = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}").findall
    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def path_numbers(letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the node that each beginning of each word leads to, the empty one first."""
    counts = np.diff(bounds)
    powers = np.multiply.accumulate(np.full(int(counts.max(initial=1)), _BASE))
    place = np.arange(len(letters)) - np.repeat(bounds[:-1], counts)
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters.astype(np.uint64) + np.uint64(1)) * powers[place])])
    return mix(summed[ragged(bounds[:-1], counts + 1)] - np.repeat(summed[bounds[:-1]], counts + 1) + np.uint64(1))


def node_pairs(words: DataFrame) -> DataFrame:
    """The pairs (``start``, ``end``) of trie nodes of every word (``id``, ``word``, ``n``).

    With ``skips`` the letter between the two is left out. Leaving out any of
    several equal letters in a row gives the same word: ``first`` marks one.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1 << 18):
            words = batch.column("text").to_pylist()
            letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
            counts = np.array([len(w) for w in words], dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            nodes = np.concatenate([[0], np.cumsum(counts + 1)])
            starts = path_numbers(letters, bounds)
            # The reversed trie: read all letters backwards, and put the nodes back in the order of the words.
            ends = path_numbers(letters[::-1], bounds[-1] - bounds[::-1])[::-1]
            skipped = ragged(nodes[:-1], counts)
            first = np.concatenate([[True], letters[1:] != letters[:-1]])[:len(letters)]
            first[bounds[:-1]] = True
            word = np.concatenate([np.repeat(np.arange(len(words)), counts + 1), np.repeat(np.arange(len(words)), counts)])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(word)), "n": batch.column("n").take(pa.array(word)),
                "start": np.concatenate([starts, starts[skipped]]).view(np.int64), "end": np.concatenate([ends, ends[skipped + 1]]).view(np.int64),
                "skips": np.arange(len(word)) >= len(starts), "first": np.concatenate([np.ones(len(starts), dtype=bool), first])})

    return words.select("id", "n", F.col("word").alias("text")).mapInArrow(pairs, PAIRS)


def near_words(words: DataFrame) -> DataFrame:
    """For each ``id`` with a near word: their number ``n_near``, and the most frequent as ``form_n`` and ``form``."""

    def near(one: Column, other: Column) -> Column:
        replaced = one["skips"] & other["skips"] & (one["id"] != other["id"])
        return replaced | (one["skips"] != other["skips"]) & one["first"] & other["first"]

    # Most pairs belong to one word; counting them first keeps those out of the lists.
    counted = node_pairs(words).withColumn("held", F.count("*").over(Window.partitionBy("start", "end"))).where("held > 1")
    shared = counted.groupBy("start", "end").agg(F.collect_list(F.struct("id", "n", "skips", "first")).alias("members"))
    each = shared.select(F.explode("members").alias("one"), "members")
    found = each.select(F.col("one.id").alias("id"), F.transform(
        F.filter("members", lambda other: near(F.col("one"), other)), lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("id"))).alias("near"))
    best = found.where(F.size("near") > 0).groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best"))
    return best.select("id", "n_near", F.col("best.n").alias("form_n"), (-F.col("best.id")).alias("form"))


def roots(forms: DataFrame, most: int) -> DataFrame:
    """(``id``, ``root``): where the chain of forms (``id``, ``form``) that starts at each word ends.

    A form is ``DOMINANT`` times as frequent as its word, so a chain is no longer
    than the logarithm of the highest count ``most``; each join doubles what is followed.
    """
    chain = forms.select("id", F.col("form").alias("root"))
    longest = max(1, math.ceil(math.log(max(most, 2), DOMINANT)))
    for _ in range(math.ceil(math.log2(longest + 1))):
        ahead = chain.select(F.col("id").alias("root"), F.col("root").alias("next"))
        chain = settle(chain.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
    return chain


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The usual form of every word of the documents, and the root that its forms lead to.

    Words are runs of ``LETTERS`` with A to Z in lower case, of ``LEAST_LETTERS``
    letters or more, that occur ``LEAST_COUNT`` times or more in all. Returns one
    row per word: ``word``; ``form``, its most frequent near word (at a tie the
    first by code point) if that is ``DOMINANT`` times as frequent, else null;
    ``root``, the last of the forms that follow from there, or the word itself;
    ``n``, its occurrences; ``n_near``, its near words; ``form_n``, the form's
    occurrences. Null and empty texts have no words, repeated rows count again,
    and without words the result is empty. Only ``text`` is read.
    """
    # Sorted words get rising numbers, so the smaller number is the first by code point.
    ordered = counted_words(docs).orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n")
    words = settle(ordered, "words")
    near = settle(near_words(words), "near-words")
    forms = settle(near.join(words.select("id", "n"), "id").where(F.col("form_n") >= DOMINANT * F.col("n")).select("id", "form", "form_n"), "forms")
    chain = roots(forms, words.agg(F.max("n")).first()[0] or 0)
    names = words.select(F.col("id").alias("other"), F.col("word").alias("name"))
    forms = forms.join(chain, "id")
    forms = forms.join(names.withColumnsRenamed({"other": "form", "name": "form_word"}), "form")
    forms = forms.join(names.withColumnsRenamed({"other": "root", "name": "root_word"}), "root")
    return words.join(near.select("id", "n_near"), "id", "left").join(forms.select("id", "form_word", "root_word", "form_n"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
