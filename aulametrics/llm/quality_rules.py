"""Document quality from rules that vote, weighed by how reliable they prove.

Each rule looks at one measure of a text and votes for it, against it, or
abstains. No document is dropped because one rule objects: expectation
maximisation over the votes of all documents estimates how often each rule
votes each way on good and on bad texts, and a document is kept if the
posterior probability that it is good is at least one half.

Everything runs as built-in Spark expressions. The fit reads only how often
each combination of votes occurs, at most 3 to the power of the rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.session import settle

WORD_GAPS = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SEPARATORS = ("|", "-", "*", "/", ">", "#", "~", "=", "\u2022", "\u00b7")
WINDOW = 5
SHORTEST_WORDS = 10
MOST_REPEATED = 0.2

#: Name, measure, from where on it votes for a text, from where on against it.
#: A measure between the two makes the rule abstain.
RULES: dict[str, tuple[str, float, float]] = {
    "length": ("n_words", 40, SHORTEST_WORDS),
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "signs": ("n_signs / word_chars", 0.06, 0.09),
    "separators": ("n_separators / n_words", 0.03, 0.1),
    "exclamations": ("n_exclamations / n_words", 0.03, 0.15),
    "capitals": ("n_capitals / word_chars", 0.15, 0.4),
    "lines": ("n_dup_lines / n_lines", 0.05, 0.3),
    "repeats": ("n_repeat_words / n_words", 0.05, MOST_REPEATED),
    "long_words": ("word_chars / n_words", 12, 20),
}

#: What is assumed of each rule before any vote is counted: the shares of votes
#: against, abstentions and votes for, on bad and on good texts.
#: A bad text is mostly bad in one way, so the other rules vote for it.
ASSUMED = ((0.25, 0.1, 0.65), (0.01, 0.09, 0.9))
ASSUMED_GOOD = 0.8
ASSUMED_WEIGHT = 0.1  # as a share of all documents
ROUNDS = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where a lambda reads it often."""
    return F.get(F.transform(F.array(value), body), 0)


def count_chars(text: Column, chars: str) -> Column:
    """How often any of these characters occurs."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def words_of(text: Column) -> Column:
    """The runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.array_remove(F.split(F.translate(text, WORD_GAPS, " " * len(WORD_GAPS)), " "), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that occurs at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(order: Column) -> Column:
            same = lambda s, k: (s["h"] == F.get(order, k - 1)["h"]) | (s["h"] == F.get(order, k + 1)["h"])
            return F.array_sort(F.transform(F.filter(order, same), lambda s: s["i"]))

        def spread(places: Column) -> Column:
            steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

        return let(let(placed, twins), spread)

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
        return F.when(F.size(w) < WINDOW, F.lit(0).cast("long")).otherwise(let(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)),
        ))

    return let(words, count)


def measures(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns ``carry`` as one struct ``row``, and the measures of each text.

    A null text has no words and no lines.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.translate(x, WORD_GAPS + " ", "")) > 0)
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), text.alias("_text"))
        .select("row", "_text", words_of(F.col("_text")).alias("_words"), lines.alias("_lines"))
        .select(
            "row",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate("_text", WORD_GAPS + " ", "")).cast("long").alias("word_chars"),
            count_chars(F.col("_text"), SYMBOLS).alias("n_symbols"),
            count_chars(F.col("_text"), SIGNS).alias("n_signs"),
            F.size(F.filter("_words", lambda w: w.isin(*SEPARATORS))).cast("long").alias("n_separators"),
            count_chars(F.col("_text"), "!").alias("n_exclamations"),
            count_chars(F.col("_text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("_words")).alias("n_repeat_words"),
        )
    )


def vote(rule: str) -> Column:
    """1 for the text, -1 against it, 0 for an abstention."""
    measure, good, bad = RULES[rule]
    part, _, whole = measure.partition(" / ")
    value = F.try_divide(F.col(part), F.col(whole)) if whole else F.col(part)
    if good > bad:
        return F.when(value >= good, 1).when(value < bad, -1).otherwise(0)
    return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)


def fit(votes: dict[tuple[int, ...], int]) -> tuple[float, list[list[list[float]]]]:
    """Expectation maximisation over vote combinations and their counts.

    Returns the share of good texts and, per rule, the probabilities of a vote
    against, an abstention and a vote for, on bad and on good texts.
    """
    total = sum(votes.values())
    good, chances = ASSUMED_GOOD, [[list(side) for side in ASSUMED] for _ in RULES]
    weight = ASSUMED_WEIGHT * max(total, 1)
    for _ in range(ROUNDS):
        sums = [[[weight * p for p in side] for side in ASSUMED] for _ in RULES]
        good_sum = weight * ASSUMED_GOOD
        for combination, count in votes.items():
            odds = math.log(good / (1 - good)) + sum(
                math.log(c[1][v + 1] / c[0][v + 1]) for c, v in zip(chances, combination))
            share = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            good_sum += count * share
            for rule, v in enumerate(combination):
                sums[rule][1][v + 1] += count * share
                sums[rule][0][v + 1] += count * (1 - share)
        good = good_sum / (total + weight)
        chances = [[[x / sum(side) for x in side] for side in rule] for rule in sums]
    return good, chances


def judge(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The measures of every document with ``base_failed``, the posterior
    probability ``quality`` and the verdict ``kept``; ``row`` holds ``carry``.

    Texts under ten words, or with over a fifth of their words in repeated
    windows, fail outright.
    """
    measured = settle(measures(docs, carry).withColumns({f"vote_{r}": vote(r).cast("int") for r in RULES}), "quality-votes")
    names = [f"vote_{r}" for r in RULES]
    good, chances = fit({tuple(x[:-1]): x[-1] for x in measured.groupBy(names).count().collect()})
    odds = F.lit(math.log(good / (1 - good)))
    for name, (on_bad, on_good) in zip(names, chances):
        against, none, towards = (math.log(g / b) for b, g in zip(on_bad, on_good))
        odds += F.when(F.col(name) < 0, against).when(F.col(name) > 0, towards).otherwise(none)
    failed = (F.col("n_words") < SHORTEST_WORDS) | (100 * F.col("n_repeat_words") > 100 * MOST_REPEATED * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(docs, docs.columns).where("kept").select("row.*")
