"""Toxicity of text whose insults may be disguised.

A disguised word is read as the output of a noisy channel: letters were
replaced by look-alikes (``1d10t``), spaced out (``i d i o t``) or repeated
(``idiooot``). Every way to undo that is a path through a lattice of letters;
the Viterbi algorithm finds the path that a character language model, counted
over all documents, and the channel's own costs make likeliest. The restored
text is then scored by a linear classifier over words and word beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.llm import linear
from aulametrics.llm.words import hash_ranges, ragged, text_bytes, word_starts, word_weights

SAMPLE_ROWS = 8_000

#: Letters that a character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
BORDER, OTHER = 0, 27  # codes beside 1 to 26: what is no letter, and letters beyond a to z
CODES = 28

#: What may be disguised: single characters apart, a look-alike next to letters, a character three times or more.
SPACED = r"(?<![^\W_])[a-z0-9@$!|](?:[ .*_-][a-z0-9@$!|]){2,}(?![^\W_])"
REPLACED = r"(?<![^\s\"'(])(?=[a-z0-9@$!|+]*[a-z])(?=[a-z]*[0-9@$!|+]+[a-z0-9])[a-z0-9@$!|+]{3,}"
STRETCHED = r"(?<![^\W_])[a-z]*([a-z])\1\1[a-z]*(?![^\W_])"
DISGUISED = re.compile(f"{SPACED}|{REPLACED}|{STRETCHED}", re.IGNORECASE)
PARTS = re.compile(r"([ .*_-])|(.)\2*", re.IGNORECASE)

REPLACE_COST, DROP_COST, DOUBLE_COST = 1.0, 0.2, 0.5


def character_codes(data: np.ndarray) -> np.ndarray:
    """A code per character of UTF-8 bytes: letters in either case, borders, other letters."""
    table = np.zeros(256, dtype=np.int64)
    for k, letter in enumerate(LETTERS, 1):
        table[[ord(letter), ord(letter.upper())]] = k
    table[0xC0:] = OTHER
    return table[data[(data & 0xC0) != 0x80]]  # without the bytes that continue a character


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character after the two before it, by code, from all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES**3, dtype=np.int64)
        for batch in batches:
            codes = character_codes(text_bytes(batch.column("text"))[0])
            total += np.bincount((codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:], minlength=CODES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"code": seen, "n": total[seen]})

    counts = np.full(CODES**3, 0.1)
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "code long, n long")
    for code, n in counted.groupBy("code").agg(F.sum("n")).collect():  # at most CODES cubed rows
        counts[code] += n
    counts = counts.reshape(CODES, CODES, CODES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Undoes disguises in texts, given a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.decode = lru_cache(maxsize=100_000)(self.decode)

    def __call__(self, text: str) -> str:
        return DISGUISED.sub(lambda found: self.decode(found[0].lower()), text)

    @staticmethod
    def lattice(word: str) -> Iterator[list[tuple[str, float]]]:
        """For each part of the word, what it may stand for and what that costs."""
        for part in PARTS.finditer(word):
            if part[1]:
                yield [("", DROP_COST), (" ", 0.0)]
                continue
            char, times = part[2], len(part[0])
            letters = [(char, 0.0)] if char in LETTERS else [(x, REPLACE_COST) for x in LOOKALIKES.get(char, "")]
            if not letters:
                yield [(part[0], 0.0)]
            elif times == 1:
                yield letters
            else:
                yield [(x * n, cost + DOUBLE_COST * (n - 1)) for x, cost in letters for n in (1, 2)]

    def decode(self, word: str) -> str:
        """The likeliest letters behind ``word``."""
        paths = {(BORDER, BORDER): (0.0, "")}
        for options in [*self.lattice(word), [(" ", 0.0)]]:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, so_far) in paths.items():
                for letters, price in options:
                    x, y, total = a, b, cost + price
                    for letter in letters:
                        code = LETTERS.find(letter) + 1
                        total -= self.model[x][y][code]
                        x, y = y, code
                    if (x, y) not in reached or total < reached[x, y][0]:
                        reached[x, y] = (total, so_far + letters)
            paths = reached
        return min(paths.values())[1].strip()


def word_beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every word and of every word's first 4, 5 and 6 bytes, once per text."""
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds)
    lengths = np.diff(np.append(starts, len(data)))
    rows = np.searchsorted(bounds, starts, side="right") - 1
    weights = word_weights(lower=True, signs=False)
    hashes = [hash_ranges(data, starts, weights)]
    for size in (4, 5, 6):
        short = np.minimum(lengths, size)
        hashes.append(hash_ranges(data[ragged(starts, short)], np.cumsum(short) - short, weights) + np.uint64(size << 50))
    return linear.once(np.tile(rows, len(hashes)), np.concatenate(hashes))


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(``doc_id``, ``score``): the probability that ``toxic`` is 1, for every document.

    Learns labels from at most ``sample_rows`` labelled documents whose
    ``doc_id`` passes ``may_learn``; the character model needs no labels and
    reads all texts. A null text is empty; an empty text has no toxic word and
    gets the score that follows from that.
    """
    may_learn = F.lit(True) if may_learn is None else may_learn
    model = docs.sparkSession.sparkContext.broadcast(character_model(docs))
    own: list[Restorer] = []  # one per Python worker, made on first use

    def restored(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not own:
            own.append(Restorer(model.value))
        return word_beginnings(pa.array([own[0](x) if x else "" for x in texts.to_pylist()], pa.string()))

    fitted = linear.fit(linear.labelled_sample(docs, labels, "toxic", may_learn, sample_rows), restored)
    return linear.score(docs, fitted, restored)
