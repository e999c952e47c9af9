"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which each word equals the one ``period`` words
before it, that no neighbouring word continues, and that holds its smallest
period at least ``LEAST_TIMES`` times. Boilerplate, broken crawls and looping
generators leave such runs; collapsing one keeps its first period alone.

Periods below ``SHORT`` are found by comparing each word with the one that far
ahead. Longer ones are sought at scales of 8, 16, 32 words and so on, each for
the periods from its own size to the next. At scale s every stretch of 2 s words
has a hash, and the least hash of each s neighbours is its minimizer. Inside a
run the windows repeat at the distance of the period, and so do their minimizers,
while no stretch of 2 s words recurs any sooner. So two equal minimizers, one
after the other, tell period and place, and comparing words from there on gives
the run's exact ends. The work grows with n log n for a text of n words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.words import in_pieces, mix, ragged, word_hashes

LEAST_TIMES, LEAST_WORDS = 4, 6
SHORT = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def least_length(period: np.ndarray | int) -> np.ndarray:
    """The number of words from which a stretch of this period is a run."""
    return np.maximum(LEAST_WORDS, LEAST_TIMES * period)


def over_windows(choose: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``choose`` (minimum or maximum) of every ``size`` neighbours; ``size`` is a power of two."""
    width = 1
    while width < size and len(values):
        values = choose(values[:-width], values[width:])
        width *= 2
    return values


def stretch_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every stretch of ``size`` words; ``size`` is a power of two."""
    return over_windows(lambda left, right: mix(left * _BASE + right), mix(words.astype(np.uint64)), size)


def lag_scan(words: np.ndarray, period: int) -> np.ndarray:
    """(start, end, period) of every longest stretch whose words equal those ``period`` words on."""
    equal = np.concatenate([[False], words[:-period] == words[period:], [False]]).astype(np.int8)
    change = np.diff(equal)
    start, end = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
    return np.stack([start, end, np.full(len(start), period)], axis=1)


def equal_ahead(one: np.ndarray, other: np.ndarray, step: int) -> int:
    """How many items from the first on are equal in both."""
    n = min(len(one), len(other))
    for at in range(0, n, step):
        differ = np.flatnonzero(one[at: min(at + step, n)] != other[at: min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
    return n


def minimizer_scan(words: np.ndarray, scale: int) -> np.ndarray:
    """As ``lag_scan``, for every period from ``scale`` to twice that of which a run holds four or more."""
    hashes = stretch_hashes(words, 2 * scale)
    if len(hashes) < scale:
        return np.zeros((0, 3), dtype=np.int64)
    edge = np.zeros(scale - 1, dtype=np.uint64)
    least = np.concatenate([edge, over_windows(np.minimum, hashes, scale), edge])
    at = np.flatnonzero(over_windows(np.maximum, least, scale) == hashes)
    at = at[np.argsort(hashes[at], kind="stable")]
    start, period = at[:-1], np.diff(at)
    seeds = (hashes[at[1:]] == hashes[start]) & (period >= scale) & (period < 2 * scale)
    start, period = start[seeds], period[seeds]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Each seed proves 2 * scale equal words; seeds that touch belong to one stretch.
    fresh = np.concatenate([[True], (np.diff(period) != 0) | (np.diff(start) > 2 * scale)])[:len(start)]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(start)) - 1
    found = []
    for a, b, p in zip(start[first].tolist(), (start[last] + 2 * scale).tolist() if len(first) else [], period[first].tolist()):
        b += equal_ahead(words[b:], words[b + p:], 4 * scale)
        a -= equal_ahead(words[:a][::-1], words[p: a + p][::-1], 4 * scale)
        found.append((a, b, p))
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(text, start, length, period) of every run, by text, start and period.

    ``words`` are hashes of the words of all texts, ``bounds`` where each text
    begins and ends. A word that occurs nowhere else stands between two texts,
    so that all can be searched as one sequence.
    """
    codes, values = pd.factorize(words)
    counts = np.diff(bounds)
    found = [np.zeros((0, 4), dtype=np.int64)]

    def search(scan: Callable, size: int, shortest: int) -> None:
        texts = np.flatnonzero(counts >= shortest)
        if not len(texts):
            return
        offsets = np.concatenate([[0], np.cumsum(counts[texts] + 1)])
        sequence = np.empty(offsets[-1], dtype=np.int64)
        sequence[offsets[1:] - 1] = len(values) + np.arange(len(texts))
        sequence[ragged(offsets[:-1], counts[texts])] = codes[ragged(bounds[texts], counts[texts])]
        start, end, period = scan(sequence, size).T
        length = end - start + period
        start, length, period = (x[length >= least_length(period)] for x in (start, length, period))
        text = np.searchsorted(offsets, start, side="right") - 1
        found.append(np.stack([texts[text], start - offsets[text], length, period], axis=1))

    for period in range(1, SHORT):
        search(lag_scan, period, int(least_length(period)))
    scale = SHORT
    while len(counts) and LEAST_TIMES * scale <= counts.max():
        search(minimizer_scan, scale, LEAST_TIMES * scale)
        scale *= 2
    runs = np.concatenate(found)
    # A stretch also repeats at multiples of its smallest period; only that one counts.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :3], axis=0) != 0).any(axis=1)])[:len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapsed(texts: pa.Array, bounds: np.ndarray, runs: np.ndarray) -> list[bytes]:
    """Each text's words joined by one space, without those that lie in a run after its first period."""
    change = np.zeros(bounds[-1] + 1, dtype=np.int64)
    text, start, length, period = runs.T
    np.add.at(change, bounds[text] + start + period, 1)
    np.add.at(change, bounds[text] + start + length, -1)
    kept, shortened = np.cumsum(change) == 0, set(text.tolist())
    found = []
    for k, data in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = (data or b"").split()  # of bytes, this parts at ASCII white space alone
        found.append(b" ".join(compress(words, kept[bounds[k]: bounds[k + 1]].tolist()) if k in shortened else words))
    return found


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    Returns ``doc_id``, ``runs`` (array of ``start``, the number of a run's first
    word from 0, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``. A row is a document, also one that repeats another or has no
    id. A null, empty or blank text has no runs and an empty ``collapsed``.
    Columns other than ``doc_id`` and ``text`` are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            words, bounds = word_hashes(batch.column("text"))
            runs = find_runs(words, bounds)
            items = pa.StructArray.from_arrays([pa.array(x) for x in runs.T[1:]], fields=list(RUN))
            ends = pa.array(np.searchsorted(runs[:, 0], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(ends, items),
                "collapsed": pa.array(collapsed(batch.column("text"), bounds, runs), pa.binary()).cast(pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one that repeats most, and checksums.

    The run with the highest length / period stands in ``start``, ``length``,
    ``period`` and ``exponent_milli`` (that ratio times 1000, rounded down), at a
    tie the first; all four are null without a run. ``runs_sha256`` covers a line
    ``start,length,period`` for every run, ``collapsed_sha256`` the shortened text.
    """
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("top", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
