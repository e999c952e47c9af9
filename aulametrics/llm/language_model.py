"""Text probability under a hierarchical Pitman-Yor language model.

Every context, the word before, is a restaurant: its customers are the words
that followed it, and customers at one table ate the same word. A table is also
one customer of the shared parent restaurant, which knows words without their
context and draws new ones uniformly. Seatings are sampled by Gibbs sweeps,
and a word's probability is its predictive probability averaged over samples.

The vocabulary, and with it the restaurants, grow with the corpus and are never
held in one place. Tokens are dealt into parts by their word, or by the word
before where only that one is rare, and each part seats its own pairs. A part
reports how many tables its pairs take in each restaurant to the part at home
there, which adds them up and answers. Pairs of two common words, which make up
at least ``COMMON`` of all tokens each, would crowd one part and are counted apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.words import in_pieces, mix, word_hashes
from aulametrics.session import settle

COMMON = 1 / 500
KEPT = ~np.uint64(0xFFFF)  # 48 bits tell the words of any corpus apart
END = mix(np.array([0xE0D], dtype=np.uint64))[0] & KEPT  # closes every text, and is the context of its first word
FIXED, ROUGH = 2.0**30, 2.0**12  # exact and sampled logarithms are sent as whole numbers of these fractions, which pack better
PART_TOKENS = 600_000
DISCOUNT, STRENGTH = 0.75, 5.0  # of the context restaurants
TOP_DISCOUNT, TOP_STRENGTH = 0.6, 10.0  # of the parent restaurant
BURN_IN, SAMPLES = 3, 3

TOKEN_COLUMNS = "block long, part long, ids array<long>, data binary"
DEALT_COLUMNS = f"{TOKEN_COLUMNS}, texts binary"  # which texts tokens are from; seating does without
REPORT_COLUMNS = "home int, part long, data binary"
SCORE_COLUMNS = "doc_id long, held_out boolean, n_tokens long, n_known long, base_log double, score double"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value: their lengths, then their bytes. Of each array
    come all first bytes, then all second ones and so on, which pack better."""
    lengths = np.array([len(arrays), *[a.nbytes for a in arrays]], dtype=np.int64)
    planes = [np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays]
    return zstandard.compress(lengths.tobytes() + b"".join(planes), 3)


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    lengths = np.frombuffer(data, dtype=np.int64, count=len(kinds) + 1)[1:]
    at = np.cumsum(lengths) - lengths + 8 * (len(kinds) + 1)
    planes = (np.frombuffer(data, dtype=np.uint8, count=n, offset=a).reshape(np.dtype(k).itemsize, -1) for a, n, k in zip(at, lengths, kinds))
    return [p.T.copy().view(k).ravel() for p, k in zip(planes, kinds)]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's word hashes in lower case with ``END`` after them, and each token's text."""
    words, bounds = word_hashes(texts, lower=True)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)
    ends = bounds[1:] + np.arange(len(texts))
    every = np.full(len(text), END, dtype=np.uint64)
    every[np.delete(np.arange(len(text)), ends)] = words & KEPT
    return every, text


def short(words: np.ndarray) -> np.ndarray:
    """The six bytes of each hash that are kept."""
    return words.view(np.uint8).reshape(-1, 8)[:, 2:].ravel()


def whole(data: np.ndarray) -> np.ndarray:
    """Hashes from their six bytes."""
    words = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    words[:, 2:] = data.reshape(-1, 6)
    return words.view(np.uint64).ravel()


@dataclass
class Vocabulary:
    """The common words by sorted hash; a word's number is its place, and others have the number ``len(words)``."""

    words: np.ndarray

    def number(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))


def common_words(docs: DataFrame) -> tuple[Vocabulary, int]:
    """The common words, ``END`` among them, and the number of tokens, over the documents to learn from.

    A piece of a batch reports words that make up half of ``COMMON`` of it, so every
    common word is found, and at most 2 / ``COMMON`` words are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            learned = pa.array(~batch.column("held_out").to_numpy(zero_copy_only=False))
            codes, words = pd.factorize(tokens(batch.column("text").filter(learned))[0])
            n = np.bincount(codes, minlength=len(words))
            often = n >= COMMON / 2 * len(codes)
            yield pa.RecordBatch.from_pydict({"word": words[often].view(np.int64), "n": n[often], "total": np.where(np.arange(often.sum()) == 0, len(codes), 0)})

    counted = settle(docs.mapInArrow(count, "word long, n long, total long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "common-words")
    total = counted.agg(F.sum("total")).first()[0] or 0
    words = counted.where(F.col("n") >= COMMON / 2 * total).select("word").toArrow()["word"].to_numpy().view(np.uint64)
    return Vocabulary(np.union1d(words, [END])), total


def home(words: np.ndarray, parts: int) -> np.ndarray:
    """The part in which a rare word and its restaurant are at home."""
    return (words >> np.uint64(20)) % np.uint64(parts)


def with_before(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Every token's word, the word before it, the numbers of both and its text."""
    words, text = tokens(texts)
    number = vocabulary.number(words)
    first = np.concatenate([[True], text[1:] != text[:-1]])[:len(text)]
    before = np.where(first, END, np.roll(words, 1))
    return words, before, number, np.where(first, vocabulary.number(np.array([END]))[0], np.roll(number, 1)), text


def deal_tokens(docs: DataFrame, vocabulary: Vocabulary, parts: int) -> DataFrame:
    """Blocks of documents as tokens. Common words stay with their block (``part``
    is -1 less the block), with the number of the word before; tokens with a rare word in
    either place go to the home of the word, or of the one before if only that is rare.

    Dealt tokens take more room than the texts, so they are dealt anew for each use instead of being kept.
    """
    size, number_type = len(vocabulary.words), np.min_scalar_type(parts)  # numpy sorts short numbers much faster

    def sorted_out(piece: pa.RecordBatch, at: int) -> tuple[np.ndarray, ...]:
        """Text and code of the piece's common words; part, word, word before, text and whether it
        is learned from of the dealt tokens. Texts are numbered from ``at``."""
        words, before, number, context, text = with_before(piece.column("text"), vocabulary)
        common = number < size
        dealt = ~common | (context == size)
        learned = ~piece.column("held_out").to_numpy(zero_copy_only=False)[text]
        text = (text + at).astype(np.uint32)
        return (text[common], (context * size + number)[common].astype(np.uint32),
                home(np.where(common, before, words)[dealt], parts).astype(number_type), words[dealt], before[dealt], text[dealt], learned[dealt])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(in_pieces(batches, 16 << 20)):
            block = TaskContext.get().partitionId() << 32 | k
            found, at = [], 0
            for piece in in_pieces(iter([batch]), 1 << 20):  # a block's arrays are large; a piece's are not
                found.append(sorted_out(piece, at))
                at += len(piece)
            common_text, codes, part, words, before, text, learned = (np.concatenate(x) for x in zip(*found))
            del found
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            rows = [(-1 - block, batch.column("doc_id").to_pylist(), pack(held.astype(np.uint8), common_text, codes), None)]
            del common_text, codes
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=number_type))
            for p in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[p]: cuts[p + 1]]
                own = own[np.argsort(words[own], kind="stable")]
                rows.append((int(p), None, pack(short(words[own]), short(before[own]), learned[own]), pack(text[own])))
            part_column, ids, data, texts = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(rows), block), "part": pa.array(part_column, pa.int64()),
                "ids": pa.array(ids, pa.list_(pa.int64())), "data": pa.array(data, pa.binary()), "texts": pa.array(texts, pa.binary())})

    return docs.mapInArrow(deal, DEALT_COLUMNS)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, chance: np.random.Generator) -> np.ndarray:
    """How many tables the customers of each dish take when they sit down one by one.

    ``opening`` is the weight of a new table against a seat at an old one. From
    the 16th on, customers come in groups that grow by a tenth, and the odds
    hold for a group; so the work grows with the logarithm of the counts.
    """
    tables = np.minimum(customers, 1)
    order = np.argsort(-customers, kind="stable")
    sorted_customers, seated = customers[order], 1
    while (n := int(np.searchsorted(-sorted_customers, -seated))) > 0:
        own = order[:n]
        group = np.minimum(max(1, seated // 10) if seated >= 16 else 1, customers[own] - seated)
        odds = opening[own] / (opening[own] + seated - discount * tables[own])
        tables[own] += chance.binomial(group, np.clip(odds, 0, 1))
        seated += max(1, seated // 10) if seated >= 16 else 1
    return tables


@dataclass
class Totals:
    """What all parts share: ``followers`` and ``tables`` of the common words'
    restaurants, ``arrivals`` of the common words at the parent restaurant, all its
    customers and tables, and the number of distinct words."""

    followers: np.ndarray
    tables: np.ndarray
    arrivals: np.ndarray
    parent_customers: float
    parent_tables: float
    words: float

    def unseen(self) -> float:
        """The parent probability of a word that was never learned."""
        return (TOP_STRENGTH + TOP_DISCOUNT * self.parent_tables) / (TOP_STRENGTH + self.parent_customers) / (self.words + 1)


@dataclass
class Pairs:
    """Distinct (context, word) pairs with their number of customers.

    A word arrives at the parent once a table here, times ``scale``, and
    ``outside`` times from pairs that are elsewhere.
    """

    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray
    outside: np.ndarray
    scale: np.ndarray

    def arrivals(self, tables: np.ndarray) -> np.ndarray:
        own = np.bincount(self.word, tables, minlength=len(self.scale))
        return np.maximum(self.outside + self.scale * own, 1).astype(np.int64)


def sweeps(pairs: Pairs, opened: np.ndarray, totals: Totals, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Gibbs sweeps over pairs, given the tables ``opened`` in each context; yields the
    tables of each pair, the parent's tables of each word and each word's parent probability."""
    chance = np.random.default_rng(seed)
    arrivals = pairs.arrivals(np.ones(len(pairs.word)))
    for _ in range(BURN_IN + SAMPLES):
        top, spread = TOP_STRENGTH + totals.parent_customers, totals.unseen()
        parent = seat(arrivals, np.full(len(arrivals), spread * top), TOP_DISCOUNT, chance)
        probability = (arrivals - TOP_DISCOUNT * parent) / top + spread
        tables = seat(pairs.customers, (STRENGTH + DISCOUNT * opened[pairs.context]) * probability[pairs.word], DISCOUNT, chance)
        yield tables, parent, probability
        arrivals = pairs.arrivals(tables)


def predict(context: np.ndarray, pair: np.ndarray, word: np.ndarray, pairs: Pairs, followers: np.ndarray, opened: np.ndarray,
            totals: Totals, seed: int) -> np.ndarray:
    """Log10 probability of tokens, averaged over samples.

    ``pair`` is the number of a token's pair or -1, ``word`` its word or -1.
    """
    total = np.zeros(len(context))
    for k, (tables, _, probability) in enumerate(sweeps(pairs, opened, totals, seed)):
        if k >= BURN_IN:
            own = np.append(pairs.customers - DISCOUNT * tables, 0.0)[pair]
            above = np.append(probability, totals.unseen())[word]
            total += (own + (STRENGTH + DISCOUNT * opened[context]) * above) / (STRENGTH + followers[context])
    return np.log10(total / SAMPLES)


class Part:
    """The tokens of one part, with numbers for their words, contexts and pairs."""

    def __init__(self, data: list[bytes], vocabulary: Vocabulary):
        columns = [unpack(x, "u1", "u1", "?") for x in data]
        self.cuts = np.cumsum([0, *[len(c[2]) for c in columns]])
        words, before, self.learned = (np.concatenate([c[k] for c in columns]) for k in range(3))
        del columns
        words, before = whole(words), whole(before)
        self.contexts, self.context = np.unique(before, return_inverse=True)
        self.words, self.word = np.unique(words, return_inverse=True)
        self.context_number, self.word_number = vocabulary.number(self.contexts), vocabulary.number(self.words)
        self.rare_context, self.rare_word = (x == len(vocabulary.words) for x in (self.context_number, self.word_number))
        codes, self.pair = np.unique(self.word * len(self.contexts) + self.context, return_inverse=True)
        self.customers = np.bincount(self.pair[self.learned], minlength=len(codes))
        self.seen = np.bincount(self.word[self.learned], minlength=len(self.words))
        self.pair_word, self.pair_context = np.divmod(codes, len(self.contexts))

    def pairs(self, outside: np.ndarray, scale: np.ndarray) -> tuple[Pairs, np.ndarray]:
        """The learned pairs, and each token's place among them or -1."""
        some = self.customers > 0
        place = np.where(some, np.cumsum(some) - 1, -1)
        return Pairs(self.pair_context[some], self.pair_word[some], self.customers[some], outside, scale), place[self.pair]


def seat_parts(dealt: DataFrame, vocabulary: Vocabulary, start: Totals, parts: int) -> DataFrame:
    """Seat the pairs of every part and report the tables they take.

    A row for each part and ``home`` has the followers and tables of the
    restaurants at home there. ``home`` -1 has sums: distinct rare words, their
    parent tables, all tables, then tables by common context and by common word.
    Words and contexts are dealt evenly, so until all parts have reported, a part
    takes what it sees of a restaurant or a common word times the number of parts.
    """
    size = len(vocabulary.words)

    def run(table: pa.Table) -> pa.Table:
        number = table["part"][0].as_py()
        part = Part(table["data"].to_pylist(), vocabulary)
        pairs, _ = part.pairs(np.zeros(len(part.words)), np.where(part.rare_word, 1, parts))
        n = len(part.contexts)
        opened = np.bincount(pairs.context, np.where(part.rare_word[pairs.word], parts, 1), minlength=n)
        opened = np.where(part.rare_context, opened, np.append(start.tables, 0)[part.context_number])
        for tables, parent, _ in sweeps(pairs, opened, start, number):
            pass
        known = part.rare_word & (part.seen > 0)
        by_context, by_word = np.bincount(pairs.context, tables, minlength=n), np.bincount(pairs.word, tables, minlength=len(part.words))
        sums = [[known.sum(), parent[known].sum(), tables.sum()], *(
            np.bincount(numbers, x, minlength=size + 1)[:size] for numbers, x in ((part.context_number, by_context), (part.word_number, by_word)))]
        homes, followers = home(part.contexts, parts), np.bincount(part.context[part.learned], minlength=n)
        rows = [(-1, pack(np.concatenate(sums).astype(float)))]
        order = np.flatnonzero(part.rare_context)
        order = order[np.argsort(homes[order], kind="stable")]
        cuts = np.searchsorted(homes[order], np.arange(parts + 1, dtype=np.uint64))
        for h in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[h]: cuts[h + 1]]
            rows.append((int(h), pack(short(part.contexts[own]), followers[own].astype(np.uint32), by_context[own].astype(np.uint32))))
        return pa.table({"home": pa.array([x[0] for x in rows], pa.int32()), "part": pa.array([number] * len(rows), pa.int64()), "data": pa.array([x[1] for x in rows], pa.binary())})

    return settle(dealt.where("part >= 0").select("part", "data").groupBy("part").applyInArrow(run, REPORT_COLUMNS), "table-reports")


def reported_sums(reports: DataFrame, size: int) -> np.ndarray:
    """The sums of all parts, see ``seat_parts``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = sum(unpack(x, "f8")[0] for x in batch.column("data").to_pylist())
            yield pa.RecordBatch.from_pydict({"k": np.arange(3 + 2 * size), "n": total + np.zeros(3 + 2 * size)})

    found = dict(reports.where("home = -1").select("data").mapInArrow(add, "k long, n double").groupBy("k").agg(F.sum("n")).collect())
    return np.array([found.get(k, 0.0) for k in range(3 + 2 * size)])


def answers(reports: DataFrame) -> DataFrame:
    """To each part, the followers and tables that its restaurants have in all parts; ``block`` is -1 less the home."""

    def run(table: pa.Table) -> pa.Table:
        columns = [unpack(x, "u1", "u4", "u4") for x in table["data"].to_pylist()]
        cuts = np.cumsum([0, *[len(c[1]) for c in columns]])
        codes = pd.factorize(whole(np.concatenate([c[0] for c in columns])))[0]
        followers, tables = (np.bincount(codes, np.concatenate([c[k] for c in columns])).astype(np.int64)[codes] for k in (1, 2))
        data = [pack(followers[a:b], tables[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"block": -1 - table["home"].to_numpy().astype(np.int64), "part": table["part"], "ids": pa.nulls(len(data), pa.list_(pa.int64())), "data": pa.array(data, pa.binary())})

    return reports.where("home >= 0").groupBy("home").applyInArrow(run, TOKEN_COLUMNS)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every text, learned from documents not ``held_out``.

    Tokens are words in lower case (A to Z) and one end per text; a null text
    is empty and has the end alone. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in a learned text), ``train_tokens``,
    ``base_score`` (word frequencies with half a count added) and ``score``
    (the model's). ``docs`` is read four times and must come from a table or
    another source that gives the same rows each time, and in the same order when a task runs again.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    vocabulary, total = common_words(docs)
    size, parts = len(vocabulary.words), max(1, math.ceil(total / PART_TOKENS))
    dealt = deal_tokens(docs, vocabulary, parts)
    counts = common_counts(docs, vocabulary)
    seen, counts = counts.sum(axis=0), counts[:size]

    # Every word is followed by another or by the end of its text, so it has as many followers as it has places.
    # Before any seating, a common word's restaurant is taken to have a table for half of its customers.
    followers = seen.astype(float)
    reports = seat_parts(dealt, vocabulary, Totals(followers, followers / 2, followers, total / 2, total / 10, total / 20), parts)
    sums = reported_sums(reports, size)
    (rare_words, rare_parent, rare_tables), by_context, by_word = sums[:3], sums[3: 3 + size], sums[3 + size:]

    word, context = np.nonzero(counts.T)
    pairs = Pairs(context, word, counts.T[word, context], by_word, np.ones(size))
    opened = by_context + np.minimum(counts.sum(axis=1), size)
    totals = Totals(followers, opened, followers, rare_tables + len(word), rare_parent + size, rare_words + int((seen > 0).sum()))
    tables, parent = np.zeros(0), np.zeros(0)
    for tables, parent, _ in sweeps(pairs, opened, totals, -1 % 2**32):
        pass
    opened = by_context + np.bincount(context, tables, minlength=size)
    totals = Totals(followers, opened, pairs.arrivals(tables), rare_tables + float(tables.sum()), rare_parent + float(parent.sum()), totals.words)

    every = np.arange(size * size)
    pair = np.full(len(every), -1)
    pair[context * size + word] = np.arange(len(word))
    common_scores = predict(every // size, pair, every % size, pairs, followers, opened, totals, -1 % 2**32)
    common_scores = np.append(common_scores, np.zeros(size))  # after a rare word, the parts score common words
    scores = block_scores(part_scores(dealt, answers(reports), vocabulary, totals, parts), seen, common_scores)
    norm = math.log10(total + 0.5 * (totals.words + 1))
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_log") - F.col("n_tokens") * norm).alias("base_score"), "score")


def common_counts(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each common word follows each context in learned texts: at most 2 / ``COMMON`` squared numbers."""
    size = len(vocabulary.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1) * size, dtype=np.int64)
        for batch in in_pieces(batches, 1 << 20):
            learned = pa.array(~batch.column("held_out").to_numpy(zero_copy_only=False))
            _, _, number, context, _ = with_before(batch.column("text").filter(learned), vocabulary)
            codes, n = np.unique((context * size + number)[number < size], return_counts=True)
            total[codes] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"code": seen, "n": total[seen]})

    found = docs.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((size + 1) * size, dtype=np.int64)
    counts[found["code"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(size + 1, size)


def part_scores(dealt: DataFrame, answered: DataFrame, vocabulary: Vocabulary, totals: Totals, parts: int) -> DataFrame:
    """For each block and part, what the part's tokens add to the block's documents.

    Common words count and weigh in their block; here they add to the score alone.
    A block's own row passes as it is, so that it comes from the same reading as the tokens dealt from it.
    """

    def run(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table.select(["block", "part", "ids", "data"])
        blocks, data, texts = table["block"].to_numpy(), table["data"].to_pylist(), table["texts"].to_pylist()
        tokens_at, answers_at = np.flatnonzero(blocks >= 0), np.flatnonzero(blocks < 0)
        part = Part([data[k] for k in tokens_at], vocabulary)
        followers, opened = (np.append(x, 0.0)[part.context_number] for x in (totals.followers, totals.tables))
        homes = np.where(part.rare_context, home(part.contexts, parts).astype(np.int64), -1)
        order = np.argsort(homes, kind="stable")[np.count_nonzero(~part.rare_context):]
        if len(order):  # answers by home hold the restaurants in the order of their hashes
            answered = [unpack(data[k], "i8", "i8") for k in answers_at[np.argsort(-blocks[answers_at])]]
            followers[order], opened[order] = (np.concatenate([x[k] for x in answered]) for k in (0, 1))
        common = np.append(totals.arrivals, 0)[part.word_number]
        pairs, pair = part.pairs(common, part.rare_word.astype(np.int64))
        word = np.where(part.seen[part.word] > 0, part.word, -1)
        scores = predict(part.context, pair, np.where(part.rare_word[part.word], word, part.word), pairs, followers, opened, totals, int(table["part"][0].as_py()))
        seen, rare, found = part.seen[part.word], part.rare_word[part.word], []
        for k, a, b in zip(tokens_at, part.cuts[:-1], part.cuts[1:]):
            codes, own_texts = pd.factorize(unpack(texts[k], "u4")[0], sort=True)
            own = rare[a:b]
            steps = np.diff(own_texts, prepend=np.uint32(0)).astype(np.uint32)
            found.append(pack(steps, np.bincount(codes, own).astype(np.uint32), np.bincount(codes, own & (seen[a:b] > 0)).astype(np.uint32),
                              np.rint(np.bincount(codes, own * np.log10(seen[a:b] + 0.5)) * FIXED).astype(np.int64), np.rint(np.bincount(codes, scores[a:b]) * ROUGH).astype(np.int32)))
        return pa.table({"block": blocks[tokens_at], "part": table["part"].take(pa.array(tokens_at)), "ids": pa.nulls(len(found), pa.list_(pa.int64())), "data": pa.array(found, pa.binary())})

    return dealt.unionByName(answered, allowMissingColumns=True).groupBy("part").applyInArrow(run, TOKEN_COLUMNS)


def block_scores(found: DataFrame, common_seen: np.ndarray, common_scores: np.ndarray) -> DataFrame:
    """Add up what common and rare words give each document."""
    size = len(common_seen)
    shared = found.sparkSession.sparkContext.broadcast((common_seen, common_scores))

    def run(table: pa.Table) -> pa.Table:
        common_seen, common_scores = shared.value
        rows = table.select(["part", "ids", "data"]).to_pylist()
        own = next(r for r in rows if r["part"] < 0)
        held, text, codes = unpack(own["data"], "u1", "u4", "u4")
        n, seen = len(held), common_seen[codes % size]
        sums = [np.bincount(text, x, minlength=n) for x in (np.ones(len(text)), seen > 0, np.log10(seen + 0.5), common_scores[codes])]
        for row in rows:
            if row["part"] >= 0:
                steps, count, known, base, score = unpack(row["data"], "u4", "u4", "u4", "i8", "i4")
                texts = np.cumsum(steps)
                for total, x in zip(sums, (count, known, base / FIXED, score / ROUGH)):
                    total[texts] += x
        return pa.table({
            "doc_id": pa.array(own["ids"], pa.int64()), "held_out": pa.array(held > 0), "n_tokens": sums[0].astype(np.int64),
            "n_known": sums[1].astype(np.int64), "base_log": sums[2], "score": sums[3]})

    return found.groupBy("block").applyInArrow(run, SCORE_COLUMNS)
