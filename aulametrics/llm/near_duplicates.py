"""Near-duplicate texts by weighted MinHash over TF-IDF shingles.

A text is a bag of five-word shingles. A shingle weighs the times it occurs
times the mean inverse document frequency of its words, damped to a range from 1
to 1 + ``RARE``: the copies of a large group make their own words common, and
must not look different by the little that each has of its own. Improved
consistent weighted sampling draws samples from the bag such that two texts draw
the same one with a probability equal to their weighted Jaccard similarity.
Samples are banded; texts that share a band are candidates. Candidates are
similar if their exact Jaccard similarity, weighted or plain, is ``SIMILAR`` or
more, so no weight parts texts that share enough shingles.

A band's bucket can hold a third of all texts, so its members do not all meet.
Copies of one text differ from each other by the edits of both, but from a copy
with few edits by little more than their own. So each member first meets the
bucket's central members, which share the most buckets with others; that finds
nearly every link. Members still apart from the bucket's largest class are then
held against all others, in blocks: finer sketches choose the pairs whose shingles
are compared, and a block returns only links that join two classes. Connected
components of the links are the classes. Equal texts are one text and never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.operators.components import components
from aulametrics.llm.words import in_pieces, mix, ragged, shingle_hashes, text_bytes, word_hashes
from aulametrics.session import settle

SIMILAR = 0.8
ROUNDING = 1e-6  # what sums of weights may miss
BANDS, ROWS = 20, 5
COMMON = 0.01  # words in a smaller share of documents all count as this rare
RARE = 0.2  # what the rarest words weigh more than one that is in every document
BLOCK = 1 << 15
CENTRAL = 6  # members of a bucket that all others meet
TOGETHER = 1 << 21  # shingles in a block of a bucket, where the samples of a text count as ``SKETCH``
SKETCH = 100
SAMPLES, FINE_SAMPLES = BANDS * ROWS, 4 * BANDS * ROWS
PLAUSIBLE, PLAUSIBLE_FINE = 0.6, 0.7  # 5 standard deviations below the threshold


@dataclass
class WordWeights:
    """Damped inverse document frequency of the common words, by sorted hash, and of all others."""

    words: np.ndarray
    idf: np.ndarray
    other: float

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), self.other)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.idf[at], self.other)


def word_weights(docs: DataFrame) -> WordWeights:
    """Count the documents that hold each common word, over all documents.

    A batch of documents reports the words in at least half of ``COMMON`` of
    its documents, so that no task sends its whole vocabulary. A word above
    ``COMMON`` overall is never missed, and the words kept are at most the mean
    number of words in a text times 2 / ``COMMON``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            words, bounds = word_hashes(batch.column("text"), lower=True)
            texts = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(bounds))
            codes, values = pd.factorize(words)
            once = pd.unique(texts << np.uint64(32) | codes.astype(np.uint64)) & np.uint64(0xFFFFFFFF)
            held = np.bincount(once.astype(np.int64), minlength=len(values))
            often = held >= COMMON / 2 * len(batch)
            yield pa.RecordBatch.from_pydict({
                "word": np.append(values[often], np.uint64(0)).view(np.int64), "n": np.append(held[often], len(batch))})

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = settle(counted, "word-counts")
    total = (counted.where("word = 0").agg(F.sum("n")).first()[0] or 0)
    common = counted.where((F.col("word") != 0) & (F.col("n") >= COMMON / 2 * total)).toArrow()
    words = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    share = np.maximum(common["n"].to_numpy()[order] / max(total, 1), COMMON)
    idf = 1 + RARE * np.append(np.log(share) / math.log(COMMON), 1)
    idf = np.round(idf * 2**20) / 2**20  # so running sums are exact, and a shingle weighs the same in every text
    return WordWeights(words[order], idf[:-1], float(idf[-1]))


def weighted_shingles(texts: pa.Array, weights: WordWeights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, their weights, and each text's range of them."""
    words, word_bounds = word_hashes(texts, lower=True)
    shingles, bounds = shingle_hashes(words, word_bounds)
    if not len(shingles):
        return shingles, np.zeros(0), bounds
    counts = np.diff(bounds)
    summed = np.concatenate([[0.0], np.cumsum(weights.of(words))])
    at = ragged(word_bounds[:-1], counts)
    idf = (summed[at + 5] - summed[at]) / 5
    text = np.repeat(np.arange(len(counts)), counts)
    codes, values = pd.factorize(shingles ^ mix(text.astype(np.uint64)))
    first = np.empty(len(values), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return shingles[first], np.bincount(codes) * idf[first], np.searchsorted(text[first], np.arange(len(counts) + 1))


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, by its closed distribution function."""
    x = np.concatenate([np.linspace(0, 1, 20_001)[1:] ** 2 * 2, np.linspace(2, 40, 40_000)[1:]])
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


class Sampler:
    """Improved consistent weighted sampling, in logarithms.

    For shingle s of weight w and sample k, r and c follow a gamma distribution
    and b is uniform, all drawn from a hash of (s, k). With t = floor(ln w / r + b),
    the shingle with the least ln c - r (t - b + 1) is drawn. That least value
    depends on the shingle and t alone, so it stands for the sample.
    """

    TABLE = 1 << 16

    def __init__(self, samples: int):
        self.r = _gamma_quantiles(self.TABLE)
        self.log_c = np.log(self.r)
        self.factors = np.random.default_rng(3).integers(1, 2**63, samples, dtype=np.uint64) | np.uint64(1)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row per sample, a column per text; texts begin at ``starts`` and none is empty."""
        log_w, low = np.log(weights).astype(np.float32), np.uint64(self.TABLE - 1)
        drawn = np.empty((len(self.factors), len(starts)), dtype=np.float32)
        for k, factor in enumerate(self.factors):
            h = shingles * factor
            h ^= h >> np.uint64(29)
            r = self.r[h & low]
            b = ((h >> np.uint64(16)) & low).astype(np.float32) / np.float32(self.TABLE)
            value = self.log_c[(h >> np.uint64(32)) & low] - r * (np.floor(log_w / r + b) - b + np.float32(1))
            drawn[k] = np.minimum.reduceat(value, starts)
        return drawn


def band_keys(shingles: np.ndarray, weight: np.ndarray, bounds: np.ndarray, sampler: Sampler) -> list[tuple[np.ndarray, bytes] | None]:
    """For each text the ``BANDS`` keys of its bands, and a sketch with one byte of every sample; None without a shingle.

    The bands use the first samples, which are the same however many are drawn.
    """
    some = np.flatnonzero(np.diff(bounds))
    keys: list[tuple[np.ndarray, bytes] | None] = [None] * (len(bounds) - 1)
    at = 0
    while at < len(some):
        to = max(at + 1, int(np.searchsorted(bounds[some], bounds[some[at]] + BLOCK)))
        begin, end = bounds[some[at]], bounds[some[to - 1] + 1]
        drawn = sampler(shingles[begin:end], weight[begin:end], bounds[some[at:to]] - begin)
        bits = drawn.view(np.uint32).astype(np.uint64)
        banded = bits[:SAMPLES].reshape(BANDS, ROWS, -1)
        bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], bits.shape[1], axis=1)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + banded[:, row])
        sketches = (mix(bits) & np.uint64(255)).astype(np.uint8).T.copy()
        for i, own, sketch in zip(some[at:to], bands.T.copy().view(np.int64), sketches):
            keys[i] = own, sketch.tobytes()
        at = to
    return keys


def text_key() -> Column:
    """16 bytes that stand for a text; a null text is empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")))


def signed(docs: DataFrame, weights: Broadcast) -> DataFrame:
    """``doc_id``, ``key`` of the text, how many ``shingles`` it has, its ``sketch`` and ``bands``, both null for texts under five words."""
    sampler = Sampler(SAMPLES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            shingles, amounts, bounds = weighted_shingles(batch.column("text"), weights.value)
            keys = band_keys(shingles, amounts, bounds, sampler)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "key": batch.column("key"), "shingles": np.diff(bounds),
                "sketch": pa.array([k and k[1] for k in keys], pa.binary()),
                "bands": pa.array([k and k[0] for k in keys], pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), text_key().alias("key"))
    return rows.mapInArrow(sign, f"doc_id {kind}, key binary, shingles long, sketch binary, bands array<long>")


def with_shingles(texts: DataFrame, weights: Broadcast) -> DataFrame:
    """``key``, ``bands``, a ``sketch`` of ``FINE_SAMPLES`` and all weighted shingles of texts of five words or more."""
    sampler = Sampler(FINE_SAMPLES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            shingles, amounts, bounds = weighted_shingles(batch.column("text"), weights.value)
            bands, sketches = zip(*band_keys(shingles, amounts, bounds, sampler))
            hashes, weighed = ([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])] for x in (shingles, amounts.astype(np.float32)))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "bands": pa.array(bands, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.binary()),
                "hashes": pa.array(hashes, pa.binary()), "amounts": pa.array(weighed, pa.binary())})

    return texts.select("key", "text").mapInArrow(sign, "key binary, bands array<long>, sketch binary, hashes binary, amounts binary")


def plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose samples agree in a share of ``PLAUSIBLE`` or more.

    Of 100 samples, texts at the threshold share 80, give or take 4. Asking for
    60 loses one such pair in a million and saves comparing texts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(len(batch), -1) for c in ("one", "other"))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).mean(axis=1) >= PLAUSIBLE))

    both = pairs.join(sketches.select(F.col("key").alias("a"), F.col("sketch").alias("one")), "a")
    both = both.join(sketches.select(F.col("key").alias("b"), F.col("sketch").alias("other")), "b")
    return both.select("a", "b", "one", "other").mapInArrow(compare, "a binary, b binary")


def similarities(pairs: DataFrame, texts: DataFrame, weights: Broadcast) -> DataFrame:
    """The Jaccard similarity of each pair (``a``, ``b``) of text keys, weighted or plain, whichever is higher."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            sides = [weighted_shingles(batch.column(c), weights.value) for c in ("text_a", "text_b")]
            for i in range(len(batch)):
                (s, v), (t, w) = ((x[n[i]: n[i + 1]], y[n[i]: n[i + 1]]) for x, y, n in sides)
                _, at, to = np.intersect1d(s, t, assume_unique=True, return_indices=True)
                shared = np.minimum(v[at], w[to]).sum()
                found.append(max(shared / (v.sum() + w.sum() - shared), len(at) / (len(s) + len(t) - len(at))))
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "similarity": pa.array(found, pa.float64())})

    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary, similarity double")


def shared_buckets(signatures: DataFrame) -> DataFrame:
    """(``bucket``, ``key``, ``shingles``, ``size``, ``met``) of the texts that share a band with another.

    ``met`` is the sum of the sizes of a text's buckets: high for central texts.
    """
    once = signatures.where("bands is not null").groupBy("key").agg(F.first("bands").alias("bands"), F.first("shingles").alias("shingles"))
    members = once.select("key", "shingles", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(sizes, "bucket").withColumn("met", F.sum("size").over(Window.partitionBy("key")))
    return settle(members, "bucket-members")


def with_central(members: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each text with the ``CENTRAL`` most central ones of its buckets."""
    most = Window.partitionBy("bucket").orderBy(F.desc("met"), "key")
    central = members.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= CENTRAL)
    pairs = members.select("bucket", F.col("key").alias("one")).join(central.select("bucket", F.col("key").alias("other")), "bucket")
    return pairs.where("one != other").select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


class Block:
    """Texts of a bucket, held against each other by their exact shingles."""

    def __init__(self, rows: pa.Table):
        hashes, cuts = text_bytes(rows["hashes"].combine_chunks())
        self.amounts = text_bytes(rows["amounts"].combine_chunks())[0].view(np.float32)
        self.codes = pd.factorize(hashes.view(np.uint64))[0]
        self.cuts, self.sizes = cuts // 8, np.diff(cuts) // 8
        self.totals = np.add.reduceat(self.amounts, self.cuts[:-1], dtype=float)
        self.own = np.zeros(self.codes.max() + 1, dtype=np.float32)

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the texts ``others`` whose Jaccard similarity to ``one``, weighted or plain, is high enough."""
        mine = slice(self.cuts[one], self.cuts[one + 1])
        self.own[self.codes[mine]] = self.amounts[mine]
        at, starts = ragged(self.cuts[others], self.sizes[others]), np.cumsum(self.sizes[others]) - self.sizes[others]
        least = np.minimum(self.own[self.codes[at]], self.amounts[at])
        self.own[self.codes[mine]] = 0
        shared, common = np.add.reduceat(least, starts, dtype=float), np.add.reduceat(least > 0, starts, dtype=int)
        weighted = shared / (self.totals[one] + self.totals[others] - shared)
        plain = common / (self.sizes[one] + self.sizes[others] - common)
        return others[np.maximum(weighted, plain) >= SIMILAR - ROUNDING]


def _compare_block(rows: pa.Table) -> pa.Table:
    """Links between classes, from one block of texts that ask and one of texts asked in a bucket.

    A pair that shares several buckets counts only in the one of least number,
    and two texts apart meet once. Classes joined here count as one from then on,
    so there are fewer links than texts, however many pairs are similar.
    """
    rows = rows.combine_chunks()
    bucket = rows["bucket"][0].as_py()
    sketches, keys = (text_bytes(rows[c].combine_chunks())[0].reshape(len(rows), -1) for c in ("sketch", "key"))
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    keys, classes = np.ascontiguousarray(keys).view(">u8"), pd.factorize(rows["class"].to_pandas())[0]
    asks, apart = rows["asks"].to_numpy(), rows["apart"].to_numpy()
    one, other, block = np.flatnonzero(asks), np.flatnonzero(~asks), Block(rows)
    columns = np.ascontiguousarray(sketches[other].T)
    links = []
    for at in range(0, len(one), 256):
        some = one[at: at + 256]
        equal = np.zeros((len(some), len(other)), dtype=np.uint16)
        for own, column in zip(sketches[some].T, columns):
            equal += own[:, None] == column
        for i, plausible_ones in zip(some.tolist(), equal >= PLAUSIBLE_FINE * len(columns)):
            j = other[plausible_ones]
            before = (keys[i, 0] < keys[j, 0]) | (keys[i, 0] == keys[j, 0]) & (keys[i, 1] < keys[j, 1])
            j = j[(classes[i] != classes[j]) & (before | ~apart[j])]
            least = np.where(bands[i] == bands[j], bands[i], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            j = j[least == bucket]
            for k in block.similar(i, j).tolist() if len(j) else []:
                if classes[i] != classes[k]:
                    links.append((i, k))
                    classes[classes == classes[k]] = classes[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": rows["key"].take(pa.array(a, pa.int64())), "b": rows["key"].take(pa.array(b, pa.int64()))})


def still_apart(members: DataFrame, classes: DataFrame, texts: DataFrame, weights: Broadcast) -> DataFrame:
    """Links (``a``, ``b``) between classes whose texts share a bucket but have not met.

    Members outside a bucket's largest class are held against all its members.
    Both are dealt into blocks of about ``TOGETHER`` shingles, and a task compares
    two blocks, so that its memory does not grow with the bucket.
    """
    placed = members.where(F.col("size") > CENTRAL).join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    main = placed.groupBy("bucket", "class").agg(F.count("*").alias("count"), F.sum(F.col("shingles") + SKETCH).alias("load"))
    main = main.groupBy("bucket").agg(
        F.max_by("class", F.struct("count", "class")).alias("main"), F.count("*").alias("classes"), F.sum("load").alias("load")).where("classes > 1")
    placed = settle(placed.join(main, "bucket").select("bucket", "key", "load", "class", (F.col("class") != F.col("main")).alias("apart")), "bucket-classes")
    fine = settle(with_shingles(texts.join(placed.select("key").distinct(), "key", "leftsemi"), weights), "fine-sketches")
    blocks = F.ceil(F.col("load") / TOGETHER).cast("int")
    own, all_blocks = F.pmod(F.xxhash64("key"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    asking = placed.where("apart").select("*", F.lit(True).alias("asks"), own.alias("row"), all_blocks.alias("column"))
    asked = placed.select("*", F.lit(False).alias("asks"), all_blocks.alias("row"), own.alias("column"))
    return asking.unionByName(asked).drop("load").join(fine, "key").groupBy("bucket", "row", "column").applyInArrow(_compare_block, "a binary, b binary").distinct()


def similar_classes(docs: DataFrame, signatures: DataFrame, weights: Broadcast) -> DataFrame:
    """(``key``, ``class``) of the texts that resemble another text."""
    members = shared_buckets(signatures)
    shared = members.select("key").distinct()
    texts = docs.select("doc_id", text_key().alias("key"), F.col("text").cast("string").alias("text"))
    texts = settle(texts.join(shared, "key", "leftsemi").dropDuplicates(["key"]), "bucket-texts")
    sketches = settle(signatures.join(shared, "key", "leftsemi").groupBy("key").agg(F.first("sketch").alias("sketch")), "sketches")

    def links(pairs: DataFrame) -> DataFrame:
        return similarities(pairs, texts, weights).where(F.col("similarity") >= SIMILAR - ROUNDING).select("a", "b")

    classes = components(links(plausible(with_central(members), sketches)))
    more = still_apart(members, classes, texts, weights)
    return components(more.unionByName(classes.select(F.col("key").alias("a"), F.col("class").alias("b"))))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every document.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class),
    ``text_key`` and ``keeper``: true for one document of each class. Texts
    under five words, empty and null ones included, resemble only equal
    texts. Rows equal in id and text are one document here.
    """
    weights = docs.sparkSession.sparkContext.broadcast(word_weights(docs))
    signatures = settle(signed(docs, weights), "signatures")
    classes = similar_classes(docs, signatures, weights)
    placed = signatures.select("doc_id", "key").join(classes, "key", "left")
    placed = placed.select("doc_id", "key", F.coalesce("class", "key").alias("class"))
    firsts = placed.groupBy("class").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    return placed.join(firsts, "class").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), F.hex("key").alias("text_key"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))).alias("keeper"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns."""
    keepers = near_duplicate_classes(docs).where("keeper").select(F.col("doc_id").alias("_id"), F.unhex("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("_key"))
    kept = rows.join(keepers, (rows["_key"] == keepers["_key"]) & rows["row.doc_id"].eqNullSafe(keepers["_id"])).select("row", keepers["_key"])
    one = Window.partitionBy("_key").orderBy("row")  # only rows equal in id and text are still several
    return kept.withColumn("n", F.row_number().over(one)).where("n = 1").select("row.*")
