"""Documents that contain the passages of a benchmark.

A short test item inside a long document is a question of containment: which
share of the item's five-word shingles does the document hold? Resemblance
would drown it in the document's length. Items are partitioned by their number
of shingles, and each size class probes with as many of its smallest hashes as
it needs: an item whose containment is ``threshold`` lacks at most
``(1 - threshold) * n`` of its n shingles, so one probe more than that always
hits. Large items stop at ``MOST_PROBES``, where a miss is rarer than one in
10^16. Every hit is then verified against the item's whole set of shingles.

The items are held by every executor, a block at a time, so that documents are
read once per block and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.words import shingle_hashes, word_hashes

MOST_PROBES = 24
BLOCK_BYTES = 32 << 20


class ItemBlock:
    """Shingles of some benchmark items, and their probes."""

    def __init__(self, items: pa.Table, threshold: float):
        texts = pa.concat_arrays([pa.array([], items["text"].type), *items["text"].chunks])
        shingles, bounds = shingle_hashes(*word_hashes(texts, lower=True))
        self.threshold = threshold
        self.item_ids = pa.concat_arrays([pa.array([], items["item_id"].type), *items["item_id"].chunks])
        self.shingles = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        probes, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for i, own in enumerate(self.shingles):
            few = own[: self.probes_for(len(own))]
            probes.append(few)
            owners.append(np.full(len(few), i))
        probes, owners = np.concatenate(probes), np.concatenate(owners)
        order = np.argsort(probes, kind="stable")
        self.probes, self.owners = probes[order], owners[order]
        self.marked = np.zeros(1 << 22, dtype=bool)
        self.marked[self.probes >> np.uint64(42)] = True

    def probes_for(self, size: int) -> int:
        """How many of its smallest hashes an item of ``size`` shingles probes with."""
        return min(size, MOST_PROBES, math.floor((1 - self.threshold) * size + 1e-9) + 1)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) of every text that holds enough of an item."""
        shingles, bounds = shingle_hashes(*word_hashes(texts, lower=True))
        places = np.flatnonzero(self.marked[shingles >> np.uint64(42)])
        found = shingles[places]
        low, high = np.searchsorted(self.probes, found), np.searchsorted(self.probes, found, side="right")
        hit = high > low
        rows = np.searchsorted(bounds, places[hit], side="right") - 1
        candidates: dict[int, set[int]] = {}
        for row, a, b in zip(rows.tolist(), low[hit].tolist(), high[hit].tolist()):
            candidates.setdefault(row, set()).update(self.owners[a:b].tolist())
        for row, items in candidates.items():
            held = np.unique(shingles[bounds[row]: bounds[row + 1]])
            for item in sorted(items):
                own = self.shingles[item]
                at = np.minimum(np.searchsorted(held, own), len(held) - 1)
                shared = int((held[at] == own).sum())
                if shared >= self.threshold * len(own) - 1e-9:
                    yield row, item, shared


def item_blocks(benchmark: DataFrame, threshold: float, block_bytes: int = BLOCK_BYTES) -> Iterator[ItemBlock]:
    """The benchmark in blocks of about ``block_bytes`` of text, each small enough to broadcast."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for k in range(blocks):
        yield ItemBlock(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow(), threshold)


def contained_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every (``doc_id``, ``item_id``) where the document holds at least
    ``threshold`` of the item's five-word shingles, with the number ``shared``
    and the ``containment``.

    Letters A to Z count as a to z. A repeated document or item gives a row
    each time. Null texts and items of fewer than five words match nothing.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    columns = f"doc_id {kinds[0]}, item_id {kinds[1]}, shared long, containment double"

    def search(block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.array(list(block.value.matches(batch.column("text"))), dtype=np.int64).reshape(-1, 3)
                sizes = np.array([len(block.value.shingles[i]) for i in found[:, 1]], dtype=np.float64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(found[:, 0])),
                    "item_id": block.value.item_ids.take(pa.array(found[:, 1])),
                    "shared": found[:, 2],
                    "containment": found[:, 2] / sizes,
                })

        return docs.mapInArrow(run, columns)

    share = docs.sparkSession.sparkContext.broadcast
    return reduce(DataFrame.unionByName, [search(share(b)) for b in item_blocks(benchmark, threshold)])


def without_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for block in item_blocks(benchmark, threshold):
        block = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                clean[[row for row, _, _ in block.value.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
