"""Token-id files that can be opened at any document.

A file is a row of independent zstandard frames, one a document, each holding
the document's token ids as little-endian unsigned 32-bit integers. Two
skippable frames follow, which plain zstandard readers step over:

* the document ids: the count of documents, then a signed 64-bit id each, then
  a byte each that is 1 where the id is null;
* the seek table of the zstandard seekable format: compressed size, plain size
  and checksum (low 32 bits of XXH64 of the plain bytes) of every frame, then
  the number of frames, a flag byte and the closing magic number.

A reader takes the tail, finds a document's frame and decompresses that alone.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aulametrics.llm.words import SPACE, distinct, hash_ranges, ragged, text_bytes
from aulametrics.session import settle

SKIPPABLE = struct.Struct("<II")
IDS_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
SEEK_FOOTER = struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80

FILE_COLUMNS = "part int, file string, n_documents long, n_tokens long"
DOCUMENT_COLUMNS = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


class WordEncoder:
    """Token ids of a whole column of texts, merging each distinct word once.

    Byte-level BPE cuts a text into words, numbers and signs (``PIECE``)
    before it merges bytes, and never across the border between a character
    and the white space after it. So a stretch of white space with the word
    after it has the same ids wherever it stands. Texts where a wide Unicode
    space meets a plain one are encoded in one piece, as are words that could
    hold one of the tokenizer's added tokens.
    """

    #: The split pattern of the byte-level pre-tokenizer.
    PIECE = regex.compile(
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.may_open_added = np.zeros(256, dtype=bool)
        self.may_open_added[[t.content.encode()[0] for t in added]] = True
        # Byte-level vocabularies write each byte as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.as_written = {b: chr(256 + k) for k, b in enumerate(hidden)}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin and end."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        starts = self._stretches(data, bounds)
        lengths = np.diff(np.append(starts, len(data)))
        codes, first = distinct(hash_ranges(data, starts))
        ids, counts = self._encode(data, starts[first], lengths[first])
        begins, sizes = np.cumsum(counts) - counts, counts[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids[ragged(begins[codes], sizes)], ends[np.searchsorted(starts, bounds)]

    @staticmethod
    def _stretches(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where white space begins, and where each text does."""
        space = SPACE[data]
        cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        last, middle, lead = data[cuts - 1], data[np.maximum(cuts - 2, 0)], data[np.maximum(cuts - 3, 0)]
        wide = (middle == 0xC2) & ((last == 0x85) | (last == 0xA0))
        wide |= (lead == 0xE2) & ((middle == 0x80) | (middle == 0x81))
        wide |= ((lead == 0xE1) & (middle == 0x9A) | (lead == 0xE3) & (middle == 0x80)) & (last == 0x80)
        if wide.any():
            text = np.searchsorted(bounds, cuts, side="right")
            cuts = cuts[~np.isin(text, text[wide])]
        begins = np.zeros(len(data), dtype=bool)
        begins[cuts] = True
        begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(begins)

    def _encode(self, data, starts, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every stretch and how many each has.

        Stretches of one space and a word are split by the pattern together;
        a piece that opens with a space begins the next stretch.
        """
        every = data[ragged(starts, lengths)]
        odd = np.add.reduceat(SPACE[every] | self.may_open_added[every], np.cumsum(lengths) - lengths, dtype=np.int64)
        plain = (data[starts] == 0x20) & (odd == 1) & (lengths > 1)
        pieces = self.PIECE.findall(data[ragged(starts[plain], lengths[plain])].tobytes().decode())
        codes, different = pd.factorize(np.array(pieces, dtype=object))
        written = "\n".join(different).encode().decode("latin-1").split("\n")
        merge = self.tokenizer.model.tokenize
        merged = [[t.id for t in merge(x.translate(self.as_written))] for x in written if x]
        sizes = np.array([len(x) for x in merged], dtype=np.int64)
        flat = np.fromiter(chain.from_iterable(merged), dtype=np.uint32, count=int(sizes.sum()))
        heads = np.flatnonzero([x[0] == " " for x in pieces])

        other = np.flatnonzero(~plain)
        encoded = [x.ids for x in self.tokenizer.encode_batch(
            [data[starts[i]: starts[i] + lengths[i]].tobytes().decode() for i in other], add_special_tokens=False)]
        counts = np.zeros(len(starts), dtype=np.int64)
        counts[other] = [len(x) for x in encoded]
        if len(heads):
            counts[plain] = np.add.reduceat(sizes[codes], heads)
        ids, begins = np.empty(int(counts.sum()), dtype=np.uint32), np.cumsum(counts) - counts
        if len(heads):
            ids[ragged(begins[plain], counts[plain])] = flat[ragged((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
        ids[ragged(begins[other], counts[other])] = list(chain.from_iterable(encoded))
        return ids, counts


def file_tail(doc_ids: list[int | None], entries: np.ndarray) -> bytes:
    """The two skippable frames that close a file."""
    ids = np.array([0 if i is None else i for i in doc_ids], dtype="<i8").tobytes()
    ids = struct.pack("<I", len(doc_ids)) + ids + bytes(i is None for i in doc_ids)
    seek = entries.tobytes() + SEEK_FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEK_END)
    return SKIPPABLE.pack(IDS_MAGIC, len(ids)) + ids + SKIPPABLE.pack(SEEK_MAGIC, len(seek)) + seek


class TokenFile:
    """One file opened for reading; ``ids(k)`` decompresses document k alone."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        n, _, magic = SEEK_FOOTER.unpack(self.file.read_at(SEEK_FOOTER.size, size - SEEK_FOOTER.size))
        if magic != SEEK_END:
            raise ValueError(f"{path} has no seek table")
        seek = size - SEEK_FOOTER.size - n * SEEK_ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(n * SEEK_ENTRY.itemsize, seek), dtype=SEEK_ENTRY)
        ids = self.file.read_at(9 * n, seek - SKIPPABLE.size - 9 * n)
        nulls = ids[8 * n:]
        self.doc_ids = [None if null else i for i, null in zip(np.frombuffer(ids[: 8 * n], "<i8").tolist(), nulls)]
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.reader = zstandard.ZstdDecompressor()

    def plain(self, k: int, frame: bytes | None = None) -> bytes:
        """The bytes of document k, checked against the seek table."""
        entry = self.entries[k]
        frame = frame or self.file.read_at(int(entry["packed"]), int(self.offsets[k]))
        data = self.reader.decompress(frame, max_output_size=int(entry["plain"]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {k}: its checksum differs")
        return data

    def ids(self, k: int) -> np.ndarray:
        return np.frombuffer(self.plain(k), dtype="<u4")

    def all(self, block_bytes: int = 8 << 20) -> Iterator[tuple[int, bytes]]:
        """Every document's number and bytes, reading the file in large blocks."""
        k = 0
        while k < len(self.entries):
            to = max(k + 1, int(np.searchsorted(self.offsets, self.offsets[k] + block_bytes, side="right")) - 1)
            block = self.file.read_at(int(self.offsets[to] - self.offsets[k]), int(self.offsets[k]))
            for i in range(k, to):
                at = int(self.offsets[i] - self.offsets[k])
                yield i, self.plain(i, block[at: at + int(self.entries[i]["packed"])])
            k = to


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    Returns one row per file (``part`` gives their order). A null text is
    empty: its document holds ``end_id`` alone. Null ids come first; rows that
    share an id are ordered by a hash of their text. A task that runs again
    writes a new file; only files of finished tasks are listed. ``folder``
    must be a path that pyarrow opens from every executor.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer.value), zstandard.ZstdCompressor(level=1)
        part = TaskContext.get().partitionId()
        system, path = fs.FileSystem.from_uri(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens.zst")
        end, doc_ids, entries, out = np.array([end_id], dtype="<u4").tobytes(), [], [], None
        for batch in batches:
            if not len(batch):
                continue
            out = out or system.open_output_stream(path, compression=None)  # frames are compressed one by one
            ids, bounds = encoder(batch.column("text"))
            for k in range(len(batch)):
                data = ids[bounds[k]: bounds[k + 1]].astype("<u4").tobytes() + end
                frame = packer.compress(data)
                out.write(frame)
                entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            doc_ids += batch.column("doc_id").to_pylist()
        if out:
            entries = np.array(entries, dtype=SEEK_ENTRY)
            out.write(file_tail(doc_ids, entries))
            out.close()
            total = int(entries["plain"].sum(dtype=np.int64)) // 4
            uri = path if "://" not in folder else folder + path[path.rindex("/"):]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "file": [uri], "n_documents": [len(entries)], "n_tokens": [total]})

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    return settle(ordered.mapInArrow(write, FILE_COLUMNS), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its plain bytes).

    Every frame is decompressed and checked against the seek table.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path in zip(batch.column("part").to_pylist(), batch.column("file").to_pylist()):
                opened = TokenFile(path)
                crcs = np.fromiter((zlib.crc32(data) for _, data in opened.all()), dtype=np.int64)
                counts = opened.entries["plain"].astype(np.int64) // 4
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(counts), part, dtype=np.int32)), "doc_id": pa.array(opened.doc_ids, pa.int64()),
                    "start": np.cumsum(counts) - counts, "n_tokens": counts, "ids_crc32": crcs})

    # One row per file, so the running total is over a short list.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begins = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    documents = files.select("part", "file").repartition(max(1, files.count())).mapInArrow(read, DOCUMENT_COLUMNS)
    return documents.join(F.broadcast(begins), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
