"""Personal data in documents, found by expanding anchors.

An Aho-Corasick automaton reads each text once and reports anchors: at-signs,
digits, plus signs, schemes (``https://``) and identifier cues (``iban``).
From an anchor a small parser walks outwards to the ends of the value and
checks it, so text without anchors costs no more than the automaton's pass.

Kinds, in the order in which spans are listed:

* ``email``, ``ip``, ``card``, ``phone``: fixed formats (see the parsers);
* ``address``: a web address after a scheme, up to white space or a quote,
  that names a user before an at-sign or as a ``user=``-like parameter;
* ``account``: 6 to 34 letters and digits with at least four digits after a
  cue such as ``iban:`` or ``passport no.``.

A value that fails its check is dropped and not retried from another start.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("iban", "account", "passport", "ssn", "cuenta", "konto", "compte")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"[^\s\"'<>]+")
NAMED_USER = re.compile(r"^[^/]*@|[?&](?:user|username|email|login)=[^&]", re.IGNORECASE)
ACCOUNT = re.compile(r"\s*(?:number|no\.?|nr\.?)?\s*[:=#]\s*([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])", re.IGNORECASE)

COLUMNS = "doc_id long, " + ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_sha256 string, spans string"

Span = tuple[int, int]


@cache
def anchors() -> ahocorasick.Automaton:
    """The automaton over all anchors; each reports its parser's key and its length."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("@", 1))
    automaton.add_word("+", ("+", 1))
    for digit in "0123456789":
        automaton.add_word(digit, ("0", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, (":", len(scheme)))
    for cue in CUES:
        for written in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(written, ("=", len(written)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_spans(text: str) -> dict[str, list[Span]]:
    """The spans of every kind in ``text``, by start; ends are exclusive.

    Spans of one kind do not overlap.
    """
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys(KINDS, 0)  # where the last value of each kind ended, whether it was kept or not
    for last, (anchor, length) in anchors().iter(text):
        at = last - length + 1
        if anchor == "0":
            if at >= past["ip"]:
                _parse_ips(text, at, spans, past)
            if at >= past["card"]:
                match = GROUPED.match(text, at)
                past["card"] = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append(match.span())
        elif anchor == "+":
            if at >= past["phone"] and (match := DIALLED.match(text, at)):
                past["phone"] = match.end()
                if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                    spans["phone"].append(match.span())
        elif anchor == "@":
            start = at
            while start > past["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                past["email"] = match.end()
                spans["email"].append((start, match.end()))
        elif anchor == ":":
            if at >= past["address"] and (match := ADDRESS.match(text, last + 1)):
                past["address"] = match.end()
                if NAMED_USER.search(match[0]):
                    spans["address"].append((at, match.end()))
        elif at >= past["account"] and (at == 0 or not text[at - 1].isalnum()):
            if (match := ACCOUNT.match(text, last + 1)) and sum(c.isdigit() for c in match[1]) >= 4:
                past["account"] = match.end()
                spans["account"].append(match.span(1))
    return spans


def _parse_ips(text: str, at: int, spans: dict[str, list[Span]], past: dict[str, int]) -> None:
    """Cut the dotted numbers that begin at ``at`` into fours; each must be 255 at most."""
    match = DOTTED.match(text, at)
    past["ip"] = match.end()
    parts = match[0].split(".")
    for k in range(0, len(parts) - 3, 4):
        end = at + len(".".join(parts[k: k + 4]))
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[k: k + 4]):
            spans["ip"].append((at, end))
        at = end + 1


def written(spans: dict[str, list[Span]], kinds: tuple[str, ...] = KINDS) -> str:
    """``kind:start:end`` of the spans of these kinds, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: how many spans of each fixed format it has, a
    SHA-256 of their list, and the list of all spans.

    Positions count code points. A null text is empty: no spans, and the hash
    of the empty list.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                **{f"n_{kind}": pa.array([len(x[kind]) for x in found], pa.int64()) for kind in BASE_KINDS},
                "base_sha256": pa.array([hashlib.sha256(written(x, BASE_KINDS).encode()).hexdigest() for x in found], pa.string()),
                "spans": pa.array([written(x) for x in found], pa.string()),
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, COLUMNS)
