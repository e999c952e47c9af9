"""Repeated lines, periodic runs and spelling variants against brute force.

All texts are made up for these tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from aulametrics.llm import periodic_runs, repeated_lines, spelling_variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, hash string, `key` int, row string, runs int"


def frame(spark, texts):
    """One row per text, with extra columns named like those the operators make, and a repeated and a null id."""
    rows = [(k or None, text, "x", 1, "y", 2) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], COLUMNS).repartition(3)


def slow_runs(words):
    """Every run of a text, by trying each start and period."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                if not any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_texts():
    pick = random.Random(5)
    for k in range(150):
        words = [pick.choice("abcdefghij" if k % 2 else "ab") for _ in range(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3)):
            period = [f"{pick.choice('abc')}{pick.randint(0, 30) if k % 3 else ''}" for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40]))]
            words += (period * 7)[:pick.randint(3 * len(period), 7 * len(period))]
            words += [pick.choice("abcdefghij") for _ in range(pick.randint(0, 9))]
        yield pick.choice([" ", "\n", " \t "]).join(words)
    yield from ["", None, " \n ", "a a a a a", "a a a a a a", "é é " * 9, "x " * 30_000]


def test_runs_equal_brute_force(spark):
    texts = list(looping_texts())
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts[:-1]):
        words, row = WORD.findall(text or ""), got[k or None]
        runs = slow_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(0, 30_000, 1)] and got[len(texts) - 1].collapsed == "x"


def test_long_periods_are_found():
    """Periods at and around every scale, at exactly four times and just below."""
    rng = np.random.default_rng(1)
    for period in [8, 15, 16, 63, 64, 65, 127, 500, 1023, 1024]:
        for length in (4 * period - 1, 4 * period, 4 * period + 3):
            words = np.concatenate([rng.integers(10**6, 10**9, 50), np.resize(rng.integers(0, 3 * period, period), length), rng.integers(10**6, 10**9, 70)])
            runs = periodic_runs.find_runs(words.astype(np.uint64), np.array([0, 0, len(words)]))
            assert runs.tolist() == ([[1, 50, length, period]] if length >= 4 * period else [])


def test_run_summary_names_the_strongest_run(spark):
    texts = ["q " + "a " * 7 + "b c " * 8 + "end", "plain words only"]
    first, second = sorted(periodic_runs.run_summary(frame(spark, texts).where("doc_id is null or doc_id = 1").dropDuplicates(["doc_id"])).collect(), key=lambda r: r.doc_id or 0)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 8, 16, 2, 8000)
    assert second.n_runs == 0 and second.start is None and second.exponent_milli is None and second.runs_sha256


def test_shared_lines_equal_brute_force(spark):
    pick = random.Random(3)
    lines = ["Menu", " menu\t", "MENU", "", "  ", "É", "é", "Contact us", "line\x0b", *[f"own {k}" for k in range(40)]]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randint(1, 12))) for _ in range(80)]
    texts += ["", None, "\n", "menu", "menu\nmenu", "\nmenu\nmenu\nx\nmenu", "y\n" * 20_000 + "menu", "plain"]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    rows = [*texts, texts[-1]]
    held = Counter(k for text in rows for k in {key(x) for x in (text or "").split("\n")} if k)
    got = {r.row.doc_id: r for r in repeated_lines.without_repeated_lines(frame(spark, texts)).collect()}
    assert len(got) == len(texts) and got[1].row.hash == "x"
    for k, text in enumerate(texts):
        every = (text or "").split("\n")
        kept = [x for x in every if held[key(x)] < 10]
        row = got[k or None]
        assert (row.n_lines, row.n_dropped, row.kept) == (len(every), len(every) - len(kept), "\n".join(kept))
    assert any(r.n_dropped for r in got.values())


def near(one, other):
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted([one, other], key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    pick = random.Random(9)
    base = ["".join(pick.choice("abéß") for _ in range(pick.randint(7, 9))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aaaaaab", "aaaaaac"]
    words = []
    for word in base:
        words += [word] * pick.choice([1, 2, 3, 30, 400])
        at = pick.randrange(len(word))
        words += [word[:at] + pick.choice(["", "a", "ÿ"]) + word[at + 1:]] * pick.choice([1, 2, 4])
    words += ["misspelt", "misspelt"] + ["mispelt"] * 20 + ["mispelta"] * 200 + ["short"] * 9 + ["MISPELTA"] + ["é" * 3000] * 2 + ["é" * 2999] * 20
    pick.shuffle(words)
    texts = ["", None, "12 - 7", *[", ".join(words[k: k + 50]) for k in range(0, len(words), 50)], "ends"]
    n = {w: c for w, c in Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words).items() if len(w) >= 7 and c > 1}
    near_to = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near_to.items() if v}
    form = {w: v for w, v in form.items() if n[v] >= 10 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(frame(spark, texts)).collect()}
    assert got == {w: (form.get(w), root(w), n[w], len(near_to[w]), n[form[w]] if w in form else None) for w in n}
    assert got["misspelt"][:2] == ("mispelt", "mispelta")


@pytest.mark.parametrize("operator", [periodic_runs.run_summary, repeated_lines.without_repeated_lines, spelling_variants.spelling_variants])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).count() == 0
