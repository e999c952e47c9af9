"""The corpus operators against brute force, round trips and held-out rows.

All texts are made up for these tests, personal data and insults included.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aulametrics.llm import decontamination, language_model, linear, mixing, near_duplicates, personal_data
from aulametrics.llm import quality_classifier, quality_rules, sharding, token_files, toxicity
from aulametrics.operators.components import components
from aulametrics.llm.words import shingle_hashes, word_hashes
from aulametrics.session import new_work_dir, settle

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, row string, `key` int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "re", "mi", "to", "lu", "sen"]) for _ in range(pick.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, equal, similar, empty, null and very long texts; repeated and null ids; clashing extra columns."""
    long, changed = prose(1, 300), prose(1, 300).split()
    changed[150] = "altered"
    texts = [prose(k, 60) for k in range(100, 130)] + [long, long, " ".join(changed), "", None, " \n\t ", "one two", prose(7, 30_000)]
    rows = [(k, text, "en", [None, "b", "a", "é"][k % 4], "x", 1) for k, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, prose(8, 50), None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_word_hashes_tell_words_apart():
    texts = ["The cat\nthe  cat", None, "", " x", "xé x"]
    hashes, bounds = word_hashes(pa.array(texts), lower=True)
    words = [w.lower() for t in texts for w in WORD.findall(t or "")]
    assert np.diff(bounds).tolist() == [4, 0, 0, 1, 2]
    assert [hashes.tolist().index(h) for h in hashes.tolist()] == [words.index(w) for w in words]
    assert len(shingle_hashes(*word_hashes(pa.array(["a b c d", "a b c d e f"])))[0]) == 2


def test_quality_measures_equal_brute_force(spark, docs):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    more = ["a b c d e\na b c d e f a b c d e", "x " * 30, "# * $ % & | < >", "one line\none line\n\n"]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(900 + k, t) for k, t in enumerate(more)], "doc_id long, text string"))
    got = quality_rules.judge(rows, ["text"]).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == rows.count()
    assert all(tuple(r)[1:] == expected(r.text) for r in got)


def test_quality_keeps_prose_and_drops_junk(spark):
    junk = [prose(k, 60).replace(" ", "*** ") for k in range(20)] + [prose(k, 60).upper().replace(" ", "!! ") for k in range(20)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([prose(k, 60) for k in range(200)] + junk)], "doc_id long, text string")
    kept = [r.doc_id for r in quality_rules.keep_good(rows).collect()]
    assert sorted(kept) == list(range(200))


def test_mix_meets_targets(docs):
    taken = mixing.mix(docs.withColumn("source", F.coalesce("source", F.lit("z")))).toPandas()
    again = mixing.mix(docs.withColumn("source", F.coalesce("source", F.lit("z")))).toPandas()
    assert len(taken) == docs.count() and taken["copies"].between(0, 2).all()
    assert sorted(zip(taken.key, taken.copies)) == sorted(zip(again.key, again.copies))
    taken["words"] = taken["size"] * taken["copies"]
    for (target, size), rows in taken.groupby(["target", "source_size"]):
        assert abs(rows.words.sum() - target) <= rows["size"].max()
    total = taken.drop_duplicates(["source_size", "target"])
    assert math.isclose(total.target.sum(), min(1.5 * taken["size"].sum(), 2 * total.source_size.sum()), rel_tol=1e-9)
    assert mixing.mixed(docs).columns == docs.columns


def test_mixing_preserves_expectation(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w "), F.col("id").cast("string")).alias("text"), F.lit("s").alias("source"))
    copies = mixing.mix(rows, share=0.3).toPandas()
    assert copies.copies.sum() == 6000
    halves = copies.groupby(copies.doc_id % 2).copies.mean()
    assert (halves - 0.3).abs().max() < 0.02


def test_shards_are_balanced_and_stay_put(docs, spark):
    rows = docs.unionByName(spark.range(1000, 3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")), allowMissingColumns=True)
    got = sharding.assign_shards(rows, shards=7).toPandas()
    sizes = got.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert len(got) == rows.count() and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    before, after = (sharding.assign_shards(rows, shards=n, slack=0.25).dropDuplicates(["doc_id"]).toPandas().set_index("doc_id").shard for n in (7, 8))
    assert (before == after.reindex(before.index)).mean() > 0.6


def test_near_duplicates(docs):
    found = near_duplicates.near_duplicate_classes(docs)
    by_id = {r.doc_id: r.class_id for r in found.where("doc_id is not null").collect()}
    assert found.count() == docs.count()
    assert by_id[30] == by_id[31] == by_id[32] == 30
    assert len({by_id[k] for k in range(30)}) == 30 and by_id[36] == 36
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == found.select("class_id", "text_key").where("keeper").distinct().count()


def test_near_duplicates_in_a_large_bucket(spark):
    """Copies of one made-up text with few to many words changed, against all pairs."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for n in rng.integers(0, 25, 300):
        words = list(base)
        for at in rng.choice(200, n, replace=False):
            words[at] = f"x{rng.integers(10**6)}"
        texts.append(" ".join(words))
    weights = near_duplicates.WordWeights(np.zeros(0, dtype=np.uint64), np.zeros(0), 1.0)
    bags = [{" ".join(w[i:i + 5]) for i in range(196)} for w in (t.split() for t in texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    shared = spark.sparkContext.broadcast(weights)
    classes = near_duplicates.similar_classes(docs, near_duplicates.signed(docs, shared), shared)
    keys = docs.select("doc_id", near_duplicates.text_key().alias("key"))
    found = dict(keys.join(classes, "key", "left").selectExpr("doc_id", "hex(coalesce(class, key))").collect())
    pairs = [(i, j, len(bags[i] & bags[j]) / len(bags[i] | bags[j])) for i in range(300) for j in range(i)]
    clear = [found[i] == found[j] for i, j, s in pairs if s >= 0.8]
    assert len(clear) > 100 and all(clear)
    partners = {i for p in pairs if p[2] >= 0.8 for i in p[:2]}
    alone = [i for i in range(300) if i not in partners]
    assert len(alone) > 20 and all(list(found.values()).count(found[i]) <= texts.count(texts[i]) for i in alone)


def test_many_half_similar_copies_make_few_links(spark):
    """Made-up copies that share about three quarters of their shingles, and one pair that shares nearly all."""
    rng = np.random.default_rng(8)

    def copy(words, n):
        words = list(words)
        for at in rng.choice(range(5, 395), n, replace=False):
            words[at] = f"x{rng.integers(10**6)}"
        return " ".join(words)

    base = [f"w{i}" for i in range(400)]
    made = []
    for n in (100, 200):
        texts = [copy(base, 6) for _ in range(n)]
        texts.append(copy(texts[0].split(), 1))
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        weights = spark.sparkContext.broadcast(near_duplicates.WordWeights(np.zeros(0, dtype=np.uint64), np.zeros(0), 1.0))
        members = near_duplicates.shared_buckets(near_duplicates.signed(docs, weights))
        keyed = docs.select(near_duplicates.text_key().alias("key"), "text")
        nobody = spark.createDataFrame([], "key binary, class binary")
        made.append(near_duplicates.still_apart(members, nobody, keyed, weights).count())
    assert 1 <= made[0] <= 100 and made[1] <= 200


def test_near_copies_of_a_third_of_all_texts_are_one_class(spark):
    """Each made-up copy has a few words of its own after the text that all share."""
    base = prose(60, 300)
    texts = [f"{base} {' '.join(f'own{k}x{i}' for i in range(30))}" for k in range(60)]
    texts += [" ".join(f"w{k}x{i}" for i in range(200)) for k in range(120)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    classes = dict(near_duplicates.near_duplicate_classes(rows).select("doc_id", "class_id").collect())
    assert [classes[k] for k in range(180)] == [0] * 60 + list(range(60, 180))


def test_texts_at_exactly_the_threshold_are_similar(spark):
    """Two texts share a shingle that occurs 8 k times, and k of each are its own; all words are equally rare."""
    texts = []
    for n in range(110):
        k = n % 5 + 1
        texts += [" ".join([f"w{n}"] * (8 * k + 4) + [f"{side}{n}x{i}" for i in range(k)]) for side in "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    classes = dict(near_duplicates.near_duplicate_classes(rows).select("doc_id", "class_id").collect())
    assert classes == {k: k - k % 2 for k in range(220)}


def test_components_follow_long_paths(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(100, 101), (103, 101), (7, 7)], "a long, b long"))
    found = {r["key"]: r["class"] for r in components(links).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100, 103: 100}


def test_weighted_sampling_estimates_similarity():
    pick = np.random.default_rng(5)
    shingles = pick.integers(1, 2**63, 400, dtype=np.uint64)
    weights = pick.uniform(0.5, 5, 400)
    one, other = np.arange(0, 320), np.arange(80, 400)
    sampler = near_duplicates.Sampler(2000)
    drawn = [sampler(shingles[x], weights[x], np.array([0]))[:, 0] for x in (one, other)]
    expected = weights[80:320].sum() / weights.sum()
    assert abs((drawn[0] == drawn[1]).mean() - expected) < 0.04


def test_fine_samples_pass_every_pair_at_the_threshold():
    shingles = np.random.default_rng(6).integers(1, 2**63, (2000, 60), dtype=np.uint64)
    sampler = near_duplicates.Sampler(near_duplicates.FINE_SAMPLES)
    one, other = (sampler(x.ravel(), np.ones(x.size), np.arange(0, x.size, 54)) for x in (shingles[:, :54], shingles[:, 6:]))
    assert ((one == other).mean(axis=0) >= near_duplicates.PLAUSIBLE_FINE).all()


def test_benchmark_items_are_found(spark, docs):
    item, long = prose(50, 40), prose(51, 5000)
    near = item.split()
    near[0] = "altered"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, prose(52, 40))], "item_id long, text string")
    rows = spark.createDataFrame([(500, f"{long} {item} {long}"), (501, f"{long} {' '.join(near)}"), (502, long), (503, item[:100])], "doc_id long, text string")
    rows = docs.unionByName(rows, allowMissingColumns=True)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contained_items(rows, items).collect()) == [(500, 1), (501, 1)]
    assert decontamination.without_items(rows, items).count() == rows.count() - 2


def test_token_files_round_trip(docs, spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a   b", "  lead", "trail  ", "\n\n x\ty", "é   z <|endoftext|> k's", "foo<|endoftext|> bar 12 3   x"]
    rows = docs.unionByName(spark.createDataFrame([(700 + k, t) for k, t in enumerate(odd)], "doc_id long, text string"), allowMissingColumns=True)
    files = token_files.write_token_files(rows, new_work_dir(spark, "tokens"), path)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in rows.collect() if r.doc_id is not None}
    seen = 0
    for file in files.orderBy("part").collect():
        opened = token_files.TokenFile(file.file)
        for k in reversed(range(len(opened.doc_ids))):
            seen += 1
            assert opened.doc_ids[k] is None or opened.ids(k).tolist() == expected[opened.doc_ids[k]]
    assert seen == rows.count()
    read = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.start for r in read] == np.cumsum([0, *[r.n_tokens for r in read]])[:-1].tolist()
    ids = [r.doc_id for r in read if r.doc_id is not None]
    assert ids == sorted(ids)


def test_personal_data_equals_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    checks = {
        "email": lambda x: True, "ip": lambda x: all(int(p) <= 255 for p in x.split(".")),
        "card": lambda x: 13 <= len(d := re.sub(r"\D", "", x)) <= 19 and personal_data.passes_luhn(d),
        "phone": lambda x: 9 <= len(re.sub(r"\D", "", x)) <= 15}
    pick = random.Random(3)
    texts = ["".join(pick.choice("0123456789012345.. +-()@ab%_é") for _ in range(80)) for _ in range(3000)]
    texts += ["write to a.b@mail.example.com, card 4111 1111 1111 1111.", "+1 (253) 555-3368", "a@b@c.org@d.net"]
    for text in texts:
        found = personal_data.find_spans(text)
        for kind, pattern in patterns.items():
            assert found[kind] == [m.span() for m in re.finditer(pattern, text) if checks[kind](m[0])], (kind, text)
    assert personal_data.find_spans("IBAN: DE89 3704 0044 0532 0130 00.")["account"] == [(6, 33)]
    assert personal_data.find_spans("see https://x.org/?user=ann now")["address"] == [(4, 27)]


def test_classifier_on_held_out_texts(spark):
    texts = [(k, prose(k, 50).replace(" ", "### ") if k % 3 == 0 else prose(k, 50)) for k in range(600)]
    rows = spark.createDataFrame([*texts, (None, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k, _ in texts], "doc_id long, quality int")
    scores = quality_classifier.score_quality(rows, labels, F.col("doc_id") < 400).collect()
    assert len(scores) == 602 and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scores if r.doc_id is not None and 400 <= r.doc_id < 600)


def test_disguised_insults_are_restored_and_scored(spark):
    insults = ["blockhead", "nitwit"]
    texts = [(k, f"{prose(k, 20)} {insults[k % 2]} {prose(k + 1, 20)}" if k % 4 < 2 else prose(k, 40)) for k in range(400)]
    hidden = ["bl0ckh3ad", "n1twit", "b l o c k h e a d", "nitwiiiit"]
    rows = spark.createDataFrame([*texts, *[(1000 + k, f"{prose(k, 9)} {x} {prose(k, 9)}") for k, x in enumerate(hidden)], (2000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 < 2)) for k, _ in texts], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(rows, labels, F.col("doc_id") < 300).collect()}
    assert all((scores[k] >= 0.7) == (k % 4 < 2) for k in range(300, 400))
    assert all(scores[1000 + k] >= 0.7 for k in range(len(hidden))) and scores[2000] < 0.7


def test_language_model_against_plain_counts(spark, docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").cache()
    got = language_model.score_documents(rows, F.col("doc_id") % 5 == 1).collect()
    tokens = {r.doc_id: [*WORD.findall((r.text or "").lower()), None] for r in rows.collect()}
    counts = Counter(t for k, x in tokens.items() if k % 5 != 1 for t in x)
    total = sum(counts.values())
    assert len(got) == len(tokens)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


@pytest.mark.parametrize("part_tokens", [2_000_000, 4_000])
def test_language_model_knows_what_follows_rare_words(spark, monkeypatch, part_tokens):
    """Each of 1000 made-up words is always followed by its own partner, and that by a common word."""
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    pick = random.Random(4)
    texts = [" ".join(f"a{i} b{i} the" for i in pick.sample(range(1000), 100)) for _ in range(80)]
    texts += [" ".join(f"a{i} b{i} the" for i in range(50)), " ".join(f"a{i} b{i + 1} the" for i in range(50)), " ".join(f"a{i} the b{i}" for i in range(50))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).cache()
    rows.count()
    scores = {r.doc_id: r.score for r in language_model.score_documents(rows, F.col("doc_id") >= 80).collect()}
    assert scores[80] > scores[81] + 50 and scores[80] > scores[82] + 50


def test_language_model_writes_less_than_the_texts(spark, monkeypatch):
    """Between its steps it keeps what grows with the distinct words, not a copy of all tokens."""
    written = []
    monkeypatch.setattr(language_model, "settle", lambda df, name: written.append(settle(df, name)) or written[-1])
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(3000)}" for _ in range(500)) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert language_model.score_documents(rows, F.col("doc_id") % 5 == 1).count() == len(texts)
    size = sum(os.path.getsize(f.removeprefix("file://")) for df in written for f in df.inputFiles())
    assert 0 < size < sum(map(len, texts)) / 10


def test_seating_matches_one_by_one_arrivals():
    chance = np.random.default_rng(1)
    fast = language_model.seat(np.full(4000, 200), np.full(4000, 3.0), 0.5, chance).mean()
    slow = []
    for _ in range(1000):
        tables = 1
        for seated in range(1, 200):
            tables += chance.random() < 3.0 / (3.0 + seated - 0.5 * tables)
        slow.append(tables)
    assert abs(fast - np.mean(slow)) < 0.5


def test_empty_tables(spark, empty, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.keep_good(empty).count() == 0
    assert mixing.mix(empty).count() == 0 and mixing.mixed(empty).count() == 0
    assert sharding.assign_shards(empty).count() == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert decontamination.contained_items(docs, items).count() == 0
    assert personal_data.personal_data(empty).count() == 0
    assert quality_classifier.score_quality(docs, labels).count() == docs.count()
    assert toxicity.score_toxicity(empty, labels).count() == 0
    assert language_model.score_documents(empty, F.lit(False)).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_files.read_token_files(token_files.write_token_files(empty, new_work_dir(spark, "tokens"), path)).count() == 0


def test_calibration_orders_scores():
    slope, _ = linear.calibrate(np.array([-2.0, -1.0, 1.0, 2.0]), np.array([0, 0, 1, 1]))
    assert slope > 0
