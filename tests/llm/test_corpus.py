"""Corpus operators on small tables built here, against plain Python versions; odd rows included."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from matchmart.llm import (language, metric_tree, mixing, ngram_model, quality, secret_scan, simhash,
                           toxicity)
from matchmart.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the cat sat on a warm mat while it was raining over the old town and people went home".split()
GERMAN = "der alte Hund schläft vor dem großen Haus und wartet auf die Kinder aus der Schule".split()
FRENCH = "le petit chat dort sur la chaise près de la fenêtre et rêve de poissons frais".split()


def prose(words: list[str], size: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=size))


# ---------------------------------------------------------------- near-duplicates

def test_chain_of_links_is_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"))
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    texts = [None, "", "One", "one two", "É É é Ü", "\x1f a b c"]
    for i in range(12):
        base = prose(ENGLISH, 300, i).split()
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base[:-1]), " ".join(base[:150] + base[152:])]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in found.collect()}
    prints, group = [plain_fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert found == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_links_join_exactly_values_two_bits_apart(spark):
    draw = random.Random(3)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(30):
        value = draw.getrandbits(64)
        values |= {value, value ^ 1 << draw.randrange(64), value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)}
    signed = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for row in simhash.links(df).collect():
        assert ((row.fingerprint ^ row.other) & (1 << 64) - 1).bit_count() <= 2
    near = {a for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    linked = {int(np.int64(v).astype(np.uint64)) for r in simhash.links(df).collect() for v in r}
    assert linked == near


# ---------------------------------------------------------------- quality rules

def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_cascade(spark):
    good = prose(ENGLISH, 40, 1)
    texts = [None, "", " \n\t ", "a b c", good, good.upper(), "x | y | " * 30, "a b c d e f\n" * 9, "🙂 é ü " * 12,
             "a a a a a a a", prose(ENGLISH, 3000, 2)]
    df = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    found = {r.doc_id: r for r in quality.cascade(df, first="n_words < 10").collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in quality.COUNTS) == plain_counts(text), text
    assert found[4].rejected_by is None and found[10].rejected_by is None
    assert all(found[i].rejected_by for i in (0, 1, 2, 3, 5, 6))
    assert quality.cascade(df.limit(0)).count() == 0


# ---------------------------------------------------------------- language

def test_language_of_texts_not_learned_from(spark):
    kinds = {"en": ENGLISH, "de": GERMAN, "fr": FRENCH}
    rows = [(i, prose(kinds[name], 30, i), name) for i, name in enumerate(list(kinds) * 40)]
    df = spark.createDataFrame(rows + [(900, None, "en"), (901, "?! 12", None)], "doc_id long, text string, lang string")
    model = language.fit(df.where(~language.held_out("doc_id")), per_language=20)
    found = language.predict(df, model).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 900] == [("und", 0.0)] * 2
    assert all(0 <= r.score <= 1 for r in found)
    empty = language.fit(df.limit(0))
    assert {r.lang_pred for r in language.predict(df, empty).collect()} == {"und"}


# ---------------------------------------------------------------- secrets

# The credentials below are made up for the test.
KEY = "c3RhdGlj9xQ2mZ7vLpT4kW8yR1nB6dHs0fJ5gAeU"


def test_secrets_are_found_and_masked(spark):
    texts = [None, "", f'API_KEY = "{KEY}" and more', "AKIA" + "ABCDEFGH12345678", "0123456789abcdef0",
             f"see {KEY} there", "Donaudampfschifffahrtsgesellschaft or /usr/share/documentation/readme",
             "password: short", "token=secret=abcdefghijkl"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.scan(df).collect()}
    assert found[0] == found[1] == found[6] == found[7] == []
    assert found[2] == [("assign", 0, 11 + len(KEY))]
    assert found[3] == [("access", 0, 20)] and found[4] == [("hex", 0, 17)]
    assert found[5] == [("random", 4, 4 + len(KEY))]
    assert found[8] == [("assign", 0, len(texts[8]))]
    # A string inside a known span is not tested, one right after it is.
    text = f"token={KEY} {KEY} AKIA{'Z' * 20} {KEY}"
    tested = [s for s, *_ in secret_scan._tested(text, secret_scan.known_spans(text))]
    assert tested == [m.start() for m in re.finditer(KEY, text)][1:]
    masked = {r.doc_id: r.text for r in secret_scan.redact(df).collect()}
    assert masked[0] is None and masked[5] == "see [SECRET] there" and masked[6] == texts[6]
    assert secret_scan.scan(df.limit(0)).count() == 0


def test_short_random_strings_are_judged_too(spark):
    # The keys are made up for the test.
    keys = ["q7Zx2LmV9tKb", "Xk29fQz7Lw3TbR8v", "h4Gt9Zq2Wm7Kc5Xp1Bd"]
    texts = [f"see {key} there" for key in keys] + ["internationally acknowledged misunderstandings"] * 5
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.scan(df).collect()}
    assert found == {i: [("random", 4, 4 + len(keys[i]))] if i < 3 else [] for i in range(len(texts))}


def test_random_strings_are_those_that_pass_a_sorted_false_discovery_test(spark):
    """Every string of a length class by its p-value, the least likely first, without counts by bin."""
    rng = random.Random(41)
    # The keys are made up for the test.
    strings = ["".join(rng.choices(secret_scan.ENCODINGS[i % 4], k=rng.choice([14, 22, 30, 50])))
               for i in range(60)]
    strings += ["".join(rng.choices(ENGLISH, k=6)) for _ in range(200)]
    rng.shuffle(strings)
    df = spark.createDataFrame(list(enumerate(strings)), "doc_id long, text string")
    tested = collections.defaultdict(list)
    for i, text in enumerate(strings):
        if not secret_scan.known_spans(text) and len(text) >= 12 and re.fullmatch(r"[A-Za-z0-9+/_-]+", text):
            size = sum(len(text) >= least for least in (12, 20, 28, 40, 64, 128))
            tenths = min(math.floor(-10 * math.log10(max(secret_scan.text_p_value(text), 1e-300))), 300)
            tested[size].append((10 ** (-tenths / 10), i))
    want = set()
    for found in tested.values():
        found.sort()
        passed = [p for place, (p, _) in enumerate(found, 1) if p <= 0.01 * place / len(found)]
        want |= {i for p, i in found if passed and p <= passed[-1]}
    got = {r.doc_id for r in secret_scan.scan(df).collect() if any(s.kind == "random" for s in r.secrets)}
    assert got == want and len(want) > 10


# ---------------------------------------------------------------- source mix

def test_siblings_cover_a_shortage_before_other_branches():
    sizes = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    budgets = mixing.leaf_budgets(sizes, {}, 400)
    assert budgets == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    short = mixing.leaf_budgets({("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 1000}, {}, 400)
    assert short == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 370}
    assert mixing.leaf_budgets(sizes, {("b",): 3.0}, 400)[("b", "z")] == 300


def test_mix_fills_budgets_with_whole_epochs_and_a_prefix(spark):
    rows = [(i, "word " * 10, "en" if i % 4 else None, "s") for i in range(400)] + [(999, None, "en", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(df, ["lang", "source"], {}, max_epochs=2).collect()
    words = collections.Counter(r.lang for r in mixed if r.text)
    # Half of 4000 words each: the unknown language has 1000 and gives them twice.
    assert words[None] == 200 and words["en"] == 200
    assert {r.epoch for r in mixed if r.lang is None} == {0, 1}
    again = mixing.mix(df, ["lang", "source"], {}, max_epochs=2).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in mixed)
    assert mixing.mix(df.limit(0), ["lang", "source"], {}).count() == 0


def test_mix_selects_the_prefix_that_a_full_sort_gives(spark):
    """Each leaf's documents in the order of each epoch, taken one by one until the budget is full."""
    rows = [(i, f"s{(i % 9) // 4}", (i * 37) % 90) for i in range(3000)]
    rows += [(3000, None, 50), (3001, None, 0), (3002, "s1", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = {("s0",): 5.0, ("s1",): 1.0}
    got = mixing.mix(df, ["source"], weights, tokens=F.col("size"), share=0.9, max_epochs=3)
    turns = {(r.doc_id, r.epoch): r.turn for r in df.crossJoin(spark.range(3).toDF("epoch")).select(
        "doc_id", "epoch", F.xxhash64(F.lit(17), F.col("epoch").cast("int"), "doc_id").alias("turn")).collect()}
    leaves = collections.defaultdict(dict)
    for key, source, size in rows:
        leaves[source or "unknown",][key] = size or 0
    sizes = {leaf: sum(docs.values()) for leaf, docs in leaves.items()}
    want = set()
    for leaf, budget in mixing.leaf_budgets(sizes, weights, 0.9 * sum(sizes.values()), 3).items():
        for epoch in range(3):
            for key in sorted(leaves[leaf], key=lambda k: turns[k, epoch]):
                if budget > 1e-6:
                    want.add((key, epoch))
                    budget -= leaves[leaf][key]
    assert {(r.doc_id, r.epoch) for r in got.collect()} == want


# ---------------------------------------------------------------- search

def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 60)
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(300, 6)), 1)
    vectors[50:120] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 6), (1003, [None] * 6), (1100, [float("inf")] * 6)]
    df = spark.createDataFrame(rows + odd, "id long, v array<double>")
    found = metric_tree.top_products(df.select("id", metric_tree.scaled("v").alias("vector")), F.col("id") % 20 == 0, 7)
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = []
    for own in range(0, 300, 20):
        scores = whole @ whole[own]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != own][:7]
        expected += [(own, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert found.count() == len(expected)
    empty = df.limit(0).select("id", metric_tree.scaled("v").alias("vector"))
    assert metric_tree.top_products(empty, F.lit(True)).count() == 0


def test_rows_that_share_an_id_are_all_searched(spark):
    rows = [(0, [1, 0]), (1, [5, 0]), (1, [9, 0]), (2, [7, 0]), (0, [-1, 0])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    found = metric_tree.top_products(df, F.col("id") == 0, 3).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0, -1), (0, 1, 1, 9), (0, 2, 1, -5), (0, 2, 2, 7), (0, 3, 1, 5), (0, 3, 2, -7)]


# ---------------------------------------------------------------- language model

def plain_scores(texts: list, order: int = 3, corpus: list | None = None) -> list[float]:
    """Every word of each text against all other texts, or against a corpus."""
    documents = [(t or "").split() for t in texts]

    def counted(rows: list) -> collections.Counter:
        return collections.Counter(tuple(d[i:i + n]) for d in rows for n in range(1, order + 1)
                                   for i in range(len(d) - n + 1))

    every = [(t or "").split() for t in corpus] if corpus is not None else documents
    grams, total, sums = counted(every), sum(map(len, every)), []
    for document in documents:
        own = counted([document] if corpus is None else [])
        others = max(total - (len(document) if corpus is None else 0), 1)

        def score(gram: tuple) -> float:
            if not gram:
                return 1 / others
            if found := grams[gram] - own[gram]:
                return found / (grams[gram[:-1]] - own[gram[:-1]] if gram[:-1] else others)
            return 0.4 * score(gram[1:])

        sums.append(sum(math.log(score(tuple(document[max(0, i - order + 1):i + 1]))) for i in range(len(document))))
    return sums


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_ngram_scores_equal_direct_backoff(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "BLOCK_WORDS", 300)
    texts = [prose(ENGLISH, 40, i) for i in range(30)] + [None, "", "the", "rare words only", "cat sat", prose(ENGLISH, 40, 3)]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, block long")
    df = df.union(df.where("doc_id = 5"))
    found = ngram_model.score(df, order=order).collect()
    expected = plain_scores(texts + [texts[5]], order)
    assert len(found) == len(texts) + 1
    for row in found:
        assert row.log_score == pytest.approx(expected[row.doc_id])
        assert row.n_words == len((texts[row.doc_id] or "").split())
        assert (row.mean_log_score is None) == (row.n_words == 0)
    assert ngram_model.score(df.limit(0)).count() == 0
    assert [r.log_score for r in ngram_model.score(df.where("doc_id IN (30, 31)")).collect()] == [0, 0]


def test_texts_from_outside_are_scored_against_a_corpus(spark):
    corpus, texts = [prose(ENGLISH, 60, i) for i in range(20)], [prose(ENGLISH, 30, 99), "zzz the cat", None]
    tables = [spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, corpus)]
    found = {r.doc_id: r.log_score for r in ngram_model.score(tables[0], corpus=tables[1]).collect()}
    assert found == pytest.approx(dict(enumerate(plain_scores(texts, corpus=corpus))))
    alone = {r.doc_id: r.log_score for r in ngram_model.score(tables[0], corpus=tables[1].limit(0)).collect()}
    assert alone == pytest.approx(dict(enumerate(plain_scores(texts, corpus=[]))))


def test_prose_scores_between_random_letters_and_repeated_text(spark):
    # Made-up documents: prose over few words, one of them twice, and one of random letters.
    draw = random.Random(8)
    letters = " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(80))
    texts = [prose(ENGLISH, 80, i) for i in range(40)] + [letters, prose(ENGLISH, 80, 7)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.mean_log_score for r in ngram_model.score(df).collect()}
    prose_scores = [found[i] for i in range(40) if i != 7]
    assert found[40] < min(prose_scores) and found[7] == found[41] > max(prose_scores)


def test_every_word_of_a_large_vocabulary_is_known(spark):
    # 60,000 different words, each found twice and always after the same word.
    words = [f"w{i}" for i in range(60_000)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, len(words), 100)] * 2
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_model.score(df).collect()
    assert [r.log_score for r in found] == pytest.approx([math.log(1 / 119_900)] * len(texts))


# ---------------------------------------------------------------- toxicity

def test_toxic_texts_are_told_from_clean_ones(spark):
    # The remarks are made up for the test.
    insults = ["you idiot", "what a moron", "worthless trash", "stupid loser", "pathetic scum"]
    rows = [(i, prose(ENGLISH, 40, i) + (" " + insults[i % 5] if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = df.where("doc_id < 200").select("doc_id", "toxic").union(
        spark.createDataFrame([(250, None), (None, 1)], "doc_id long, toxic int"))
    # Quality is known for half of the labelled texts.
    labels = labels.withColumn("quality", F.expr("IF(doc_id % 2 = 0, int(doc_id % 5 > 0), NULL)"))
    chain = toxicity.fit(df.select("doc_id", "text"), labels)
    assert list(chain.models) == ["quality", "toxic"]
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    found = toxicity.predict(df.select("doc_id", "text").union(odd), chain).collect()
    assert all(r.toxic == (r.doc_id % 3 == 0) for r in found if r.doc_id < 900)
    assert not any(r.toxic for r in found if r.doc_id >= 900)
    nothing = toxicity.fit(df.select("doc_id", "text"), labels.limit(0))
    assert not any(r.toxic for r in toxicity.predict(odd, nothing).collect())


def test_a_later_category_learns_from_the_earlier_ones():
    """Toxic texts are those that belong to the first category by either of two words."""
    texts = [{f"w{i % 7}", ("mild", "sharp", "bitter")[i % 3]} for i in range(300)]
    first = np.array([float(i % 3 > 0) for i in range(300)])
    chain = toxicity.fit_chain(texts, {"harsh": first, "toxic": first, "unknown": np.full(300, np.nan)})
    found = chain.predict(["a mild w1", "a sharp w1", "bitter", None])
    assert [p > 0.5 for p in found["harsh"]][:3] == [p > 0.5 for p in found["toxic"]][:3] == [False, True, True]
    assert chain.models["toxic"][len(chain.terms)] > 1.0
    assert not found["unknown"].any()


# ---------------------------------------------------------------- pipeline

def test_pipeline_stages_keep_clean_documents(spark, scratch):
    rows = [(i, prose([ENGLISH, GERMAN][i % 2], 80, i), ["en", "de"][i % 2], f"s{i % 3}", 1) for i in range(60)]
    # The key is made up for the test.
    rows += [(60, rows[0][1], "en", "s0", 1), (61, f"{prose(ENGLISH, 60, 61)} token = {KEY}", None, None, None),
             (62, None, None, None, None), (None, prose(ENGLISH, 50, 62), "en", "s1", 5), (63, "12 !", "en", "s1", 4)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for place, (name, function) in enumerate(corpus_pipeline.STAGES):
        docs = function(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{place}")
        docs = spark.read.parquet(f"{scratch}/{place}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert place == 4 or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {*range(60), 61, None}
    assert kept[0] == clean | {60} and kept[1] == kept[2] == clean
    masked = spark.read.parquet(f"{scratch}/2").where("doc_id = 61").first()
    assert KEY not in masked.text and masked.n_chars == len(masked.text)


def test_pipeline_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
