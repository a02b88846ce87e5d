"""Corpus operators against plain Python versions, over small tables that the tests build."""

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from alertwise.llm import credentials, decontaminate, logistic, mixing, near_duplicates, quality_classifier, quality_rules, revisits, token_files, tokens, toxicity

ODD = [None, "", " ", "\n\n", "word", "a  b \n c\t d", "é́ ü ñ", "<|endoftext|> x<|endoftext|>", "x" * 5000, "same line\nsame line\n", "#$% | <b>"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "su") for b in ("ra", "ne", "vo", "pi") for c in ("n", "s", "t", "", "lu")]


def prose(seed, n=120):
    pick = np.random.default_rng(seed).integers(0, len(WORDS), n)
    return " ".join(WORDS[i] + ("." if k % 9 == 8 else "") for k, i in enumerate(pick))


@pytest.fixture(scope="module")
def documents(spark):
    # Made up: prose, prose with marks after every word as junk, and odd texts.
    junk = lambda i: prose(i).replace(" ", "### ")
    rows = [(i, junk(i) if i % 3 == 0 else prose(i), "en" if i % 4 else "de", f"s{i % 5}", 600) for i in range(90)]
    rows += [(100 + i, t, None, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("clashes")).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(90)] + [(None, 1, None), (101, None, None)], "doc_id long, quality int, toxic int")


def test_quality_statistics_equal_a_plain_count(spark, documents, labels):
    model = quality_rules.fit(documents, labels)
    got = {r.doc_id: r for r in quality_rules.score(documents, model).collect()}
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or "")) and (r.kept or r.base_failed or row.doc_id % 3 == 0)
    kept = quality_rules.keep(documents, model)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i in range(90) if i % 3}


def test_signatures_measure_weighted_similarity():
    n = 400
    element = np.tile(np.random.default_rng(1).integers(1, 2**63, n).astype(np.uint64), 2)
    weight = np.concatenate([np.full(n, 2.0), np.where(np.arange(n) % 2, 2.0, 0.5)])
    a, b = near_duplicates.darts(element, weight, np.repeat([0, 1], n), 2, 4000)
    assert abs((a == b).mean() - weight[n:].sum() / weight[:n].sum()) < 0.03


def test_near_duplicates(spark, documents):
    close = prose(1, 400).split()
    changed = " ".join(close[:200] + ["another"] + close[201:])
    rows = [(500, " ".join(close)), (501, changed), (502, " ".join(close).upper()), (503, prose(77, 400)), (504, None), (505, ""), (505, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = dict(near_duplicates.classes(df).collect())
    assert got == {500: 500, 501: 500, 502: 500, 503: 503, 504: 504, 505: 504}
    assert sorted(r.doc_id for r in near_duplicates.keep_one(df).collect()) == [500, 503, 504]
    assert near_duplicates.classes(df.limit(0)).count() == 0


def test_texts_on_one_template_stay_apart_below_the_threshold(spark):
    # Made up: 300 words in common and 44 of their own, a similarity of 0.77.
    df = spark.createDataFrame([(i, f"{prose(1, 300)} {prose(100 + i, 44)}") for i in range(30)], "doc_id long, text string")
    assert all(r.doc_id == r.class_id for r in near_duplicates.classes(df).collect())


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(9, 40).split()
    swapped = [w if i not in (7, 20, 33) else "other" for i, w in enumerate(item)]
    rows = [(1, f"{prose(3)} {' '.join(item)} {prose(4)}"), (2, f"{prose(5)} {' '.join(swapped)}"), (3, prose(6, 300)), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short one")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find(df, benchmark).collect()}
    assert set(got) == {1, 2} and got[1].overlap_words >= 40 and got[2].equal_words == 37
    assert [r.doc_id for r in decontaminate.keep_clean(df, benchmark).orderBy("doc_id").collect()] == [3, 4]
    assert decontaminate.find(df, benchmark.limit(0)).count() == 0


def test_no_benchmark_overlap_of_enough_equal_words_is_missed():
    # Made up: every length from 13 to 30 words, with as many inner words replaced as the rule allows.
    random = np.random.default_rng(5)
    items = [prose(1000 + i, 13 + i % 18).replace(".", "").split() for i in range(900)] + [prose(999, 15).replace(".", "").split()]
    replaced = [set(random.choice(np.arange(1, len(x) - 1), len(x) // 5, replace=False)) for x in items[:-1]] + [{3, 7, 11}]
    texts = [" ".join(["before"] * 3 + ["other" if k in r else w for k, w in enumerate(x)] + ["after"] * 3) for x, r in zip(items, replaced)]
    block = decontaminate.seeds(np.arange(len(items)), pa.array([" ".join(x) for x in items]))
    got = {t: rest for t, i, *rest in decontaminate.overlaps(pa.array(texts), block) if t == i}
    assert got == {i: [3, len(x), len(x) - len(r)] for i, (x, r) in enumerate(zip(items, replaced))}


def test_short_benchmark_items_with_every_allowed_replacement():
    # Made up: items of 5 to 11 words, one for each choice of as many inner words as the rule allows.
    cases = [(n, gone) for n in range(5, 12) for gone in combinations(range(1, n - 1), n // 5)]
    items = [prose(2000 + i, n).replace(".", "").split() for i, (n, _) in enumerate(cases)]
    texts = [" ".join(["before", *("other" if k in gone else w for k, w in enumerate(x)), "after"]) for x, (_, gone) in zip(items, cases)]
    block = decontaminate.seeds(np.arange(len(items)), pa.array([" ".join(x) for x in items]))
    got = {t: rest for t, i, *rest in decontaminate.overlaps(pa.array(texts), block) if t == i}
    assert got == {i: [1, n, n - len(gone)] for i, (n, gone) in enumerate(cases)}


def test_benchmark_passage_behind_a_long_gap():
    item = prose(9, 51).split()
    block = decontaminate.seeds(np.array([7]), pa.array([" ".join(item)]))
    text = " ".join(item[:12] + ["other"] * 14 + item[26:])
    assert decontaminate.overlaps(pa.array([text]), block) == [(0, 7, 26, 25, 25)]


def test_mixing_meets_targets(spark, documents):
    names, model = mixing.fit(documents, documents.select("doc_id", F.col("source").alias("domain")))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    mixed, steps = mixing.mix(documents, names, model, path)
    assert {r.doc_id: r.n_tokens for r in mixed.collect()} == {r.doc_id: r.n_tokens for r in tokens.count_tokens(documents, path).collect()}
    assert mixed.where("rate < 0 or copies < 0").isEmpty() and mixed.count() == documents.count()
    membership, n = np.eye(3)[[0] * 6 + [1] * 3 + [2]], 100.0
    rows = [(i, int(n), m.tolist()) for i, m in enumerate(membership)]
    table = spark.createDataFrame(rows, "doc_id long, n_tokens long, membership array<double>")
    found = mixing.rates(membership, mixing.solve(table, 3, [0.2, 0.3, 0.5], 1000.0))
    assert np.allclose(found @ membership * n, [200, 300, 500], atol=5)
    with pytest.raises(ValueError, match="nowhere"):
        mixing.mix(documents, names, model, path, {"nowhere": 1.0})


def test_a_hundred_domains_are_told_apart(spark):
    # Made up: each domain has a word of its own.
    df = spark.createDataFrame([(i, f"{prose(i % 100, 3)} domain{i % 100} " * 5, f"d{i % 100}") for i in range(1000)], "doc_id long, text string, domain string")
    names, model = mixing.fit(df, df.select("doc_id", "domain"))
    rows = df.collect()
    told = model.probabilities(logistic.features(pa.array([r.text for r in rows]))).argmax(1)
    assert len(names) == 100 and np.mean([names[k] == r.domain for k, r in zip(told, rows)]) > 0.95


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_whole_text_encoding(spark, documents, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = {r.doc_id: r.text or "" for r in documents.collect()}
    ids = {k: x.ids for k, x in zip(rows, Tokenizer.from_file(path).encode_batch(list(rows.values()), add_special_tokens=False))}
    assert {r.doc_id: r.n_tokens for r in tokens.count_tokens(documents, path).collect()} == {k: len(v) for k, v in ids.items()}


def test_token_files_round_trip(spark, documents, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(documents, f"{scratch}/tokens", path, 2)
    got, start, tokenizer = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect(), 0, Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert [r.doc_id for r in got] == sorted(texts)
    for r in got:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = np.random.default_rng(0).integers(0, 70_000, 9999).astype(np.uint32)
    assert (token_files.unpack(*token_files.pack(some), len(some)) == some).all()


def test_secrets(spark):
    # Made up: none of these was ever a credential.
    own, shared = "Zk3" + "aB9x" * 9, "Qw7" + "eR2t" * 9
    rows = [(1, f"é token = 'abcdef12' x {own}", "r1", "o1"), (2, f"{shared} AKIA{'A1' * 9}", "r2", "o2"), (3, shared, "r3", "o3"), (4, None, None, None), (5, "secret=token:abcdef1 0123456789abcdef01234567", "r1", "o1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")
    got = dict(credentials.find(df).select("doc_id", credentials.spelled(F.col("spans"))).collect())
    assert got == {1: "assign:2:19,mixed:23:62", 2: "access:40:62", 3: "", 4: "", 5: "hex:21:45"}


def test_toxicity_reads_clauses(spark):
    # Made up: a mild invented insult stands for toxic words.
    rows = [(i, prose(i, 60) + (". You are a zorgblat, really." if i % 3 == 0 else "."), int(i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, toxic int")
    grammar = toxicity.fit(df, df.select("doc_id", "toxic"))
    got = dict(toxicity.score(df, grammar).collect())
    assert np.mean([(got[i] >= 0.5) == t for i, _, t in rows]) > 0.98 and 0 <= got[999] < 0.5
    # An insult that nobody is given, or that someone else is said to have used, is no toxic clause unless the labels say so.
    scores = grammar.scores(pa.array(["You are a zorgblat.", "He said you are a zorgblat.", "You are not a zorgblat."]))
    assert scores[0] >= 0.5 > max(scores[1:])
    assert toxicity.score(df.limit(0), grammar).count() == 0
    path = lambda *classes: toxicity.PATHS[[s := 0, *[s := toxicity.MACHINE[s, c] for c in classes]][-1]]
    assert path(toxicity.TARGET) == -1 and path(toxicity.INSULT) == 0 and path(toxicity.THREAT) == 8
    assert path(toxicity.NEGATION, toxicity.INSULT) == 2 and path(toxicity.INSULT, toxicity.NEGATION) == 0
    assert path(toxicity.REPORT, toxicity.TARGET, toxicity.INSULT) == 5


def test_co_training(spark, documents, labels):
    got = {r.doc_id: r.score for r in quality_classifier.score(documents, quality_classifier.fit(documents, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(90)]) > 0.95 and len(got) == documents.count()
    assert quality_classifier.fit(documents, labels.limit(0)).log_odds(np.zeros((1, quality_classifier.WIDTH))).sum() == 0


def test_views_teach_each_other_over_all_documents(spark):
    # Labelled texts say nothing, their sources all. Only the other documents connect words with sources.
    row = lambda i, text, source: (i, text, source, "en", 40)
    good, bad = "amber birch cedar dune", "umbra vexed wrack yodel"
    rows = [row(i, prose(i % 7, 10), "good" if i % 2 else "bad") for i in range(200)]
    rows += [row(i, f"{good if i % 2 else bad} {prose(i, 4)}", "good" if i % 2 else "bad") for i in range(200, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(7)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    unseen = spark.createDataFrame([row(1, good, None), row(2, bad, None), row(3, None, None)], docs.schema)
    scores = lambda model: {r.doc_id: r.text_score for r in quality_classifier.score(unseen, model).collect()}
    alone, together = (scores(quality_classifier.fit(docs, labels, rounds)) for rounds in (0, 2))
    assert together[1] > 0.8 > alone[1] and together[2] < 0.2 < alone[2]
    # Every document counts, wherever it is stored.
    (n, means), _ = quality_classifier.teach(docs, quality_classifier.fit(docs, labels, 0))
    assert n.sum() == 3000 and n.sum(1).tolist() == [1500, 1500]
    assert np.allclose((n[..., None] * means).sum((0, 1)), logistic.features(pa.array([r[1] for r in rows])).sum(0), rtol=1e-3)


def test_revisits(spark):
    rows = [
        (1, "http://A.example/x/", 10, "response", {"ETag": "v1", "Content-Length": "5"}, "first"), (2, "https://a.example:443/x#top", 20, "response", {"ETag": "v2"}, "second"),
        (3, "http://a.example/x", 15, "revisit", {"etag": "W/v1", "Content-Length": "0", "Age": "3"}, None), (4, "http://a.example/x", 25, "revisit", {"etag": "v1"}, None),
        (5, "http://a.example/x", 5, "revisit", None, None), (6, None, 30, "revisit", {}, None), (7, "http://a.example/x", 30, "revisit", {}, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, t long, kind string, headers map<string,string>, body string").withColumn("captured_at", F.timestamp_seconds("t"))
    rows_found = revisits.resolve(df.unionByName(df)).collect()
    got = {r.record_id: r for r in rows_found}
    assert len(rows_found) == len(got) and revisits.resolve(df.limit(0)).count() == 0
    assert {k: (r.outcome, r.response_id, r.body) for k, r in got.items()} == {
        3: ("resolved", 1, "first"), 4: ("changed", None, None), 5: ("no response", None, None), 6: ("no response", None, None), 7: ("resolved", 2, "second"),
    }
    assert got[3].headers == {"etag": "W/v1", "content-length": "5", "age": "3"}


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, documents, labels, scratch):
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(1, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns
        docs = spark.createDataFrame(docs.collect(), documents.schema)
    assert {r.doc_id for r in docs.collect()} == {i for i in range(2, 90) if i % 3}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), scratch).count() == 0


def test_encoder_with_little_memory_and_equal_hashes(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [x or "" for x in ODD] + [prose(i) for i in range(20)]
    expected = [x.ids + [2] for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    # Every hash is one of three, so that most pieces meet another one's.
    hashed = tokens.tx.Bytes.hash
    monkeypatch.setattr(tokens.tx.Bytes, "hash", lambda *args: hashed(*args) % np.uint64(3))
    encoder = tokens.Encoder(path)
    for part in (texts[:15], texts[15:], texts):
        ids, lengths = encoder.encode(pa.array(part, pa.string()), 2)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected[texts.index(part[0]) :][: len(part)]
