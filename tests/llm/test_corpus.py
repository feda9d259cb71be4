"""Corpus operators on small rows that the tests make up: brute force, laws and odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heliotel.llm import (contamination, jaccard_join, labelled, licences, mixing, perplexity_rules, personal_data, quality_classifier,
                          sharding, tagger, toxicity, url_rules)
from heliotel.llm import words as W
from heliotel.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, shard string, leaks string, epoch string, n string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of near copies, junk, nulls, empty and very long ones, ties and repeats."""
    draw = random.Random(1)
    vocabulary = ["the", "of", "and", "a"] * 8 + [f"w{k}" for k in range(400)]
    base = [[draw.choice(vocabulary) for _ in range(draw.randint(20, 90))] for _ in range(40)]
    out = [" ".join(b) for b in base]
    for k in range(60):
        copy = list(base[k % 12])
        for _ in range(k % 4):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(99)}"
        out.append(" ".join(copy))
    return out + [None, None, "", " \n\t", "one", "One", "two words", "é ü ñ", "ab " * 30_000, "x" * 200_000, out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    shared_dir(spark)
    rows = [(k, t, ["en", "fr", None][k % 3], ["a", "b", None, "c"][k % 4], "own", "own", "own", "own") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id here", None, None, None, None, None, None), rows[5]], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_word_keys_tell_words_apart():
    found = W.split_words(*W.text_bytes(pa.array(["b  aé\nB", None, "", "aé x"])), lower=True)
    assert found.first.tolist() == [0, 3, 3, 3, 5]
    assert found.key[0] == found.key[2] and found.key[1] == found.key[3] and len(set(found.key)) == 3


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_jaccard_join_equals_brute_force(docs, none, texts, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert {k: got[k] for k in range(len(texts))} == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(none).count() == 0
    kept = jaccard_join.keep_one_of_each(docs, 4, 85)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {None} == set(root)


def test_near_copies_without_or_with_shared_ids(spark):
    shared_dir(spark)
    family = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcdefgh"]
    rows = [(i, t) for t in family for i in (None, 7)] + [(100 + k, t + " end") for k, t in enumerate(family)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found, _ = jaccard_join.groups(docs)
    linked = jaccard_join.similar_classes(docs, found).collect()
    keys = {r["set_key"] for r in found.collect()}
    assert {r["set_key"] for r in linked} == keys and len(keys) == 16
    assert len({r["root"] for r in linked}) == 8


def test_tasks_of_a_large_cluster_hold_two_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2_000)
    rows = [(1, k, 100 + k % 5, [k], k, 0) for k in range(400)]  # no family stands out
    large = spark.createDataFrame(rows, "cluster long, set_key long, n_shingles long, keys array<long>, root long, bulk long")
    tasks = jaccard_join._paired(large, 85).join(large.select("set_key", "n_shingles"), "set_key").groupBy("block", "other").agg(
        F.sum("n_shingles").alias("n"), F.collect_list(F.struct("set_key", "side")).alias("members")).collect()
    assert max(t["n"] for t in tasks) < 4 * 2_000
    met = [frozenset((a, b)) for t in tasks for a, s in t["members"] for b, r in t["members"] if a < b and (s != r or s < 0)]
    assert len(met) == len(set(met)) == 400 * 399 // 2


def test_leaks_equal_brute_force(spark, docs, none, texts):
    items = spark.createDataFrame([(1, texts[3]), (2, "Two words"), (3, None), (4, " .. "), (None, texts[7]), (1, texts[3])], "item_id long, text string")
    got = {r["doc_id"]: r for r in contamination.leak_report(docs, items).collect()}
    assert got[3]["n_hit"] == got[3]["n_words"] and got[3]["contaminated"] and got[3]["n_items"] == 1
    assert got[106]["n_hit"] == 2 and got[106]["spans"][0].asDict() == {"start": 0, "end": 9}
    assert got[100]["n_words"] == 0 and not got[100]["contaminated"] and not got[20]["contaminated"]
    assert contamination.leak_report(none, items).count() == 0
    clean = contamination.drop_leaks(docs, items)
    assert sorted(clean.columns) == sorted(docs.columns) and clean.where("doc_id = 3").count() == 0


def test_leaks_in_several_passes(spark, docs, texts, monkeypatch):
    items = spark.createDataFrame([(k, texts[k]) for k in range(8)], "item_id long, text string")
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
    once = contamination.leak_report(docs, items).select(*columns).collect()
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 1000)
    again = contamination.leak_report(docs, items).select(*columns).collect()
    assert sorted(once, key=str) == sorted(again, key=str)


def test_shards_are_whole_and_near_equal(docs, none):
    docs = docs.where("doc_id is null or doc_id not in (108, 109)")  # single texts larger than a shard
    rows = sharding.shard(docs, 4).collect()
    assert len(rows) == docs.count()
    for one in range(4):
        mine = [r for r in rows if r["shard"] == one]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
    size = [sum(r["size"] for r in rows if r["shard"] == one) for one in range(4)]
    assert max(size) - min(size) <= 2 * max(r["size"] for r in rows)
    assert sharding.shard(none, 4).count() == 0


def test_budgets_pass_shortages_to_siblings_first(spark, docs, none):
    leaves = spark.createDataFrame([(["x", "a"], 10), (["x", "b"], 100), (["y", "a"], 1000)], "names array<string>, tokens long")
    got = {r["path"].split(mixing.SEPARATOR)[0] + r["path"][-1]: r["budget"] for r in mixing.budgets(leaves, 2, {}, F.lit(200.0), 1).collect()}
    assert got == {"xa": 10.0, "xb": 90.0, "ya": 100.0}
    got = {r["path"][0] + r["path"][-1]: r["budget"] for r in mixing.budgets(leaves, 2, {("x",): 9}, F.lit(300.0), 1).collect()}
    assert got == {"xa": 10.0, "xb": 100.0, "ya": 190.0}
    got = {r["path"][0] + r["path"][-1]: r["budget"] for r in mixing.budgets(leaves, 2, {("x", "b"): 0}, F.lit(500.0), 1).collect()}
    assert got == {"xa": 10.0, "xb": 0.0, "ya": 490.0}  # what a leaf of weight 0 could take goes to the others
    levels = [F.col("lang"), F.col("source")]
    every = mixing.mix(docs, levels, {}, share=1.0, epochs=1)
    assert every.count() == docs.count()
    half = mixing.mix(docs, levels, {("en",): 3}, share=0.5, epochs=2).collect()
    assert len(half) == len({(r["doc_id"], r["text"], r["epoch"]) for r in half}) + sum(1 for r in half if r["doc_id"] == 5) // 2
    assert mixing.mix(none, levels, {}).count() == 0


def test_quality_rules_measure_and_keep(docs, none, texts):
    got = {r["doc_id"]: r for r in perplexity_rules.quality_report(docs).collect()}
    assert got[108]["base_failed"] and got[108]["n_repeat_words"] == 30_000 and got[100]["base_failed"] and got[100]["n_words"] == 0
    assert np.mean([got[k]["kept"] for k in range(40)]) > 0.9
    assert perplexity_rules.quality_report(none).count() == 0
    assert perplexity_rules.keep_good(docs).columns == docs.columns


def test_language_model_grows_with_the_corpus(spark):
    draw = np.random.default_rng(4)
    words = np.array([f"w{k}" for k in range(5_000)])
    chance = 1 / np.arange(1, 5_001)

    def corpus(n, lang):
        return [(lang, " ".join(draw.choice(words, 200, p=chance / chance.sum()))) for _ in range(n)]

    size = []
    for n in (50, 800):  # a small language beside the growing one keeps its pairs
        model = perplexity_rules.fit(spark.createDataFrame(corpus(n, "a") + corpus(50, "b"), "lang string, text string"))
        size.append((len(model.words), len(model.pairs)))
        n_ids = len(model.words) + 2 * len(model.langs)
        of_b = perplexity_rules.lookup(model.words, perplexity_rules.in_language(np.full(1, model.langs["b"]), W.split_words(*W.text_bytes(pa.array(["w0"]))).key), np.arange(len(model.words)), -1)
        assert of_b[0] >= 0 and (model.pairs % n_ids == of_b[0]).sum() > 10
    assert size[1][0] > 1.5 * size[0][0] and size[1][1] > 1.5 * size[0][1]


def test_stages_return_columns_of_any_name(spark, docs):
    own = docs.withColumns({name: F.lit("own") for name in ("kept", "m", "row", "band", "quality_measures", "own_leaks")})
    assert {tuple(r)[-6:] for r in perplexity_rules.keep_good(own).collect()} == {("own",) * 6}
    items = spark.createDataFrame([(1, "Two words")], "item_id long, text string")
    clean = contamination.drop_leaks(own, items)
    assert clean.columns == own.columns and {r["leaks"] for r in clean.where("doc_id is not null").collect()} == {"own"}


def test_url_rules(spark):
    urls = ["http://a.Example.net/en/1?x", "https://b.net/fr", "ftp://net", "no scheme", None, "x://fr.org/fr/#a", "http://other.com/", "http://enet/a"]
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "block")], "host string, path string, verdict string")
    shared_dir(spark)
    got = [(r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert got == [("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/fr/", "block"), (None, "allow"), (None, "allow")]
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    shared_dir(spark)
    universe = spark.range(30_000).select(F.xxhash64("id").alias("key"))
    cascade = url_rules.build(spark.range(0, 30_000, 11).select(F.xxhash64("id").alias("key")), universe)
    keys = universe.toPandas()["key"].to_numpy()
    assert (cascade.holds(keys) == (np.arange(30_000) % 11 == 0)).all()


def test_licence_notices(spark, docs, none):
    rows = spark.createDataFrame([(1, "é text\nReleased under the MIT license.\nmore"), (2, "Licensed under the moon"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licences.licence_report(rows).collect()}
    assert got[1]["licences"] == ["MIT"] and (got[1]["notices"][0]["start"], got[1]["notices"][0]["end"]) == (7, 38)
    assert got[2]["licences"] == [] == got[3]["licences"]
    assert licences.licence_report(docs).count() == docs.count() and licences.licence_report(none).count() == 0


def test_licence_notices_within_lines_across_lines_and_whole_texts():
    whole = dict(licences.standard_templates())
    texts = ["Copyright 2024 Ann Lee. Released under the MIT License.", "All of it is\nreleased under\nthe MIT License, as is the rest of our work.",
             "Copyright (c) 2024 Ann Lee\n\n" + whole["MIT"], "x y z " * 50 + whole["Apache-2.0"] + " and more words" * 50, whole["BSD-2-Clause"], whole["BSD-3-Clause"],
             "# " + licences.HEADERS["GPL-2.0"].replace(" the ", " the\n# "), whole["GPL-3.0"], "Licensed under the Apache License, Version 1.1, in part"]
    found = licences._notices(pa.array(texts), licences.compile_templates(licences.standard_templates()), licences.DICE)
    assert [sorted({n["licence"] for n in x}) for x in found] == [["MIT"], ["MIT"], ["MIT"], ["Apache-2.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["GPL-2.0"], ["GPL-3.0"], []]
    assert texts[0][found[0][0]["start"]:found[0][0]["end"]] == "Released under the MIT License."


def test_patterns_for_personal_data():
    # Made-up contact data in reserved ranges.
    text = "a.b@mail.example.com, 192.0.2.7 or 192.0.2.700, 4111 1111 1111 1111 and 4111 1111 1111 1112, +1 (202) 555-0143"
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.patterns(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "192.0.2.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    assert personal_data.patterns("@ a@b +1 1.2.3") == []


def test_personal_data_report(docs, none):
    got = {r["doc_id"]: r for r in personal_data.personal_data_report(docs).collect()}
    assert len(got) == docs.select("doc_id").distinct().count() and got[100]["spans"] == ""
    assert personal_data.personal_data_report(none).count() == 0


def test_tagger_learns_marked_characters():
    draw = np.random.default_rng(2)
    ids = draw.integers(98, 110, (200, 32))
    tags = np.zeros_like(ids)
    for k, at in enumerate(draw.integers(2, 26, 200)):
        ids[k, at:at + 4], tags[k, at:at + 4], tags[k, at] = 50, 2, 1
    model = tagger.train(ids[:150], tags[:150], 3, steps=120)
    assert (model.decode(model.scores(ids[150:].T)).T == tags[150:]).mean() > 0.98


def test_nearest_examples_equal_brute_force(spark):
    draw = random.Random(8)
    words = [f"word{k}" for k in range(300)]
    # Made-up texts; "grumble" words stand for insults.
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(3, 60))) + (" grumble grumbled" if k % 5 == 0 else "") for k in range(200)]
    texts += [texts[7] + " extra", "", None]
    sample = spark.createDataFrame([(k, t, int(k % 5 == 0 and k < 200)) for k, t in enumerate(texts)], "doc_id long, text string, label int")
    index = toxicity.build_index(sample)
    assert len(index.known.leaning) > 0
    row, term, unknown = index.known.of(pa.array(texts + ["word1 word2 unheard words", texts[9]]))
    weight = index.known.weights(row, term, unknown)
    vectors = np.zeros((len(texts) + 2, len(index.known.idf)))
    vectors[row, term] = weight
    place = {int(d): k for k, d in enumerate(index.ids)}
    for one in range(len(vectors)):
        mine = row == one
        held, cosine = index.nearest(term[mine], weight[mine]) if mine.any() else ([], [])
        every = sorted(((-round(float(vectors[one] @ vectors[d]), 4), d) for d in place), key=lambda x: x)[:toxicity.NEAREST]
        want = [-c for c, _ in every if -c >= toxicity.LEAST_COSINE]
        assert np.allclose(cosine, want, atol=2e-4)
    held, cosine = index.nearest(term[row == len(texts) + 1], weight[row == len(texts) + 1])
    assert cosine[0] == 1 and index.ids[held[0]] == 9  # a copy of an example finds it


def test_classifiers_on_a_held_out_fold(spark, sf01, docs, none):
    read = lambda name: spark.read.parquet(f"{sf01}/{name}.parquet")
    labels = read("labels")
    for scores, label, least in ((quality_classifier.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.9)):
        out = scores(read("documents"), labels)
        held = out.where("held_out").join(labels, "doc_id").toPandas()
        assert (held["predicted"] == held[label]).mean() >= least and held["score"].between(0, 1).all()
        few = labels.limit(0)
        assert scores(docs, few).count() == docs.count() and scores(none, few).count() == 0
    sample = labelled.training_texts(read("documents"), labels, "toxic")
    assert sample.where(labelled.held_out(F.col("doc_id"))).count() == 0
