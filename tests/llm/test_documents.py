"""Document operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trilha.llm import block_naming, class_lm, licence_scan, near_dedup, sharding, toxicity, union_find
from trilha.llm.lz_fingerprint import fingerprint
from trilha.llm.superminhash import superminhash
from trilha.llm.words import hash_words, mix, shingle_sets

SCHEMA = "doc_id long, text string, rank int, score string"  # the last two clash with working columns
PROSE = "the river ran past old stone houses while children played near quiet gardens and boats went slowly north".split()


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(PROSE) + str(chosen.randrange(30)) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    words, chosen = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[chosen.randrange(len(words))] = f"new{chosen.randrange(99)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rows = [None, "", " \t\n", "one", "One", "one  two", "one\ttwo ", "one two", "A b", "é\x00ü", "x" * 40_000]
    rows += [prose(i, 200) for i in range(6)] + [edited(prose(1, 200), i, i // 4) for i in range(30)] + [prose(9, 20_000)] * 2
    return {i * 3 + 1: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s") for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    forest = union_find.Forest()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                forest.link(a, b)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), forest.root(i), forest.root(i) == i) for i, s in sets.items()
    }
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity():
    elements = mix(np.arange(1, 1201, dtype=np.uint64))
    a, b = superminhash(elements[:1000], 200), superminhash(elements[200:], 200)
    assert abs((a == b).mean() - 800 / 1200) < 0.12
    assert len(np.unique(superminhash(elements[:1], 100) >> 24)) == 100  # one element visits every slot once


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(i, i + 1) for i in range(100, 130)] + [(7, 7)]
    random.Random(1).shuffle(links)
    got = union_find.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {(r.id, r.component) for r in got} == {(i, 0) for i in range(1, 61)} | {(i, 100) for i in range(101, 131)}


@pytest.mark.parametrize("block", [7, 16384])
def test_exact_duplicates_match_a_dictionary(docs, no_docs, texts, block):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items() if block > 100 or len(t or "") < 3000}
    groups: dict[str, list[int]] = {}
    for i, t in normal.items():
        groups.setdefault(t, []).append(i)
    rows = docs.where(F.col("doc_id").isin(list(normal)))
    got = {r.doc_id: tuple(r)[1:] for r in block_naming.exact_duplicates(rows, block_characters=block).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items()}
    assert block_naming.exact_duplicates(no_docs).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(5, "a", None, "")] * 3 + [(None, "a", None, "")], SCHEMA)
    got = block_naming.exact_duplicates(rows).collect()
    assert len(got) == 4 and sum(r.kept for r in got) == 1 and {r.keep_id for r in got} == {5}


def test_shards_are_whole_and_even(docs, no_docs, texts, spark):
    got = sharding.place_by_bytes(docs, 4, F.xxhash64("text")).toPandas()
    assert sorted(got.doc_id) == sorted(texts)
    assert all(sorted(s) == list(range(len(s))) for s in got.groupby("shard")["slot"].apply(list))
    same = spark.createDataFrame([(i, "copy", None, "") for i in range(4000)], SCHEMA)
    sizes = sharding.place_by_bytes(same, 16, F.xxhash64("text")).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()
    assert len(sizes) == 16 and sizes.n.max() - sizes.n.min() <= 5
    assert sharding.place_by_bytes(no_docs, 4, F.xxhash64("text")).count() == 0


def test_equal_texts_share_a_shard_beside_a_common_one(spark):
    rows = [(i, "common " * 20) for i in range(4000)] + [(9000 + i, None if i % 8 == 0 else "" if i % 8 == 1 else f"text {i // 4} " * 3) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.place_by_bytes(docs, 16, F.xxhash64(F.coalesce("text", F.lit("")))).join(docs, "doc_id")
    split = got.groupBy(F.coalesce("text", F.lit(""))).agg(F.count_distinct("shard").alias("n")).where("n > 1")
    assert split.count() <= 15  # as many as there are cuts
    sizes = [r.n for r in got.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 300


def test_word_counts_and_probabilities(spark, docs, no_docs):
    # A tenth of the words occur once, so a good model expects new words in new texts.
    train = spark.createDataFrame([(i, edited(prose(i, 300), i, 0) + "".join(f" w{i}x{j}" for j in range(30)), None, "") for i in range(60)], SCHEMA)
    model = class_lm.train(train)
    got = class_lm.score(docs, model).toPandas().set_index("doc_id")
    assert got.n_tokens[1] == 1 and (got.n_known <= got.n_tokens).all() and (got.score < 0).all()
    held = class_lm.score(spark.createDataFrame([(1, prose(999, 500) + "".join(f" v{j}y" for j in range(50)), None, "")], SCHEMA), model).first()
    assert held.score > held.base_score
    assert np.allclose((10**model.transitions).sum(axis=1), 1)
    assert class_lm.score(no_docs, class_lm.train(no_docs)).count() == 0


def test_clustering_goes_on_while_it_gains_and_never_ends_below_its_start(spark):
    # Made-up pairs: of 80 words, each kind is followed by the same kind or the next; then pairs that say nothing.
    chosen, kinds = random.Random(2), 5
    telling = [(a, (a + kinds * chosen.randrange(16) + chosen.randrange(2)) % 80, 1) for a in chosen.choices(range(80), k=4000)]
    for rows, least in ((telling, 1.0), ([(i % 80, i // 80, 1) for i in range(6400)], 0.0)):
        pairs = spark.createDataFrame(rows, "a long, b long, n long").coalesce(1)
        start, end = (class_lm.log_likelihood(class_lm.cluster_words(pairs, 80, rounds)[1]) for rounds in (0, None))
        assert end >= start + least


def test_rarer_words_get_classes_by_their_neighbours(spark, monkeypatch):
    # Made-up texts: x words stand between "the" and "runs", y words between "go" and "now", all of equal length.
    # Without rounds of clustering, each of the six frequent words has a class of its own.
    chosen = random.Random(4)
    kinds = [("the x{:02} runs", "go y{:02} now")[i % 2].format(max(0, chosen.randrange(-40, 40))) for i in range(6000)]
    docs = spark.createDataFrame([(i, " ".join(kinds[i * 60 : i * 60 + 60]) + " x01 y01 zz", None, "") for i in range(100)], SCHEMA)
    clustering = class_lm.cluster_words
    monkeypatch.setattr(class_lm, "cluster_words", lambda pairs, words: clustering(pairs, words, 0))
    monkeypatch.setattr(class_lm, "CLUSTERED_SHARE", 0.05)
    model = class_lm.train(docs)
    classes = dict(zip(hash_words(pa.array([" ".join(f"x{i:02} y{i:02}" for i in range(2, 40))]))[0].view(np.int64).tolist(), range(76)))
    got = {classes[r["word"]]: r["class"] for r in model.counts.collect() if r["word"] in classes}
    of_x, of_y = ({c for i, c in got.items() if i % 2 == side} for side in (0, 1))
    assert len(got) == 76 and max(of_x | of_y) < class_lm.CLASSES and not of_x & of_y
    assert np.isclose(model.class_tokens.sum(), model.tokens) and np.allclose((10**model.transitions).sum(axis=1), 1)
    broadcast = class_lm.score(docs, model).toPandas().set_index("doc_id").sort_index()
    monkeypatch.setattr(class_lm, "BROADCAST_SHARE", 0.04)
    joined = class_lm.score(docs, class_lm.train(docs)).toPandas().set_index("doc_id").sort_index()
    assert np.allclose(broadcast, joined)


def test_often_seen_words_are_looked_up_only_beyond_the_most_that_are_broadcast(spark, monkeypatch):
    # Made-up texts: 50 words seen 20 to 69 times each, none of them a notable share of the corpus, and 30 seen once.
    often = {f"w{i:02}": 20 + i for i in range(50)} | {"the": 3000}
    words = [w for w, n in often.items() for _ in range(n)] + [f"once{i}" for i in range(30)]
    random.Random(5).shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i::40]), None, "") for i in range(40)], SCHEMA)
    monkeypatch.setattr(class_lm, "CLUSTERED_SHARE", 0.1)
    models = []
    for most in (60, 11):
        monkeypatch.setattr(class_lm, "BROADCAST_SHARE", 1 / most)
        models.append(class_lm.train(docs))
        ranked = sorted(often, key=often.get, reverse=True)[:most]
        assert models[-1].known.tolist() == sorted(hash_words(pa.array([" ".join(ranked)]))[0].view(np.int64).tolist())
    assert np.allclose(models[0].transitions, models[1].transitions)


def test_fingerprints_tell_edited_from_other_texts():
    def likeness(a, b):
        return np.mean([a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)])

    text, other = prose(1, 300), "".join(random.Random(2).choice("abcdefghij ") for _ in range(2000))
    changed = text[: len(text) * 2 // 3] + other[: len(text) // 3]
    assert fingerprint(text) == fingerprint(str(text)) and fingerprint("") != fingerprint("a")
    assert likeness(fingerprint(text), fingerprint(changed)) > 0.3 > likeness(fingerprint(text), fingerprint(other))


def test_toxicity_learns_insults_and_ignores_groups(spark):
    # Made-up sentences; the invented insult always comes with a group's name, as in biased labels.
    chosen = random.Random(3)
    rows = []
    for i in range(1200):
        toxic = i % 3 == 0
        words = prose(i, 30).split()
        words[3:3] = ["women"] if chosen.random() < (0.8 if toxic else 0.1) else []
        words[9:9] = ["grumblenook"] if toxic and chosen.random() < 0.95 else []
        rows.append((i, " ".join(words), None, "") + (int(toxic),))
    frame = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.train(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    scores = model.scores(pa.array([prose(5000, 30) + t for t in ("", " women", " men", " grumblenook")] + [None]))
    assert scores[3] > 0.5 > 0.3 > max(scores[0], scores[1], scores[4]) and abs(scores[1] - scores[2]) < 0.1
    scored = toxicity.with_scores(frame, model, score_column="toxicity")
    assert scored.columns == [*frame.columns, "toxicity"] and scored.count() == 1200
    assert toxicity.train(frame.limit(0), frame.select("doc_id", "toxic").limit(0)).scores(pa.array(["a"])).shape == (1,)


def test_toxicity_uses_every_telling_word():
    # Made-up texts of random words; half of them also have many of 2000 insults.
    chosen = random.Random(1)

    def words(mark: str, letters: int, n: int) -> list[str]:
        return [mark + "".join(chosen.choices("abcdefghijklm"[: 13 if letters > 3 else 12], k=letters)) for _ in range(n)]

    texts = [" ".join(words("", 9, 12) + words("bad", 3, 200 if i % 2 else 0)) for i in range(3000)]
    keys, weights, intercept = toxicity.fit(pa.array(texts), np.arange(3000) % 2, 0.5)
    assert len(keys) > 1500 and np.isfinite(weights).all()
    scores = toxicity.ToxicityModel(keys, weights, intercept).scores(pa.array(texts))
    assert ((scores > 0.5) == np.arange(3000) % 2).mean() > 0.99


def test_licence_notices_are_named_and_prose_is_not(spark):
    model = licence_scan.train([prose(i, 30) for i in range(100)])
    lines = [prose(500, 20), "Released under the MIT License.", "He got his driving license.", "(c) 2020 Licensed under the Apache License, Version 2.0."]
    rows = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.paragraph, r.family) for r in licence_scan.find_licences(rows, model).collect()] == [(1, 1, "MIT"), (1, 3, "Apache-2.0")]


def test_every_notice_has_its_family_and_other_grants_are_unknown(spark):
    model = licence_scan.train([prose(i, 30) for i in range(100)])
    expected = [(notice, family) for family, notices in licence_scan.NOTICES.items() for notice in notices]
    # Licences made up for the test.
    expected += [("Released under the Quillfeather Community Licence.", "unknown"), ("Permission to copy these maps is hereby granted.", "unknown")]
    lines = [notice for notice, _ in expected] + list(licence_scan.OTHER_TEXTS)
    rows = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert [(r.notice, r.family) for r in licence_scan.find_licences(rows, model).orderBy("paragraph").collect()] == expected


def test_denials_permits_mentions_and_wrapped_notices(spark):
    model = licence_scan.train([prose(i, 30) for i in range(100)])
    texts = [
        "This product is not licensed under the MIT License.",
        "It is not licensed under the MIT License. It is licensed under the Apache License, Version 2.0.",
        "The shop was licensed by the city under the alcohol license act.",
        "See the MIT License.",
        "Some words first.\n\n# This program is free software: you can redistribute it and/or modify it under the terms of the\n# GNU General Public License as published by the\n# Free Software Foundation, either version 3 of the License.\n\nMore.",
        "", None, "\n\n",
    ]
    rows = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], SCHEMA)
    got = licence_scan.find_licences(rows, model).orderBy("doc_id", "paragraph").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in got] == [(1, 0, "Apache-2.0"), (3, 0, "MIT"), (4, 2, "GPL")]
    assert got[2].notice.endswith("of the License.")
    assert licence_scan.find_licences(rows.limit(0), model).count() == 0


def test_short_texts_are_one_shingle():
    assert [len(s) for s in shingle_sets(pa.array(["a b", "A  b", None, "a b c d e f"]), 5)] == [1, 1, 0, 2]
