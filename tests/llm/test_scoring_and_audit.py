"""Quality scores and the filter audit, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trilha.llm import filter_audit, quality

WORDS = [a + b for a in "ba ne ti so lu ra".split() for b in "ka mel tor vin das pel run".split()]


def sentence(chosen: random.Random, junk: bool) -> str:
    words = [chosen.choice(WORDS) for _ in range(chosen.randrange(20, 80))]
    if not junk:
        return " ".join(words) + "."
    return chosen.choice([" | ", "!! "]).join(words) if chosen.random() < 0.7 else " ".join(w for w in words for _ in range(2))


def test_quality_of_held_out_texts(spark):
    chosen = random.Random(5)
    rows = [(i, sentence(chosen, i % 5 == 0), int(i % 5 != 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(900, None, None), (901, "", None), (902, "word " * 60_000, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(900, None)], "doc_id long, quality int")
    model = quality.train(docs, labels, F.col("doc_id") < 400)
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs.repartition(7), model).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    held_out = [((scores[i] >= 0.5) == bool(q)) for i, _, q in rows if i >= 400]
    assert sum(held_out) / len(held_out) > 0.97
    assert scores[900] == scores[901]
    again = quality.train(docs.repartition(3), labels.repartition(2), F.col("doc_id") < 400)
    assert (again.weights == model.weights).all() and again.intercept == model.intercept


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(docs, none)
    assert [tuple(r) for r in quality.quality_scores(docs, model).collect()] == [(1, 0.5)]
    assert quality.quality_scores(docs.where("false"), model).count() == 0


def plain_audit(rows: list[dict]) -> dict[tuple, tuple]:
    """Every order of the five filters applied in turn to every document."""
    first = {}
    for row in rows:
        text = row["text"] or ""
        first[text] = min(first.get(text, 1 << 70), row["doc_id"])
    failures = []
    for row in rows:
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures.append({
            letter for letter, fails in zip("ABCDE", (
                len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                re.search(r"[#$%&*|]", text), first[text] < row["doc_id"],
            )) if fails
        })
    out, shapley = {}, Counter()
    for part in {row["lang"] or "" for row in rows}:
        own = [(row, fails) for row, fails in zip(rows, failures) if (row["lang"] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left, gone = own, []
            for step, letter in enumerate(order, 1):
                removed = [x for x in left if letter in x[1]]
                redundant = sum(letter in fails for _, fails in gone)
                left, gone = [x for x in left if letter not in x[1]], gone + removed
                out[part, "".join(order), step] = (
                    len(left), len(removed), redundant, sum(fails == {letter} for _, fails in own),
                    sum(row["quality"] == 1 for row, _ in removed), sum(row["toxic"] == 1 for row, _ in removed),
                )
                shapley[part, letter] += len(removed)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_filter_audit_matches_plain_filtering(spark):
    chosen = random.Random(8)
    texts = [None, "", " ", "A B", "é" * 9 + "Q", " ".join(f"w{i}" for i in range(100)), " ".join(f"w{i}" for i in range(99)), "|" * 5]
    texts += [" ".join(chosen.choice(WORDS).upper() if i % 3 else f"{chosen.choice(WORDS)}{chosen.randrange(40)}" for _ in range(60 * (i % 4 + 1))) for i in range(12)]
    texts += [" ".join(f"{i}&{k}\v" for k in range(130)) for i in range(3)]
    rows = [
        {"doc_id": i * 7, "text": chosen.choice(texts), "lang": chosen.choice(["en", "de", None, ""]), "quality": chosen.choice([0, 1, None]), "toxic": chosen.choice([0, 1, None])}
        for i in range(150)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    failed = filter_audit.failed_filters(docs, F.col("lang")).join(docs.select("doc_id", "quality", "toxic"), "doc_id")
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    found = filter_audit.filter_interactions(failed, "ABCDE", losses).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(rows) and len(found) == 3 * 600


def test_filter_audit_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    assert filter_audit.filter_interactions(filter_audit.failed_filters(spark.createDataFrame([], schema), F.col("lang")), "ABCDE", {}).count() == 0
    docs = spark.createDataFrame([(3, "same", "x"), (3, "same", "x"), (None, "same", "x"), (None, "other", "x"), (None, "other", "x")], schema)
    masks = filter_audit.failed_filters(docs, F.col("lang")).groupBy("doc_id", "mask").count().collect()
    assert sorted((r.doc_id or 0, r.mask >> 4, r["count"]) for r in masks) == [(0, 0, 2), (0, 1, 1), (3, 0, 2)]


@pytest.mark.parametrize("count", [1, 2**40])
def test_packed_fields_do_not_spill(count):
    packed = filter_audit.packed_outcomes(3)
    total = sum(count * mask["removed"] for mask in packed)
    steps = filter_audit.unpack(total, 3)
    assert steps.shape == (6, 3) and (steps == [4 * count, 2 * count, count]).all()
