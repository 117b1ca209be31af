"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    # Runs of 104 words have 100 shingles; shifted by 10 they share 90 of 110 (0.82), by 12 they share 88 of 112 (0.79).
    rows = [(1, words(0, 104), None), (2, words(10, 104), None), (3, words(1000, 104), None), (4, words(1012, 104), None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_rows_without_an_id_stay_and_repeated_rows_do_not(spark):
    rows = [(None, words(0, 50), "a"), (None, words(100, 50), "b"), (7, words(200, 50), "c"), (7, words(200, 50), "c")]
    rows += [(7, words(300, 50), None), (None, words(400, 50), "d"), (9, words(400, 50), "e"), (8, words(400, 50), "f"), (None, None, "g")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted((rows[i] for i in (0, 1, 2, 4, 7, 8)), key=str)


def test_all_stages_leave_each_clean_text_once_in_sequences(spark, tmp_path):
    # Made-up documents: every third has an invented insult; then copies, a near copy, and texts that are null or empty.
    rows, toxic = [], []
    for i in range(900):
        text = words(i * 100, 40) + (" grumblenook" if i % 3 == 0 else "")
        rows.append((i, text, None))
        toxic.append((i, int(i % 3 == 0)))
    rows += [(1001, rows[1][1], "a"), (1002, rows[2][1] + "  ", None), (1003, rows[4][1] + " more", None), (1004, None, None), (1005, "", "b")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(packed["doc_id"])
    assert kept == {i for i in range(900) if i % 3} | {1004}
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096
    assert not packed.duplicated(["sequence_id", "offset"]).any()


def test_stages_accept_a_table_without_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
