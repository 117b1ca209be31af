"""Identity numbers: distinct, positive, stable across reruns, in storage order."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from trilha.operators.identity import SOURCE_FILE, SOURCE_ROW, assign_identity, with_position


def test_identity_equals_row_number_in_storage_order(spark, tmp_path):
    rows = [(f"k{i % 7}", i) for i in range(1000)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "k string, v int").repartition(5).write.parquet(path)
    positioned = with_position(spark.read.parquet(path))
    kept = positioned.filter(F.col("v") % 3 != 0)
    numbered = assign_identity(kept, "id", positioned)
    ids = [r.id for r in numbered.select("id").collect()]
    assert len(ids) == len(set(ids)) == kept.count()
    assert min(ids) >= 1
    expected = positioned.withColumn("rn", F.row_number().over(Window.orderBy(SOURCE_FILE, SOURCE_ROW)))
    joined = numbered.join(expected.select(SOURCE_FILE, SOURCE_ROW, "rn"), [SOURCE_FILE, SOURCE_ROW])
    assert joined.filter(F.col("id") != F.col("rn")).count() == 0
    again = assign_identity(with_position(spark.read.parquet(path)).filter(F.col("v") % 3 != 0), "id", positioned)
    assert sorted(ids) == sorted(r.id for r in again.select("id").collect())


def test_numbering_leaves_rows_where_they_are(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(1000).repartition(5).write.parquet(path)
    positioned = with_position(spark.read.parquet(path))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that look too large
    try:
        plan = assign_identity(positioned, "number", positioned)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
