"""The command-line catalog names every query once, each a function of (spark, folder)."""

from __future__ import annotations

import inspect

from trilha.catalog import QUERIES


def test_catalog_entries_take_spark_and_folder():
    assert len(QUERIES) >= 70
    for name, fn in QUERIES.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "folder"], name


def test_command_line_writes_a_result(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    # the session fixture is reused by getOrCreate; stopping it is left to the fixture
    import trilha.__main__ as cli

    stopped = []
    original_stop = spark.stop
    spark.stop = lambda: stopped.append(True)
    try:
        assert cli.main(["trip_duration_counts", "--tables", f"{data_dir}/sf0.001", "--out", str(out), "--master", "local[2]"]) == 0
    finally:
        spark.stop = original_stop
    assert stopped and spark.read.parquet(str(out)).count() > 0
