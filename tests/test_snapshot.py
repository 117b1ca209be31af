"""All-or-nothing publishing, failure injection and idempotent reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trilha.plans import ingest, load
from trilha.sinks.snapshot import latest_run, publish, read_published
from trilha.sources.archives import read_archives
from trilha.specs import RAW_TABLES


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_publish_leaves_previous_snapshot(spark, tmp_path):
    root = str(tmp_path / "snap")
    assert latest_run(spark, root) is None
    first = {f"t{i}": spark.range(i + 1).withColumn("v", F.lit(f"old{i}")) for i in range(4)}
    run1 = publish(spark, root, first)
    assert latest_run(spark, root) == run1
    broken = {f"t{i}": spark.range(10).withColumn("v", F.lit(f"new{i}")) for i in range(3)}
    broken["t3"] = spark.range(10).withColumn("v", F.when(F.col("id") > 5, F.raise_error(F.lit("injected failure"))).cast("string"))
    with pytest.raises(Exception):
        publish(spark, root, broken)
    assert latest_run(spark, root) == run1
    for i in range(4):
        assert _same(read_published(spark, root, f"t{i}"), first[f"t{i}"])


def test_raw_snapshot_load_rerun_is_identical(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    archives = read_archives(spark, folder)
    root = str(tmp_path / "raw")
    run1 = load.load_raw_snapshot(spark, archives, root)
    run2 = load.load_raw_snapshot(spark, archives, root)
    assert run1 != run2 and latest_run(spark, root) == run2
    expected = {r.raw_table: r.rows_loaded for r in ingest.rows_per_table(ingest.raw_load_counts_of(archives)).collect()}
    for t in RAW_TABLES:
        a = read_published(spark, root, t.name, run1)
        b = read_published(spark, root, t.name, run2)
        assert a.columns == t.header
        assert _same(a, b)
        assert a.count() == expected[t.name]
    verdicts = read_published(spark, root, load.VERDICTS, run2)
    assert verdicts.filter("status = 'rejected'").count() > 0
    # the snapshot's trips read back with plain names equal the trip scan
    trips = load.read_raw_snapshot(spark, root, "raw_viagem")
    assert _same(trips, ingest.raw_rows_of(ingest.valid_records(archives), "2025_Viagem.csv", keep=()))


def test_silver_publish_matches_layer_counts_and_is_stable(spark, data_dir, tmp_path):
    from trilha.plans.silver import build_silver_layer

    folder = f"{data_dir}/odd"
    root = str(tmp_path / "silver")
    counts = {r.silver_table: (r.input_rows, r.accepted, r.rejected) for r in load.build_and_publish_silver(spark, folder, root).collect()}
    expected = {r.silver_table: (r.input_rows, r.accepted, r.rejected) for r in build_silver_layer(spark, folder).collect()}
    assert counts == expected
    run1 = latest_run(spark, root)
    load.build_and_publish_silver(spark, folder, root)
    run2 = latest_run(spark, root)
    for name in ("silver_viagem", "silver_pagamento", "silver_passagem", "silver_trecho"):
        a, b = read_published(spark, root, name, run1), read_published(spark, root, name, run2)
        assert _same(a, b)
    ids = read_published(spark, root, "silver_trecho").select("id_trecho")
    assert ids.distinct().count() == ids.count() and ids.filter("id_trecho < 1").count() == 0
    q = read_published(spark, root, "quarantine_trecho")
    assert q.filter(F.size("violations") == 0).count() == 0
    assert q.count() == expected["silver_trecho"][2]


def test_upsert_one_by_one_equals_all_at_once(spark, data_dir, tmp_path):
    from trilha.plans.ingest import merge_deliveries_latest_wins

    folder = f"{data_dir}/sf0.001"
    archives = read_archives(spark, folder).orderBy("modificationTime", "path")
    paths = [r.path for r in archives.select("path").collect()]
    root = str(tmp_path / "merged")
    # arrival order, in three deliveries; the middle one is applied twice
    thirds = [paths[: len(paths) // 3], paths[len(paths) // 3: 2 * len(paths) // 3], paths[2 * len(paths) // 3:]]
    for chunk in (thirds[0], thirds[1], thirds[1], thirds[2]):
        load.upsert_latest_trips(spark, archives.filter(F.col("path").isin(chunk)), root)
    merged = read_published(spark, root, load.MERGED_TRIPS)
    expected = merge_deliveries_latest_wins(spark, folder)
    assert merged.count() == expected.count() > 0
    assert _same(merged, expected.select(*merged.columns))
    ids = merged.groupBy("id_viagem").agg(F.countDistinct("path").alias("archives"))
    assert ids.filter("archives > 1").count() == 0


def test_silver_jobs_write_table_and_quarantine(spark, data_dir, tmp_path):
    from trilha.plans import jobs

    folder = f"{data_dir}/odd"
    root = str(tmp_path / "trips")
    trips = jobs.build_silver_viagem(spark, folder, root)
    quarantine = read_published(spark, root, "quarantine_viagem")
    raw = spark.read.parquet(f"{folder}/raw_viagem.parquet")
    assert trips.count() + quarantine.count() == raw.count()
    assert quarantine.filter(F.size("violations") == 0).count() == 0
    legs_root = str(tmp_path / "legs")
    legs = jobs.build_silver_trecho(spark, folder, legs_root)
    legs_q = read_published(spark, legs_root, "quarantine_trecho")
    assert legs.count() + legs_q.count() == spark.read.parquet(f"{folder}/raw_trecho.parquet").count()
    assert legs.select("id_trecho").distinct().count() == legs.count()


def test_expand_archives_stages_member_bytes(spark, tmp_path):
    import io
    import zipfile

    from archive_builder import ARCHIVE_SCHEMA, archive_row, good_members, make_zip
    from trilha.plans import jobs

    safe = good_members()
    rows = [
        archive_row("file:/landing/safe.zip", make_zip(safe)),
        archive_row("file:/landing/unsafe.zip", make_zip({**good_members(), "../x.csv": b"x"})),
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(str(folder / "delivery_archives.parquet"))
    root = str(tmp_path / "expanded")
    listing = jobs.expand_archives(spark, str(folder), root)
    assert listing.count() == 9
    staged = {r.member: bytes(r.content) for r in read_published(spark, root, "staged_members").collect()}
    assert set(staged) == set(safe)
    with zipfile.ZipFile(io.BytesIO(make_zip(safe))) as zf:
        assert all(staged[n] == zf.read(n) for n in safe)


def test_strict_loads_publish_nothing_when_anything_is_rejected(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    root = str(tmp_path / "strict_raw")
    with pytest.raises(load.RejectedInput) as raised:
        load.load_raw_snapshot(spark, read_archives(spark, folder), root, strict=True)
    assert "rejected archives" in str(raised.value)
    assert latest_run(spark, root) is None
    silver_root = str(tmp_path / "strict_silver")
    with pytest.raises(load.RejectedInput) as raised:
        load.publish_silver_layer(spark, load.raw_tables(spark, folder), silver_root, strict=True)
    rules = {r.rule for r in spark.read.parquet(raised.value.path).collect()}
    assert {"primary_key:id_viagem", "not_null:id_viagem"} <= rules
    assert latest_run(spark, silver_root) is None


def test_header_only_files_pass_when_allowed(spark, tmp_path):
    from archive_builder import ARCHIVE_SCHEMA, archive_row, good_members, header_line, make_zip
    from trilha.specs import RAW_BY_NAME

    members = good_members()
    members["2025_Passagem.csv"] = (header_line(RAW_BY_NAME["raw_passagem"]) + "\r\n").encode("cp1252")
    archives = spark.createDataFrame([archive_row("file:/landing/a.zip", make_zip(members))], ARCHIVE_SCHEMA)
    assert [r.status for r in ingest.archive_verdicts(archives).collect()] == ["rejected"]
    assert [r.status for r in ingest.archive_verdicts(archives, allow_empty=True).collect()] == ["accepted"]
    root = str(tmp_path / "allow_empty")
    load.load_raw_snapshot(spark, archives, root, allow_empty=True)
    assert read_published(spark, root, "raw_passagem").count() == 0
    assert read_published(spark, root, "raw_viagem").count() == 2


def test_pipeline_from_archives_to_reports(spark, data_dir, tmp_path):
    from trilha.plans.reports import agency_spend_summary, agency_spend_summary_of
    from trilha.plans.silver import accepted_trips
    from trilha.plans.silverset import Silver

    from helpers import assert_same_rows

    archives = read_archives(spark, f"{data_dir}/sf0.001")
    raw_root, silver_root = str(tmp_path / "raw"), str(tmp_path / "silver")
    load.load_raw_snapshot(spark, archives, raw_root)
    raw = load.raw_snapshot_tables(spark, raw_root)
    _, written = load.publish_silver_layer(spark, raw, silver_root)
    for t in RAW_TABLES:
        short = t.name.split("_", 1)[1]
        assert written[f"silver_{short}"] + written[f"quarantine_{short}"] == raw[t.name].count()
    legs = read_published(spark, silver_root, "silver_trecho")
    assert legs.select("id_trecho").distinct().count() == legs.count()
    report = agency_spend_summary(spark, Silver.from_published(spark, silver_root)).toPandas()
    trips = ingest.raw_rows_of(ingest.valid_records(archives), "2025_Viagem.csv", keep=())
    assert_same_rows(report, agency_spend_summary_of(accepted_trips(trips)).toPandas())
