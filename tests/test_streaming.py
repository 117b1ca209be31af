"""Streaming ingest: arrival in several batches and a restart give the snapshot result."""

from __future__ import annotations

import shutil

from archive_builder import ARCHIVE_SCHEMA, archive_row, csv_bytes, good_members, make_zip
from trilha.plans import ingest
from trilha.plans.reports import agency_spend_summary_of
from trilha.plans.silver import accepted_trips
from trilha.sources.archives import read_archives
from trilha.specs import RAW_BY_NAME
from trilha.streaming import agency_report, deliveries

from helpers import assert_same_rows


def arrive(df, staging, target):
    """Write one arrival as a single Parquet file in the landing folder."""
    df.coalesce(1).write.parquet(str(staging))
    part = next(p for p in staging.iterdir() if p.name.startswith("part-") and p.suffix == ".parquet")
    shutil.copyfile(part, target)


def test_stream_in_batches_with_restart_equals_snapshot(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    archives = read_archives(spark, folder)
    landing = tmp_path / "landing"
    parts = archives.randomSplit([1.0, 1.0, 1.0], seed=7)
    # first arrival, then a stop; two more arrivals, then a restart
    landing.mkdir()
    arrive(parts[0], tmp_path / "staging_a", landing / "a.parquet")
    root, report_root = str(tmp_path / "stream"), str(tmp_path / "report")
    source = str(landing)

    def run():
        deliveries.run_stream_ingest(spark, source, root, max_files_per_trigger=1, glob="*.parquet")
        agency_report.run_agency_report(spark, source, report_root, max_files_per_trigger=1, glob="*.parquet")

    run()
    arrive(parts[1], tmp_path / "staging_b", landing / "b.parquet")
    arrive(parts[2], tmp_path / "staging_c", landing / "c.parquet")
    run()
    run()
    got = {r.raw_table: r.rows_loaded for r in deliveries.stream_rows_per_table(spark, root).collect()}
    expected = {r.raw_table: r.rows_loaded for r in ingest.rows_per_table(ingest.raw_load_counts_of(archives)).collect()}
    assert got == expected
    trips = ingest.raw_rows_of(ingest.valid_records(archives), "2025_Viagem.csv", keep=())
    report = agency_report.read_report(spark, report_root).toPandas()
    assert_same_rows(report, agency_spend_summary_of(accepted_trips(trips)).toPandas())
    # the report published after every batch follows from its changes alone; the state says the same
    whole = agency_report.agency_report_state(spark, folder).toPandas()
    assert len(whole) == whole.id_viagem.nunique()
    accepted = whole[whole.accepted].groupby("nome_orgao_superior").size()
    assert accepted.to_dict() == report.set_index("nome_orgao_superior").trips.to_dict()


def trip(number: int, agency: str, value: str = "10,00") -> list[str]:
    """A made-up trip row."""
    given = {
        "identificador_processo_viagem": f" {number} ", "nome_orgao_superior": agency, "valor_diarias": value,
        "periodo_data_inicio": "01/02/2025", "periodo_data_fim": "03/02/2025",
    }
    return [given.get(c, "") for c in RAW_BY_NAME["raw_viagem"].column_names]


def test_report_follows_repeats_within_and_between_batches(spark, tmp_path):
    table = RAW_BY_NAME["raw_viagem"]
    batches = [
        [trip(1, "A"), trip(2, "A", ""), trip(3, "B"), trip(4, "B", "-1,00")],
        [trip(1, "A"), trip(5, "A"), trip(5, "A"), trip(3, "C"), trip(3, "C")],  # 1 and 3 occur again, 5 twice at once
        [trip(1, "A"), trip(6, ""), trip(4, "B"), trip(7, "C")],
    ]
    expected = [{"A": (2, 10.0, 6), "B": (1, 10.0, 3)}, {"A": (1, None, 3)}, {"A": (1, None, 3), "C": (1, 10.0, 3)}]
    landing, root = tmp_path / "landing", str(tmp_path / "report")
    landing.mkdir()
    for number, rows in enumerate(batches):
        content = make_zip({**good_members(), table.file_name: csv_bytes(table, rows)})
        arrive(spark.createDataFrame([archive_row(f"/in/{number}.zip", content)], ARCHIVE_SCHEMA), tmp_path / f"s{number}", landing / f"{number}.parquet")
        agency_report.run_agency_report(spark, str(landing), root, glob="*.parquet")
        found = agency_report.read_report(spark, root).collect()
        assert {r[0]: (r.trips, None if r.total_value is None else float(r.total_value), r.total_days) for r in found} == expected[number]
    # a replayed batch changes nothing
    agency_report.update_report(spark, spark.createDataFrame([], agency_report.appended_rows(spark, root, "trip_state").schema), root, 2)
    assert {r[0]: r.trips for r in agency_report.read_report(spark, root).collect()} == {"A": 1, "C": 1}
    states = {r.id_viagem: r.occurrences for r in agency_report.trip_state(spark, root).collect()}
    assert states == {"1": 3, "2": 1, "3": 3, "4": 2, "5": 2, "6": 1, "7": 1}


def test_replayed_batch_is_applied_once(spark, data_dir, tmp_path):
    archives = read_archives(spark, f"{data_dir}/sf0.001")
    root = str(tmp_path / "replay")
    deliveries.append_batch(spark, archives, root, 0)
    deliveries.append_batch(spark, archives, root, 0)
    got = {r.raw_table: r.rows_loaded for r in deliveries.stream_rows_per_table(spark, root).collect()}
    expected = {r.raw_table: r.rows_loaded for r in ingest.rows_per_table(ingest.raw_load_counts_of(archives)).collect()}
    assert got == expected


def test_an_archive_table_of_several_files_streams_like_one_file(spark, data_dir, tmp_path):
    archives = read_archives(spark, f"{data_dir}/sf0.001")
    results = []
    for files in (1, 4):
        archives.repartition(files).write.parquet(str(tmp_path / str(files) / "delivery_archives.parquet"))
        results.append(sorted(map(tuple, deliveries.stream_ingest_deliveries(spark, str(tmp_path / str(files))).collect())))
    root = str(tmp_path / "lasting")
    one_file = [sorted(map(tuple, deliveries.stream_ingest_deliveries(spark, f"{data_dir}/sf0.001", root).collect())) for _ in range(2)]
    assert results[0] == results[1] == one_file[0] == one_file[1]
