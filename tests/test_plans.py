"""Plan shape guards: every query plans without cartesian or nested-loop joins, keeps
Python out of everything but the archive scans, and prunes columns at the scan."""

from __future__ import annotations

import inspect

import pytest

from trilha.plans import children, ingest, quality, reports, silver

MODULES = (reports, children, silver, quality, ingest)
# queries whose plans open archives in Python workers
PYTHON_ALLOWED = {
    "expand_archives", "check_archive_paths", "check_manifest", "route_delivery_files", "decode_cp1252_check",
    "check_csv_header", "check_csv_records", "archive_validation_report", "scan_trip_files", "raw_load_counts",
    "merge_deliveries_latest_wins", "ingest_raw_counts",
}
# queries that run jobs while planning (iterations), checked elsewhere
ITERATIVE = {"city_connectivity_components"}


def _queries():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in ITERATIVE:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                yield name, fn


@pytest.mark.parametrize("name, fn", sorted(_queries()), ids=[n for n, _ in sorted(_queries())])
def test_plan_shape(spark, data_dir, name, fn):
    df = fn(spark, f"{data_dir}/sf0.001")
    if not hasattr(df, "_jdf"):
        pytest.skip("returns several tables")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "PythonMapInArrow" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = reports.agency_spend_summary(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the trip scan needs the 16 Silver source columns, never the 6 dropped ones
    for dropped in ("justificativa_urgencia_viagem", "cpf_viajante", "funcao", "descricao_funcao", "nome_orgao_solicitante"):
        assert dropped not in plan


def test_agency_statistics_are_broadcast(spark, data_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that look too large
    try:
        plan = reports.spend_outliers_by_agency(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [nome_orgao_superior" in plan
