"""Spark SQL over the registered views gives the same answer as the DataFrame report."""

from __future__ import annotations

from helpers import assert_same_rows
from trilha.plans import children
from trilha.plans.views import register_views


def test_sql_over_views_matches_report(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert register_views(spark, folder) == ["silver_viagem", "silver_pagamento", "silver_passagem", "silver_trecho"]
    by_sql = spark.sql(
        """
        SELECT meio_transporte, count(*) AS tickets, sum(valor_passagem) AS fares, sum(taxa_servico) AS fees
        FROM silver_passagem GROUP BY meio_transporte
        """
    ).toPandas()
    assert_same_rows(by_sql, children.spend_by_transport_mode(spark, folder).toPandas())
