"""Temporary views of the typed tables, for analysts who write Spark SQL.

    register_views(spark, Silver.from_published(spark, "/lake/silver"))
    spark.sql("SELECT nome_orgao_superior, count(*) FROM silver_viagem GROUP BY 1")
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from trilha.plans.silverset import as_silver
from trilha.specs import SILVER_PAGAMENTO, SILVER_PASSAGEM, SILVER_TRECHO


def register_views(spark: SparkSession, source) -> list[str]:
    """Create or replace silver_viagem, silver_pagamento, silver_passagem and
    silver_trecho as temporary views over a raw folder or a Silver source."""
    silver = as_silver(spark, source)
    silver.trips.createOrReplaceTempView("silver_viagem")
    for spec in (SILVER_PAGAMENTO, SILVER_PASSAGEM, SILVER_TRECHO):
        silver.child(spec).createOrReplaceTempView(spec.name)
    return ["silver_viagem", SILVER_PAGAMENTO.name, SILVER_PASSAGEM.name, SILVER_TRECHO.name]
