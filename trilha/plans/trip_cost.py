"""What trips usually cost, learnt from all accepted trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.plans.children import legs, tickets
from trilha.plans.silverset import as_silver
from trilha.sinks.staging import staged


def expected_costs(trips: DataFrame) -> DataFrame:
    """trips with expected_value, and ratio of valor_total to it.

    trips has valor_total above 0, duracao_dias of at least 1, tickets and legs. The logarithm of the expected
    value is linear in those of the days and of one more than the tickets and legs, with the least
    sum of squared differences. Spark sums up means and covariances; only those reach the driver.
    """
    inputs = [F.ln("duracao_dias"), F.ln(F.col("tickets") + 1), F.ln(F.col("legs") + 1)]
    cost = F.ln(F.col("valor_total").cast("double"))
    pairs = [F.covar_pop(a, b) for a in inputs for b in [*inputs, cost]]
    moments = trips.agg(*[F.avg(c) for c in [*inputs, cost]], *pairs).first()
    if moments[0] is None:
        slopes, level = np.zeros(3), 0.0
    else:
        means, covariances = np.array(moments[:4]), np.array(moments[4:]).reshape(3, 4)
        # the pseudo-inverse also fits inputs that never vary or depend on each other
        slopes = np.linalg.pinv(covariances[:, :3], hermitian=True) @ covariances[:, 3]
        level = means[3] - slopes @ means[:3]
    logarithm = F.lit(float(level))
    for slope, value in zip(slopes, inputs):
        logarithm = logarithm + F.lit(float(slope)) * value
    return trips.withColumn("expected_value", F.exp(logarithm)).withColumn("ratio", F.exp(cost - logarithm))


def expected_trip_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted trip's cost beside what a trip of its length, tickets and legs usually costs."""
    trips = as_silver(spark, folder).trips
    counted = trips.filter("valor_total > 0 AND duracao_dias >= 1").select("id_viagem", "valor_total", "duracao_dias")
    for name, rows in (("tickets", tickets), ("legs", legs)):
        per_trip = rows(spark, folder, trips=trips).groupBy("id_viagem").agg(F.count(F.lit(1)).alias(name))
        counted = counted.join(per_trip, "id_viagem", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return expected_costs(staged(counted, "trip-costs"))
