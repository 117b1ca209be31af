"""Connected components of an undirected graph held as an edge DataFrame.

Each node starts labelled with itself; every round a node takes the smallest label among
itself and its neighbours (a join and a grouped min), then jumps to its label's own label
(a second join), which roughly halves the distance to the component's smallest node.
Rounds repeat until no label changes. The labels are checkpointed to the shared
checkpoint folder every round, so lineage stays short and a lost executor only costs the
current round.

Labels are structs (display string, node key): the minimum orders by display string and
stays unique per node even when two nodes share a display string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes: (key string, display string); edges: (src, dst) keys, any direction.

    Returns (key, component_key, component) where component is the smallest display
    string of the component (ties broken by key).
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .filter(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = nodes.select("key", F.struct("display", "key").alias("label")).checkpoint(eager=True)
    while True:
        from_neighbours = (
            both.join(labels.withColumnRenamed("key", "a"), "a")
            .groupBy(F.col("b").alias("key"))
            .agg(F.min("label").alias("_nl"))
        )
        stepped = labels.join(from_neighbours, "key", "left").select(
            "key", F.col("label").alias("_old"), F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        target = stepped.select(F.col("key").alias("_t"), F.col("label").alias("_tl"))
        jumped = (
            stepped.join(target, F.col("label.key") == F.col("_t"), "left")
            .select("key", "_old", F.least("label", F.coalesce("_tl", "label")).alias("label"))
            .withColumn("_changed", F.col("label") != F.col("_old"))
            .drop("_old")
            .checkpoint(eager=True)
        )
        labels = jumped.drop("_changed")
        if jumped.filter("_changed").limit(1).count() == 0:
            break
    return labels.select("key", F.col("label.key").alias("component_key"), F.col("label.display").alias("component"))
