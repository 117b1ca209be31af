"""Connected groups of linked ids by union-find, for any number of links.

Each partition first merges its own links with an ordinary union-find and keeps one link per
id, to the group's smallest id there. Partitions are then reconciled: an id that several
partitions gave different roots links those roots, and every id moves on to its root's own
root. Rounds repeat until nothing changes, each written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.staging import staged


class Forest:
    """Union-find over integers; the smallest member is the root of its group."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, top)
        return top

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = self.parent[min(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        return [(x, top) for x in self.parent if (top := self.root(x)) != x]


def _local_forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch["child"].to_pylist(), batch["parent"].to_pylist()):
            forest.link(a, b)
    links = forest.links()
    for at in range(0, len(links), 50_000):
        child, parent = zip(*links[at : at + 50_000])
        yield pa.record_batch({"child": pa.array(child, pa.int64()), "parent": pa.array(parent, pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """links: (a, b) integer ids, in any order, repeated or equal ones allowed.

    Returns (id, component) for every id that is linked to another one, component being the
    smallest id of its group; a group's smallest id is itself not listed.
    """
    edges = links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).where("child != parent")
    while True:
        forest = staged(edges.mapInArrow(_local_forest, "child long, parent long"), "links")
        lowest = forest.groupBy("child").agg(F.min("parent").alias("parent"), F.max("parent").alias("highest"))
        lowest = staged(lowest, "roots")
        above = lowest.select(F.col("child").alias("parent"), F.col("parent").alias("top"))
        settled = lowest.join(above, "parent", "left").select("child", F.coalesce("top", "parent").alias("parent"), "top")
        contested = lowest.where("highest != parent").select("child", F.col("parent").alias("root"))
        merged = forest.join(contested, "child").where("parent != root").select(F.col("parent").alias("child"), F.col("root").alias("parent"))
        step = staged(settled.unionByName(merged.distinct(), allowMissingColumns=True).withColumn("open", F.expr("top IS NOT NULL")), "groups")
        edges = step.select("child", "parent")
        if contested.isEmpty() and not step.where("open").limit(1).count():
            return edges.select(F.col("child").alias("id"), F.col("parent").alias("component"))
