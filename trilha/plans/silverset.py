"""Where reports get their typed tables from.

A report reads accepted trips, payments, tickets and legs. They can be built from a
folder of raw tables (parsing and checking every row), or read from a published Silver
run (typed once, by `plans.load.publish_silver_layer`), which is what a scheduled set of
reports over a large lake should do. Report functions accept either a folder or a
`Silver` object as their second argument.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trilha.operators.rules import accepted
from trilha.plans.silver import accepted_trips, child_rows
from trilha.sinks.snapshot import latest_run, read_published
from trilha.sources.raw import read_raw
from trilha.specs import SilverTable


class Silver:
    """Accepted typed tables, built from raw tables or read from a published run."""

    def __init__(self, spark: SparkSession, raw_folder: str | None = None, published_root: str | None = None, run: str | None = None):
        if (raw_folder is None) == (published_root is None):
            raise ValueError("give exactly one of raw_folder and published_root")
        self.spark = spark
        self.raw_folder = raw_folder
        self.published_root = published_root
        self.run = run

    @classmethod
    def from_raw(cls, spark: SparkSession, folder: str) -> Silver:
        return cls(spark, raw_folder=folder)

    @classmethod
    def from_published(cls, spark: SparkSession, root: str, run: str | None = None) -> Silver:
        run = run or latest_run(spark, root)
        if run is None:
            raise FileNotFoundError(f"no committed Silver run under {root}")
        return cls(spark, published_root=root, run=run)

    @cached_property
    def trips(self) -> DataFrame:
        if self.raw_folder is not None:
            return accepted_trips(read_raw(self.spark, self.raw_folder, "raw_viagem"))
        return read_published(self.spark, self.published_root, "silver_viagem", self.run)

    def child(self, spec: SilverTable, carry: tuple[str, ...] = (), trips: DataFrame | None = None) -> DataFrame:
        """Accepted rows of a child table (without identity), with the trip columns in carry.

        From raw tables, the foreign-key join that accepts a row also brings the trip
        columns; from a published run, every row already names an accepted trip, so an
        inner join brings them.
        """
        trips = trips if trips is not None else self.trips
        if self.raw_folder is not None:
            raw = read_raw(self.spark, self.raw_folder, spec.raw)
            return accepted(child_rows(raw, spec, trips, carry))
        rows = read_published(self.spark, self.published_root, spec.name, self.run).drop(spec.identity)
        if carry:
            rows = rows.join(trips.select("id_viagem", *carry), "id_viagem")
        return rows


def as_silver(spark: SparkSession, source) -> Silver:
    """A Silver source from a raw table folder, or the Silver object itself."""
    return source if isinstance(source, Silver) else Silver.from_raw(spark, source)
