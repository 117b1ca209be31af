"""All-or-nothing publishing of a set of tables as one snapshot.

Overwriting Parquet in place leaves the target empty when the write fails, so published
data is never overwritten. A publish writes every table of the set under a fresh run
folder, `<root>/runs/<run>/<table>`, and only then writes a one-row commit record under
`<root>/_commits/<run>`. Readers resolve the newest committed run once and read every
table of the set from it, so they see all tables of one run or all of the previous one.
A failed publish leaves an uncommitted run folder that no reader ever resolves.

One writer per root is assumed; runs are named so that later runs sort last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trilha.session import run_id

RUNS = "runs"
COMMITS = "_commits"


def run_path(root: str, run: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{RUNS}/{run}"
    return f"{base}/{table}" if table else base


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], run: str | None = None) -> str:
    """Write every table, then commit them together; returns the run name."""
    return publish_counted(spark, root, tables, run)[0]


def publish_counted(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame], run: str | None = None
) -> tuple[str, dict[str, int]]:
    """As publish, and also return the rows written per table, observed during the writes."""
    run = run or run_id()
    counts = {}
    for name, df in tables.items():
        observation = Observation()
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            run_path(root, run, name)
        )
        counts[name] = int(observation.get.get("rows", 0))
    commit = spark.createDataFrame([(run, sorted(tables))], "run string, tables array<string>")
    commit.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{COMMITS}/{run}")
    return run, counts


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per committed run: its name and the tables it published."""
    return (
        spark.read.schema("run string, tables array<string>")
        .option("recursiveFileLookup", "true")
        .json(f"{root.rstrip('/')}/{COMMITS}")
    )


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run, or None when nothing was ever committed."""
    try:
        row = committed_runs(spark, root).agg(F.max("run").alias("run")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["run"] if row else None


def read_published(spark: SparkSession, root: str, table: str, run: str | None = None) -> DataFrame:
    """A table of the given run, by default of the newest committed run."""
    run = run or latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(run_path(root, run, table))
