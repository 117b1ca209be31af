"""Loads that keep tables under a lasting root, for later runs to find, replace or extend.

Every load here gives the same tables however often it is repeated, and leaves the tables as
they were if it fails. Without a root, a load starts in a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.functions.text import clean_text
from trilha.plans.ingest import is_valid, judged, raw_rows_of, records_per_table, verdicts_of
from trilha.plans.load import VERDICTS, header_named, load_raw_snapshot, publish_silver_layer, silver_counts, stage_deliveries
from trilha.session import fresh_dir, run_id
from trilha.sinks.snapshot import latest_run, publish, read_published
from trilha.sinks.staging import staged
from trilha.sinks.tables import append_once, appended, appended_rows
from trilha.sources.archives import file_records, read_archives
from trilha.specs import RAW_TABLES, RawTable

ORIGIN = ("path", "record_number")


# --- rows with their origin -------------------------------------------------------------


def load_with_origin(spark: SparkSession, archives: DataFrame, root: str) -> str:
    """Publish the four raw tables with each row's archive path and record number beside the
    delivered columns, and the verdict of every archive. Returns the run name."""
    verdicts, records = stage_deliveries(archives)
    tables = {}
    for t in RAW_TABLES:
        rows = raw_rows_of(records, t.file_name, keep=ORIGIN)
        tables[t.name] = rows.select(*ORIGIN, *[F.col(c).alias(h) for c, h in t.columns])
    return publish(spark, root, tables | {VERDICTS: verdicts})


def archive_row_lineage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every valid archive with row origins; returns all loaded rows, values in header order."""
    root = root or fresh_dir(spark, "raw_with_origin")
    run = load_with_origin(spark, read_archives(spark, folder), root)

    def rows(t: RawTable) -> DataFrame:
        values = F.array(*[F.col(f"`{h}`") for h in t.header])
        return read_published(spark, root, t.name, run).select("path", F.lit(t.name).alias("raw_table"), "record_number", values.alias("fields"))

    return reduce(DataFrame.unionByName, map(rows, RAW_TABLES))


# --- one delivery after another ---------------------------------------------------------


def carried_forward(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """rows with the last non-NULL value up to each row, by modificationTime and path.

    Days are looked at first, so that a task orders the archives of one day, not all of them.
    """
    dated = rows.withColumns({"day_": F.to_date("modificationTime"), "value_": value})
    order = F.struct("modificationTime", "path")
    days = dated.groupBy("day_").agg(F.max_by("value_", F.when(F.col("value_").isNotNull(), order)).alias("last_"))
    earlier = Window.orderBy("day_").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    before = days.select("day_", F.last("last_", ignorenulls=True).over(earlier).alias("before_"))
    today = Window.partitionBy("day_").orderBy("modificationTime", "path").rowsBetween(Window.unboundedPreceding, 0)
    last = F.coalesce(F.last("value_", ignorenulls=True).over(today), "before_")
    return dated.join(before, "day_").withColumn(name, last).drop("day_", "value_", "before_")


def replay_loads(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """The log of loading these archives in order of arrival, each valid one replacing the four
    raw tables; under root, the tables as the last one leaves them.

    What each load would leave follows from the archives' record counts, so only the last valid
    archive is really loaded, and the tables are published once.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("raw_table", "rows")))
    checked = staged(judged(archives).drop("content"), "replayed-loads")
    held = records_per_table(checked.filter(is_valid()), "path").groupBy("path").agg(counts.alias("counts"))
    log = carried_forward(checked.join(held, "path", "left"), F.col("counts"), "held")
    newest = checked.filter(is_valid()).orderBy(F.desc("modificationTime"), F.desc("path")).limit(1).select("path")
    run = load_raw_snapshot(spark, archives.join(F.broadcast(newest), "path", "left_semi"), root)  # one path
    tables = F.explode(F.array(*[F.lit(t.name) for t in RAW_TABLES]))
    rows_after = F.coalesce(F.try_element_at("held", F.col("raw_table")), F.lit(0)).cast("bigint")
    entries = log.select("path", "reasons", "held", tables.alias("raw_table")).select(
        "path", "raw_table", is_valid().alias("replaced"), rows_after.alias("rows_after"), "reasons"
    )
    publish(spark, f"{root.rstrip('/')}/load_log", {"loads": entries}, run)
    return read_published(spark, f"{root.rstrip('/')}/load_log", "loads", run)


def replay_raw_loads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the folder's archives one after another into the same four raw tables; the rows of
    each table after each load. The log under root also has the reasons of failed loads."""
    log = replay_loads(spark, read_archives(spark, folder), root or fresh_dir(spark, "replayed_loads"))
    return log.select("path", "raw_table", "replaced", "rows_after")


# --- each content once ------------------------------------------------------------------

LOADED = "loaded_archives"


def append_new_deliveries(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Append valid archives whose content is not in the tables under root yet.

    Returns path, raw_table, outcome (appended, repeated or rejected), rows_added and the reasons of
    rejected archives. All tables, and the list of loaded contents, belong to one append, which
    counts only once it is complete.
    """
    known = appended(spark, root, LOADED, "digest string, path string, modificationTime timestamp")
    digest = F.concat_ws(":", F.sha2("content", 256), F.length("content"))
    checked = staged(judged(archives.withColumn("digest", digest)).drop("content"), "appended-deliveries")
    held = known.select("digest", F.struct(F.lit(0).alias("new"), "modificationTime", "path").alias("holder"))
    offered = checked.filter(is_valid()).select("digest", F.struct(F.lit(1).alias("new"), "modificationTime", "path").alias("holder"))
    holders = staged(held.unionByName(offered).groupBy("digest").agg(F.min("holder").alias("holder")), "content-holders")
    outcome = (
        F.when(~is_valid(), F.lit("rejected")).when(F.col("holder.path") == F.col("path"), F.lit("appended")).otherwise(F.lit("repeated"))
    )
    decided = checked.join(holders, "digest", "left").withColumn("outcome", outcome)

    new = holders.filter("holder.new = 1").select("digest", "holder.path", "holder.modificationTime")
    if not new.isEmpty():
        records = staged(file_records(archives.join(new.select("path"), "path", "left_semi")).filter("record_number > 0"), "new-records")
        tables = {t.name: header_named(raw_rows_of(records, t.file_name, keep=()), t.name) for t in RAW_TABLES}
        append_once(spark, root, tables | {LOADED: new}, run_id())
    per_table = records_per_table(decided, "path", "outcome", "reasons")
    return per_table.select(
        "path", "raw_table", "outcome", F.when(F.col("outcome") == "appended", F.col("rows")).otherwise(0).cast("bigint").alias("rows_added"), "reasons"
    )


def append_deliveries_once(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append each delivered content to the raw tables under root exactly once; what each archive added."""
    added = append_new_deliveries(spark, read_archives(spark, folder), root or fresh_dir(spark, "appended_deliveries"))
    return added.select("path", "raw_table", "outcome", "rows_added")


def appended_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table as complete appends left it, with the delivered headers as column names."""
    return appended_rows(spark, root, table)


# --- Silver kept current ----------------------------------------------------------------

TRIP_ID = "id_viagem_"


def newest_rows(rows: DataFrame, id_column: str) -> DataFrame:
    """Of each trip id, the rows of the newest archive that holds it; all rows without an id.

    A long mission may own a large share of the rows, so they meet their newest archive in parts.
    """
    keyed = rows.withColumns({TRIP_ID: clean_text(id_column), "part_": F.pmod(F.xxhash64(*rows.columns), F.lit(64))})
    newest = keyed.groupBy(TRIP_ID).agg(F.max(F.struct("modificationTime", "path")).alias("newest_"))
    parts = keyed.select(TRIP_ID, "part_").distinct().join(newest, TRIP_ID).select(TRIP_ID, "part_", "newest_.*")
    current = keyed.join(parts, [TRIP_ID, "part_", "modificationTime", "path"], "left_semi")
    return current.unionByName(keyed.filter(F.col(TRIP_ID).isNull())).drop("part_")


def refresh_silver(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Bring the Silver tables under root up to date with these archives; counts per Silver table.

    The newest delivered rows of each trip are published beside the Silver tables, so a later refresh
    needs only new archives. Archives given again replace what they gave before.
    """
    verdicts, records = stage_deliveries(archives)
    previous = latest_run(spark, root)
    current = {}
    for t in RAW_TABLES:
        rows = raw_rows_of(records, t.file_name, keep=("path", "modificationTime"))
        if previous is not None:
            earlier = read_published(spark, root, f"current_{t.name}", previous)
            rows = rows.unionByName(earlier.join(verdicts.select("path"), "path", "left_anti"))
        rows = newest_rows(rows, t.column_names[0])
        if t is RAW_TABLES[0]:  # a trip's repeated rows are one
            rows = rows.filter(F.col(TRIP_ID).isNotNull()).distinct().unionByName(rows.filter(F.col(TRIP_ID).isNull()))
        current[t.name] = staged(rows.drop(TRIP_ID), f"current-{t.name}")
    also = {f"current_{name}": rows for name, rows in current.items()}
    _, written = publish_silver_layer(spark, current, root, also=also | {VERDICTS: verdicts})
    return silver_counts(spark, written)


def refresh_silver_from_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Silver tables of every trip's newest delivered trip row, payments, tickets and legs; their counts."""
    return refresh_silver(spark, read_archives(spark, folder), root or fresh_dir(spark, "current_silver"))


# --- what rejected archives still hold --------------------------------------------------

FAULTS = "faults"


def recover_records(spark: SparkSession, archives: DataFrame, root: str) -> str:
    """Publish the sound records of rejected archives as raw tables, and the others with their faults.

    Taken are archives that are complete ZIPs without unsafe paths. A record is sound when its file has the
    delivered header, apart from case and white space at the ends of names, and the record has as many
    fields, only defined bytes and no open quote. The publish also lists the files looked at.
    """

    def plain(names: Column) -> Column:
        return F.transform(names, lambda name: F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", "")))

    expected = {t.file_name: F.array(*[F.lit(h.strip().lower()) for h in t.header]) for t in RAW_TABLES}

    def fits(file: Column) -> Column:
        return F.exists(F.array(*[F.struct(F.lit(n).alias("n"), h.alias("h")) for n, h in expected.items()]), lambda e: (e["n"] == file["file_name"]) & (e["h"] == plain(file["header"])))

    checked = judged(archives).filter(~is_valid() & F.col("facts.readable") & ~F.array_contains("reasons", "unsafe_path"))
    filled = F.filter("facts.files", lambda f: f["size"] > 0)
    files = checked.withColumns({
        "looked_at": F.transform(filled, lambda f: f["file_name"]),
        "fitting": F.transform(F.filter(filled, lambda f: F.coalesce(fits(f), F.lit(False))), lambda f: f["file_name"]),
    })
    rows = staged(file_records(files, ("path", "looked_at", "fitting")), "rejected-records")
    faults = {
        "bad_header": ~F.array_contains("fitting", F.col("file_name")),
        "field_count": F.size("fields") != F.col("width"),
        "undefined_bytes": F.exists("fields", lambda f: f.contains("\ufffd")),  # nothing else decodes to this character
        "open_quote": F.col("open_quote"),
    }
    found = F.array_compact(F.array(*[F.when(is_so, F.lit(fault)) for fault, is_so in faults.items()]))
    records = rows.filter("record_number > 0").withColumn(FAULTS, found)
    sound = records.filter(F.size(FAULTS) == 0)
    tables = {t.name: header_named(raw_rows_of(sound, t.file_name, keep=()), t.name) for t in RAW_TABLES}
    tables["quarantine"] = records.filter(F.size(FAULTS) > 0).select("path", "file_name", "record_number", "fields", FAULTS)
    looked_at = rows.filter("file_name IS NULL").select("path", F.explode("looked_at").alias("file_name"))
    both = [F.count_if(F.size(FAULTS) == 0).alias("recovered"), F.count_if(F.size(FAULTS) > 0).alias("quarantined")]
    tables["files"] = looked_at.join(records.groupBy("path", "file_name").agg(*both), ["path", "file_name"], "left").na.fill(0)
    return publish(spark, root, tables)


def recover_rejected_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Recover the sound records of rejected archives; per file, how many were recovered and quarantined."""
    root = root or fresh_dir(spark, "recovered_records")
    run = recover_records(spark, read_archives(spark, folder), root)
    return read_published(spark, root, "files", run)
