"""From delivered archives to raw text tables: checks, verdicts, routing and loading.

An archive is valid when it is a complete ZIP, no member escapes the extraction root, the
four required CSV files sit at its root and are non-empty, decode as Windows-1252, carry
exactly their table's delivered header, hold at least one record, every record has the
header's field count, and no quote is left open. A valid archive contributes every record
of its four files; an invalid one contributes nothing.

Archives are opened once for all checks: `sources.archives.archive_facts` gives one nested row
per archive, and every check, verdict and count is an expression within that row, without a
join or shuffle. Loads open valid archives a second time, for their records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.functions.text import clean_text
from trilha.sources.archives import REQUIRED_FILES, archive_facts, file_records, read_archives
from trilha.specs import RAW_BY_FILE, RAW_BY_NAME, RAW_TABLES, RAW_VIAGEM


def _literal_map(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def _required_names() -> Column:
    return F.array(*[F.lit(n) for n in REQUIRED_FILES])


RAW_TABLE_OF = {t.file_name: t.name for t in RAW_TABLES}
LOAD_ORDER_OF = {t.file_name: t.load_order for t in RAW_TABLES}


def _expected_header(file_name: Column) -> Column:
    """The delivered header (array of names) of the raw table fed by file_name."""
    headers = F.create_map(
        *[x for t in RAW_TABLES for x in (F.lit(t.file_name), F.array(*[F.lit(h) for h in t.header]))]
    )
    return F.element_at(headers, file_name)


# --- archive members --------------------------------------------------------------------


def archive_members(archives: DataFrame) -> DataFrame:
    """archives with their facts, files not split into records."""
    return archive_facts(archives.select("path", "content"), tokenize=False).select("path", "facts")


def _escapes(member: Column) -> Column:
    return member["resolved"].isNull()


def expand_archives_of(archives: DataFrame) -> DataFrame:
    error = F.when(~F.col("facts.readable"), F.lit("bad_archive")).when(F.exists("facts.members", _escapes), F.lit("unsafe_path"))
    listed = archive_members(archives).select("path", error.alias("error"), F.explode_outer("facts.members").alias("m"))
    # an archive without members lists nothing
    return listed.filter("m IS NOT NULL OR error IS NOT NULL").select("path", "m.member", "m.size", "error")


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of every archive with its size; unsafe or unreadable archives flagged."""
    return expand_archives_of(read_archives(spark, folder))


def check_archive_paths_of(members: DataFrame) -> DataFrame:
    readable = members.select("path", F.when(F.col("facts.readable"), F.col("facts.members")).alias("members"))
    unsafe = F.size(F.filter("members", _escapes)).cast("bigint")
    return readable.select(
        "path",
        F.when(F.col("members").isNotNull(), F.size("members").cast("bigint")).alias("members"),
        F.when(F.col("members").isNotNull(), unsafe).alias("unsafe_members"),
        F.when(F.col("members").isNotNull(), unsafe > 0).alias("unsafe"),
    )


def check_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: members, members resolving outside the root, and the verdict."""
    return check_archive_paths_of(archive_members(read_archives(spark, folder)))


def route_members(members: DataFrame) -> DataFrame:
    """Members whose resolved name is a required root file, with their raw table."""
    routed = members.select("path", F.explode("facts.members").alias("m")).filter(F.col("m.resolved").isin(*REQUIRED_FILES))
    return routed.select(
        "path",
        "m.member",
        F.element_at(_literal_map(RAW_TABLE_OF), F.col("m.resolved")).alias("raw_table"),
        F.element_at(_literal_map(LOAD_ORDER_OF), F.col("m.resolved")).cast("int").alias("load_order"),
    )


def route_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each required CSV member of each readable archive, sent to its raw table."""
    return route_members(archive_members(read_archives(spark, folder)))


def manifest_of(members: DataFrame) -> DataFrame:
    """Four rows per readable archive: each required file, ok, empty or missing.

    When several members resolve to the same required name, the last one in the archive
    is the one extraction keeps.
    """
    present = F.map_from_arrays("facts.files.file_name", "facts.files.size")
    sized = members.filter("facts.readable").select("path", F.explode(_required_names()).alias("file_name"), present.alias("sizes"))
    size = F.try_element_at("sizes", F.col("file_name"))
    status = F.when(size.isNull(), F.lit("missing")).when(size == 0, F.lit("empty")).otherwise(F.lit("ok"))
    return sized.select("path", "file_name", status.alias("status"), size.alias("size"))


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each readable archive holds the four required CSV files at its root."""
    return manifest_of(archive_members(read_archives(spark, folder)))


# --- file contents ----------------------------------------------------------------------


def _nonempty_files(facts: DataFrame) -> DataFrame:
    return facts.select("path", F.inline("facts.files")).filter("size > 0")


def decode_check_of(members: DataFrame) -> DataFrame:
    return _nonempty_files(members).select(
        "path", "file_name", "bad_bytes", (F.col("bad_bytes") == 0).alias("decodes"), "first_bad_offset"
    )


def decode_cp1252_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required CSV files containing bytes Windows-1252 cannot decode."""
    return decode_check_of(archive_members(read_archives(spark, folder)))


def _header_ok(file: Column) -> Column:
    return F.coalesce(file["header"], F.array().cast("array<string>")).eqNullSafe(_expected_header(file["file_name"]))


def file_facts(archives: DataFrame) -> DataFrame:
    """Per present, non-empty required file: header, record counts, quoting and encoding."""
    files = archive_facts(archives.select("path", "content")).select("path", F.explode("facts.files").alias("f")).filter("f.size > 0")
    return files.select("path", "f.*", _header_ok(F.col("f")).alias("header_ok"))


def check_csv_header(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered CSV header compared with its raw table's delivered header."""
    return file_facts(read_archives(spark, folder)).select("path", "file_name", "header", "header_ok")


def check_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records, malformed records and unclosed quotes of every required CSV file."""
    return file_facts(read_archives(spark, folder)).select(
        "path", "file_name", "records", "malformed", "unclosed_quote"
    )


# --- verdicts ---------------------------------------------------------------------------


def judged(archives: DataFrame, allow_empty: bool = False) -> DataFrame:
    """archives with their facts and `reasons`: everything an archive fails for, ascending.

    allow_empty accepts a required file that holds a header and no records (by default
    such a file fails, since loading it would replace a table with nothing).
    """

    def faults(file: Column) -> Column:
        filled = file["size"] > 0
        found = {
            "empty:": ~filled,
            "bad_encoding:": filled & (file["bad_bytes"] > 0),
            "bad_header:": filled & ~_header_ok(file),
            "header_only:": filled & (file["records"] == 0) & F.lit(not allow_empty),
            "malformed:": filled & (file["malformed"] > 0),
            "unclosed_quote:": filled & file["unclosed_quote"],
        }
        return F.array_compact(F.array(*[F.when(is_so, F.concat(F.lit(fault), file["file_name"])) for fault, is_so in found.items()]))

    missing = F.transform(F.array_except(_required_names(), "facts.files.file_name"), lambda name: F.concat(F.lit("missing:"), name))
    unsafe = F.when(F.exists("facts.members", _escapes), F.array(F.lit("unsafe_path"))).otherwise(F.array().cast("array<string>"))
    reasons = F.array_sort(F.concat(unsafe, missing, F.flatten(F.transform("facts.files", faults))))
    return archive_facts(archives).withColumn(
        "reasons", F.when(F.col("facts.readable"), reasons).otherwise(F.array(F.lit("bad_archive")))
    )


def is_valid() -> Column:
    """Whether a judged archive is valid."""
    return F.size("reasons") == 0


def verdicts_of(judged_archives: DataFrame) -> DataFrame:
    return judged_archives.select("path", F.when(is_valid(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"), "reasons")


def archive_verdicts(archives: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Per archive: accepted or rejected, with every reason it fails, ascending."""
    return verdicts_of(judged(archives.select("path", "content"), allow_empty))


def archive_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered archive's verdict with every reason it fails."""
    return archive_verdicts(read_archives(spark, folder))


def valid_records(archives: DataFrame, keep: tuple[str, ...] = ("path",), files: tuple[str, ...] = REQUIRED_FILES) -> DataFrame:
    """Data records (header excluded) of the given files of every valid archive."""
    return file_records(judged(archives).filter(is_valid()), keep, files).filter("record_number > 0")


def raw_rows_of(records: DataFrame, file_name: str, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Records of one delivered file as rows of its raw table (fields by header position)."""
    table = RAW_BY_FILE[file_name]
    return records.filter(F.col("file_name") == file_name).select(
        *keep, *[F.col("fields")[i].alias(c) for i, c in enumerate(table.column_names)]
    )


def trip_records(archives: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """The trip file's records of every valid archive as raw trip rows, with the archive's columns in keep."""
    trips = RAW_BY_NAME["raw_viagem"].file_name
    return raw_rows_of(valid_records(archives, keep, (trips,)), trips, keep)


def scan_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trip records of every valid archive, values exactly as delivered, with their archive."""
    return trip_records(read_archives(spark, folder))


def records_per_table(judged_archives: DataFrame, *keep: str) -> DataFrame:
    """Four rows per judged archive: each raw table and the records its file holds."""
    held = F.map_from_arrays("facts.files.file_name", "facts.files.records")
    tables = F.explode(F.array(*[F.struct(F.lit(t.name).alias("raw_table"), F.lit(t.file_name).alias("file_name")) for t in RAW_TABLES]))
    return judged_archives.select(*keep, held.alias("held"), tables.alias("t")).select(
        *keep, "t.raw_table", F.coalesce(F.try_element_at("held", F.col("t.file_name")), F.lit(0)).cast("bigint").alias("rows")
    )


def raw_load_counts_of(archives: DataFrame) -> DataFrame:
    return records_per_table(judged(archives).filter(is_valid()), "path")


def raw_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each valid archive contributes to each raw table."""
    return raw_load_counts_of(read_archives(spark, folder))


def rows_per_table(load_counts: DataFrame) -> DataFrame:
    """Rows loaded per raw table, all four tables listed (0 when none)."""
    spark = load_counts.sparkSession
    tables = spark.createDataFrame([(t.name, t.load_order) for t in RAW_TABLES], "raw_table string, _order int")
    sums = load_counts.groupBy("raw_table").agg(F.sum("rows").alias("rows_loaded"))
    return (
        F.broadcast(tables)
        .join(sums, "raw_table", "left")
        .select("raw_table", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
    )


def ingest_raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that a snapshot load of every valid archive puts in each raw table."""
    return rows_per_table(raw_load_counts_of(read_archives(spark, folder)))


# --- across deliveries ------------------------------------------------------------------


def latest_trip_rows(trip_rows: DataFrame) -> DataFrame:
    """Per trip id, the rows of the most recently arrived archive holding it.

    trip_rows has path, modificationTime and the raw trip columns. The latest archive per
    id is an aggregate (combined on the map side); rows are matched to it by a join, so a
    hot id is never gathered in one task. Exact repeats within that archive collapse.
    """
    ided = trip_rows.withColumn("id_viagem", clean_text(RAW_VIAGEM[0][0])).filter(F.col("id_viagem").isNotNull())
    latest = ided.groupBy("id_viagem").agg(
        F.max(F.struct("modificationTime", "path")).alias("_latest")
    ).select("id_viagem", F.col("_latest.path").alias("path"))
    cols = ["id_viagem", "path", "modificationTime"] + [c for c, _ in RAW_VIAGEM]
    return ided.join(latest, ["id_viagem", "path"], "left_semi").select(*cols).distinct()


def merge_deliveries_latest_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows of all valid deliveries, each trip keeping its latest archive's version."""
    return latest_trip_rows(trip_records(read_archives(spark, folder), ("path", "modificationTime")))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Archives delivered more than once with identical bytes under different paths.

    Copies are grouped by length and SHA-256 of the content; the group's first copy is an
    aggregate joined back, so a large group is never gathered in one task.
    """
    archives = read_archives(spark, folder).select(
        "path", "modificationTime", "length", F.sha2(F.col("content"), 256).alias("_digest")
    )
    groups = (
        archives.groupBy("length", "_digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("modificationTime", "path")).alias("_first"),
        )
        .filter(F.col("copies") > 1)
        .select("length", "_digest", F.col("_first.path").alias("first_path"), F.col("copies").cast("bigint"))
    )
    return archives.join(groups, ["length", "_digest"]).select("path", "first_path", "copies")
