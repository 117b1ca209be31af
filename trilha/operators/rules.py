"""Relational rules as DataFrame operations.

Row rules (required values, lengths, parse failures, non-negative amounts) are
expressions evaluated in one projection. Table rules (primary key, unique, foreign key)
need the whole table and are written as aggregate-then-join:

* the key counts are computed with a hash aggregate, which combines partially on the map
  side, so a key held by a third of all rows still shrinks to one row per map task before
  the shuffle;
* the counts are joined back with a left join, where a hot key only appears on the
  streamed side;
* a foreign key that one parent may dominate is checked in blocks: the distinct (key, block)
  pairs look up the parent, and child rows join those pairs, so no task gets all of the
  parent's children. Numbers that must be unique within the key are checked by the same join.

A rule never filters rows: it adds the rule name to a row's list of violations, so
accepted plus rejected rows always equal the input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions.text import clean_text, parse_date, parse_decimal, parse_failed, parse_int
from trilha.specs import Column as ColumnSpec
from trilha.specs import SilverTable

VIOLATIONS = "violations"


def violation(rule: str, condition: Column) -> Column:
    """The rule name when condition holds, else NULL. A NULL condition never violates."""
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(rule))


def violation_list(parts: Iterable[Column]) -> Column:
    """Distinct rule names, ascending, from a list of violation() columns."""
    parts = list(parts)
    if not parts:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def check_not_null(name: str, value: Column) -> Column:
    return violation(f"not_null:{name}", value.isNull())


def check_predicate(rule: str, predicate: Column) -> Column:
    """CHECK semantics: a row violates only when the predicate is false; NULL passes."""
    return violation(rule, ~F.coalesce(predicate, F.lit(True)))


def check_length(name: str, value: Column, limit: int) -> Column:
    return violation(f"length:{name}", F.length(value) > F.lit(limit))


def check_parse(name: str, text: Column, parsed: Column) -> Column:
    return violation(f"parse:{name}", parse_failed(text, parsed))


def conform_column(spec: ColumnSpec) -> tuple[Column, list[Column]]:
    """Typed value of one Silver column and the row rules it carries."""
    text = clean_text(F.col(spec.source))
    rules: list[Column] = []
    if spec.kind == "text":
        value = text
        if spec.max_length is not None:
            rules.append(check_length(spec.name, value, spec.max_length))
    else:
        if spec.kind == "decimal":
            value = parse_decimal(text)
        elif spec.kind == "date":
            value = parse_date(text)
        elif spec.kind == "int":
            value = parse_int(text)
        else:
            raise ValueError(f"unknown column kind {spec.kind!r}")
        rules.append(check_parse(spec.name, text, value))
    if spec.required:
        rules.append(check_not_null(spec.name, value))
    if spec.nonnegative:
        rules.append(check_predicate(f"nonnegative:{spec.name}", value >= F.lit(0)))
    return value, rules


def conform(raw: DataFrame, spec: SilverTable, keep: Iterable[str] = ()) -> DataFrame:
    """Select, clean and type the Silver columns of a raw table in one projection.

    Adds `violations`, the row rules each row breaks. Columns named in keep are carried
    through unchanged (raw values for quarantine reports, row positions for identity).
    """
    selected = []
    rules: list[Column] = []
    for c in spec.columns:
        value, col_rules = conform_column(c)
        selected.append(value.alias(c.name))
        rules.extend(col_rules)
    return raw.select(*[F.col(k) for k in keep], *selected, violation_list(rules).alias(VIOLATIONS))


def add_violations(df: DataFrame, *parts: Column) -> DataFrame:
    """Merge more violation() columns into the row's violations list."""
    return df.withColumn(
        VIOLATIONS,
        F.array_sort(
            F.array_distinct(F.concat(F.col(VIOLATIONS), F.array_compact(F.array(*parts))))
        ),
    )


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values, with no NULL part, held by two or more rows, and how many rows hold them."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.select(*keys)
        .filter(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique(df: DataFrame, keys: list[str], rule: str, repeated: DataFrame | None = None) -> DataFrame:
    """Flag every row whose key (all parts non-NULL) is held by another row.

    NULL key parts never collide, as in SQL UNIQUE constraints. repeated is what repeated_keys
    gives for df, if it's there already: written to files, its size is known, and where it is small
    the rows of df need not be shuffled.
    """
    flag = "_repeated_" + "_".join(keys)
    dups = (repeated if repeated is not None else repeated_keys(df, keys)).select(*keys, F.lit(True).alias(flag))
    joined = df.join(dups, on=keys, how="left")
    return add_violations(joined, violation(rule, F.col(flag))).drop(flag)


def check_primary_key(df: DataFrame, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """Flag every row whose non-NULL key occurs on another row (NULL keys fail not_null)."""
    return check_unique(df, [key], f"primary_key:{key}", repeated)


def check_foreign_key(
    df: DataFrame, key: str, parents: DataFrame, carry: Iterable[str] = (), block: Column | None = None
) -> DataFrame:
    """Flag rows whose non-NULL key names no row of parents.

    parents must hold each key at most once (the accepted rows of a table whose primary
    key is enforced do), so the left join never multiplies child rows. Columns named in
    carry come along from the parent, so later steps need no second join.

    block, a non-NULL expression over df, cuts the rows of one key into parts. Give it
    where a single parent may own a large share of all rows.
    """
    found, part = "_parent_found", "_key_block"
    side = parents.select(F.col(key), *[F.col(c) for c in carry], F.lit(True).alias(found))
    keys = [key]
    if block is not None:
        df, keys = df.withColumn(part, block), [key, part]
        side = df.select(*keys).distinct().join(side, on=key)
    joined = df.join(side, on=keys, how="left")
    rule = violation(f"foreign_key:{key}", F.col(key).isNotNull() & F.col(found).isNull())
    return add_violations(joined, rule).drop(found, part)


def check_numbered_children(
    df: DataFrame, key: str, number: str, block: Column, parents: DataFrame, carry: Iterable[str] = ()
) -> DataFrame:
    """Flag rows whose (key, number) is held by another row, and rows whose key names no row of parents.

    As check_unique and check_foreign_key with the same block, but whole rows are shuffled once for
    both. block must depend on number alone where there is one, and hold a bounded range of numbers.
    """
    found, part, repeated = "_parent_found", "_key_block", "_repeated_numbers"
    df = df.withColumn(part, block)
    held = df.filter(F.col(key).isNotNull()).groupBy(key, part, number).agg(F.count(F.lit(1)).alias("_rows"))
    blocks = held.groupBy(key, part).agg(F.collect_list(F.when(F.col("_rows") > 1, F.col(number))).alias(repeated))
    side = parents.select(F.col(key), *[F.col(c) for c in carry], F.lit(True).alias(found))
    joined = df.join(blocks.join(side, on=key, how="left"), on=[key, part], how="left")
    return add_violations(
        joined,
        violation(f"unique:{key},{number}", F.array_contains(repeated, F.col(number))),
        violation(f"foreign_key:{key}", F.col(key).isNotNull() & F.col(found).isNull()),
    ).drop(found, part, repeated)


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.size(F.col(VIOLATIONS)) == 0)


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.size(F.col(VIOLATIONS)) > 0)
