"""Projections, predicates, joins and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_cast(df: DataFrame, columns: Sequence[tuple[str | int, str, str | None]]) -> DataFrame:
    """Select columns by name or position, rename them and cast them (bad values become null).

    ``columns`` holds ``(source, new_name, type)``; ``source`` may be a column position.
    """
    names = df.columns
    out = []
    for source, new_name, dtype in columns:
        c = F.col(names[source]) if isinstance(source, int) else F.col(source)
        if dtype:
            c = c.try_cast(dtype)
        out.append(c.alias(new_name))
    return df.select(*out)


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col op value`` holds; nulls never match."""
    c = F.col(col)
    cond = {"=": c == value, "!=": c != value, ">": c > value, ">=": c >= value,
            "<": c < value, "<=": c <= value}[op]
    return df.filter(cond)


def filter_pattern(df: DataFrame, col: str, contains: str | None = None, prefix: str | None = None,
                   suffix: str | None = None) -> DataFrame:
    """Keep rows whose text contains, starts with or ends with the given strings (case-sensitive)."""
    c = F.col(col)
    cond = F.lit(True)
    if contains is not None:
        cond = cond & c.contains(contains)
    if prefix is not None:
        cond = cond & c.startswith(prefix)
    if suffix is not None:
        cond = cond & c.endswith(suffix)
    return df.filter(cond)


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range; nulls never match."""
    return df.filter(F.col(col).between(lo, hi))


def present(col: str | Column) -> Column:
    """True when the value is non-null and, trimmed of white space, non-empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike(r"\S")


def filter_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for name in cols:
        cond = cond & present(name)
    return df.filter(cond)


def join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join; Catalyst picks broadcast-hash or sort-merge from the sides' measured sizes.

    Adaptive execution re-plans at run time: a side whose shuffled size falls under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast, and skewed partitions are split.
    """
    return left.join(right, on, how)


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with no match in ``right``."""
    return left.join(right, on, "left_anti")


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.select(*cols).distinct() if cols else df.distinct()


def distinct_per_group(df: DataFrame, keys: Sequence[str], col: str, nested: bool = False) -> DataFrame:
    """Distinct values of ``col`` inside each group: flattened rows, or one sorted array per group."""
    flat = df.select(*keys, col).distinct()
    if not nested:
        return flat
    return flat.groupBy(*keys).agg(F.array_sort(F.collect_list(col)).alias(col))


def rows_to_map(df: DataFrame, cols: Sequence[str], name: str = "fields") -> DataFrame:
    """Add a name-to-text map of the chosen columns."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return df.withColumn(name, F.create_map(*pairs))


def rows_to_json(df: DataFrame, cols: Sequence[str] | None = None, name: str = "json") -> DataFrame:
    """Each row (or the chosen columns) as one JSON text."""
    return df.select(F.to_json(F.struct(*(cols or df.columns))).alias(name))


def string_columns(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Common text derivations of ``col``: first token, split once, a prefix, trimmed, lower-cased,
    and with separators replaced."""
    c = F.col(col)
    return df.select(
        "*",
        F.split(c, sep).getItem(0).alias(f"{col}_first"),
        F.split(c, sep, 2).alias(f"{col}_split_once"),
        F.substring(c, 1, 3).alias(f"{col}_prefix"),
        F.trim(c).alias(f"{col}_trimmed"),
        F.lower(c).alias(f"{col}_lower"),
        F.replace(c, F.lit(sep), F.lit("_")).alias(f"{col}_joined"),
    )


def numeric_columns(df: DataFrame, col: str, divisor: int) -> DataFrame:
    """Rounded, divided, integer-divided and non-negative modulo forms of ``col``."""
    c = F.col(col)
    return df.select(
        "*",
        F.round(c, 2).alias(f"{col}_rounded"),
        F.try_divide(c, F.lit(divisor)).alias(f"{col}_ratio"),
        F.expr(f"`{col}` div {divisor}").alias(f"{col}_quotient"),
        F.pmod(c, F.lit(divisor)).alias(f"{col}_remainder"),
    )
