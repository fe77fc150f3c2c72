"""Counting violations of declared table rules: not-null, primary key, unique, check, foreign key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rule_row(name: str, count_col: Column) -> Column:
    return F.struct(F.lit(name).alias("rule"), count_col.cast("bigint").alias("violations"))


def check_constraints(df: DataFrame, not_null: Sequence[str] = (), primary_key: str | None = None,
                      unique: Sequence[str] = (), checks: Sequence[tuple[str, Column]] = (),
                      self_references: Sequence[tuple[str, str, str]] = (),
                      rule_names: dict | None = None) -> DataFrame:
    """One row per rule with the number of rows breaking it.

    - not-null: rows with a null value;
    - primary key: rows with a null key, or whose key is held by more than one row (every such row);
    - unique: rows whose non-null value is shared with another row;
    - check ``(name, condition)``: rows where the condition is false (null passes);
    - self reference ``(name, column, referenced column)``: rows with a non-null value that
      names no row.

    Single-row rules share one scan; each key rule is one grouped count; references are an
    anti join on the distinct referenced keys.
    """
    names = rule_names or {}
    simple = [_rule_row(names.get(("not_null", c), f"{c}_not_null"), F.count_if(F.col(c).isNull()))
              for c in not_null]
    simple += [_rule_row(name, F.count_if(~F.coalesce(cond, F.lit(True)))) for name, cond in checks]
    parts = []
    if simple:
        parts.append(df.agg(F.array(*simple).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
    if primary_key:
        # Null keys fall into one group of their own, and every row of it breaks the rule.
        key = F.col(primary_key)
        per_key = df.groupBy(primary_key).agg(F.count(F.lit(1)).alias("n"))
        broken = per_key.agg(F.coalesce(F.sum(F.when(key.isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
                             .cast("bigint").alias("violations"))
        name = names.get(("primary_key", primary_key), f"{primary_key}_primary_key")
        parts.append(broken.select(F.lit(name).alias("rule"), "violations"))
    for c in unique:
        shared = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))
        parts.append(shared.select(F.lit(names.get(("unique", c), f"{c}_unique")).alias("rule"), "violations"))
    for name, col, ref in self_references:
        targets = df.select(F.col(ref).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
        orphans = (df.filter(F.col(col).isNotNull())
                     .join(targets, F.col(col) == F.col("__ref"), "left_anti")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))
        parts.append(orphans.select(F.lit(name).alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class ForeignKey:
    """Values of ``columns`` must be found in ``target_columns`` of ``target``; a null part passes.

    ``where`` and ``target_where`` restrict the rule to some rows of either table.
    """

    name: str
    table: str
    columns: Sequence[str]
    target: str
    target_columns: Sequence[str]
    where: Column | None = None
    target_where: Column | None = None


@dataclass(frozen=True)
class UniqueKey:
    """No two rows of ``table`` may be equal in all ``columns``; every row of such a group breaks the rule."""

    name: str
    table: str
    columns: Sequence[str]


@dataclass(frozen=True)
class RowCheck:
    """``condition`` must not be false in any row; null passes."""

    name: str
    table: str
    condition: Column


def check_schema(tables: Mapping[str, DataFrame], rules: Sequence[ForeignKey | UniqueKey | RowCheck]) -> DataFrame:
    """Violations of rules over several tables: one row per rule, 0 if it holds.

    Each table is read once. A row gives one entry per rule that it takes part in: the key that it names or
    offers. All entries are counted per rule and key in one shuffle, so a key that a large share of the rows
    name is already counted in the reading tasks. Keys compare as text.
    """
    if not rules:
        raise ValueError("no rules given")
    entries: dict[str, list[Column]] = {}

    def enter(table: str, rule: str, columns: Sequence[str], wanted: Column, offered: bool) -> None:
        key = F.array(*[F.col(c).cast("string") for c in columns]).cast("array<string>")
        entry = F.struct(F.lit(rule).alias("rule"), key.alias("key"), F.lit(offered).alias("offered"))
        entries.setdefault(table, []).append(F.when(wanted, entry))

    def present(columns: Sequence[str], where: Column | None) -> Column:
        given = reduce(and_, [F.col(c).isNotNull() for c in columns])
        return given if where is None else given & where

    for rule in rules:
        if isinstance(rule, ForeignKey):
            enter(rule.table, rule.name, rule.columns, present(rule.columns, rule.where), False)
            enter(rule.target, rule.name, rule.target_columns, present(rule.target_columns, rule.target_where), True)
        elif isinstance(rule, UniqueKey):
            enter(rule.table, rule.name, rule.columns, F.lit(True), False)
        else:
            enter(rule.table, rule.name, [], ~F.coalesce(rule.condition, F.lit(True)), False)
    parts = [tables[table].select(F.explode(F.array_compact(F.array(*found))).alias("entry")).select("entry.*")
             for table, found in entries.items()]
    per_key = (reduce(DataFrame.unionByName, parts).groupBy("rule", "key")
               .agg(F.count_if(~F.col("offered")).alias("rows"), F.max("offered").alias("found")))
    unique = F.col("rule").isin([r.name for r in rules if isinstance(r, UniqueKey)])
    broken = F.when(unique, F.col("rows") > 1).otherwise(~F.col("found"))
    counts = per_key.groupBy("rule").agg(F.sum(F.when(broken, F.col("rows")).otherwise(0)).alias("violations"))
    names = next(iter(tables.values())).sparkSession.createDataFrame([(r.name,) for r in rules], "rule string")
    return names.join(counts, "rule", "left").select("rule", F.coalesce("violations", F.lit(0)).alias("violations"))
