"""Merging change sets onto tables, row updates and deletes, and sparse cell tables.

Tables here are immutable snapshots: every operation returns the next version as a DataFrame,
which a caller writes to a new location (see ``tessera.sources.warehouse``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_delta(base: DataFrame, delta: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the delta row with the largest ``order_col`` wins over all others,
    a delta row always beats the base row, and keys only in the base keep their base row.

    The delta is first reduced to its newest row per key. The base only drops those keys, so a small
    delta is broadcast and the base is not shuffled. Base rows get a null ``order_col``.
    """
    cols = list(base.columns)
    values = [c for c in [*cols, order_col] if c not in keys]
    newest = F.max_by(F.struct(*values), F.struct(order_col)).alias("__row")
    changed = delta.select(*cols, order_col).groupBy(*keys).agg(newest).select(*keys, "__row.*")
    names = changed.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(Column.__and__, [base[k].eqNullSafe(names[f"__{k}"]) for k in keys])
    kept = base.join(names, same, "left_anti")
    return kept.withColumn(order_col, F.lit(None).cast(delta.schema[order_col].dataType)).unionByName(changed)


def update_rows(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``where`` is true; a null condition leaves the row unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; a null condition keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def cell_upsert(puts: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Apply puts ``(row_key, family, qualifier, value, seq)`` and whole-row deletes ``(row_key, seq)``.

    A delete removes every put of its row with a smaller sequence. Per cell, the put with the
    largest sequence wins (equal sequences: the larger value).
    """
    live = puts
    if deletes is not None:
        last_delete = deletes.groupBy("row_key").agg(F.max("seq").alias("__delete_seq"))
        live = (puts.join(last_delete, "row_key", "left")
                    .filter(F.col("__delete_seq").isNull() | (F.col("seq") >= F.col("__delete_seq")))
                    .drop("__delete_seq"))
    winner = F.max_by(F.struct("value", "seq"), F.struct("seq", "value")).alias("__cell")
    return (live.groupBy("row_key", "family", "qualifier").agg(winner)
                .select("row_key", "family", "qualifier", "__cell.value", "__cell.seq"))


def cells_to_rows(cells: DataFrame, qualifiers: Sequence[str]) -> DataFrame:
    """One row per row key: a column per listed qualifier (null when absent), the number of
    cells and a qualifier-to-value map of all the row's cells."""
    listed = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    return cells.groupBy("row_key").agg(
        *listed,
        F.count(F.lit(1)).cast("int").alias("cell_count"),
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"),
    )


def item_upsert(items: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Items keyed by ``keys``: the put with the largest ``seq_col`` replaces the whole item."""
    value_cols = [c for c in items.columns if c not in keys and c != seq_col]
    winner = F.max_by(F.struct(*value_cols), F.col(seq_col)).alias("__item")
    return items.groupBy(*keys).agg(winner).select(*keys, "__item.*")


def key_lookup(table: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose full key is in ``keys_df``; repeated keys give one row."""
    return table.join(keys_df.select(*keys), list(keys), "left_semi")
