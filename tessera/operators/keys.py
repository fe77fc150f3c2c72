"""Numbering rows from a sequence without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import with_positions
from tessera.session import shared_root


class SequenceExhausted(ValueError):
    """Raised when a generated key would pass the sequence's maximum."""


def assign_surrogate_keys(df: DataFrame, order: Sequence[Column], start: int = 1, step: int = 1,
                          maximum: int | None = None, key_col: str = "key") -> DataFrame:
    """Number rows in ``order`` as ``start + i*step`` (i from 0).

    The order is a range-partitioned sort; positions come from per-partition counts and offsets,
    so no single task sees all rows. With ``maximum`` set the keys are materialised and checked
    first, and nothing is returned if any key would exceed it.
    """
    numbered = with_positions(df.orderBy(*order), "__position")
    keyed = numbered.withColumn(key_col, F.lit(start) + (F.col("__position") - 1) * F.lit(step)).drop("__position")
    if maximum is None:
        return keyed
    shared_root(df.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    largest = keyed.agg(F.max(key_col)).first()[0]
    if largest is not None and largest > maximum:
        raise SequenceExhausted(f"key {largest} exceeds the sequence maximum {maximum}")
    return keyed
