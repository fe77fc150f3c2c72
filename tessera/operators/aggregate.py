"""Aggregates: counts, histograms and mergeable (sum, count) states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, col: str | None = None) -> DataFrame:
    """One row: all rows, and the rows where ``col`` is non-null."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if col:
        aggs.append(F.count(col).alias("non_null_count"))
    return df.agg(*aggs)


def count_by_keys(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key combination; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_histogram(df: DataFrame, key: str, value: str | Column, width, bins: int,
                    name: str = "counts") -> DataFrame:
    """Per group, an array of ``bins`` counts of values in [i*width, (i+1)*width).

    Values outside [0, bins*width) and nulls are skipped; a group with none in range still gets
    ``bins`` zeros. One pass, one shuffle of partial aggregates.
    """
    v = F.col(value) if isinstance(value, str) else value
    in_range = v.isNotNull() & (v >= 0) & (v < F.lit(width) * bins)
    band = F.when(in_range, F.floor(v / F.lit(width)).cast("int"))
    counts = [F.count_if(band == i).alias(f"__b{i}") for i in range(bins)]
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*counts)
    return grouped.select(key, F.array(*[F.col(f"__b{i}").cast("bigint") for i in range(bins)]).alias(name))


def mean_state(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The mergeable state of a mean: (sum, count) per key, nulls ignored."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.sum(value).alias("volume_sum"), F.count(F.lit(1)).alias("row_count"))


def merge_mean_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge stored states of the same key by adding, then finish the mean."""
    merged = states.groupBy(*keys).agg(F.sum("volume_sum").alias("volume_sum"),
                                       F.sum("row_count").alias("row_count"))
    return merged.withColumn("mean_volume", F.col("volume_sum").cast("double") / F.col("row_count"))
