"""Rankings, top-n per group, group maxima and ordered output.

Per-group rankings use window functions over a hash partitioning of the group keys; Spark plans
a ``WindowGroupLimit`` below the shuffle so each map task ships at most n rows per group, which
keeps hot groups cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_root


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most n rows per group, numbered 1..n in ``order`` (which must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_n_distinct_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                             rank_col: str = "rank") -> DataFrame:
    """At most n *distinct* rows per group, numbered 1..n, where ``order`` covers every column.

    Exact repeats tie on a full-row order, so ``dense_rank`` numbers distinct rows; the repeats
    are removed only among the few kept rows. This avoids a full-table distinct before ranking,
    and the per-task group limit still applies below the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= n).distinct()


def dense_top_n_per_group(df: DataFrame, keys: Sequence[str], value: str, n: int,
                          rank_col: str = "price_rank") -> DataFrame:
    """Every row whose non-null value is among the n highest distinct values of its group."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.filter(F.col(value).isNotNull())
              .withColumn(rank_col, F.dense_rank().over(w))
              .filter(F.col(rank_col) <= n))


def group_max_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row equal to its group's maximum non-null value; ties kept, all-null groups dropped."""
    # A rank is limited in every task before the shuffle; a maximum would ship whole groups.
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.filter(F.col(value).isNotNull()).withColumn("__rank", F.rank().over(w))
              .filter("__rank = 1").drop("__rank"))


def join_to_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Same rows as :func:`group_max_rows`, by joining to the per-group maximum."""
    maxima = df.groupBy(*keys).agg(F.max(value).alias(value))
    return df.join(maxima, list(keys) + [value], "left_semi")


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows of each group in an explicit ascending order."""
    return top_n_per_group(df, keys, order, n, "__position").drop("__position")


def max_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row in ``order`` (a global top-1, planned without a full sort)."""
    return df.orderBy(*order).limit(1)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first k rows in ``order``; Spark runs this as a per-task top-k merged once."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_sort(df: DataFrame, order: Sequence[Column], position_col: str | None = None) -> DataFrame:
    """Total order over all rows (range-partitioned sort), optionally numbering rows 1..N.

    Positions are computed without a single-partition window: each range partition's size is
    counted, turned into an offset, and added to the row's index inside its partition.
    """
    ordered = df.orderBy(*order)
    if position_col is None:
        return ordered
    return with_positions(ordered, position_col)


def with_positions(ordered: DataFrame, position_col: str) -> DataFrame:
    """Number the rows of an already ordered DataFrame 1..N, keeping its order, in parallel.

    The ordered rows are checkpointed to the shared folder once, so the sort runs once and both
    the partition counts and the numbering read the same rows in the same places.
    """
    shared_root(ordered.sparkSession)
    tagged = (ordered.withColumn("__part", F.spark_partition_id())
                     .withColumn("__idx", F.monotonically_increasing_id())
                     .checkpoint(eager=True))
    sizes = tagged.groupBy("__part").agg(F.count("*").alias("__n"), F.min("__idx").alias("__first"))
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("__part", "__offset", "__first")), "__part")
    return (out.withColumn(position_col, F.col("__offset") + (F.col("__idx") - F.col("__first")) + 1)
               .drop("__part", "__idx", "__offset", "__first"))


def carry_forward(df: DataFrame, order: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the rows before, in the order of the unique column ``order``.

    Rows are sorted in ranges. Each range looks back inside itself and takes what it lacks from the ranges
    before it, of which only one value each is needed; no task sees all rows.
    """
    shared_root(df.sparkSession)
    rows = (df.withColumn(out, value).repartitionByRange(order).sortWithinPartitions(order)
            .withColumn("__part", F.spark_partition_id()).checkpoint())
    last = rows.groupBy("__part").agg(F.max_by(out, F.when(F.col(out).isNotNull(), F.col(order))).alias("__last"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    given = last.select("__part", F.last("__last", ignorenulls=True).over(before).alias("__given"))
    inside = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(out, F.last(out, ignorenulls=True).over(inside)).join(F.broadcast(given), "__part")
            .withColumn(out, F.coalesce(out, "__given")).drop("__part", "__given"))


def count_smaller(df: DataFrame, value: str, out: str) -> DataFrame:
    """Each distinct ``value`` with ``out``, the number of rows of ``df`` whose value is smaller.

    Rows are first counted per value. Sums then run inside ranges of the sorted values; of the ranges before,
    only the total is needed.
    """
    shared_root(df.sparkSession)
    counts = (df.groupBy(value).agg(F.count(F.lit(1)).alias("__n")).repartitionByRange(value).sortWithinPartitions(value)
              .withColumn("__part", F.spark_partition_id()).checkpoint())

    def before(*order: str) -> Column:
        window = Window.partitionBy(*order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("__n").over(window), F.lit(0))

    totals = counts.groupBy("__part").agg(F.sum("__n").alias("__n")).select("__part", before("__part").alias("__earlier"))
    return (counts.withColumn(out, before("__part", value)).join(F.broadcast(totals), "__part")
            .select(value, (F.col(out) + F.col("__earlier")).alias(out)))


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any n rows."""
    return df.limit(n)


def distribute_sort(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Co-locate each key in one partition and sort inside partitions (no global order)."""
    parts = df.repartition(n, *keys) if n else df.repartition(*keys)
    return parts.sortWithinPartitions(*order)


def range_sort(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """n partitions with non-overlapping key ranges, each sorted: a total order across partitions."""
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def sorted_groups(df: DataFrame, keys: Sequence[str], fields: Sequence[str], sort_fields: Sequence[str],
                  name: str = "items") -> DataFrame:
    """Each group's rows as one array of structs of ``fields``, sorted ascending by ``sort_fields``
    with nulls last.

    For dimension-sized groups only: each group becomes one row. The sort key is built into the
    struct (a null flag before each sort field), so ``sort_array`` orders it natively.
    """
    sort_parts = []
    for f in sort_fields:
        sort_parts += [F.col(f).isNull().alias(f"__null_{f}"), F.col(f).alias(f"__key_{f}")]
    entry = F.struct(*sort_parts, F.struct(*fields).alias("__item"))
    return (df.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("__entries"))
              .select(*keys, F.transform("__entries", lambda e: e["__item"]).alias(name)))
