"""Signals from daily closing prices: moving averages that cross, and stocks whose returns move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.money import cents
from tessera.operators.ranking import top_n_per_group
from tessera.plans.market import daily_closes
from tessera.plans.stocks import LOAD_STOCK_QUOTES_SQL
from tessera.session import shared_root
from tessera.tables import read_table

DAILY_CLOSES_SQL = f"""
SELECT stockticker, trade_date, MAX(CAST(closeprice AS DOUBLE)) AS close FROM ({LOAD_STOCK_QUOTES_SQL}) q
WHERE closeprice > 0 AND isfinite(closeprice) GROUP BY 1, 2
"""


def trend_signals(raw: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """The days on which the mean of a ticker's last ``short`` closes crosses that of its last ``long`` ones.

    The signal is ``up`` if the short mean is now the greater one, else ``down``. Sums are kept in whole cents, so
    the means compare exactly; days with equal means are passed over. A ticker has one row per calendar day here,
    which bounds its window.
    """
    by_day = Window.partitionBy("stockticker").orderBy("trade_date")
    pennies = (cents("close") * 100).cast("long")

    def total(days: int):
        return F.sum(pennies).over(by_day.rowsBetween(1 - days, 0))

    days = daily_closes(raw).select("stockticker", "trade_date", F.row_number().over(by_day).alias("day"),
                                    total(short).alias("short_sum"), total(long).alias("long_sum"))
    lead = F.col("short_sum") * long - F.col("long_sum") * short
    sided = days.filter((F.col("day") >= long) & (lead != 0)).withColumn("above", lead > 0)
    crossed = sided.withColumn("before", F.lag("above").over(by_day)).filter(F.col("before") != F.col("above"))
    return crossed.select("stockticker", "trade_date", F.when(F.col("above"), "up").otherwise("down").alias("signal"),
                          (F.col("short_sum") / F.lit(100.0 * short)).alias("short_avg"),
                          (F.col("long_sum") / F.lit(100.0 * long)).alias("long_avg"))


def run_stock_trend_signals(spark: SparkSession, data_dir: str, short: int = 50, long: int = 200) -> DataFrame:
    return trend_signals(read_table(spark, data_dir, "stock_quotes"), short, long)


STOCK_TREND_SIGNALS_SQL = f"""
WITH c AS (SELECT stockticker, trade_date, CAST(CAST(close AS DECIMAL(18,2)) * 100 AS BIGINT) AS pennies FROM ({DAILY_CLOSES_SQL}) d),
a AS (SELECT stockticker, trade_date, ROW_NUMBER() OVER w AS day,
             SUM(pennies) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s,
             SUM(pennies) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS l
      FROM c WINDOW w AS (PARTITION BY stockticker ORDER BY trade_date)),
b AS (SELECT *, s * 4 > l AS above FROM a WHERE day >= 200 AND s * 4 <> l),
p AS (SELECT *, LAG(above) OVER (PARTITION BY stockticker ORDER BY trade_date) AS before FROM b)
SELECT stockticker, trade_date, CASE WHEN above THEN 'up' ELSE 'down' END AS signal,
       CAST(s AS DOUBLE) / 5000 AS short_avg, CAST(l AS DOUBLE) / 20000 AS long_avg
FROM p WHERE before <> above
"""


# Stocks that move together ----------------------------------------------------------------------------

#: A variance that is a smaller share of the squares' sum than this is computed again from the values themselves.
CANCELLED = 1e-6
#: Tickers of one block that are compared with the other block at a time.
COMPARED_ROWS = 256


def return_histories(raw: DataFrame, min_days: int) -> DataFrame:
    """Every ticker's daily returns as two arrays by date; tickers with fewer than ``min_days`` drop out."""
    by_day = Window.partitionBy("stockticker").orderBy("trade_date")
    change = F.col("close") / F.lag("close").over(by_day) - 1
    returns = (daily_closes(raw.filter(F.col("stockticker").isNotNull()))
               .select("stockticker", F.unix_date("trade_date").alias("day"), change.alias("change"))
               .filter(F.col("change").isNotNull()))
    packed = returns.groupBy("stockticker").agg(F.sort_array(F.collect_list(F.struct("day", "change"))).alias("history"))
    return (packed.filter(F.size("history") >= min_days)
            .select("stockticker", F.col("history.day").alias("days"), F.col("history.change").alias("changes")))


def correlations(left: np.ndarray, right: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient of each row of ``left`` with each of ``right`` over the columns where both have a
    value (NaN: none), and the number of these columns. NaN where they are too few or a side doesn't vary."""
    has_left, has_right = (np.isfinite(m).astype(float) for m in (left, right))
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    common = has_left @ has_right.T
    sum_x, sum_y = x @ has_right.T, has_left @ y.T
    squares_x, squares_y = common * ((x * x) @ has_right.T), common * (has_left @ (y * y).T)
    spread_x, spread_y = squares_x - sum_x ** 2, squares_y - sum_y ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (common * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    enough = common >= max(min_days, 1)
    unsure = enough & ((spread_x <= CANCELLED * squares_x) | (spread_y <= CANCELLED * squares_y))
    for i, j in np.argwhere(unsure):
        both = (has_left[i] * has_right[j]) > 0
        a, b = x[i, both], y[j, both]
        found[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return np.where(enough, np.round(found, 6) + 0.0, np.nan), common.astype(np.int64)


def _closest(names: np.ndarray, others: np.ndarray, found: np.ndarray, common: np.ndarray, n: int) -> pa.RecordBatch:
    """The ``n`` best of ``others`` for each name; ``others`` are sorted, so ties go to the first."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :n]
    row, best = np.repeat(np.arange(len(names)), order.shape[1]), order.ravel()
    known = ~np.isnan(found[row, best])
    row, best = row[known], best[known]
    return pa.RecordBatch.from_arrays(
        [pa.array(names[row], pa.string()), pa.array(others[best], pa.string()), pa.array(found[row, best]), pa.array(common[row, best])],
        ["stockticker", "other_ticker", "correlation", "common_days"])


def _return_matrix(histories: pa.StructArray, calendar: np.ndarray) -> np.ndarray:
    """One row per ticker and one column per day of the sorted ``calendar``; NaN where a ticker has no return."""
    days, changes = histories.field("days"), histories.field("changes")
    matrix = np.full((len(histories), len(calendar)), np.nan)
    row = np.repeat(np.arange(len(histories)), days.value_lengths().to_numpy(zero_copy_only=False))
    matrix[row, np.searchsorted(calendar, days.flatten().to_numpy())] = changes.flatten().to_numpy()
    return matrix


def _compare_blocks(left: pa.StructArray, right: pa.StructArray, same: bool, n: int, min_days: int) -> Iterator[pa.RecordBatch]:
    """The best ``n`` of each ticker of two blocks in the other one, a few rows of the left block at a time."""
    calendar = np.unique(np.concatenate([b.field("days").flatten().to_numpy() for b in (left, right)]))
    names, others = (b.field("stockticker").to_numpy(zero_copy_only=False) for b in (left, right))
    rows, columns = _return_matrix(left, calendar), _return_matrix(right, calendar)
    for start in range(0, len(names), COMPARED_ROWS):
        part = slice(start, start + COMPARED_ROWS)
        found, common = correlations(rows[part], columns, min_days)
        if same:
            # Each pair is taken from one half, so that both directions show the same value.
            found[np.arange(len(others)) <= np.arange(start, start + len(found))[:, None]] = np.nan
        yield _closest(names[part], others, found, common, n)
        yield _closest(others, names[part], found.T, common.T, n)


def similar_stocks(raw: DataFrame, n: int = 5, min_days: int = 100, block_tickers: int = 1024) -> DataFrame:
    """For each ticker, up to ``n`` others whose daily returns correlate most with its own.

    Tickers are dealt into blocks of about ``block_tickers``, one stored partition each. One task reads two blocks
    where they are stored, compares them as matrices and keeps only each ticker's best ``n``. So histories are
    shuffled once, however many blocks there are, and a task's memory depends on the block size and the calendar.
    Returns are taken over at least ``min_days`` common dates. Null tickers have no part.
    """
    shared_root(raw.sparkSession)
    histories = return_histories(raw, min_days).checkpoint()
    blocks = max(1, -(-histories.count() // block_tickers))
    stored = (histories.withColumn("block", F.pmod(F.xxhash64("stockticker"), F.lit(blocks)).cast("int"))
              .repartitionById(blocks, "block").groupBy("block")
              .agg(F.sort_array(F.collect_list(F.struct("stockticker", "days", "changes"))).alias("tickers")).checkpoint())
    first = stored.select(F.col("block").alias("first"), F.col("tickers").alias("left"))
    second = stored.select(F.col("block").alias("second"), F.col("tickers").alias("right"))
    # This join pairs stored partitions without a shuffle.
    meetings = first.join(second.hint("shuffle_replicate_nl"), F.col("first") <= F.col("second"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same = batch["first"][i].as_py() == batch["second"][i].as_py()
                yield from _compare_blocks(batch["left"][i].values, batch["right"][i].values, same, n, min_days)

    best = meetings.mapInArrow(compare, "stockticker string, other_ticker string, correlation double, common_days long")
    ranked = top_n_per_group(best, ["stockticker"], [F.col("correlation").desc(), F.col("other_ticker")], n)
    return ranked.select("stockticker", "rank", "other_ticker", "correlation", "common_days")


def run_similar_stocks(spark: SparkSession, data_dir: str, n: int = 5, min_days: int = 100) -> DataFrame:
    return similar_stocks(read_table(spark, data_dir, "stock_quotes"), n, min_days)


SIMILAR_STOCKS_SQL = f"""
WITH r AS (SELECT stockticker, trade_date, close / LAG(close) OVER (PARTITION BY stockticker ORDER BY trade_date) - 1 AS change
           FROM ({DAILY_CLOSES_SQL}) d),
p AS (SELECT a.stockticker, b.stockticker AS other_ticker, ROUND(CORR(a.change, b.change), 6) AS correlation, COUNT(*) AS common_days
      FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.stockticker <> b.stockticker
      WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY 1, 2
      HAVING COUNT(*) >= 100 AND MIN(a.change) < MAX(a.change) AND MIN(b.change) < MAX(b.change))
SELECT stockticker, CAST(rank AS INTEGER) AS rank, other_ticker, correlation, common_days FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY stockticker ORDER BY correlation DESC, other_ticker) AS rank FROM p)
WHERE rank <= 5
"""
