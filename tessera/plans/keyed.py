"""Keyed tables: sparse wide-column cells and items with a composite key, loaded in bulk.

A wide-column table is kept long, one row per cell ``(row_key, family, qualifier, value)``; the
row view is a pivot or a map. An item table is keyed by (ticker, trade date). Both are stored
bucketed and sorted on their key, so key lookups and range reads prune files and row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import merge
from tessera.plans import stocks
from tessera.session import fresh_dir, unique_name
from tessera.sources import warehouse as wh
from tessera.tables import read_table

CELL_QUALIFIERS = {"openprice": "op", "highprice": "hp", "lowprice": "lp", "closeprice": "cp", "volume": "v"}
ITEM_COLUMNS = ["stockticker", "trade_date", "op", "hp", "lp", "cp", "v"]


def stored_order(df: DataFrame) -> DataFrame:
    """Add ``__seq``, the row's place in stored order: file path, then row index within the file."""
    return df.withColumn("__seq", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def stock_cells(raw: DataFrame, family: str = "sd") -> DataFrame:
    """Distinct quotes with a usable date as cells: row key ``ticker,yyyy-MM-dd``, one cell per
    price and volume (as doubles). A null value puts no cell; when two different quotes share a
    row key, the later one in stored order wins each cell. ``raw`` is the stored quote table."""
    q = stored_order(raw).select(
        F.concat_ws(",", "stockticker", F.date_format(stocks.day_month_year("transactiondate"), "yyyy-MM-dd"))
        .alias("row_key"),
        *[F.col(src).cast("double").alias(q) for src, q in CELL_QUALIFIERS.items()], "__seq",
    ).filter(stocks.day_month_year("transactiondate").isNotNull())
    cells = q.unpivot(["row_key", "__seq"], list(CELL_QUALIFIERS.values()), "qualifier", "value")
    puts = cells.filter(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value", F.col("__seq").alias("seq"))
    return merge.cell_upsert(puts).select("row_key", "family", "qualifier", "value")


def store_keyed(df: DataFrame, name: str, path: str, keys: Sequence[str], buckets: int = 16) -> None:
    """Store a table bucketed on the first part of its key and sorted on all of it.

    A condition on the first part then selects one bucket's files, and one on the rest their row groups.
    """
    wh.save_table(df, name, path, bucket_by=(buckets, [keys[0]]), sort_by=list(keys))


def run_stock_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table = unique_name("stock_cells")
    store_keyed(stock_cells(read_table(spark, data_dir, "stock_quotes")), table, fresh_dir(spark, table), ["row_key"])
    return spark.table(table)


STOCK_CELL_LOAD_SQL = f"""
WITH q AS (SELECT *, ROW_NUMBER() OVER () AS pos FROM stock_quotes),
t AS (SELECT *, CASE WHEN regexp_matches(transactiondate, '^[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}$')
                     THEN CAST(try_strptime(transactiondate, '%d-%b-%Y') AS DATE) END AS trade_date FROM q),
k AS (SELECT stockticker || ',' || strftime(trade_date, '%Y-%m-%d') AS row_key, * FROM t WHERE trade_date IS NOT NULL),
c AS (SELECT row_key, pos, 'op' AS qualifier, CAST(openprice AS DOUBLE) AS value FROM k
  UNION ALL SELECT row_key, pos, 'hp', CAST(highprice AS DOUBLE) FROM k
  UNION ALL SELECT row_key, pos, 'lp', CAST(lowprice AS DOUBLE) FROM k
  UNION ALL SELECT row_key, pos, 'cp', CAST(closeprice AS DOUBLE) FROM k
  UNION ALL SELECT row_key, pos, 'v', CAST(volume AS DOUBLE) FROM k),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY row_key, qualifier ORDER BY pos DESC) AS rn FROM c
      WHERE value IS NOT NULL)
SELECT row_key, 'sd' AS family, qualifier, value FROM r WHERE rn = 1
"""


def stock_items(raw: DataFrame) -> DataFrame:
    """Quote items keyed by (ticker, trade date); a later put (in stored row order) replaces the
    whole item. Volume stays a whole number. ``raw`` is the stored quote table as read from files."""
    puts = stored_order(raw).select(
        "stockticker", stocks.day_month_year("transactiondate").alias("trade_date"),
        *[F.col(c).cast("double").alias(CELL_QUALIFIERS[c]) for c in stocks.PRICE_COLUMNS],
        F.col("volume").alias("v"), "__seq").filter(F.col("trade_date").isNotNull())
    return merge.item_upsert(puts, ["stockticker", "trade_date"], "__seq").select(*ITEM_COLUMNS)


def run_stock_item_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the items in a keyed table and read it back; key lookups, ranges and scans read the same table."""
    table = unique_name("stock_items")
    store_keyed(stock_items(read_table(spark, data_dir, "stock_quotes")), table, fresh_dir(spark, table),
                ["stockticker", "trade_date"])
    return spark.table(table)


STOCK_ITEMS_SQL = f"""
WITH q AS (SELECT *, ROW_NUMBER() OVER () AS pos FROM stock_quotes),
t AS (SELECT *, CASE WHEN regexp_matches(transactiondate, '^[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}$')
                     THEN CAST(try_strptime(transactiondate, '%d-%b-%Y') AS DATE) END AS trade_date FROM q),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY stockticker, trade_date ORDER BY pos DESC) AS rn
      FROM t WHERE trade_date IS NOT NULL)
SELECT stockticker, trade_date, CAST(openprice AS DOUBLE) AS op, CAST(highprice AS DOUBLE) AS hp,
       CAST(lowprice AS DOUBLE) AS lp, CAST(closeprice AS DOUBLE) AS cp, volume AS v
FROM r WHERE rn = 1
"""


def lookup_items(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Items whose full key is among ``keys``; missing keys give nothing, repeated keys one row.

    With many keys, only these are shuffled to the stored table's buckets. For one key use :func:`get_item`.
    """
    return merge.key_lookup(items, keys, ["stockticker", "trade_date"])


def get_item(items: DataFrame, ticker: str, day: dt.date) -> DataFrame:
    """The item with this key, read from one bucket of a stored table."""
    return items.filter((F.col("stockticker") == ticker) & (F.col("trade_date") == F.lit(day)))


def range_query(items: DataFrame, ticker: str | None, first: str | dt.date = "2013-10-02",
                last: str | dt.date = "2013-10-03") -> DataFrame:
    """One ticker's items (default: the smallest ticker) in an inclusive date range, projected."""
    lo, hi = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    if ticker is None:
        # One value; as a constant it selects the bucket to read.
        ticker = items.agg(F.min("stockticker")).first()[0]
    chosen = items.filter((F.col("stockticker") == F.lit(ticker)) & F.col("trade_date").between(F.lit(lo), F.lit(hi)))
    return chosen.select("stockticker", "trade_date", "cp", "v")


def run_stock_range_query(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    return range_query(run_stock_item_upsert(spark, data_dir), ticker)


STOCK_RANGE_QUERY_SQL = f"""
WITH i AS ({STOCK_ITEMS_SQL})
SELECT stockticker, trade_date, cp, v FROM i
WHERE stockticker = (SELECT MIN(stockticker) FROM i) AND trade_date BETWEEN DATE '2013-10-02' AND DATE '2013-10-03'
"""


def filtered_scan(items: DataFrame, min_close: float = 100.0, min_volume: int = 1_000_000) -> DataFrame:
    """A complete scan with a non-key filter (close above, volume at least) and a projection."""
    return items.filter((F.col("cp") > min_close) & (F.col("v") >= min_volume)) \
        .select("stockticker", "trade_date", "cp", "v")


def run_stock_filtered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_scan(run_stock_item_upsert(spark, data_dir))


STOCK_FILTERED_SCAN_SQL = f"""
SELECT stockticker, trade_date, cp, v FROM ({STOCK_ITEMS_SQL}) i WHERE cp > 100 AND v >= 1000000
"""
