"""End-of-day stock reports: typed quote loads, daily top three, volume aggregates and company
enrichment.

Quotes arrive as raw text dates (``3-Jan-2013`` or ``03-Jan-2013``) with some unusable dates and
exact repeated rows. Reports that say "quotes" use the distinct rows whose date parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import day_month_year
from tessera.operators import ranking
from tessera.operators.aggregate import mean_state, merge_mean_states
from tessera.operators.quarantine import read_good, read_rejected, register_split, write_split
from tessera.session import fresh_dir, unique_name
from tessera.tables import read_table

RAW_COLUMNS = ["stockticker", "transactiondate", "openprice", "highprice", "lowprice", "closeprice", "volume"]
PRICE_COLUMNS = ["openprice", "highprice", "lowprice", "closeprice"]
TYPED_COLUMNS = ["stockticker", "trade_date", *PRICE_COLUMNS, "volume"]


def typed_quotes(raw: DataFrame) -> DataFrame:
    """Raw quote rows with a real ``trade_date``; rows whose date is unusable are dropped."""
    return (raw.select("stockticker", day_month_year("transactiondate").alias("trade_date"), *PRICE_COLUMNS,
                       "volume")
               .filter(F.col("trade_date").isNotNull()))


def quotes(raw: DataFrame) -> DataFrame:
    """The distinct typed quotes (exact repeated rows once)."""
    return typed_quotes(raw).distinct()


def load_stock_quotes(raw: DataFrame, path: str) -> str:
    """Write the typed quote table and the reject table in one pass; never fails on a bad row.

    Rows with a usable date are kept once per occurrence; other rows go unchanged to the
    reject side. Returns the dataset folder (see :func:`stored_quotes`, :func:`rejected_quotes`).
    """
    trade_date = day_month_year("transactiondate")
    parsed = F.when(trade_date.isNotNull(), F.struct(
        F.col("stockticker"), trade_date.alias("trade_date"), *[F.col(c) for c in PRICE_COLUMNS],
        F.col("volume")))
    return write_split(raw, parsed, RAW_COLUMNS, path)


def stored_quotes(spark: SparkSession, path: str) -> DataFrame:
    return read_good(spark, path, TYPED_COLUMNS)


def rejected_quotes(spark: SparkSession, path: str) -> DataFrame:
    return read_rejected(spark, path, RAW_COLUMNS)


def run_load_stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes into a typed table and a reject table (two views over one written dataset)."""
    path = load_stock_quotes(read_table(spark, data_dir, "stock_quotes"), fresh_dir(spark, "stock_quotes"))
    typed, rejects = unique_name("stock_quotes_typed"), unique_name("stock_quote_rejects")
    register_split(spark, path, typed, rejects, TYPED_COLUMNS, RAW_COLUMNS)
    return spark.table(typed)


LOAD_STOCK_QUOTES_SQL = """
SELECT stockticker, trade_date, openprice, highprice, lowprice, closeprice, volume FROM (
  SELECT *, CASE WHEN regexp_matches(transactiondate, '^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$')
                 THEN CAST(try_strptime(transactiondate, '%d-%b-%Y') AS DATE) END AS trade_date
  FROM stock_quotes) WHERE trade_date IS NOT NULL
"""

DISTINCT_QUOTES_SQL = f"SELECT DISTINCT * FROM ({LOAD_STOCK_QUOTES_SQL}) q"


def top_stocks_per_day(raw: DataFrame, n: int = 3) -> DataFrame:
    """Up to n distinct traded (volume > 0) quotes per day by volume, ties by ticker, with ``trademonth``.

    Repeated rows are removed among the kept rows only, not across the whole table.
    """
    traded = typed_quotes(raw).filter(F.col("volume") > 0)
    order = [F.col("volume").desc(), F.col("stockticker").asc(), *[F.col(c).asc() for c in PRICE_COLUMNS]]
    top = ranking.top_n_distinct_per_group(traded, ["trade_date"], order, n)
    return top.select(F.date_format("trade_date", "yyyyMM").alias("trademonth"), "trade_date",
                      F.col("rank").cast("int"), "stockticker", *PRICE_COLUMNS, "volume")


def write_top_stocks(top: DataFrame, path: str) -> None:
    """Store the daily top list under ``trademonth=yyyyMM`` folders, one file per month."""
    top.repartition("trademonth").write.mode("overwrite").partitionBy("trademonth").parquet(path)


def read_top_stocks(spark: SparkSession, path: str) -> DataFrame:
    schema = "trade_date DATE, rank INT, stockticker STRING, openprice FLOAT, highprice FLOAT, " \
             "lowprice FLOAT, closeprice FLOAT, volume BIGINT, trademonth STRING"
    df = spark.read.schema(schema).parquet(path)
    return df.select("trademonth", "trade_date", "rank", "stockticker", *PRICE_COLUMNS, "volume")


def run_top_stocks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "top_stocks")
    write_top_stocks(top_stocks_per_day(read_table(spark, data_dir, "stock_quotes")), path)
    return read_top_stocks(spark, path)


TOP_STOCKS_PER_DAY_SQL = f"""
SELECT strftime(trade_date, '%Y%m') AS trademonth, trade_date, CAST(rank AS INTEGER) AS rank, stockticker,
       openprice, highprice, lowprice, closeprice, volume FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_date ORDER BY volume DESC, stockticker,
                               openprice, highprice, lowprice, closeprice) AS rank
  FROM ({DISTINCT_QUOTES_SQL}) q WHERE volume > 0) WHERE rank <= 3
"""


def no_trade_day_share(raw: DataFrame) -> DataFrame:
    """Share of trading days flagged as having no trade.

    legacy: a day with a zero-volume row and at most three traded rows (the rule a top-three
    scan that stops early applies); intended: a day whose largest volume is 0.
    """
    per_day = (quotes(raw).filter(F.col("volume").isNotNull()).groupBy("trade_date")
               .agg(F.count_if(F.col("volume") == 0).alias("zero_rows"),
                    F.count_if(F.col("volume") > 0).alias("traded_rows"),
                    F.max("volume").alias("max_volume")))
    flags = per_day.agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if((F.col("zero_rows") > 0) & (F.col("traded_rows") <= 3)).alias("legacy_days"),
        F.count_if(F.col("max_volume") == 0).alias("intended_days"))
    return flags.select("days", "legacy_days", "intended_days",
                        F.try_divide(F.col("legacy_days") * 100.0, F.col("days")).cast("double").alias("legacy_share"),
                        F.try_divide(F.col("intended_days") * 100.0, F.col("days")).cast("double")
                        .alias("intended_share"))


def run_no_trade_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_trade_day_share(read_table(spark, data_dir, "stock_quotes"))


NO_TRADE_DAY_SHARE_SQL = f"""
WITH d AS (SELECT trade_date, COUNT(*) FILTER (WHERE volume = 0) AS z, COUNT(*) FILTER (WHERE volume > 0) AS t,
                  MAX(volume) AS m
           FROM ({DISTINCT_QUOTES_SQL}) q WHERE volume IS NOT NULL GROUP BY 1)
SELECT COUNT(*) AS days, COUNT(*) FILTER (WHERE z > 0 AND t <= 3) AS legacy_days,
       COUNT(*) FILTER (WHERE m = 0) AS intended_days,
       100.0 * COUNT(*) FILTER (WHERE z > 0 AND t <= 3) / COUNT(*) AS legacy_share,
       100.0 * COUNT(*) FILTER (WHERE m = 0) / COUNT(*) AS intended_share
FROM d
"""


def _monthly(raw: DataFrame, tickers=None) -> DataFrame:
    q = quotes(raw).filter(F.col("volume").isNotNull())
    if tickers:
        q = q.filter(F.col("stockticker").isin(list(tickers)))
    return q.withColumn("trade_month", F.date_format("trade_date", "yyyy-MM"))


def avg_monthly_volume(raw: DataFrame, tickers=None) -> DataFrame:
    """Per ticker and month: row count and the mean daily volume truncated to a whole number."""
    sums = (_monthly(raw, tickers).groupBy("stockticker", "trade_month")
            .agg(F.sum("volume").alias("volume_sum"), F.count(F.lit(1)).alias("row_count")))
    return sums.select("stockticker", "trade_month", F.expr("volume_sum div row_count").alias("avg_volume"),
                       "row_count")


def run_avg_monthly_volume(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    return avg_monthly_volume(read_table(spark, data_dir, "stock_quotes"), tickers)


AVG_MONTHLY_VOLUME_SQL = f"""
SELECT stockticker, strftime(trade_date, '%Y-%m') AS trade_month, CAST(SUM(volume) // COUNT(*) AS BIGINT) AS avg_volume,
       COUNT(*) AS row_count
FROM ({DISTINCT_QUOTES_SQL}) q WHERE volume IS NOT NULL GROUP BY 1, 2
"""


def _first_ticker(q: DataFrame) -> DataFrame:
    """One-row frame holding the alphabetically smallest ticker (kept lazy, joined as a broadcast)."""
    return q.agg(F.min("stockticker").alias("stockticker"))


def _ticker_filter(q: DataFrame, ticker: str | None) -> DataFrame:
    if ticker is not None:
        return q.filter(F.col("stockticker") == ticker)
    return q.join(F.broadcast(_first_ticker(q)), "stockticker", "left_semi")


def yearly_ticker_volume(raw: DataFrame, year: int = 2013, ticker: str | None = None) -> DataFrame:
    """Total volume of one ticker (default: the smallest ticker) in one year; no row if none."""
    q = _ticker_filter(quotes(raw), ticker)
    in_year = q.filter(F.year("trade_date") == year)
    return (in_year.groupBy("stockticker")
            .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"))
            .select("stockticker", F.lit(year).cast("int").alias("year"), "total_volume"))


def run_yearly_ticker_volume(spark: SparkSession, data_dir: str, year: int = 2013,
                             ticker: str | None = None) -> DataFrame:
    return yearly_ticker_volume(read_table(spark, data_dir, "stock_quotes"), year, ticker)


YEARLY_TICKER_VOLUME_SQL = f"""
SELECT stockticker, CAST(2013 AS INTEGER) AS year, CAST(COALESCE(SUM(volume), 0) AS BIGINT) AS total_volume
FROM ({DISTINCT_QUOTES_SQL}) q
WHERE stockticker = (SELECT MIN(stockticker) FROM ({DISTINCT_QUOTES_SQL}) q2) AND year(trade_date) = 2013
GROUP BY 1
"""


def max_high_by_ticker(raw: DataFrame) -> DataFrame:
    """Highest high price per ticker, compared as numbers, over all rows whatever their date."""
    return raw.groupBy("stockticker").agg(F.max("highprice").alias("max_high"))


def run_max_high_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_high_by_ticker(read_table(spark, data_dir, "stock_quotes"))


MAX_HIGH_BY_TICKER_SQL = "SELECT stockticker, MAX(highprice) AS max_high FROM stock_quotes GROUP BY 1"


def listed_companies(companies: DataFrame) -> DataFrame:
    """Companies with exact repeated rows once, so the symbol is unique."""
    return companies.distinct()


def enrich_stocks(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Each distinct quote of a listed ticker with company name (commas removed), industry and sector.

    The company list is dimension-sized; the join is planned as a broadcast when it fits the
    size threshold and as a sort-merge join otherwise.
    """
    firms = listed_companies(companies).select(
        F.col("symbol").alias("stockticker"), F.replace(F.col("name"), F.lit(","), F.lit("")).alias("company_name"),
        "industry", "sector")
    return raw.distinct().join(firms, "stockticker").select(*RAW_COLUMNS, "company_name", "industry", "sector")


def run_enrich_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_stocks(read_table(spark, data_dir, "stock_quotes"), read_table(spark, data_dir, "companies"))


ENRICH_STOCKS_SQL = """
SELECT q.*, replace(c.name, ',', '') AS company_name, c.industry, c.sector
FROM (SELECT DISTINCT * FROM stock_quotes) q JOIN (SELECT DISTINCT * FROM companies) c ON q.stockticker = c.symbol
"""


def sector_volume_filter(raw: DataFrame, companies: DataFrame, minimum: int = 1000) -> DataFrame:
    """Ticker, raw date, sector and volume of distinct listed quotes with volume above ``minimum``."""
    firms = listed_companies(companies).select(F.col("symbol").alias("stockticker"), "sector")
    big = raw.filter(F.col("volume") > minimum).distinct()
    return big.join(firms, "stockticker").select("stockticker", "transactiondate", "sector", "volume")


def run_sector_volume_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_volume_filter(read_table(spark, data_dir, "stock_quotes"), read_table(spark, data_dir, "companies"))


SECTOR_VOLUME_FILTER_SQL = """
SELECT q.stockticker, q.transactiondate, c.sector, q.volume
FROM (SELECT DISTINCT * FROM stock_quotes) q JOIN (SELECT DISTINCT * FROM companies) c ON q.stockticker = c.symbol
WHERE q.volume > 1000
"""


def sector_monthly_volume(raw: DataFrame, companies: DataFrame, year: int = 2013) -> DataFrame:
    """Total volume per sector, company and month of one year; volumes are summed per ticker
    and month before the company join."""
    return sector_volume(quotes(raw), companies, year)


def sector_volume(typed: DataFrame, companies: DataFrame, year: int) -> DataFrame:
    """As :func:`sector_monthly_volume`, from distinct typed quotes."""
    per_ticker = (typed.filter(F.year("trade_date") == year)
                  .groupBy("stockticker", F.date_format("trade_date", "yyyy-MM").alias("trade_month"))
                  .agg(F.sum("volume").alias("volume")))
    firms = listed_companies(companies).select(F.col("symbol").alias("stockticker"), "sector",
                                               F.col("name").alias("company_name"))
    return (per_ticker.join(firms, "stockticker")
            .groupBy("sector", "company_name", "trade_month")
            .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume")))


def run_sector_monthly_volume(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    return sector_monthly_volume(read_table(spark, data_dir, "stock_quotes"), read_table(spark, data_dir, "companies"),
                                 year)


SECTOR_MONTHLY_VOLUME_SQL = f"""
SELECT c.sector, c.name AS company_name, strftime(q.trade_date, '%Y-%m') AS trade_month,
       CAST(COALESCE(SUM(q.volume), 0) AS BIGINT) AS total_volume
FROM ({DISTINCT_QUOTES_SQL}) q JOIN (SELECT DISTINCT * FROM companies) c ON q.stockticker = c.symbol
WHERE year(q.trade_date) = 2013
GROUP BY 1, 2, 3
"""


def monthly_volume_states(raw: DataFrame) -> DataFrame:
    """Mergeable (volume_sum, row_count) states per trade year batch, ticker and month."""
    q = _monthly(raw).withColumn("batch", F.year("trade_date"))
    return mean_state(q, ["batch", "stockticker", "trade_month"], "volume")


def store_volume_states(states: DataFrame, path: str) -> None:
    """Store states one folder per batch; writing a batch again replaces only that batch.

    A large batch is written by several tasks.
    """
    (states.hint("rebalance", F.col("batch")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def merged_monthly_volume(spark: SparkSession, path: str) -> DataFrame:
    """Merge every stored batch state by key and finish the mean."""
    states = spark.read.schema("stockticker STRING, trade_month STRING, volume_sum BIGINT, row_count BIGINT, "
                               "batch INT").parquet(path)
    return merge_mean_states(states, ["stockticker", "trade_month"]).select(
        "stockticker", "trade_month", F.col("volume_sum").cast("bigint"), F.col("row_count").cast("bigint"),
        "mean_volume")


def run_mergeable_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "volume_states")
    store_volume_states(monthly_volume_states(read_table(spark, data_dir, "stock_quotes")), path)
    return merged_monthly_volume(spark, path)


MERGEABLE_MONTHLY_VOLUME_SQL = f"""
SELECT stockticker, strftime(trade_date, '%Y-%m') AS trade_month, CAST(SUM(volume) AS BIGINT) AS volume_sum,
       COUNT(*) AS row_count, CAST(SUM(volume) AS DOUBLE) / COUNT(*) AS mean_volume
FROM ({DISTINCT_QUOTES_SQL}) q WHERE volume IS NOT NULL GROUP BY 1, 2
"""
