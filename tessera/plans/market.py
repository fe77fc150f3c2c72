"""The stock market's date table, functions run over each ticker's whole price history, and the run from raw
lines to the sector report."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import day_month_year, day_number, month_text, year_month_number
from tessera.operators.python_functions import apply_in_order
from tessera.operators.quarantine import read_good, write_split
from tessera.operators.ranking import carry_forward
from tessera.plans.stocks import LOAD_STOCK_QUOTES_SQL, sector_volume, typed_quotes
from tessera.session import fresh_dir, unique_name
from tessera.sources import warehouse as wh
from tessera.sources.runs import StoredRun
from tessera.tables import read_table


def trading_calendar(raw: DataFrame) -> DataFrame:
    """One row per quoted date: numeric date and month keys, whether there was trade, and the last day before with trade."""
    days = typed_quotes(raw).groupBy("trade_date").agg(
        F.coalesce(F.max(F.col("volume") > 0), F.lit(False)).alias("traded"))
    linked = carry_forward(days, "trade_date", F.when(F.col("traded"), F.col("trade_date")), "previous_traded_date")
    return linked.select("trade_date", day_number("trade_date").cast("long").alias("date_key"),
                         year_month_number("trade_date").cast("long").alias("month_key"),
                         month_text("trade_date").alias("trade_month"), "traded", "previous_traded_date")


def run_build_trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the calendar as a table and read it back."""
    table = unique_name("trading_calendar")
    wh.publish_version(trading_calendar(read_table(spark, data_dir, "stock_quotes")), table, fresh_dir(spark, "trading_calendar"))
    return spark.table(table)


BUILD_TRADING_CALENDAR_SQL = f"""
WITH d AS (SELECT trade_date, COALESCE(BOOL_OR(volume > 0), false) AS traded FROM ({LOAD_STOCK_QUOTES_SQL}) q GROUP BY 1)
SELECT trade_date, CAST(strftime(trade_date, '%Y%m%d') AS BIGINT) AS date_key, CAST(strftime(trade_date, '%Y%m') AS BIGINT) AS month_key,
       strftime(trade_date, '%Y-%m') AS trade_month, traded,
       (SELECT MAX(e.trade_date) FROM d e WHERE e.traded AND e.trade_date < d.trade_date) AS previous_traded_date
FROM d
"""


def daily_closes(raw: DataFrame) -> DataFrame:
    """One closing price per ticker and date, the largest one; prices that aren't positive numbers don't count."""
    close = F.col("closeprice").cast("double")
    usable = close.isNotNull() & ~F.isnan(close) & (close > 0) & (close < F.lit(float("inf")))
    return typed_quotes(raw).filter(usable).groupBy("stockticker", "trade_date").agg(F.max(close).alias("close"))


DRAWDOWN_SCHEMA = "stockticker string, peak_date date, trough_date date, drawdown double"


def deepest_fall(key: tuple, history: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The largest fall in closing price from any earlier peak, as a fraction, with both dates."""
    peak, peak_date, worst = -np.inf, None, (0.0, None, None)
    for batch in history:
        closes, dates = batch["close"].to_numpy(), batch["trade_date"].to_numpy()
        peaks = np.maximum.accumulate(np.concatenate([[peak], closes]))
        # For every peak so far, the earliest date that reached it.
        rises = np.maximum.accumulate(np.where(closes > peaks[:-1], np.arange(len(closes)), -1))
        before = np.concatenate([[-1], rises[:-1]])
        with np.errstate(invalid="ignore"):
            falls = np.where(np.isfinite(peaks[:-1]), (peaks[:-1] - closes) / peaks[:-1], 0.0)
        lowest = int(falls.argmax())
        if falls[lowest] > worst[0]:
            reached = peak_date if before[lowest] < 0 else dates[before[lowest]]
            worst = float(falls[lowest]), reached, dates[lowest]
        peak, peak_date = peaks[-1], peak_date if rises[-1] < 0 else dates[rises[-1]]
    yield pd.DataFrame({"stockticker": [key[0]], "peak_date": [worst[1]], "trough_date": [worst[2]], "drawdown": [worst[0]]})


def per_ticker(raw: DataFrame, fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] = deepest_fall,
               schema: str = DRAWDOWN_SCHEMA) -> DataFrame:
    """Run ``fn((ticker,), history)`` per ticker; ``history`` gives ``stockticker, trade_date, close`` by date, in batches."""
    return apply_in_order(daily_closes(raw), ["stockticker"], ["trade_date"], fn, schema)


def run_stock_drawdown(spark: SparkSession, data_dir: str, fn=deepest_fall, schema: str = DRAWDOWN_SCHEMA) -> DataFrame:
    return per_ticker(read_table(spark, data_dir, "stock_quotes"), fn, schema)


STOCK_DRAWDOWN_SQL = f"""
WITH c AS (SELECT stockticker, trade_date, MAX(CAST(closeprice AS DOUBLE)) AS close FROM ({LOAD_STOCK_QUOTES_SQL}) q
           WHERE closeprice > 0 AND isfinite(closeprice) GROUP BY 1, 2),
p AS (SELECT *, MAX(close) OVER (PARTITION BY stockticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM c),
f AS (SELECT *, CASE WHEN peak > close THEN (peak - close) / peak ELSE 0 END AS fall FROM p),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY stockticker ORDER BY fall DESC, trade_date) AS place FROM f)
SELECT stockticker, CASE WHEN fall > 0 THEN (SELECT MIN(c.trade_date) FROM c WHERE c.stockticker = w.stockticker AND c.close = w.peak) END AS peak_date,
       CASE WHEN fall > 0 THEN trade_date END AS trough_date, fall AS drawdown
FROM w WHERE place = 1
"""


# Raw lines to report ---------------------------------------------------------------------------------

COMPANY_TYPES = {"symbol": "string", "name": "string", "lastsale": "decimal(12,2)", "marketcap": "decimal(20,2)", "adrtso": "string",
                 "ipoyear": "string", "sector": "string", "industry": "string", "summaryquote": "string"}
QUOTE_TYPES = {"stockticker": "string", "transactiondate": "string", "openprice": "float", "highprice": "float", "lowprice": "float",
               "closeprice": "float", "volume": "bigint"}
NUMBER = r"\A-?[0-9]+([.][0-9]+)?\z"


def parsed_line(line: Column, sep: str, types: dict[str, str], dates: Sequence[str] = ()) -> Column:
    """A text line as a typed struct, or null if it doesn't fit: another number of fields, a field that is neither
    empty nor a number where one is due, or an unusable date in one of the columns ``dates``.

    Empty numbers are null; empty texts stay empty.
    """
    fields = F.split(line, f"[{sep}]", -1)
    fits, values = F.size(fields) == len(types), []
    for place, (name, kind) in enumerate(types.items()):
        text = F.get(fields, F.lit(place))
        if name in dates:
            value = day_month_year(text)
            fits = fits & value.isNotNull()
        elif kind == "string":
            value = text
        else:
            value = F.when(text.rlike(NUMBER), text.try_cast(kind))
            fits = fits & ((text == "") | value.isNotNull())
        values.append(value.alias(name))
    return F.when(fits, F.struct(*values))


def _report(spark: SparkSession, quotes: str, companies: str, year: int, path: str) -> None:
    typed = read_good(spark, quotes, list(QUOTE_TYPES)).withColumnRenamed("transactiondate", "trade_date").distinct()
    sector_volume(typed, read_good(spark, companies, list(COMPANY_TYPES)), year).write.parquet(path)


def stock_market_refresh(spark: SparkSession, quote_lines: DataFrame, company_lines: DataFrame, root: str, year: int = 2013) -> dict[str, str]:
    """Turn raw lines (column ``line``) into typed tables and publish monthly volume per sector and company.

    Lines that don't fit go unchanged to the reject side of their table. Each of the three steps is stored
    under ``root``. A run that was stopped continues with the first unfinished step when it is started again.
    Returns the folders of ``quotes``, ``companies`` and ``report``.
    """
    run = StoredRun(spark, root)
    quotes = run.step("quotes", lambda path: write_split(
        quote_lines, parsed_line(F.col("line"), ",", QUOTE_TYPES, ["transactiondate"]), ["line"], path))
    companies = run.step("companies", lambda path: write_split(
        company_lines, parsed_line(F.col("line"), "|", COMPANY_TYPES), ["line"], path))
    report = run.step("report", lambda path: _report(spark, quotes, companies, year, path))
    return {"quotes": quotes, "companies": companies, "report": report}
