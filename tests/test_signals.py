"""Crossing averages and stocks that move together."""

import datetime as dt
import itertools

import numpy as np
import pytest

from tessera.plans import signals
from tests.oracle import assert_same

CASES = [
    ("stock_trend_signals", signals.run_stock_trend_signals, signals.STOCK_TREND_SIGNALS_SQL),
    ("similar_stocks", signals.run_similar_stocks, signals.SIMILAR_STOCKS_SQL),
]
QUOTES = "stockticker string, transactiondate string, openprice float, highprice float, lowprice float, closeprice float, volume long"


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def quotes(spark, prices):
    """Quotes from made-up closing prices: a list per ticker, one price a day, None for a day without a quote."""
    start = dt.date(2013, 1, 1)
    rows = [(ticker, (start + dt.timedelta(i)).strftime("%d-%b-%Y"), None, None, None, float(price), 1)
            for ticker, closes in prices.items() for i, price in enumerate(closes) if price is not None]
    return spark.createDataFrame(rows, QUOTES)


def test_crossings_by_hand(spark):
    """Means of 1 and 2 days: equal means are passed over, and the first side gives no signal."""
    raw = quotes(spark, {"A": [5, 6, 6, 7, 7, 3, 3, 4], "B": [1, 1, 1], "C": [2, None, 1, 3]})
    got = sorted((r.stockticker, r.trade_date.day, r.signal, r.short_avg, r.long_avg) for r in signals.trend_signals(raw, 1, 2).collect())
    assert got == [("A", 6, "down", 3.0, 5.0), ("A", 8, "up", 4.0, 3.5), ("C", 4, "up", 3.0, 2.0)]
    assert signals.trend_signals(raw.limit(0)).count() == 0


def test_correlations_match_plain_ones():
    """Random returns with gaps, flat rows and rows with a large common offset."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(12, 60))
    rows[rng.random(rows.shape) < 0.3] = np.nan
    rows[3] = 0.01
    rows[4] = 0.0
    rows[5] += 1e6
    rows[6, 20:] = np.nan
    found, common = signals.correlations(rows[:7], rows[5:], 15)
    for i, j in itertools.product(range(7), range(7)):
        both = np.isfinite(rows[i]) & np.isfinite(rows[5 + j])
        a, b = rows[i][both], rows[5 + j][both]
        assert common[i, j] == both.sum()
        if both.sum() < 15 or np.ptp(a) == 0 or np.ptp(b) == 0:
            assert np.isnan(found[i, j])
        else:
            assert found[i, j] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=2e-6)


def test_blocks_do_not_change_the_result(spark):
    rng = np.random.default_rng(5)
    prices = {f"T{i:02}": list(np.round(50 * np.exp(np.cumsum(rng.normal(0, 0.02, 40))), 2)) for i in range(23)}
    prices["TWIN"] = [2 * p for p in prices["T07"]]
    raw = quotes(spark, prices)
    whole = sorted(tuple(r) for r in signals.similar_stocks(raw, 3, 20).collect())
    assert whole == sorted(tuple(r) for r in signals.similar_stocks(raw, 3, 20, block_tickers=4).collect())
    assert len(whole) == 24 * 3 and ("TWIN", 1, "T07", 1.0, 39) in whole
    assert signals.similar_stocks(raw.limit(0)).count() == 0


def test_blocks_meet_without_another_shuffle(spark):
    """Only the best of each block are shuffled, not the histories for every block they meet."""
    raw = quotes(spark, {f"T{i}": [10 + (i * d) % 7 for d in range(30)] for i in range(12)})
    plan = signals.similar_stocks(raw, 3, 20, block_tickers=4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
