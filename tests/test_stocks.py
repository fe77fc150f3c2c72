import pytest

from tessera.plans import stocks
from tests.oracle import assert_same

CASES = [
    ("load_stock_quotes", stocks.run_load_stock_quotes, stocks.LOAD_STOCK_QUOTES_SQL),
    ("top_stocks_per_day", stocks.run_top_stocks_per_day, stocks.TOP_STOCKS_PER_DAY_SQL),
    ("no_trade_day_share", stocks.run_no_trade_day_share, stocks.NO_TRADE_DAY_SHARE_SQL),
    ("avg_monthly_volume", stocks.run_avg_monthly_volume, stocks.AVG_MONTHLY_VOLUME_SQL),
    ("yearly_ticker_volume", stocks.run_yearly_ticker_volume, stocks.YEARLY_TICKER_VOLUME_SQL),
    ("max_high_by_ticker", stocks.run_max_high_by_ticker, stocks.MAX_HIGH_BY_TICKER_SQL),
    ("enrich_stocks", stocks.run_enrich_stocks, stocks.ENRICH_STOCKS_SQL),
    ("sector_volume_filter", stocks.run_sector_volume_filter, stocks.SECTOR_VOLUME_FILTER_SQL),
    ("sector_monthly_volume", stocks.run_sector_monthly_volume, stocks.SECTOR_MONTHLY_VOLUME_SQL),
    ("mergeable_monthly_volume", stocks.run_mergeable_monthly_volume, stocks.MERGEABLE_MONTHLY_VOLUME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)
