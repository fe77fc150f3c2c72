"""Small hand-built tables for the decisions the jobs make: ties, nulls, repeats and bounds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import day_month_year, register_date_function
from tessera.functions.text import hashtags, words
from tessera.operators import merge, ranking
from tessera.operators.aggregate import group_histogram
from tessera.operators.keys import SequenceExhausted, assign_surrogate_keys
from tessera.plans import retail, stocks, storage
from tessera.session import fresh_dir
from tessera.sources import warehouse as wh

QUOTE_COLUMNS = "stockticker string, transactiondate string, openprice float, highprice float, lowprice float, " \
                "closeprice float, volume bigint"


def _quotes(spark, rows):
    return spark.createDataFrame(rows, QUOTE_COLUMNS)


def test_top_three_and_no_trade_share(spark):
    days = {"02-Jan-2013": [9, 8, 7, 6, 0], "03-Jan-2013": [9, 8, 7, 0], "04-Jan-2013": [5, 0], "07-Jan-2013": [0, 0]}
    rows = [(f"T{i}", d, 1.0, 2.0, 0.5, 1.5, v) for d, vols in days.items() for i, v in enumerate(vols)]
    raw = _quotes(spark, rows)
    per_day = {r.trade_date.isoformat(): r.n for r in
               stocks.top_stocks_per_day(raw).groupBy("trade_date").agg(F.count("*").alias("n")).collect()}
    assert per_day == {"2013-01-02": 3, "2013-01-03": 3, "2013-01-04": 1}
    share = stocks.no_trade_day_share(raw).first()
    assert (share.days, share.legacy_share, share.intended_share) == (4, 75.0, 25.0)


def test_monthly_mean_volume_truncates(spark):
    raw = _quotes(spark, [("A", "02-Jan-2013", 1.0, 1.0, 1.0, 1.0, 1), ("A", "03-Jan-2013", 1.0, 1.0, 1.0, 1.0, 2)])
    row = stocks.avg_monthly_volume(raw).first()
    assert (row.avg_volume, row.row_count) == (1, 2)


def test_day_month_year_dates(spark):
    df = spark.createDataFrame([("03-Jan-2013",), ("3-Jan-2013",), ("32-Jan-2013",), (None,), ("2013-01-03",),
                                ("00-Mar-2014",), ("N/A",)], "s string")
    got = [r.d for r in df.select(day_month_year("s").alias("d")).collect()]
    assert got == [dt.date(2013, 1, 3), dt.date(2013, 1, 3), None, None, None, None, None]
    register_date_function(spark)
    assert spark.sql("SELECT translate_date('7-Feb-2014') AS d").first().d == dt.date(2014, 2, 7)


def test_max_high_compares_numbers(spark):
    raw = _quotes(spark, [("A", "02-Jan-2013", 1.0, 9.5, 1.0, 1.0, 1), ("A", "03-Jan-2013", 1.0, 10.2, 1.0, 1.0, 1)])
    assert stocks.max_high_by_ticker(raw).first().max_high == pytest.approx(10.2, rel=1e-6)


PRODUCTS = "product_id int, product_category_id int, product_name string, product_description string, " \
           "product_price float, product_image string"


def test_price_rankings_keep_or_break_ties(spark):
    products = spark.createDataFrame(
        [(1, 7, "a", "", 10.0, "u"), (2, 7, "b", "", 10.0, "u"), (3, 7, "c", "", 9.0, "u"), (4, 7, "d", "", 8.0, "u"),
         (5, 7, "e", "", None, "u"), (6, 8, "f", "", None, "u")], PRODUCTS)
    assert retail.top_priced_products_per_category(products, 2).filter("product_category_id = 7").count() == 2
    assert retail.dense_top_prices_per_category(products, 2).filter("product_category_id = 7").count() == 3
    assert sorted(r.product_id for r in retail.max_price_products_per_category(products).collect()) == [1, 2]
    top8 = retail.top_priced_products_per_category(products, 2).filter("product_category_id = 8").collect()
    assert [r.product_id for r in top8] == [6]
    lists = {r.product_category_id: [p.product_id for p in r.products]
             for r in retail.category_price_lists(products).collect()}
    assert lists[7] == [4, 3, 1, 2, 5]


ORDERS = "order_id bigint, order_date timestamp_ntz, order_customer_id bigint, order_status string"
LINES = "order_item_id bigint, order_item_order_id bigint, order_item_product_id int, order_item_quantity int, " \
        "order_item_subtotal float, order_item_product_price float"


def test_revenue_counts_orders_with_lines_once(spark):
    day = dt.datetime(2013, 7, 1)
    orders = spark.createDataFrame([(1, day, 10, "COMPLETE"), (2, day, 11, None), (3, day, 12, "CLOSED")], ORDERS)
    lines = spark.createDataFrame(
        [(1, 1, 5, 1, 10.0, 10.0), (2, 1, 5, 1, 20.0, 20.0), (2, 1, 5, 1, 20.0, 20.0),  # a repeated delivery
         (3, 2, 6, 1, 30.0, 30.0), (4, 99, 6, 1, 40.0, 40.0)], LINES)
    row = retail.daily_avg_order_value(orders, lines).first()
    assert (row.revenue, row.order_count, row.avg_order_value) == (Decimal("60.00"), 2, 30.0)


def test_large_orders_minimum_is_inclusive(spark):
    day = dt.datetime(2013, 7, 1)
    orders = spark.createDataFrame([(1, day, 10, "CANCELED"), (2, day, 11, "CANCELED"), (3, day, 12, "CANCELLED")],
                                   ORDERS)
    lines = spark.createDataFrame([(1, 1, 5, 1, 999.99, 999.99), (2, 2, 5, 1, 1000.0, 1000.0),
                                   (3, 3, 5, 1, 5000.0, 5000.0)], LINES)
    assert [r.order_id for r in retail.large_orders(orders, lines).collect()] == [2]


def test_merge_delta_newest_change_wins(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    delta = spark.createDataFrame([(2, "b1", 1), (2, "b2", 2), (2, "b2", 2), (4, "d", 1)],
                                  "id bigint, name string, seq int")
    got = sorted((r.id, r.name, r.seq) for r in merge.merge_delta(base, delta, ["id"], "seq").collect())
    assert got == [(1, "a", None), (2, "b2", 2), (3, "c", None), (4, "d", 1)]
    again = merge.merge_delta(merge.merge_delta(base, delta, ["id"], "seq").drop("seq"), delta, ["id"], "seq")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_cell_puts_and_row_deletes(spark):
    puts = spark.createDataFrame([(1, "cf", "c1", 1.0, 1), (1, "cf", "c2", 2.0, 2), (1, "cf", "c1", 3.0, 3),
                                  (2, "cf", "c1", 9.0, 1)], "row_key bigint, family string, qualifier string, "
                                                            "value double, seq bigint")
    cells = {(r.row_key, r.qualifier): r.value for r in merge.cell_upsert(puts).collect()}
    assert cells == {(1, "c1"): 3.0, (1, "c2"): 2.0, (2, "c1"): 9.0}
    deletes = spark.createDataFrame([(2, 5)], "row_key bigint, seq bigint")
    assert {r.row_key for r in merge.cell_upsert(puts, deletes).collect()} == {1}
    rows = merge.cells_to_rows(merge.cell_upsert(puts), ["c1", "c3"]).filter("row_key = 1").first()
    assert (rows.c1, rows.c3, rows.cell_count, rows.cells) == (3.0, None, 2, {"c1": 3.0, "c2": 2.0})


def test_item_put_replaces_whole_item(spark):
    items = spark.createDataFrame([("k", 1.0, 2.0, 1), ("k", 5.0, None, 2)], "key string, x double, y double, seq int")
    row = merge.item_upsert(items, ["key"], "seq").first()
    assert (row.x, row.y) == (5.0, None)


def test_range_query_compares_real_dates(spark):
    raw = _quotes(spark, [("AAAAA", "02-Oct-2013", 1.0, 1.0, 1.0, 1.0, 1), ("AAAAA", "03-Oct-2013", 1.0, 1.0, 1.0, 2.0, 1),
                          ("AAAAA", "03-Jan-2009", 1.0, 1.0, 1.0, 3.0, 1), ("AAAAA", "04-Oct-2013", 1.0, 1.0, 1.0, 4.0, 1)])
    from tessera.plans import keyed
    path = fresh_dir(spark, "quotes")
    raw.write.parquet(path)
    got = keyed.range_query(keyed.stock_items(spark.read.parquet(path)), None).collect()
    assert sorted(r.cp for r in got) == [1.0, 2.0]


def test_histogram_skips_out_of_range(spark):
    df = spark.createDataFrame([("a", 0), ("a", 9), ("a", 10), ("a", 99), ("a", 100), ("a", -1), ("a", None),
                                ("b", 200), (None, 5)], "name string, age int")
    got = {r.name: r.counts for r in group_histogram(df, "name", "age", 10, 10).collect()}
    assert got == {"a": [2, 1, 0, 0, 0, 0, 0, 0, 0, 1], "b": [0] * 10}


def test_sequence_keys_and_maximum(spark):
    df = spark.createDataFrame([(5, 2), (6, 1), (7, 3)], "id int, o int")
    keys = {r.id: r.key for r in assign_surrogate_keys(df, [F.col("o")], start=100, step=10).collect()}
    assert keys == {6: 100, 5: 110, 7: 120}
    with pytest.raises(SequenceExhausted):
        assign_surrogate_keys(df, [F.col("o")], start=100, step=10, maximum=115)


def test_global_positions_follow_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    got = ranking.global_sort(df, [F.col("v").desc()], position_col="position").orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [r.v for r in got] == list(range(999, -1, -1))


def test_words_split_on_white_space_runs(spark):
    # Made-up post text with tabs, doubled blanks and a lone '#'.
    df = spark.createDataFrame([("  Amber\tamber  #amber # x\n#b ",), (None,), ("",)], "text string")
    got = [r.w for r in df.select(words("text").alias("w")).collect()]
    assert got == [["Amber", "amber", "#amber", "#", "x", "#b"], [], []]
    tags = [r.t for r in df.select(hashtags("text").alias("t")).collect()]
    assert tags[0] == ["#amber", "#b"]


def test_partition_overwrite_keeps_other_months(spark):
    path = fresh_dir(spark, "months")
    df = spark.createDataFrame([(1, "2014-01"), (2, "2014-02")], "id int, m string")
    wh.write_partitioned(df, path, ["m"])
    wh.write_partitioned(spark.createDataFrame([(3, "2014-02")], "id int, m string"), path, ["m"])
    got = sorted((r.id, r.m) for r in spark.read.parquet(path).collect())
    assert got == [(1, "2014-01"), (3, "2014-02")]


def test_large_partition_is_written_by_several_tasks(spark):
    path, advisory = fresh_dir(spark, "one_month"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    rows = spark.range(0, 200_000, 1, 16).select("id", F.lit("2014-01").alias("m"))
    spark.conf.set(advisory, "64k")
    try:
        wh.write_partitioned(rows, path, ["m"])
    finally:
        spark.conf.set(advisory, before)
    stored = spark.read.parquet(path)
    assert stored.select(F.input_file_name()).distinct().count() > 4
    assert stored.agg(F.count("id"), F.sum("id")).first() == (200_000, 199_999 * 100_000)


def test_malformed_product_line_is_rejected(spark):
    # Made-up product lines: one with an unquoted comma in the name, one with a bad price.
    lines = spark.createDataFrame([("1,2,Plain,,9.99,img",), ("2,2,Comma, Inc,,9.99,img",), ("3,2,Bad,,abc,img",),
                                   ("4,2,\"Quoted\",,,img",)], "line string")
    path = storage.quarantine_product_lines(lines, fresh_dir(spark, "product_lines"))
    good = sorted((r.product_id, r.product_name, r.product_price) for r in storage.parsed_products(spark, path).collect())
    assert good == [(1, "Plain", pytest.approx(9.99)), (4, '"Quoted"', None)]
    assert storage.rejected_product_lines(spark, path).count() == 2


def test_versioned_publish_keeps_previous_version(spark):
    root = fresh_dir(spark, "versions")
    first = wh.publish_version(spark.createDataFrame([(1,)], "id int"), "versioned_ids", root)
    wh.publish_version(spark.createDataFrame([(2,)], "id int"), "versioned_ids", root)
    assert [r.id for r in spark.table("versioned_ids").collect()] == [2]
    assert [r.id for r in spark.read.parquet(first).collect()] == [1]


def test_revenue_with_one_order_holding_a_third_of_lines(spark):
    day = dt.datetime(2014, 3, 1)
    orders = spark.createDataFrame([(i, day + dt.timedelta(days=i % 3), i, "COMPLETE") for i in range(1, 101)], ORDERS)
    hot = [(i, 1, 5, 1, 1.25, 1.25) for i in range(1, 3001)]
    rest = [(10000 + i, 2 + i % 99, 5, 1, 2.5, 2.5) for i in range(6000)]
    lines = spark.createDataFrame(hot + rest + hot[:10], LINES).repartition(16)
    got = {r.order_day: (r.revenue, r.order_count) for r in retail.daily_revenue(orders, lines).collect()}
    expected = {}
    for order_id in range(1, 101):
        amount = Decimal("3750.00") if order_id == 1 else Decimal("2.5") * sum(
            1 for i in range(6000) if 2 + i % 99 == order_id)
        if amount:
            d = (day + dt.timedelta(days=order_id % 3)).date()
            rev, n = expected.get(d, (Decimal("0"), 0))
            expected[d] = (rev + amount, n + 1)
    assert got == expected
