"""Rules across tables, staff hierarchy, histories, visits and functions over ordered groups."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import hierarchy, integrity, ranking
from tessera.operators.python_functions import apply_in_order
from tessera.plans import hr, market, orders, weblog
from tests.oracle import assert_same

CASES = [
    ("check_hr_schema", hr.run_check_hr_schema, hr.CHECK_HR_SCHEMA_SQL),
    ("employee_details", hr.run_employee_details, hr.EMPLOYEE_DETAILS_SQL),
    ("reporting_lines", hr.run_reporting_lines, hr.REPORTING_LINES_SQL),
    ("order_summary", orders.run_order_summary, orders.ORDER_SUMMARY_SQL),
    ("order_line_details", orders.run_order_line_details, orders.ORDER_LINE_DETAILS_SQL),
    ("also_bought_products", orders.run_also_bought_products, orders.ALSO_BOUGHT_PRODUCTS_SQL),
    ("category_distinct_products", orders.run_category_distinct_products, orders.CATEGORY_DISTINCT_PRODUCTS_SQL),
    ("customer_history", orders.run_customer_history, orders.CUSTOMER_HISTORY_SQL),
    ("sales_totals", orders.run_sales_totals, orders.SALES_TOTALS_SQL),
    ("score_customers", orders.run_score_customers, orders.SCORE_CUSTOMERS_SQL),
    ("build_trading_calendar", market.run_build_trading_calendar, market.BUILD_TRADING_CALENDAR_SQL),
    ("stock_drawdown", market.run_stock_drawdown, market.STOCK_DRAWDOWN_SQL),
    ("web_sessions", weblog.run_web_sessions, weblog.WEB_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_rules_across_tables(spark):
    posts = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (2, None, 7), (3, "b", None), (4, "c", 1)], "id int, code string, days int")
    codes = spark.createDataFrame([("a", 1, "x"), ("c", 4, "y"), ("b", 9, "x")], "code string, id long, kind string")
    rules = [integrity.ForeignKey("pair", "posts", ["code", "id"], "codes", ["code", "id"]),
             integrity.ForeignKey("x_code", "posts", ["code"], "codes", ["code"], target_where=F.col("kind") == "x"),
             integrity.UniqueKey("once", "posts", ["id", "code"]), integrity.RowCheck("long", "posts", F.col("days") > 5),
             integrity.RowCheck("kept", "codes", F.lit(True))]
    got = {r.rule: r.violations for r in integrity.check_schema({"posts": posts, "codes": codes}, rules).collect()}
    assert got == {"pair": 1, "x_code": 1, "once": 2, "long": 2, "kept": 0}


def test_parents_with_loops_and_a_long_chain(spark):
    rows = [(0, None)] + [(i, i - 1) for i in range(1, 70)] + [(100, 101), (101, 100), (102, 101), (103, 103), (200, 999), (201, 0)]
    got = {r.id: (r.level, r.top, r.below) for r in hierarchy.walk_parents(spark.createDataFrame(rows, "id int, boss int"), "id", "boss").collect()}
    assert got[0] == (0, 0, 70) and got[69] == (69, 0, 0) and got[35] == (35, 0, 34) and got[201] == (1, 0, 0)
    assert all(got[i] == (None, None, None) for i in (100, 101, 102, 103)) and got[200] == (0, 200, 0)
    assert hierarchy.walk_parents(spark.createDataFrame([], "id int, boss int"), "id", "boss").count() == 0


def test_last_value_is_carried_over_ranges(spark):
    df = spark.range(1, 2001).select("id", F.when(F.col("id") % 700 == 3, F.col("id")).alias("v"))
    got = {r.id: r.last for r in ranking.carry_forward(df, "id", F.col("v"), "last").collect()}
    assert got == {i: next((j for j in range(i - 1, 0, -1) if j % 700 == 3), None) for i in range(1, 2001)}


def test_ordered_groups_arrive_in_batches(spark):
    """A group larger than an Arrow batch comes in pieces, sorted, also when its key is null."""
    rows = spark.range(5000).select(F.when(F.col("id") % 5 > 0, F.lit("a")).alias("k"), (F.lit(5000) - F.col("id")).alias("t"))

    def summary(key, batches):
        sizes, last, rising = 0, -1, True
        for n, batch in enumerate(batches, 1):
            rising &= batch["t"].is_monotonic_increasing and batch["t"].iloc[0] > last
            sizes, last = sizes + len(batch), batch["t"].iloc[-1]
        yield pd.DataFrame({"k": [key[0]], "rows": [sizes], "pieces": [n], "rising": [bool(rising)]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        got = {r.k: (r.rows, r.pieces > 1, r.rising) for r in
               apply_in_order(rows, ["k"], ["t"], summary, "k string, rows long, pieces long, rising boolean").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got["a"] == (4000, True, True)
    assert (got[None][0], got[None][2]) == (1000, True)


def test_fall_across_batches():
    closes = [5.0, 8.0, 8.0, 6.0, 2.0, 9.0, 3.0]
    days = [dt.date(2013, 1, d) for d in range(1, 8)]
    for size in (1, 2, 3, 7):
        batches = (pd.DataFrame({"close": closes[i:i + size], "trade_date": days[i:i + size]}) for i in range(0, 7, size))
        row = next(market.deepest_fall(("A",), batches)).iloc[0]
        assert (row["peak_date"], row["trough_date"], row["drawdown"]) == (days[1], days[4], 0.75)


def test_visits_end_after_the_gap(spark):
    """Made-up requests: exactly the gap apart is one visit, a second more is two."""
    times = ["10:00:00", "10:30:00", "11:00:01", "11:00:02"]
    rows = [("1.1.1.1", f"2024-03-01 {t}", 200, "/checkout") for t in times] + [("2.2.2.2", "2024-03-01 10:00:00", 404, "/product/5")]
    r = spark.createDataFrame(rows, "ip string, t string, status int, path_decoded string").withColumn("request_time", F.col("t").cast("timestamp_ntz"))
    got = sorted((v.ip, v.requests, v.checkouts, v.product_views) for v in weblog.web_sessions(r).collect())
    assert got == [("1.1.1.1", 2, 2, 0), ("1.1.1.1", 2, 2, 0), ("2.2.2.2", 1, 0, 0)]


def test_one_large_order_is_paired_in_groups(spark):
    lines = spark.range(300).select(F.lit(1).alias("order_item_order_id"), F.col("id").cast("int").alias("order_item_product_id"))
    top = orders.also_bought_products(lines, 2).collect()
    assert len(top) == 600 and {(r.other_product_id, r.shared_orders) for r in top if r.product_id == 7} == {(0, 1), (1, 1)}


def test_smaller_values_are_counted_over_ranges(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("v"))
    got = {r.v: r.below for r in ranking.count_smaller(df, "v", "below").collect()}
    assert got == {v: sum(i % 37 < v for i in range(1000)) for v in range(37)}


def test_sales_totals_spread_with_the_number_of_lines(spark, data_dir, monkeypatch):
    """More lines are added up by more tasks, and the report stays the same."""
    def report():
        return sorted(map(str, orders.run_sales_totals(spark, data_dir).collect()))

    whole = report()
    monkeypatch.setattr(orders, "LINES_PER_TASK", 1000, raising=False)
    spark.sparkContext.setJobGroup("spread", "sales totals")
    try:
        assert report() == whole
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("spread") for s in tracker.getJobInfo(job).stageIds]
    lines = spark.read.parquet(f"{data_dir}/order_lines.parquet").count()
    assert max(s.numTasks for s in stages if s) >= lines // 1000
