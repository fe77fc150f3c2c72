"""Physical plans: filters and columns reach the scan, aggregates combine before shuffles, per-group
limits run below the shuffle."""

from pyspark.sql import functions as F

from tessera.plans import keyed, retail, stocks
from tessera.session import fresh_dir, unique_name
from tessera.sources import warehouse as wh


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, data_dir):
    plan = _plan(retail.run_filtered_orders(spark, data_dir))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan
    assert "LessThan(order_date," in plan


def test_revenue_reads_only_needed_columns_and_combines_early(spark, data_dir):
    df = retail.run_daily_revenue(spark, data_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<order_item_id:bigint,order_item_order_id:bigint,order_item_subtotal:float>" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan
    formatted = df._jdf.queryExecution().simpleString()
    assert formatted.count("partial_sum") >= 2


def test_department_revenue_prunes_orders_by_year(spark, data_dir):
    plan = _plan(retail.run_department_monthly_revenue(spark, data_dir))
    assert "GreaterThanOrEqual(order_date,2014-01-01T00:00)" in plan
    assert "LessThan(order_date,2015-01-01T00:00)" in plan


def test_daily_top_three_limits_before_the_shuffle(spark, data_dir):
    top = stocks.top_stocks_per_day(spark.read.parquet(f"{data_dir}/stock_quotes.parquet"))
    plan = _plan(top)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Exchange hashpartitioning(trade_date" in plan
    assert "Exchange hashpartitioning(closeprice" not in plan


def test_status_filter_reaches_scan(spark, data_dir):
    plan = _plan(retail.run_large_canceled_orders(spark, data_dir))
    assert "EqualTo(order_status,CANCELED)" in plan


def test_key_selects_one_bucket_of_a_stored_table(spark, data_dir):
    items = keyed.run_stock_item_upsert(spark, data_dir)
    row = items.orderBy("stockticker", "trade_date").first()
    # Without this, Spark selects the bucket as well but its plan doesn't say so.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    for found in (keyed.get_item(items, row["stockticker"], row["trade_date"]), keyed.range_query(items, row["stockticker"])):
        plan = _plan(found)
        assert f"EqualTo(stockticker,{row['stockticker']})" in plan and "trade_date" in plan.split("PushedFilters")[1]
        assert "SelectedBucketsCount: 1 out of 16" in plan
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert [tuple(r) for r in keyed.get_item(items, row["stockticker"], row["trade_date"]).collect()] == [tuple(row)]


def test_large_bucket_is_written_by_several_tasks(spark):
    rows = spark.range(200_000).select(F.lit("hot").alias("k"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    name = unique_name("buckets")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        wh.save_table(rows, name, fresh_dir(spark, name), bucket_by=(4, ["k"]), sort_by=["k", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.table(name).inputFiles()) > 2 and spark.table(name).count() == 200_000
