import pytest
from pyspark.sql import functions as F

from tessera.plans import retail, warehouse
from tessera.session import fresh_dir
from tessera.tables import read_table
from tests.oracle import assert_same, duck_rows

CASES = [
    ("import_retail_tables", warehouse.run_import_retail_tables, warehouse.IMPORT_RETAIL_TABLES_SQL),
    ("load_order_lines_by_month", warehouse.run_load_order_lines_by_month, warehouse.LOAD_ORDER_LINES_BY_MONTH_SQL),
    ("append_month_partition", warehouse.run_append_month_partition, warehouse.APPEND_MONTH_PARTITION_SQL),
    ("load_year_month_partitions", warehouse.run_load_year_month_partitions,
     warehouse.LOAD_YEAR_MONTH_PARTITIONS_SQL),
    ("build_product_dimension", warehouse.run_build_product_dimension, warehouse.BUILD_PRODUCT_DIMENSION_SQL),
    ("build_order_fact", warehouse.run_build_order_fact, warehouse.BUILD_ORDER_FACT_SQL),
    ("materialize_daily_revenue", warehouse.run_materialize_daily_revenue, retail.DAILY_REVENUE_SQL),
    ("bucketed_order_join", warehouse.run_bucketed_order_join, warehouse.BUCKETED_ORDER_JOIN_SQL),
    ("orders_clustered_by_customer", warehouse.run_orders_clustered_by_customer, warehouse.ALL_ORDERS_SQL),
    ("refresh_customer_snapshot", warehouse.run_refresh_customer_snapshot, retail.MERGE_CUSTOMER_DELTA_SQL),
    ("update_order_status", warehouse.run_update_order_status, warehouse.UPDATE_ORDER_STATUS_SQL),
    ("delete_canceled_orders", warehouse.run_delete_canceled_orders, warehouse.DELETE_CANCELED_ORDERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_import_retail_tables(spark, data_dir):
    report = {r.table_name: (r.row_count, r.column_count)
              for r in warehouse.run_import_retail_tables(spark, data_dir).collect()}
    for name in warehouse.SHOP_TABLES:
        source = read_table(spark, data_dir, name)
        assert report[name] == (source.count(), len(source.columns))
    again = {r.table_name: r.row_count for r in warehouse.run_import_retail_tables(spark, data_dir).collect()}
    assert again == {k: v[0] for k, v in report.items()}


def test_monthly_reload_replaces_only_present_months(spark, data_dir):
    orders, lines = read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines")
    path = fresh_dir(spark, "reload")
    warehouse.load_order_lines_by_month(orders, lines, path)
    before = warehouse.read_staged_lines(spark, path).groupBy("order_month").count().collect()
    december = orders.filter(F.date_format("order_date", "yyyy-MM") == "2014-12")
    warehouse.load_order_lines_by_month(december, lines, path)
    after = warehouse.read_staged_lines(spark, path).groupBy("order_month").count().collect()
    assert sorted(before) == sorted(after)


def test_bucketed_join_has_no_shuffle(spark, data_dir):
    # Small test tables would be broadcast; switch that off to see the bucketed sort-merge join.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = warehouse.run_bucketed_order_join(spark, data_dir)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_clustered_files_keep_customers_together(spark, data_dir):
    path = fresh_dir(spark, "clustered")
    warehouse.cluster_by_customer(read_table(spark, data_dir, "shop_orders"), path, 16)
    stored = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    assert stored.select("file").distinct().count() <= 16
    assert stored.groupBy("order_customer_id").agg(F.countDistinct("file").alias("n")).filter("n > 1").count() == 0
