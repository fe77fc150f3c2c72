import pytest

from tessera.plans import retail
from tests.oracle import assert_same

CASES = [
    ("daily_revenue", retail.run_daily_revenue, retail.DAILY_REVENUE_SQL),
    ("revenue_totals", retail.run_revenue_totals, retail.REVENUE_TOTALS_SQL),
    ("daily_avg_order_value", retail.run_daily_avg_order_value, retail.DAILY_AVG_ORDER_VALUE_SQL),
    ("daily_customer_revenue", retail.run_daily_customer_revenue, retail.DAILY_CUSTOMER_REVENUE_SQL),
    ("top_customer_per_day", retail.run_top_customer_per_day, retail.TOP_CUSTOMER_PER_DAY_SQL),
    ("top_product_revenue_per_day", retail.run_top_product_revenue_per_day, retail.TOP_PRODUCT_REVENUE_PER_DAY_SQL),
    ("daily_distinct_products", retail.run_daily_distinct_products, retail.DAILY_DISTINCT_PRODUCTS_SQL),
    ("top_orders_by_revenue", retail.run_top_orders_by_revenue, retail.TOP_ORDERS_BY_REVENUE_SQL),
    ("large_canceled_orders", retail.run_large_canceled_orders, retail.LARGE_CANCELED_ORDERS_SQL),
    ("filtered_orders", retail.run_filtered_orders, retail.FILTERED_ORDERS_SQL),
    ("order_status_counts", retail.run_order_status_counts, retail.ORDER_STATUS_COUNTS_SQL),
    ("orders_by_day_and_status", retail.run_orders_by_day_and_status, retail.ORDERS_BY_DAY_AND_STATUS_SQL),
    ("open_orders_per_day", retail.run_open_orders_per_day, retail.OPEN_ORDERS_PER_DAY_SQL),
    ("completed_orders_per_day", retail.run_completed_orders_per_day, retail.COMPLETED_ORDERS_PER_DAY_SQL),
    ("orphan_orders_and_lines", retail.run_orphan_orders_and_lines, retail.ORPHAN_ORDERS_AND_LINES_SQL),
    ("order_line_coverage", retail.run_order_line_coverage, retail.ORDER_LINE_COVERAGE_SQL),
    ("customers_with_address", retail.run_customers_with_address, retail.CUSTOMERS_WITH_ADDRESS_SQL),
    ("distinct_customer_places", retail.run_distinct_customer_places, retail.DISTINCT_CUSTOMER_PLACES_SQL),
    ("merge_customer_delta", retail.run_merge_customer_delta, retail.MERGE_CUSTOMER_DELTA_SQL),
    ("assign_customer_keys", retail.run_assign_customer_keys, retail.ASSIGN_CUSTOMER_KEYS_SQL),
    ("most_expensive_product", retail.run_most_expensive_product, retail.MOST_EXPENSIVE_PRODUCT_SQL),
    ("top_priced_products_per_category", retail.run_top_priced_products_per_category,
     retail.TOP_PRICED_PRODUCTS_PER_CATEGORY_SQL),
    ("dense_top_prices_per_category", retail.run_dense_top_prices_per_category,
     retail.DENSE_TOP_PRICES_PER_CATEGORY_SQL),
    ("max_price_products_per_category", retail.run_max_price_products_per_category,
     retail.MAX_PRICE_PRODUCTS_PER_CATEGORY_SQL),
    ("first_products_per_category", retail.run_first_products_per_category, retail.FIRST_PRODUCTS_PER_CATEGORY_SQL),
    ("denormalize_sales", retail.run_denormalize_sales, retail.DENORMALIZE_SALES_SQL),
    ("department_monthly_revenue", retail.run_department_monthly_revenue, retail.DEPARTMENT_MONTHLY_REVENUE_SQL),
    ("department_revenue_from_sales", retail.run_department_revenue_from_sales, retail.DEPARTMENT_MONTHLY_REVENUE_SQL),
    ("orders_json_text", retail.run_orders_json_text, retail.ORDERS_JSON_TEXT_SQL),
    ("daily_product_sets", retail.run_daily_product_sets, retail.DAILY_PRODUCT_SETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_orders_sorted_order(spark, data_dir):
    assert_same(retail.run_orders_sorted(spark, data_dir), retail.ORDERS_SORTED_SQL + " ORDER BY position",
                data_dir, ordered=True)


def test_preview_orders_returns_unchanged_distinct_rows(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/shop_orders.parquet")
    preview = retail.run_preview_orders(spark, data_dir, 5).collect()
    assert len(preview) == 5 and len({r.order_id for r in preview}) == 5
    assert orders.join(spark.createDataFrame(preview, orders.schema), orders.columns, "left_semi").count() == 5
    assert retail.preview_orders(orders.limit(3), 5).count() == 3


def test_category_price_lists_match_flattened_sql(spark, data_dir):
    from pyspark.sql import functions as F
    from tests.oracle import duck_rows
    lists = retail.run_category_price_lists(spark, data_dir)
    flat = lists.select("product_category_id", "product_count", F.posexplode("products").alias("pos", "p")).select(
        "product_category_id", "product_count", "pos", "p.product_id").collect()
    _, expected = duck_rows("""
        SELECT product_category_id, COUNT(*) OVER (PARTITION BY product_category_id) AS product_count,
               ROW_NUMBER() OVER (PARTITION BY product_category_id ORDER BY product_price NULLS LAST, product_id) - 1,
               product_id
        FROM products""", data_dir)
    assert sorted(tuple(r) for r in flat) == sorted(expected)
