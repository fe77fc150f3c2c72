"""The retail warehouse: staging imports, month-partitioned loads, the star schema, stored
reports, bucketed and clustered layouts, and versioned table changes.

Stored outputs go to the folder the caller passes (``root``); the ``run_*`` entries use a fresh
folder under the session's shared folder, so reruns never write where a reader is reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import delete_rows, update_rows
from tessera.plans import retail
from tessera.session import fresh_dir, unique_name
from tessera.functions.dates import ntz_literal
from tessera.functions.money import cents, money_sum
from tessera.sources import files, jdbc, loads
from tessera.sources import warehouse as wh
from tessera.tables import read_table

SHOP_TABLES = ["departments", "categories", "products", "customers", "shop_orders", "order_lines"]
LINE_COLUMNS = ["order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
                "order_item_subtotal", "order_item_product_price"]
STAGED_LINE_SCHEMA = ("order_item_id BIGINT, order_item_order_id BIGINT, order_item_product_id INT, "
                      "order_item_quantity INT, order_item_subtotal FLOAT, order_item_product_price FLOAT, "
                      "order_item_order_date DATE, order_month STRING")
ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]

# Staging -----------------------------------------------------------------------------------------


def import_tables(spark: SparkSession, sources: dict[str, DataFrame], database: str, root: str) -> DataFrame:
    """Store each source table under the same name in ``database`` (replacing earlier copies) and
    report what each stored table holds: name, row count and column count."""
    wh.ensure_database(spark, database, root)
    report = None
    for name, df in sources.items():
        target = f"{database}.{name}"
        wh.save_table(df, target, f"{root}/{name}")
        stored = spark.table(target)
        counted = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count",
            F.lit(len(stored.columns)).cast("int").alias("column_count"))
        report = counted if report is None else report.unionByName(counted)
    return report


def run_import_retail_tables(spark: SparkSession, data_dir: str, database: str = "retail_stage") -> DataFrame:
    sources = {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}
    return import_tables(spark, sources, database, fresh_dir(spark, "retail_stage"))


# Column counts of the six shop tables, in import order.
SHOP_TABLE_COLUMNS = {"departments": 2, "categories": 3, "products": 6, "customers": 9, "shop_orders": 4,
                      "order_lines": 6}
IMPORT_RETAIL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {name}"
    for name, n in SHOP_TABLE_COLUMNS.items())


def staged_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct lines of existing orders with the order's date and month."""
    dated = orders.select(F.col("order_id").alias("order_item_order_id"),
                          F.to_date("order_date").alias("order_item_order_date"))
    return (retail.lines_of_orders(lines, dated)
            .select(*LINE_COLUMNS, "order_item_order_date",
                    F.date_format("order_item_order_date", "yyyy-MM").alias("order_month")))


def load_order_lines_by_month(orders: DataFrame, lines: DataFrame, path: str) -> None:
    """Stage lines partitioned by ``order_month``, replacing only the months present in the input."""
    wh.write_partitioned(staged_lines(orders, lines), path, ["order_month"])


def read_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGED_LINE_SCHEMA).parquet(path)


def run_load_order_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "order_lines_by_month")
    load_order_lines_by_month(read_table(spark, data_dir, "shop_orders"),
                              read_table(spark, data_dir, "order_lines"), path)
    return read_staged_lines(spark, path)


LOAD_ORDER_LINES_BY_MONTH_SQL = """
SELECT l.*, CAST(o.order_date AS DATE) AS order_item_order_date, strftime(o.order_date, '%Y-%m') AS order_month
FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o ON o.order_id = l.order_item_order_id
"""


def create_staged_line_table(spark: SparkSession, name: str, path: str) -> None:
    """An empty catalog table for staged lines, partitioned by ``order_month``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({STAGED_LINE_SCHEMA}) USING parquet "
              f"PARTITIONED BY (order_month) LOCATION '{path}'")


def append_month_partition(spark: SparkSession, orders: DataFrame, lines: DataFrame, table: str,
                           month: str = "2014-12") -> None:
    """Add partition ``order_month=month`` to the staged line table if missing and append that
    month's lines to it; other partitions are untouched."""
    first = dt.date.fromisoformat(f"{month}-01")
    following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    month_orders = orders.filter((F.col("order_date") >= ntz_literal(first))
                                 & (F.col("order_date") < ntz_literal(following)))
    rows = staged_lines(month_orders, lines).drop("order_month")
    wh.insert_static_partition(spark, rows, table, {"order_month": month})


def run_append_month_partition(spark: SparkSession, data_dir: str, month: str = "2014-12") -> DataFrame:
    table = unique_name("staged_order_lines")
    create_staged_line_table(spark, table, fresh_dir(spark, table))
    append_month_partition(spark, read_table(spark, data_dir, "shop_orders"),
                           read_table(spark, data_dir, "order_lines"), table, month)
    return spark.table(table).filter(F.col("order_month") == month)


APPEND_MONTH_PARTITION_SQL = LOAD_ORDER_LINES_BY_MONTH_SQL.replace(
    "JOIN shop_orders o ON o.order_id = l.order_item_order_id",
    "JOIN shop_orders o ON o.order_id = l.order_item_order_id WHERE strftime(o.order_date, '%Y-%m') = '2014-12'")


def load_year_month_partitions(spark: SparkSession, orders: DataFrame, table: str, path: str,
                               year: int = 2014) -> None:
    """Store one year's orders under ``order_year=<year>`` (fixed) and ``order_month=MM`` (from data)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (order_id BIGINT, order_date TIMESTAMP_NTZ, "
              f"order_customer_id BIGINT, order_status STRING, order_year STRING, order_month STRING) "
              f"USING parquet PARTITIONED BY (order_year, order_month) LOCATION '{path}'")
    start = ntz_literal(dt.date(year, 1, 1))
    end = ntz_literal(dt.date(year + 1, 1, 1))
    rows = (orders.filter((F.col("order_date") >= start) & (F.col("order_date") < end))
            .select(*ORDER_COLUMNS, F.date_format("order_date", "MM").alias("order_month")))
    wh.insert_mixed_partitions(spark, rows, table, {"order_year": str(year)}, ["order_month"])


def run_load_year_month_partitions(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    table = unique_name("orders_by_year_month")
    load_year_month_partitions(spark, read_table(spark, data_dir, "shop_orders"), table, fresh_dir(spark, table), year)
    return spark.table(table)


LOAD_YEAR_MONTH_PARTITIONS_SQL = """
SELECT *, '2014' AS order_year, strftime(order_date, '%m') AS order_month FROM shop_orders
WHERE year(order_date) = 2014
"""

# Star schema -------------------------------------------------------------------------------------


def product_dimension(products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Each product whose category and department exist, with trimmed category name and department name."""
    dims = retail.product_departments(products, categories, departments)
    return (products.select("product_id", "product_name", "product_description", "product_price")
            .join(dims, "product_id")
            .select("product_id", "product_name", "product_description", "product_price",
                    F.regexp_replace("category_name", r"^\s+|\s+$", "").alias("product_category_name"),
                    F.col("department_name").alias("product_department_name")))


def run_build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = product_dimension(*[read_table(spark, data_dir, n) for n in ("products", "categories", "departments")])
    table = unique_name("products_dimension")
    wh.save_table(dim, table, fresh_dir(spark, table))
    return spark.table(table)


BUILD_PRODUCT_DIMENSION_SQL = r"""
SELECT p.product_id, p.product_name, p.product_description, p.product_price,
       regexp_replace(c.category_name, '^\s+|\s+$', '', 'g') AS product_category_name,
       d.department_name AS product_department_name
FROM products p JOIN categories c ON c.category_id = p.product_category_id
JOIN departments d ON d.department_id = c.category_department_id
"""


def order_fact(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
               departments: DataFrame) -> DataFrame:
    """Sales facts: distinct lines of existing orders whose product resolves to a department."""
    dims = retail.product_departments(products, categories, departments).select(
        F.col("product_id").alias("order_item_product_id"),
        F.col("department_name").alias("product_category_department"))
    return (staged_lines(orders, lines).join(dims, "order_item_product_id")
            .select("order_item_order_id", "order_item_product_id", "order_item_quantity", "order_item_subtotal",
                    "order_item_product_price", "order_item_order_date", "order_month",
                    "product_category_department"))


def run_build_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = order_fact(*[read_table(spark, data_dir, n) for n in
                         ("shop_orders", "order_lines", "products", "categories", "departments")])
    table = unique_name("order_fact")
    wh.save_table(facts.repartitionByRange("product_category_department", "order_item_order_id"), table,
                  fresh_dir(spark, table), partition_by=["product_category_department"])
    return spark.table(table).select(*facts.columns)


BUILD_ORDER_FACT_SQL = """
SELECT l.order_item_order_id, l.order_item_product_id, l.order_item_quantity, l.order_item_subtotal,
       l.order_item_product_price, CAST(o.order_date AS DATE) AS order_item_order_date,
       strftime(o.order_date, '%Y-%m') AS order_month, d.department_name AS product_category_department
FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o ON o.order_id = l.order_item_order_id
JOIN products p ON p.product_id = l.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
JOIN departments d ON d.department_id = c.category_department_id
"""

# Stored reports and layouts ----------------------------------------------------------------------


def run_materialize_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily revenue as a table, plus an empty table with the same schema."""
    table = unique_name("daily_revenue")
    wh.save_table(retail.run_daily_revenue(spark, data_dir), table, fresh_dir(spark, table))
    clone = f"{table}_empty"
    wh.clone_empty(spark, table, clone, fresh_dir(spark, clone))
    return spark.table(table)


def bucketed_join(spark: SparkSession, orders: DataFrame, lines: DataFrame, root: str, buckets: int = 16,
                  prefix: str = "bucketed") -> DataFrame:
    """Store orders and lines each in ``buckets`` buckets on the order id, then join the stored
    tables; matching buckets meet without a shuffle."""
    orders_t, lines_t = unique_name(f"{prefix}_orders"), unique_name(f"{prefix}_lines")
    wh.save_table(orders, orders_t, f"{root}/orders", bucket_by=(buckets, ["order_id"]), sort_by=["order_id"])
    wh.save_table(lines, lines_t, f"{root}/lines", bucket_by=(buckets, ["order_item_order_id"]),
                  sort_by=["order_item_order_id"])
    o, l = spark.table(orders_t), spark.table(lines_t)
    return (o.join(l, o["order_id"] == l["order_item_order_id"])
            .select("order_id", "order_date", "order_status", "order_item_id", "order_item_product_id",
                    "order_item_subtotal"))


def run_bucketed_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucketed_join(spark, read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"),
                         fresh_dir(spark, "bucketed"))


BUCKETED_ORDER_JOIN_SQL = """
SELECT o.order_id, o.order_date, o.order_status, l.order_item_id, l.order_item_product_id, l.order_item_subtotal
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_item_order_id
"""


def cluster_by_customer(orders: DataFrame, path: str, n: int = 16) -> None:
    """Rewrite orders as n files; each customer's orders share a file, sorted by customer, date, id."""
    (orders.repartition(n, "order_customer_id")
     .sortWithinPartitions("order_customer_id", "order_date", "order_id")
     .write.mode("errorifexists").parquet(path))


def run_orders_clustered_by_customer(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    path = fresh_dir(spark, "orders_by_customer")
    cluster_by_customer(read_table(spark, data_dir, "shop_orders"), path, n)
    return spark.read.parquet(path)


ALL_ORDERS_SQL = "SELECT * FROM shop_orders"

# Versioned changes -------------------------------------------------------------------------------


def refresh_snapshot(spark: SparkSession, table: str, delta: DataFrame, root: str) -> str:
    """Merge the change extract into a new version of ``table`` and publish it after it is written."""
    merged = retail.merge_customer_delta(spark.table(table).drop("update_date"), delta)
    return wh.publish_version(merged, table, root)


def run_refresh_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "customers")
    table = unique_name("customers")
    base = read_table(spark, data_dir, "customers").withColumn("update_date", F.lit(None).cast("timestamp_ntz"))
    wh.publish_version(base, table, root)
    refresh_snapshot(spark, table, read_table(spark, data_dir, "customer_updates"), root)
    return spark.table(table)


def change_orders(spark: SparkSession, table: str, root: str, change) -> str:
    """Apply ``change`` (DataFrame to DataFrame) to the stored order table and publish the result."""
    return wh.publish_version(change(spark.table(table)), table, root)


def close_completed(orders: DataFrame, before: str = "2014-01-01") -> DataFrame:
    """Set status CLOSED on COMPLETE orders dated before ``before``; null statuses untouched."""
    cutoff = ntz_literal(before)
    return update_rows(orders, (F.col("order_status") == "COMPLETE") & (F.col("order_date") < cutoff),
                       {"order_status": F.lit("CLOSED")})


def drop_canceled(orders: DataFrame) -> DataFrame:
    """Remove orders whose status is exactly CANCELED; null statuses stay."""
    return delete_rows(orders, F.col("order_status") == "CANCELED")


def _stored_orders(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = fresh_dir(spark, "orders")
    table = unique_name("orders")
    wh.publish_version(read_table(spark, data_dir, "shop_orders"), table, root)
    return table, root


def run_update_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    table, root = _stored_orders(spark, data_dir)
    change_orders(spark, table, root, close_completed)
    return spark.table(table)


UPDATE_ORDER_STATUS_SQL = """
SELECT order_id, order_date, order_customer_id,
       CASE WHEN order_status = 'COMPLETE' AND order_date < TIMESTAMP '2014-01-01' THEN 'CLOSED'
            ELSE order_status END AS order_status
FROM shop_orders
"""


def run_delete_canceled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    table, root = _stored_orders(spark, data_dir)
    change_orders(spark, table, root, drop_canceled)
    return spark.table(table)


DELETE_CANCELED_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE order_status IS NULL OR order_status <> 'CANCELED'
"""

# End-to-end refresh --------------------------------------------------------------------------------


def revenue_from_staged(lines: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame,
                        year: int = 2014) -> DataFrame:
    """Department monthly revenue from staged lines (already de-duplicated, dated and of existing
    orders); the month filter prunes the staged month partitions."""
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    dims = retail.product_departments(products, categories, departments).select(
        F.col("product_id").alias("order_item_product_id"), "department_name")
    return (lines.filter(F.col("order_month").isin(months)).join(dims, "order_item_product_id")
            .groupBy("department_name", "order_month")
            .agg(money_sum(cents("order_item_subtotal")).alias("revenue")))


def revenue_refresh(spark: SparkSession, data_dir: str, url: str, table: str, root: str, year: int = 2014,
                    database: str = "retail_stage") -> None:
    """One warehouse run: import the shop tables to staging, stage lines by month, compute the
    department monthly revenue from the staged tables and publish it to database table ``table``.

    Every step replaces its own output (staging tables, staged months, the database table), so a
    rerun after a failure at any step ends with the same rows and none doubled.
    """
    sources = {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}
    import_tables(spark, sources, database, f"{root}/stage")
    staged = f"{root}/order_lines_by_month"
    load_order_lines_by_month(spark.table(f"{database}.shop_orders"), spark.table(f"{database}.order_lines"), staged)
    report = revenue_from_staged(read_staged_lines(spark, staged), spark.table(f"{database}.products"),
                                 spark.table(f"{database}.categories"), spark.table(f"{database}.departments"), year)
    jdbc.publish_rows(report, url, table, replace=True)


# Loading files into existing tables ------------------------------------------------------------------


def load_order_files(spark: SparkSession, existing: DataFrame, folder: str, root: str) -> DataFrame:
    """Load pipe-separated order files twice: added to a table's rows, and in place of another one's.

    Both tables hold ``existing`` before. Returns the rows of both, ``load_mode`` naming the table.
    """
    appended, replaced = unique_name("orders_append"), unique_name("orders_replace")
    loads.create_loaded_table(existing, appended, f"{root}/append")
    wh.publish_version(existing, replaced, f"{root}/replace")

    def read(paths: Sequence[str]) -> DataFrame:
        return files.read_delimited(spark, list(paths), existing.schema, sep="|", multiline=True)

    loads.append_new_files(spark, appended, folder, read, f"{root}/append_ledger")
    loads.replace_with_files(spark, replaced, f"{root}/replace", folder, read)
    return (spark.table(appended).drop(loads.LOAD).withColumn("load_mode", F.lit("append"))
            .unionByName(spark.table(replaced).withColumn("load_mode", F.lit("replace"))).select("load_mode", *existing.columns))
