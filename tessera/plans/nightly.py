"""The nightly warehouse load: new orders go into the stored months that they touch, and revenue per department and
month is published again.

Every night writes a folder of its own under the warehouse's root and is recorded once it is complete. A night that
was stopped is written again into another folder, so nothing is lost or doubled, and no file is changed that an
earlier night has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import ntz_literal
from tessera.functions.money import cents, money_sum
from tessera.plans.retail import DENORMALIZE_SALES_SQL, denormalize_sales
from tessera.session import fresh_dir, unique_name
from tessera.sources import warehouse as wh
from tessera.sources.runs import StoredRun
from tessera.tables import read_table

SHOP = ["shop_orders", "order_lines", "products", "categories", "departments"]
FIRST_NEW_DAY = "2014-12-01"
SALES = "order_item_id long, order_item_order_id long, department_name string, amount decimal(18,2), order_month string"
MONTHS = "order_month string, folder string"
REPORT = "department_name string, order_month string, revenue decimal(18,2), reloaded boolean"


def _new_sales(shop: dict[str, DataFrame], after: int | None, before: int | None) -> tuple[DataFrame, int | None]:
    """The counting lines of the orders with ids above ``after`` and below ``before``, and the highest of these ids.

    The bounds reach the scans of orders and lines. Orders without a date belong to no month and are left out.
    """
    orders = shop["shop_orders"].filter(F.col("order_id").isNotNull())
    if after is not None:
        orders = orders.filter(F.col("order_id") > after)
    if before is not None:
        orders = orders.filter(F.col("order_id") < before)
    sales = denormalize_sales(orders.filter(F.col("order_date").isNotNull()), *[shop[name] for name in SHOP[1:]])
    rows = sales.select("order_item_id", "order_item_order_id", "department_name", cents("order_item_subtotal").alias("amount"),
                        F.date_format("order_date", "yyyy-MM").alias("order_month"))
    highest = orders.agg(F.max("order_id")).first()[0]
    return rows, after if highest is None else highest


def _write_night(spark: SparkSession, shop: dict[str, DataFrame], previous: str | None, before: int | None, path: str) -> None:
    """Write one night's folder: the touched months' sales, where each month now lies, the report and the mark.

    Only the list of months, which the calendar bounds, passes through the driver.
    """
    mark, stored = None, {}
    if previous:
        mark = spark.read.parquet(f"{previous}/mark").first()["order_id"]
        stored = {r["order_month"]: r["folder"] for r in spark.read.schema(MONTHS).parquet(f"{previous}/months").collect()}
    sales, mark = _new_sales(shop, mark, before)
    if stored:
        sales.write.parquet(f"{path}/incoming")
        sales = spark.read.schema(SALES).parquet(f"{path}/incoming")
        touched = [r["order_month"] for r in sales.select("order_month").distinct().collect()]
        for folder in sorted({stored[month] for month in touched if month in stored}):
            earlier = spark.read.schema(SALES).parquet(folder)
            sales = sales.unionByName(earlier.filter(F.col("order_month").isin([m for m in touched if stored.get(m) == folder])))
    wh.write_partitioned(sales, f"{path}/sales", ["order_month"])
    written = spark.read.schema(SALES).parquet(f"{path}/sales")
    report = (written.groupBy("department_name", "order_month").agg(money_sum("amount").alias("revenue"))
              .withColumn("reloaded", F.lit(True)))
    touched = [r["order_month"] for r in written.select("order_month").distinct().collect()]
    if previous:
        kept = spark.read.schema(REPORT).parquet(f"{previous}/report").filter(~F.col("order_month").isin(touched))
        report = report.unionByName(kept.withColumn("reloaded", F.lit(False)))
    report.write.parquet(f"{path}/report")
    months = stored | dict.fromkeys(touched, f"{path}/sales")
    spark.createDataFrame(sorted(months.items()), MONTHS).coalesce(1).write.parquet(f"{path}/months")
    spark.createDataFrame([(mark,)], "order_id long").coalesce(1).write.parquet(f"{path}/mark")


def load_night(spark: SparkSession, shop: dict[str, DataFrame], root: str, table: str, night: str, before: int | None = None) -> None:
    """Take in the orders entered since the last night and publish department revenue per month as ``table``.

    ``shop`` holds the five shop tables by name. New are the orders with an id above all ids loaded so far and, if
    given, below ``before``. Months without a new counting line keep their stored rows. ``night`` names the load,
    for example by its date; names must rise. Loading the last night again only completes what was not finished.
    """
    run = StoredRun(spark, root)
    last = max(run.finished, default=None)
    if last is not None and night < last:
        raise ValueError(f"night {night} comes before {last}, which is loaded already")
    previous = run.finished.get(last)
    path = run.step(night, lambda folder: _write_night(spark, shop, previous, before, folder))
    wh.publish_version(spark.read.schema(REPORT).parquet(f"{path}/report"), table, f"{root}/published")


def run_nightly_warehouse_load(spark: SparkSession, data_dir: str, mark: int | None = None) -> DataFrame:
    """Two nights: the orders with ids below ``mark``, then all others. Returns the published report.

    ``mark`` defaults to the smallest id of an order dated in December 2014 or later. ``reloaded`` tells which
    months the second night wrote again.
    """
    shop = {name: read_table(spark, data_dir, name) for name in SHOP}
    if mark is None:
        late = shop["shop_orders"].filter(F.col("order_date") >= ntz_literal(FIRST_NEW_DAY))
        mark = late.agg(F.min("order_id")).first()[0]
    root, table = fresh_dir(spark, "nightly"), unique_name("department_revenue")
    load_night(spark, shop, root, table, "night-1", before=mark)
    load_night(spark, shop, root, table, "night-2")
    return spark.table(table)


NIGHTLY_WAREHOUSE_LOAD_SQL = f"""
WITH s AS (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM ({DENORMALIZE_SALES_SQL}) d WHERE order_date IS NOT NULL),
touched AS (SELECT DISTINCT order_month FROM s WHERE order_item_order_id >=
            (SELECT MIN(order_id) FROM shop_orders WHERE order_date >= TIMESTAMP '{FIRST_NEW_DAY}'))
SELECT department_name, order_month,
       CAST(COALESCE(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue,
       order_month IN (SELECT order_month FROM touched) AS reloaded
FROM s GROUP BY 1, 2
"""
