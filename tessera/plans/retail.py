"""Retail shop reports: revenue, order counts, rankings and product lists.

Money is summed exactly: each float subtotal is rounded to the cent as decimal(18,2) and sums
stay decimal. A line counts once per ``order_item_id`` (the shop delivers some lines twice as
exact copies). Revenue reports aggregate lines per order *before* joining to the orders, so the
join moves one row per order instead of one per line.

Every report has a DataFrame-level function and a ``run_<report>(spark, data_dir)`` entry that
reads the shop tables from a folder of Parquet tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import ntz_literal
from tessera.functions.money import cents, money_sum
from tessera.operators import ranking
from tessera.operators.aggregate import count_by_keys
from tessera.operators.keys import assign_surrogate_keys
from tessera.operators.merge import merge_delta
from tessera.tables import read_table

OPEN_STATUSES = ("PAYMENT_REVIEW", "ON_HOLD")  # plus every status starting with PENDING

# Shared building blocks -------------------------------------------------------------------------


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with each ``order_item_id`` once (repeated deliveries are exact copies)."""
    return lines.dropDuplicates(["order_item_id"])


def line_amounts(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per line: order id, line id, subtotal in cents and any ``extra`` line columns.

    Grouping on (order id, line id) removes repeated deliveries; partial aggregation drops
    adjacent copies before the shuffle.
    """
    return (lines.groupBy("order_item_order_id", "order_item_id")
                 .agg(F.max(cents("order_item_subtotal")).alias("amount"),
                      *[F.max(c).alias(c) for c in extra]))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order id: exact total of its distinct lines (0.00 if all null) and number of lines."""
    return (line_amounts(lines).groupBy("order_item_order_id")
            .agg(money_sum("amount").alias("order_total"), F.count(F.lit(1)).alias("line_count")))


def lines_of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct line whose order exists, with the columns of ``orders`` (keyed
    ``order_item_order_id``).

    Repeats are removed before the join, so that nothing above the join needs an order's lines
    together and an order with very many lines can be split over several tasks.
    """
    return lines.dropDuplicates(["order_item_order_id", "order_item_id"]).join(orders, "order_item_order_id")


def order_days(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.to_date("order_date").alias("order_day"), "order_customer_id",
                         "order_status")


def _day_range(col: str, first: dt.date, last: dt.date) -> Column:
    """Order days in [first, last] as a predicate on the raw timestamp, so it reaches the scan."""
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= ntz_literal(start)) & (F.col(col) < ntz_literal(end))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(f"{month}-01")
    following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, following - dt.timedelta(days=1)


def _shop(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# Revenue ----------------------------------------------------------------------------------------


def daily_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per order day; only orders with lines count, lines of unknown
    orders are ignored, every status counts."""
    joined = order_totals(lines).join(order_days(orders),
                                      F.col("order_item_order_id") == F.col("order_id"))
    return (joined.groupBy("order_day")
                  .agg(money_sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("order_count")))


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return daily_revenue(orders, lines)


DAILY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(18,2)) AS amount FROM order_lines)
SELECT CAST(o.order_date AS DATE) AS order_day,
       CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS order_count
FROM l JOIN shop_orders o ON l.order_item_order_id = o.order_id
GROUP BY 1
"""


def revenue_totals(lines: DataFrame) -> DataFrame:
    """Total revenue, distinct ordered orders and mean revenue per order over all distinct lines."""
    totals = order_totals(lines)
    return totals.agg(money_sum("order_total").alias("total_revenue"),
                      F.count(F.lit(1)).alias("order_count")).select(
        "total_revenue", "order_count",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("order_count").cast("double"))
         .alias("avg_order_value"))


def run_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_totals(read_table(spark, data_dir, "order_lines"))


REVENUE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(18,2)) AS amount FROM order_lines)
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(DISTINCT order_item_order_id) AS order_count,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_item_order_id), 0) AS avg_order_value
FROM l
"""


def daily_avg_order_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean order total per order day: the mean of order totals, not of lines."""
    return daily_revenue(orders, lines).withColumn(
        "avg_order_value", F.col("revenue").cast("double") / F.col("order_count"))


def run_daily_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return daily_avg_order_value(orders, lines)


DAILY_AVG_ORDER_VALUE_SQL = f"""
SELECT order_day, revenue, order_count, CAST(revenue AS DOUBLE) / order_count AS avg_order_value
FROM ({DAILY_REVENUE_SQL}) r
"""


def daily_customer_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per order day and ordering customer (known to the customer table or not)."""
    joined = order_totals(lines).join(order_days(orders),
                                      F.col("order_item_order_id") == F.col("order_id"))
    return (joined.groupBy("order_day", "order_customer_id")
                  .agg(money_sum("order_total").alias("revenue")))


def run_daily_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return daily_customer_revenue(orders, lines)


DAILY_CUSTOMER_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(18,2)) AS amount FROM order_lines)
SELECT CAST(o.order_date AS DATE) AS order_day, o.order_customer_id,
       CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM l JOIN shop_orders o ON l.order_item_order_id = o.order_id
GROUP BY 1, 2
"""


def top_customer_per_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The single highest-revenue customer of each day; ties go to the smallest customer id."""
    per_customer = daily_customer_revenue(orders, lines)
    top = ranking.top_n_per_group(per_customer, ["order_day"],
                                  [F.col("revenue").desc(), F.col("order_customer_id").asc()], 1)
    return top.select("order_day", "order_customer_id", "revenue")


def run_top_customer_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return top_customer_per_day(orders, lines)


TOP_CUSTOMER_PER_DAY_SQL = f"""
SELECT order_day, order_customer_id, revenue FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_day ORDER BY revenue DESC, order_customer_id) AS rn
  FROM ({DAILY_CUSTOMER_REVENUE_SQL}) d) WHERE rn = 1
"""


def _day_product_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    per_line = line_amounts(lines, "order_item_product_id")
    per_order_product = (per_line.groupBy("order_item_order_id", "order_item_product_id")
                         .agg(money_sum("amount").alias("amount"), F.count(F.lit(1)).alias("line_count")))
    joined = per_order_product.join(order_days(orders).select("order_id", "order_day"),
                                    F.col("order_item_order_id") == F.col("order_id"))
    return (joined.groupBy("order_day", "order_item_product_id")
                  .agg(money_sum("amount").alias("revenue"), F.sum("line_count").alias("line_count")))


def top_product_revenue_per_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order day, every product whose revenue equals the day's maximum (ties kept)."""
    per_product = _day_product_revenue(orders, lines).select("order_day", "order_item_product_id", "revenue")
    return ranking.group_max_rows(per_product, ["order_day"], "revenue")


def run_top_product_revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return top_product_revenue_per_day(orders, lines)


TOP_PRODUCT_REVENUE_PER_DAY_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id,
                  CAST(order_item_subtotal AS DECIMAL(18,2)) AS amount FROM order_lines),
p AS (SELECT CAST(o.order_date AS DATE) AS order_day, l.order_item_product_id,
             CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS revenue
      FROM l JOIN shop_orders o ON l.order_item_order_id = o.order_id GROUP BY 1, 2)
SELECT order_day, order_item_product_id, revenue FROM p
WHERE revenue = (SELECT MAX(revenue) FROM p p2 WHERE p2.order_day = p.order_day)
"""


def daily_distinct_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order day and product sold that day, with its number of distinct lines."""
    return _day_product_revenue(orders, lines).select("order_day", "order_item_product_id", "line_count")


def run_daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return daily_distinct_products(orders, lines)


DAILY_DISTINCT_PRODUCTS_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_day, l.order_item_product_id,
       COUNT(DISTINCT l.order_item_id) AS line_count
FROM order_lines l JOIN shop_orders o ON l.order_item_order_id = o.order_id
GROUP BY 1, 2
"""


def top_orders_by_revenue(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k orders with the largest line totals; ties go to the smaller order id."""
    totals = order_totals(lines).select("order_item_order_id", "order_total")
    order = [F.col("order_total").desc(), F.col("order_item_order_id").asc()]
    return (ranking.top_k(totals, order, k, rank_col="rank")
            .select(F.col("rank").cast("int"), "order_item_order_id", "order_total"))


def run_top_orders_by_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_orders_by_revenue(read_table(spark, data_dir, "order_lines"), k)


TOP_ORDERS_BY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(18,2)) AS amount FROM order_lines),
t AS (SELECT order_item_order_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS order_total
      FROM l GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_total DESC, order_item_order_id) AS INTEGER) AS rank,
       order_item_order_id, order_total
FROM t ORDER BY order_total DESC, order_item_order_id LIMIT 5
"""


def large_orders(orders: DataFrame, lines: DataFrame, status: str = "CANCELED",
                 minimum: str = "1000.00") -> DataFrame:
    """Orders with the given status whose exact line total is at least ``minimum``.

    The status filter runs first and only the matching orders' lines are aggregated (a semi
    join before the aggregate).
    """
    chosen = order_days(orders).filter(F.col("order_status") == status)
    their_lines = lines.join(chosen.select(F.col("order_id").alias("order_item_order_id")),
                             "order_item_order_id", "left_semi")
    totals = order_totals(their_lines)
    return (totals.filter(F.col("order_total") >= F.lit(minimum).cast("decimal(18,2)"))
                  .join(chosen, F.col("order_item_order_id") == F.col("order_id"))
                  .select("order_id", "order_day", "order_customer_id", "order_total"))


def run_large_canceled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return large_orders(orders, lines, "CANCELED", "1000.00")


LARGE_CANCELED_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(18,2)) AS amount FROM order_lines)
SELECT o.order_id, CAST(o.order_date AS DATE) AS order_day, o.order_customer_id,
       CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS order_total
FROM shop_orders o JOIN l ON l.order_item_order_id = o.order_id
WHERE o.order_status = 'CANCELED'
GROUP BY 1, 2, 3
HAVING COALESCE(SUM(l.amount), 0) >= 1000.00
"""

# Order listings and counts ----------------------------------------------------------------------


def orders_sorted(orders: DataFrame) -> DataFrame:
    """Every order in a total order by date descending then id ascending, numbered 1..N."""
    order = [F.col("order_date").desc(), F.col("order_id").asc()]
    out = ranking.global_sort(orders, order, position_col="position")
    return out.select("position", "order_id", "order_date", "order_customer_id", "order_status")


def run_orders_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_sorted(read_table(spark, data_dir, "shop_orders"))


ORDERS_SORTED_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY order_date DESC, order_id) AS position, order_id, order_date,
       order_customer_id, order_status
FROM shop_orders
"""


def filtered_orders(orders: DataFrame, first="2013-12-01", last="2013-12-31") -> DataFrame:
    """Orders of days in [first, last] whose status is any PENDING kind, PAYMENT_REVIEW or ON_HOLD.

    The OR is parenthesised so the date range applies to every status.
    """
    status = F.col("order_status")
    wanted = status.contains("PENDING") | (status == "PAYMENT_REVIEW") | (status == "ON_HOLD")
    return orders.filter(_day_range("order_date", _as_date(first), _as_date(last)) & wanted)


def run_filtered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_orders(read_table(spark, data_dir, "shop_orders"))


FILTERED_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE CAST(order_date AS DATE) BETWEEN DATE '2013-12-01' AND DATE '2013-12-31'
  AND (order_status LIKE '%PENDING%' OR order_status = 'PAYMENT_REVIEW' OR order_status = 'ON_HOLD')
"""


def preview_orders(orders: DataFrame, n: int = 5) -> DataFrame:
    """Any n orders, for a quick look."""
    return ranking.limit_rows(orders, n)


def run_preview_orders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return preview_orders(read_table(spark, data_dir, "shop_orders"), n)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status, null status as its own group."""
    return count_by_keys(orders, ["order_status"], "order_count")


def run_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_counts(read_table(spark, data_dir, "shop_orders"))


ORDER_STATUS_COUNTS_SQL = "SELECT order_status, COUNT(*) AS order_count FROM shop_orders GROUP BY 1"


def orders_by_day_and_status(orders: DataFrame) -> DataFrame:
    """Orders per order day and status."""
    return count_by_keys(order_days(orders), ["order_day", "order_status"], "order_count")


def run_orders_by_day_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_day_and_status(read_table(spark, data_dir, "shop_orders"))


ORDERS_BY_DAY_AND_STATUS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, order_status, COUNT(*) AS order_count
FROM shop_orders GROUP BY 1, 2
"""


def open_orders_per_day(orders: DataFrame, month: str = "2013-12") -> DataFrame:
    """Per day of ``month``, orders still pending (any PENDING kind), under payment review or on hold."""
    first, last = _month_bounds(month)
    status = F.col("order_status")
    is_open = status.startswith("PENDING") | status.isin(*OPEN_STATUSES)
    picked = order_days(orders.filter(_day_range("order_date", first, last) & is_open))
    return count_by_keys(picked, ["order_day"], "open_count").orderBy("order_day")


def run_open_orders_per_day(spark: SparkSession, data_dir: str, month: str = "2013-12") -> DataFrame:
    return open_orders_per_day(read_table(spark, data_dir, "shop_orders"), month)


OPEN_ORDERS_PER_DAY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS open_count FROM shop_orders
WHERE CAST(order_date AS DATE) BETWEEN DATE '2013-12-01' AND DATE '2013-12-31'
  AND (order_status LIKE 'PENDING%' OR order_status IN ('PAYMENT_REVIEW', 'ON_HOLD'))
GROUP BY 1 ORDER BY 1
"""


def completed_orders_per_day(orders: DataFrame, cutoff="2013-12-14") -> DataFrame:
    """Completed orders per order day on or before ``cutoff``."""
    end = dt.datetime.combine(_as_date(cutoff) + dt.timedelta(days=1), dt.time())
    picked = orders.filter((F.col("order_date") < ntz_literal(end))
                           & (F.col("order_status") == "COMPLETE"))
    return count_by_keys(order_days(picked), ["order_day"], "complete_count").orderBy("order_day")


def run_completed_orders_per_day(spark: SparkSession, data_dir: str, cutoff="2013-12-14") -> DataFrame:
    return completed_orders_per_day(read_table(spark, data_dir, "shop_orders"), cutoff)


COMPLETED_ORDERS_PER_DAY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS complete_count FROM shop_orders
WHERE CAST(order_date AS DATE) <= DATE '2013-12-14' AND order_status = 'COMPLETE'
GROUP BY 1 ORDER BY 1
"""

# Orders and lines matched -----------------------------------------------------------------------


def orphan_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders without lines and lines whose order is missing, counted both ways."""
    order_ids = orders.select("order_id").distinct()
    line_keys = lines.select("order_item_id", "order_item_order_id")
    no_lines = (order_ids.join(line_keys.select(F.col("order_item_order_id").alias("order_id")), "order_id",
                               "left_anti")
                .agg(F.count(F.lit(1)).alias("orphan_count"))
                .select(F.lit("order_without_lines").alias("kind"), "orphan_count",
                        F.col("orphan_count").alias("distinct_keys")))
    no_order = (line_keys.join(order_ids.select(F.col("order_id").alias("order_item_order_id")),
                               "order_item_order_id", "left_anti")
                .agg(F.count_distinct("order_item_id").alias("orphan_count"),
                     F.count_distinct("order_item_order_id").alias("distinct_keys"))
                .select(F.lit("line_without_order").alias("kind"), "orphan_count", "distinct_keys"))
    return no_lines.unionByName(no_order)


def run_orphan_orders_and_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return orphan_orders_and_lines(orders, lines)


ORPHAN_ORDERS_AND_LINES_SQL = """
SELECT 'order_without_lines' AS kind, COUNT(DISTINCT order_id) AS orphan_count,
       COUNT(DISTINCT order_id) AS distinct_keys
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_item_order_id = o.order_id)
UNION ALL
SELECT 'line_without_order', COUNT(DISTINCT order_item_id), COUNT(DISTINCT order_item_order_id)
FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE l.order_item_order_id = o.order_id)
"""


def order_line_coverage(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer match of orders and distinct lines on the order id."""
    o = orders.select("order_id", "order_status")
    l = distinct_lines(lines).select("order_item_id", "order_item_order_id", "order_item_subtotal")
    return (o.join(l, F.col("order_id") == F.col("order_item_order_id"), "full_outer")
             .select("order_id", "order_status", "order_item_id", "order_item_order_id", "order_item_subtotal"))


def run_order_line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return order_line_coverage(orders, lines)


ORDER_LINE_COVERAGE_SQL = """
SELECT o.order_id, o.order_status, l.order_item_id, l.order_item_order_id, l.order_item_subtotal
FROM shop_orders o
FULL OUTER JOIN (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_lines) l
  ON o.order_id = l.order_item_order_id
"""

# Customers --------------------------------------------------------------------------------------


def _has_text(col: str) -> Column:
    """Non-null with at least one character that is not white space."""
    return F.col(col).isNotNull() & F.col(col).rlike(r"\S")


def customers_with_address(customers: DataFrame) -> DataFrame:
    """Customers whose state and zipcode are both present and not blank."""
    return customers.filter(_has_text("customer_state") & _has_text("customer_zipcode"))


def run_customers_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_with_address(read_table(spark, data_dir, "customers"))


CUSTOMERS_WITH_ADDRESS_SQL = """
SELECT * FROM customers
WHERE customer_state IS NOT NULL AND customer_zipcode IS NOT NULL
  AND regexp_matches(customer_state, '\\S') AND regexp_matches(customer_zipcode, '\\S')
"""


def distinct_customer_places(customers: DataFrame) -> DataFrame:
    """Distinct (state, city) pairs as stored, with the number of customers in each."""
    return count_by_keys(customers, ["customer_state", "customer_city"], "customer_count")


def run_distinct_customer_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_customer_places(read_table(spark, data_dir, "customers"))


DISTINCT_CUSTOMER_PLACES_SQL = """
SELECT customer_state, customer_city, COUNT(*) AS customer_count FROM customers GROUP BY 1, 2
"""


def merge_customer_delta(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per customer: the newest change wins, new customers are added."""
    return merge_delta(customers, updates, ["customer_id"], "update_date")


def run_merge_customer_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, updates = _shop(spark, data_dir, "customers", "customer_updates")
    return merge_customer_delta(customers, updates)


MERGE_CUSTOMER_DELTA_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_updates),
latest AS (SELECT * FROM d
           WHERE update_date = (SELECT MAX(update_date) FROM d d2 WHERE d2.customer_id = d.customer_id))
SELECT * FROM latest
UNION ALL
SELECT c.*, CAST(NULL AS TIMESTAMP) AS update_date FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.customer_id = c.customer_id)
"""


def new_customer_keys(customers: DataFrame, updates: DataFrame, start: int = 1, step: int = 1,
                      maximum: int | None = None) -> DataFrame:
    """Keys from a sequence for customers that appear only in the change extract, numbered by
    their earliest change, then id."""
    first_seen = updates.groupBy("customer_id").agg(F.min("update_date").alias("first_update"))
    new = first_seen.join(customers.select("customer_id"), "customer_id", "left_anti")
    keyed = assign_surrogate_keys(new, [F.col("first_update").asc(), F.col("customer_id").asc()],
                                  start, step, maximum, key_col="customer_key")
    return keyed.select("customer_id", "customer_key")


def run_assign_customer_keys(spark: SparkSession, data_dir: str, start: int = 1, step: int = 1,
                             maximum: int | None = None) -> DataFrame:
    customers, updates = _shop(spark, data_dir, "customers", "customer_updates")
    return new_customer_keys(customers, updates, start, step, maximum)


ASSIGN_CUSTOMER_KEYS_SQL = """
WITH n AS (SELECT customer_id, MIN(update_date) AS first_update FROM customer_updates
           WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY 1)
SELECT customer_id, ROW_NUMBER() OVER (ORDER BY first_update, customer_id) AS customer_key FROM n
"""

# Products ---------------------------------------------------------------------------------------

PRODUCT_LIST_COLUMNS = ["product_category_id", "product_id", "product_name", "product_price"]


def most_expensive_product(products: DataFrame) -> DataFrame:
    """The whole row of the highest-priced product; ties go to the smallest id."""
    return ranking.max_row(products.filter(F.col("product_price").isNotNull()),
                           [F.col("product_price").desc(), F.col("product_id").asc()])


def run_most_expensive_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_expensive_product(read_table(spark, data_dir, "products"))


MOST_EXPENSIVE_PRODUCT_SQL = """
SELECT * FROM products WHERE product_price IS NOT NULL ORDER BY product_price DESC, product_id LIMIT 1
"""


def top_priced_products_per_category(products: DataFrame, n: int = 2) -> DataFrame:
    """At most n products per category, highest price first (nulls last, then by id)."""
    order = [F.col("product_price").desc_nulls_last(), F.col("product_id").asc()]
    top = ranking.top_n_per_group(products, ["product_category_id"], order, n)
    return top.select(*PRODUCT_LIST_COLUMNS, F.col("rank").cast("int"))


def run_top_priced_products_per_category(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return top_priced_products_per_category(read_table(spark, data_dir, "products"), n)


TOP_PRICED_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_category_id, product_id, product_name, product_price, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category_id
                               ORDER BY product_price DESC NULLS LAST, product_id) AS rank
  FROM products) WHERE rank <= 2
"""


def dense_top_prices_per_category(products: DataFrame, n: int = 2) -> DataFrame:
    """Every product at one of the n highest distinct prices of its category, ties kept."""
    top = ranking.dense_top_n_per_group(products, ["product_category_id"], "product_price", n)
    return top.select(*PRODUCT_LIST_COLUMNS, F.col("price_rank").cast("int"))


def run_dense_top_prices_per_category(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return dense_top_prices_per_category(read_table(spark, data_dir, "products"), n)


DENSE_TOP_PRICES_PER_CATEGORY_SQL = """
SELECT product_category_id, product_id, product_name, product_price, CAST(price_rank AS INTEGER) AS price_rank FROM (
  SELECT *, DENSE_RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS price_rank
  FROM products WHERE product_price IS NOT NULL) WHERE price_rank <= 2
"""


def max_price_products_per_category(products: DataFrame) -> DataFrame:
    """Every product priced at its category's maximum, ties kept."""
    return ranking.group_max_rows(products, ["product_category_id"], "product_price").select(*PRODUCT_LIST_COLUMNS)


def run_max_price_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_price_products_per_category(read_table(spark, data_dir, "products"))


MAX_PRICE_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_category_id, product_id, product_name, product_price FROM products p
WHERE product_price = (SELECT MAX(product_price) FROM products q WHERE q.product_category_id = p.product_category_id)
"""


def first_products_per_category(products: DataFrame, n: int = 2) -> DataFrame:
    """The n products with the smallest ids in each category."""
    return ranking.first_n_per_group(products, ["product_category_id"], [F.col("product_id").asc()], n) \
        .select(*PRODUCT_LIST_COLUMNS)


def run_first_products_per_category(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return first_products_per_category(read_table(spark, data_dir, "products"), n)


FIRST_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_category_id, product_id, product_name, product_price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category_id ORDER BY product_id) AS rn FROM products)
WHERE rn <= 2
"""


def category_price_lists(products: DataFrame) -> DataFrame:
    """Each category's products as one list ordered by price (nulls last), then id."""
    lists = ranking.sorted_groups(products, ["product_category_id"],
                                  ["product_id", "product_name", "product_price"],
                                  ["product_price", "product_id"], name="products")
    return lists.select("product_category_id", F.size("products").alias("product_count"), "products")


def run_category_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_lists(read_table(spark, data_dir, "products"))


# Sales across the shop tables -------------------------------------------------------------------


def product_departments(products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Product id with its category and department; products whose category or department is
    missing drop out. Dimension-sized: joined as broadcasts when under the size threshold."""
    return (products.select("product_id", "product_category_id")
            .join(categories.select(F.col("category_id").alias("product_category_id"),
                                    "category_department_id", "category_name"), "product_category_id")
            .join(departments.select(F.col("department_id").alias("category_department_id"), "department_name"),
                  "category_department_id")
            .select("product_id", F.col("category_department_id").alias("department_id"), "department_name",
                    "category_name"))


def denormalize_sales(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                      departments: DataFrame) -> DataFrame:
    """One wide row per distinct line whose order, product, category and department all exist."""
    dims = product_departments(products, categories, departments).select(
        F.col("product_id").alias("order_item_product_id"), "department_id", "department_name")
    dated = orders.select(F.col("order_id").alias("order_item_order_id"), "order_date", "order_status")
    sales = lines_of_orders(lines, dated).join(dims, "order_item_product_id")
    return sales.select("department_id", "department_name", "order_item_id", "order_item_order_id",
                        "order_item_product_id", "order_item_quantity", "order_item_subtotal",
                        "order_item_product_price", "order_date", "order_status")


def run_denormalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return denormalize_sales(*_shop(spark, data_dir, "shop_orders", "order_lines", "products", "categories",
                                    "departments"))


DENORMALIZE_SALES_SQL = """
SELECT d.department_id, d.department_name, l.order_item_id, l.order_item_order_id, l.order_item_product_id,
       l.order_item_quantity, l.order_item_subtotal, l.order_item_product_price, o.order_date, o.order_status
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN shop_orders o ON o.order_id = l.order_item_order_id
JOIN products p ON p.product_id = l.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
JOIN departments d ON d.department_id = c.category_department_id
"""


def department_monthly_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame,
                               categories: DataFrame, departments: DataFrame, year: int = 2014) -> DataFrame:
    """Revenue per department and order month of one year, from the base tables.

    Lines are de-duplicated, tagged with their department through the (small) product
    dimension and summed per (order, department) before meeting the year's orders.
    """
    dims = product_departments(products, categories, departments).select(
        F.col("product_id").alias("order_item_product_id"), "department_name")
    per_line = line_amounts(lines, "order_item_product_id")
    per_order = (per_line.join(dims, "order_item_product_id")
                 .groupBy("order_item_order_id", "department_name")
                 .agg(money_sum("amount").alias("amount")))
    year_orders = orders.filter(_day_range("order_date", dt.date(year, 1, 1), dt.date(year, 12, 31))) \
        .select(F.col("order_id").alias("order_item_order_id"),
                F.date_format("order_date", "yyyy-MM").alias("order_month"))
    return (per_order.join(year_orders, "order_item_order_id")
            .groupBy("department_name", "order_month").agg(money_sum("amount").alias("revenue")))


def department_monthly_revenue_from_sales(sales: DataFrame, year: int = 2014) -> DataFrame:
    """The same report from the denormalised sales table (see :func:`denormalize_sales`)."""
    return (sales.filter(_day_range("order_date", dt.date(year, 1, 1), dt.date(year, 12, 31)))
            .groupBy("department_name", F.date_format("order_date", "yyyy-MM").alias("order_month"))
            .agg(money_sum(cents("order_item_subtotal")).alias("revenue")))


def run_department_monthly_revenue(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    return department_monthly_revenue(*_shop(spark, data_dir, "shop_orders", "order_lines", "products",
                                             "categories", "departments"), year=year)


DEPARTMENT_MONTHLY_REVENUE_SQL = f"""
SELECT department_name, strftime(order_date, '%Y-%m') AS order_month,
       CAST(COALESCE(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
FROM ({DENORMALIZE_SALES_SQL}) s
WHERE year(order_date) = 2014
GROUP BY 1, 2
"""


def run_department_revenue_from_sales(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Department monthly revenue computed from the denormalised sales rows; equals the report
    built from the base tables."""
    return department_monthly_revenue_from_sales(run_denormalize_sales(spark, data_dir), year)


def orders_as_json(orders: DataFrame) -> DataFrame:
    """Each order as one JSON text, parsed back into typed columns beside it."""
    text = orders.select("order_id", F.to_json(F.struct(*orders.columns)).alias("json"))
    parsed = F.from_json("json", "order_id BIGINT, order_date TIMESTAMP_NTZ, order_customer_id BIGINT, "
                                 "order_status STRING")
    return text.select("json", parsed.alias("o")).select("json", "o.*")


def run_orders_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_as_json(read_table(spark, data_dir, "shop_orders")).drop("json")


ORDERS_JSON_TEXT_SQL = "SELECT * FROM shop_orders"


def daily_product_sets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order day, the distinct products sold as one ascending list (the nested form of
    :func:`daily_distinct_products`). A day's list is bounded by the product dimension."""
    pairs = daily_distinct_products(orders, lines).select("order_day", "order_item_product_id")
    return (pairs.groupBy("order_day")
            .agg(F.sort_array(F.collect_list("order_item_product_id")).alias("product_ids"))
            .select("order_day", F.size("product_ids").alias("product_count"), "product_ids"))


def run_daily_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = _shop(spark, data_dir, "shop_orders", "order_lines")
    return daily_product_sets(orders, lines)


DAILY_PRODUCT_SETS_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_day, CAST(COUNT(DISTINCT l.order_item_product_id) AS INTEGER) AS product_count,
       list_sort(list(DISTINCT l.order_item_product_id)) AS product_ids
FROM order_lines l JOIN shop_orders o ON l.order_item_order_id = o.order_id
GROUP BY 1
"""
