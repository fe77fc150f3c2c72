"""Orders and customers in full: summaries and line details that keep unmatched rows, products bought
together, product names per category, sales with subtotals, customer scores and the customer dimension with
its history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import cents, money_sum
from tessera.operators.history import validity_intervals
from tessera.operators.ranking import count_smaller, top_n_per_group
from tessera.plans import retail
from tessera.session import fresh_dir, shared_root, unique_name
from tessera.sources import warehouse as wh
from tessera.tables import read_table

#: Products of one order that a task pairs with all others of that order.
PAIRED_PRODUCTS = 64
#: Order lines that a task adds up at once, about; this bounds its memory.
LINES_PER_TASK = 250_000


def order_summary(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with its customer's name, number of lines and total; lines are added up before the join."""
    once = lines.dropDuplicates(["order_item_order_id", "order_item_id"])
    totals = once.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("line_count"), money_sum(cents("order_item_subtotal")).alias("order_total"))
    names = customers.select(F.col("customer_id").alias("order_customer_id"), "customer_fname", "customer_lname")
    return (orders.join(totals, "order_id", "left").join(names, "order_customer_id", "left")
            .select("order_id", F.to_date("order_date").alias("order_day"), "order_status", "customer_fname", "customer_lname",
                    F.coalesce("line_count", F.lit(0)).alias("line_count"),
                    F.coalesce("order_total", cents(F.lit(0))).alias("order_total")))


def run_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_summary(*[read_table(spark, data_dir, t) for t in ("shop_orders", "customers", "order_lines")])


ORDER_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT order_item_order_id, COUNT(*) AS n, SUM(CAST(order_item_subtotal AS DECIMAL(18, 2))) AS total FROM l GROUP BY 1)
SELECT o.order_id, CAST(o.order_date AS DATE) AS order_day, o.order_status, c.customer_fname, c.customer_lname,
       COALESCE(t.n, 0) AS line_count, CAST(COALESCE(t.total, 0) AS DECIMAL(18, 2)) AS order_total
FROM shop_orders o LEFT JOIN t ON t.order_item_order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.order_customer_id
"""


def order_line_details(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, with what is known of its order and product."""
    days = orders.select(F.col("order_id").alias("order_item_order_id"), F.lit(True).alias("found"),
                         F.to_date("order_date").alias("order_day"), "order_status")
    named = products.select(F.col("product_id").alias("order_item_product_id"), "product_name", "product_price")
    return (lines.dropDuplicates(["order_item_order_id", "order_item_id"]).join(days, "order_item_order_id", "left")
            .join(named, "order_item_product_id", "left")
            .select("order_item_id", "order_item_order_id", F.coalesce("found", F.lit(False)).alias("order_found"), "order_day",
                    "order_status", "order_item_product_id", "product_name", "product_price", "order_item_quantity",
                    "order_item_subtotal"))


def run_order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_line_details(*[read_table(spark, data_dir, t) for t in ("order_lines", "shop_orders", "products")])


ORDER_LINE_DETAILS_SQL = """
SELECT l.order_item_id, l.order_item_order_id, o.order_id IS NOT NULL AS order_found, CAST(o.order_date AS DATE) AS order_day,
       o.order_status, l.order_item_product_id, p.product_name, p.product_price, l.order_item_quantity, l.order_item_subtotal
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN shop_orders o ON o.order_id = l.order_item_order_id
LEFT JOIN products p ON p.product_id = l.order_item_product_id
"""


def also_bought_products(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per product, the n products that share the most orders with it.

    An order's products are dealt into small groups, and each group is paired with the whole order in a task
    of its own, so that an order of many products isn't paired in a single one. Pairs are counted where they
    arise and in one direction.
    """
    held = lines.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")).distinct()
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).filter("products > 1")
    sized = held.join(sizes, "order_id").withColumn("groups", F.ceil(F.col("products") / PAIRED_PRODUCTS).cast("int"))
    dealt = sized.select("order_id", "product_id", F.pmod(F.hash("product_id"), "groups").alias("group"))
    whole = sized.select("order_id", F.col("product_id").alias("other_product_id"),
                         F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    pairs = (dealt.join(whole, ["order_id", "group"]).filter(F.col("product_id") < F.col("other_product_id"))
             .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("shared_orders")))
    # Each counted pair stands for both directions; the second comes from the same row.
    both = pairs.select("shared_orders", F.inline(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))))
    top = top_n_per_group(both, ["product_id"], [F.col("shared_orders").desc(), F.col("other_product_id")], n)
    return top.select("product_id", "rank", "other_product_id", "shared_orders")


def run_also_bought_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return also_bought_products(read_table(spark, data_dir, "order_lines"), n)


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH h AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_lines),
c AS (SELECT a.p AS product_id, b.p AS other_product_id, COUNT(*) AS shared_orders FROM h a JOIN h b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, shared_orders FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, other_product_id) AS rank FROM c) WHERE rank <= 3
"""


def category_distinct_products(products: DataFrame) -> DataFrame:
    """Per category, its distinct product names in code-point order; repeats go before lists are built."""
    names = products.groupBy("product_category_id").agg(F.sort_array(F.collect_set("product_name")).alias("product_names"))
    return names.select("product_category_id", "product_names")


def run_category_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_distinct_products(read_table(spark, data_dir, "products"))


CATEGORY_DISTINCT_PRODUCTS_SQL = """
SELECT product_category_id, list_sort(list(DISTINCT product_name)) AS product_names FROM products GROUP BY 1
"""

CUSTOMER_COLUMNS = ["customer_fname", "customer_lname", "customer_email", "customer_password", "customer_street",
                    "customer_city", "customer_state", "customer_zipcode"]


def customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each customer with the time it was valid: the base row first, then each change."""
    columns = ["customer_id", *CUSTOMER_COLUMNS, "update_date"]
    base = customers.withColumn("update_date", F.lit(None).cast("timestamp_ntz"))
    versions = validity_intervals(base.select(columns).unionByName(updates.select(columns)), "customer_id", "update_date")
    return versions.select("customer_id", "version", *CUSTOMER_COLUMNS, "valid_from", "valid_to", "is_current")


def run_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer dimension with its history as a table and read it back."""
    dimension = customer_history(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "customer_updates"))
    table = unique_name("customer_history")
    wh.publish_version(dimension, table, fresh_dir(spark, "customer_history"))
    return spark.table(table)


CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT *, CAST(NULL AS TIMESTAMP) AS update_date FROM customers UNION SELECT * FROM customer_updates),
n AS (SELECT *, ROW_NUMBER() OVER w AS version, LEAD(update_date) OVER w AS valid_to FROM v
      WINDOW w AS (PARTITION BY customer_id ORDER BY update_date NULLS FIRST))
SELECT customer_id, CAST(version AS INTEGER) AS version, customer_fname, customer_lname, customer_email, customer_password,
       customer_street, customer_city, customer_state, customer_zipcode, update_date AS valid_from, valid_to,
       valid_to IS NULL AS is_current FROM n
"""


SALES_LEVELS = {"product": ["department_id", "category_id", "product_id"], "category": ["department_id", "category_id"],
                "department": ["department_id"], "all": []}


def sales_totals(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Orders, units and revenue per product, category, department and overall, each by month and in total.

    Lines are added up to one row per order and product, these to one per order and category, and so on. The
    orders of a level are then its rows, and no distinct count is needed. An order has one month, so its
    months add up to the total. Lines are spread by order over as many tasks as their number asks for, so a
    task's memory doesn't grow with the table.
    """
    tasks = 1 + lines.count() // LINES_PER_TASK
    dims = (products.select("product_id", F.col("product_category_id").alias("category_id"))
            .join(categories.select("category_id", F.col("category_department_id").alias("department_id")), "category_id")
            .join(departments.select("department_id"), "department_id"))
    months = orders.select(F.col("order_id").alias("order_item_order_id"), F.date_format("order_date", "yyyy-MM").alias("order_month"))
    spread = lines.select("order_item_order_id", "order_item_id", "order_item_product_id", "order_item_quantity",
                          "order_item_subtotal").repartition(tasks, "order_item_order_id")
    sold = (retail.lines_of_orders(spread, months)
            .select("order_item_order_id", "order_month", F.col("order_item_product_id").alias("product_id"),
                    F.col("order_item_quantity").cast("long").alias("units"), cents("order_item_subtotal").alias("revenue"))
            .join(dims, "product_id").repartition(tasks, "order_item_order_id"))
    shared_root(lines.sparkSession)
    measures = [F.coalesce(F.sum("units"), F.lit(0)).alias("units"), money_sum("revenue").alias("revenue")]
    rows, reports = sold, []
    for level, keys in SALES_LEVELS.items():
        rows = rows.groupBy(*keys, "order_item_order_id", "order_month").agg(*measures).checkpoint()
        monthly = rows.groupBy(*keys, "order_month").agg(F.count(F.lit(1)).alias("order_count"), *measures)
        overall = monthly.groupBy(*keys).agg(F.sum("order_count").alias("order_count"), *measures)
        if not keys:
            # Without any sale there is no total either.
            overall = overall.filter(F.col("order_count").isNotNull())
        reports += [frame.withColumn("level", F.lit(level)) for frame in (monthly, overall)]
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    return report.select("level", "department_id", "category_id", "product_id", "order_month", "order_count", "units", "revenue")


def run_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_totals(*[read_table(spark, data_dir, t) for t in ("shop_orders", "order_lines", "products", "categories", "departments")])


SALES_TOTALS_SQL = """
WITH s AS (SELECT c.category_department_id AS department_id, c.category_id, p.product_id, strftime(o.order_date, '%Y-%m') AS order_month,
                  o.order_id, l.order_item_quantity AS q, CAST(l.order_item_subtotal AS DECIMAL(18, 2)) AS r
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o ON o.order_id = l.order_item_order_id
           JOIN products p ON p.product_id = l.order_item_product_id JOIN categories c ON c.category_id = p.product_category_id
           JOIN departments d ON d.department_id = c.category_department_id)
SELECT CASE GROUPING(department_id, category_id, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'all' END AS level,
       department_id, category_id, product_id, order_month, COUNT(DISTINCT order_id) AS order_count, CAST(COALESCE(SUM(q), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(r), 0) AS DECIMAL(18, 2)) AS revenue
FROM s GROUP BY GROUPING SETS (
  (department_id, category_id, product_id, order_month), (department_id, category_id, product_id), (department_id, category_id, order_month),
  (department_id, category_id), (department_id, order_month), (department_id), (order_month), ())
HAVING COUNT(*) > 0
"""

SCORES = {"recency_score": "last_order_day", "frequency_score": "order_count", "monetary_score": "revenue"}


def score_customers(orders: DataFrame, lines: DataFrame, best: int = 5) -> DataFrame:
    """Score every buying customer from 1 to ``best`` on last order day, number of orders and revenue.

    A score tells which share of the customers has a smaller value, so equal values have equal scores.
    """
    bought = retail.order_totals(lines).join(retail.order_days(orders), F.col("order_item_order_id") == F.col("order_id"))
    shared_root(lines.sparkSession)
    scored = bought.groupBy("order_customer_id").agg(
        F.max("order_day").alias("last_order_day"), F.count(F.lit(1)).alias("order_count"),
        money_sum("order_total").alias("revenue")).checkpoint()
    customers = scored.count()
    for score, value in SCORES.items():
        smaller = count_smaller(scored, value, "smaller")
        scored = scored.join(smaller, value).withColumn(score, (1 + F.floor(F.col("smaller") * best / F.lit(customers))).cast("int")).drop("smaller")
    return scored.select("order_customer_id", "last_order_day", "order_count", "revenue", *SCORES)


def run_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_customers(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"))


SCORE_CUSTOMERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT o.order_customer_id, MAX(CAST(o.order_date AS DATE)) AS last_order_day, COUNT(DISTINCT o.order_id) AS order_count,
             CAST(COALESCE(SUM(CAST(l.order_item_subtotal AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS revenue
      FROM l JOIN shop_orders o ON o.order_id = l.order_item_order_id GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_day) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""
