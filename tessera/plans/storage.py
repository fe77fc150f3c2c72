"""Copies and round trips through storage formats: delimited text, JSON lines, sequence files,
ORC, compressed text, range-sorted files and month folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_millis, from_epoch_millis
from tessera.functions.nulls import normalize_tokens
from tessera.operators import ranking
from tessera.operators.quarantine import read_good, read_rejected, write_split
from tessera.plans import stocks
from tessera.session import fresh_dir, has_hive_catalog, unique_name
from tessera.sources import files
from tessera.tables import read_table

PRODUCT_SCHEMA = ("product_id INT, product_category_id INT, product_name STRING, product_description STRING, "
                  "product_price FLOAT, product_image STRING")
QUOTE_SCHEMA = ("stockticker STRING, transactiondate STRING, openprice FLOAT, highprice FLOAT, lowprice FLOAT, "
                "closeprice FLOAT, volume BIGINT")
CUSTOMER_COLUMNS = ["customer_id", "customer_fname", "customer_lname", "customer_email", "customer_password",
                    "customer_street", "customer_city", "customer_state", "customer_zipcode"]


def pipe_delimited_roundtrip(spark: SparkSession, products: DataFrame, path: str) -> DataFrame:
    """Write products as pipe-separated lines and read them back with the product schema."""
    files.write_delimited(products, path, sep="|")
    return files.read_delimited(spark, path, PRODUCT_SCHEMA, sep="|", multiline=True)


def run_pipe_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipe_delimited_roundtrip(spark, read_table(spark, data_dir, "products"), fresh_dir(spark, "products_pipe"))


ALL_PRODUCTS_SQL = "SELECT * FROM products"


def json_roundtrip(spark: SparkSession, customers: DataFrame, path: str) -> DataFrame:
    """Write customers as JSON lines and read them back with an inferred schema."""
    files.write_json(customers, path)
    back = files.read_json_inferred(spark, path, CUSTOMER_COLUMNS)
    return back.select(F.col("customer_id").cast("bigint"), *CUSTOMER_COLUMNS[1:])


def run_json_customer_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_roundtrip(spark, read_table(spark, data_dir, "customers"), fresh_dir(spark, "customers_json"))


ALL_CUSTOMERS_SQL = "SELECT * FROM customers"


def order_records(orders: DataFrame) -> DataFrame:
    """Orders as (key, value) records: the id, and the order's fields joined by commas."""
    value = F.concat_ws(",", F.col("order_id").cast("string"),
                        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss"),
                        F.col("order_customer_id").cast("string"), F.coalesce("order_status", F.lit("")))
    return orders.select(F.col("order_id").alias("key"), value.alias("value"))


def sequencefile_copy(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    files.write_sequence(order_records(orders), path, "key", "value")
    return files.read_sequence(spark, path)


def run_sequencefile_order_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequencefile_copy(spark, read_table(spark, data_dir, "shop_orders"), fresh_dir(spark, "orders_seq"))


SEQUENCEFILE_ORDER_COPY_SQL = """
SELECT order_id AS key, concat_ws(',', CAST(order_id AS VARCHAR), strftime(order_date, '%Y-%m-%d %H:%M:%S'),
       CAST(order_customer_id AS VARCHAR), COALESCE(order_status, '')) AS value
FROM shop_orders
"""


def columnar_copy_counts(spark: SparkSession, orders: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Copy orders and lines to ORC and count the copies with SQL."""
    files.write_columnar(orders, f"{root}/shop_orders", "orc")
    files.write_columnar(lines, f"{root}/order_lines", "orc")
    return spark.sql(f"""
        SELECT 'shop_orders' AS table_name, COUNT(*) AS row_count, CAST(0 AS BIGINT) AS null_subtotals
        FROM orc.`{root}/shop_orders`
        UNION ALL
        SELECT 'order_lines', COUNT(*), COUNT_IF(order_item_subtotal IS NULL) FROM orc.`{root}/order_lines`""")


def run_columnar_order_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    return columnar_copy_counts(spark, read_table(spark, data_dir, "shop_orders"),
                                read_table(spark, data_dir, "order_lines"), fresh_dir(spark, "orc_copy"))


COLUMNAR_ORDER_COPY_SQL = """
SELECT 'shop_orders' AS table_name, COUNT(*) AS row_count, CAST(0 AS BIGINT) AS null_subtotals FROM shop_orders
UNION ALL
SELECT 'order_lines', COUNT(*), COUNT(*) FILTER (WHERE order_item_subtotal IS NULL) FROM order_lines
"""


def compressed_quote_copy(spark: SparkSession, raw: DataFrame, path: str, codec: str = "gzip") -> DataFrame:
    """Rewrite raw quotes as compressed comma-separated text and read the copy back typed."""
    files.compressed_copy(raw, path, codec)
    return files.read_delimited(spark, path, QUOTE_SCHEMA)


def run_compressed_quote_copy(spark: SparkSession, data_dir: str, codec: str = "gzip") -> DataFrame:
    return compressed_quote_copy(spark, read_table(spark, data_dir, "stock_quotes"),
                                 fresh_dir(spark, "quotes_compressed"), codec)


ALL_QUOTES_SQL = "SELECT * FROM stock_quotes"


def range_sorted_volume_files(spark: SparkSession, raw: DataFrame, path: str, n: int = 6) -> DataFrame:
    """Write monthly average volumes as n files with non-overlapping, sorted key ranges, then read
    them back in file-name order, numbering rows 1..N."""
    keys = ["stockticker", "trade_month"]
    laid_out = ranking.range_sort(stocks.avg_monthly_volume(raw), keys, n)
    laid_out.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    ordered = ranking.global_sort(back, [F.col("__file"), F.col("__row")], position_col="position")
    return ordered.select("position", "stockticker", "trade_month", "avg_volume", "row_count")


def run_range_sorted_volume_files(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return range_sorted_volume_files(spark, read_table(spark, data_dir, "stock_quotes"),
                                     fresh_dir(spark, "volume_ranges"), n)


RANGE_SORTED_VOLUME_FILES_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY stockticker, trade_month) AS position, * FROM ({stocks.AVG_MONTHLY_VOLUME_SQL}) a
"""


def store_quotes_by_month(typed: DataFrame, root: str) -> None:
    """Store typed quotes one folder per trade month (``trade_month=yyyy-MM``)."""
    (typed.withColumn("trade_month", F.date_format("trade_date", "yyyy-MM"))
     .repartitionByRange("trade_month", "stockticker")
     .write.mode("errorifexists").partitionBy("trade_month").parquet(root))


def monthly_folder_scan(spark: SparkSession, root: str, pattern: str = "2013-0[1-3]") -> DataFrame:
    """Rows of the month folders matching ``pattern`` only, with the folder's month."""
    schema = ("stockticker STRING, trade_date DATE, openprice FLOAT, highprice FLOAT, lowprice FLOAT, "
              "closeprice FLOAT, volume BIGINT")
    df = files.scan_folders(spark, root, f"trade_month={pattern}", schema, folder_col="source_folder")
    return df.select(*stocks.TYPED_COLUMNS,
                     F.regexp_extract("source_folder", r"trade_month=(.*)$", 1).alias("source_month"))


def run_monthly_folder_scan(spark: SparkSession, data_dir: str, pattern: str = "2013-0[1-3]") -> DataFrame:
    root = fresh_dir(spark, "quotes_by_month")
    loaded = stocks.load_stock_quotes(read_table(spark, data_dir, "stock_quotes"), fresh_dir(spark, "stock_quotes"))
    store_quotes_by_month(stocks.stored_quotes(spark, loaded), root)
    return monthly_folder_scan(spark, root, pattern)


MONTHLY_FOLDER_SCAN_SQL = f"""
SELECT *, strftime(trade_date, '%Y-%m') AS source_month FROM ({stocks.LOAD_STOCK_QUOTES_SQL}) q
WHERE strftime(trade_date, '%Y-%m') IN ('2013-01', '2013-02', '2013-03')
"""


def run_normalize_company_tokens(spark: SparkSession, data_dir: str, token: str = "n/a") -> DataFrame:
    """Companies with the missing-value token in text columns turned into nulls."""
    return normalize_tokens(read_table(spark, data_dir, "companies"), token)


NORMALIZE_COMPANY_TOKENS_SQL = """
SELECT NULLIF(symbol, 'n/a') AS symbol, NULLIF(name, 'n/a') AS name, lastsale, marketcap,
       NULLIF(adrtso, 'n/a') AS adrtso, NULLIF(ipoyear, 'n/a') AS ipoyear, NULLIF(sector, 'n/a') AS sector,
       NULLIF(industry, 'n/a') AS industry, NULLIF(summaryquote, 'n/a') AS summaryquote
FROM companies
"""


INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PRODUCT_FIELDS = ["product_id", "product_category_id", "product_name", "product_description", "product_price",
                  "product_image"]


def product_line_fields() -> F.Column:
    """Typed product fields of an unquoted comma-separated ``line``, or null when the line does not
    split into exactly six fields, the ids are not integers or the price is neither empty nor a
    number. Double quotes are ordinary characters."""
    parts = F.split(F.col("line"), ",", -1)
    ident, category, price = parts.getItem(0), parts.getItem(1), parts.getItem(4)
    ok = ((F.size(parts) == 6) & ident.rlike(INTEGER_TEXT) & category.rlike(INTEGER_TEXT)
          & ident.try_cast("int").isNotNull() & category.try_cast("int").isNotNull()
          & ((price == "") | price.rlike(NUMBER_TEXT)))
    fields = F.struct(ident.try_cast("int").alias("product_id"), category.try_cast("int").alias("product_category_id"),
                      parts.getItem(2).alias("product_name"), parts.getItem(3).alias("product_description"),
                      F.when(price != "", price.try_cast("float")).alias("product_price"),
                      parts.getItem(5).alias("product_image"))
    return F.when(ok, fields)


def quarantine_product_lines(lines: DataFrame, path: str) -> str:
    """Parse product lines, writing parsed rows and rejected lines (unchanged) in one pass."""
    return write_split(lines, product_line_fields(), ["line"], path)


def parsed_products(spark: SparkSession, path: str) -> DataFrame:
    return read_good(spark, path, PRODUCT_FIELDS)


def rejected_product_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_rejected(spark, path, ["line"])


# Avro table with an external schema ---------------------------------------------------------------

ORDERS_AVRO_SCHEMA = """{
  "type": "record", "name": "orders", "namespace": "shop",
  "fields": [
    {"name": "order_id", "type": ["null", "long"], "default": null},
    {"name": "order_date", "type": ["null", "long"], "default": null},
    {"name": "order_customer_id", "type": ["null", "long"], "default": null},
    {"name": "order_status", "type": ["null", "string"], "default": null}
  ]
}"""


def write_schema_file(spark: SparkSession, folder: str, text: str) -> str:
    """Write ``text`` as a single file in ``folder`` and return that file's path."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(folder)
    return spark.read.text(folder).select(F.col("_metadata.file_path")).first()[0]


def orders_avro_by_month(spark: SparkSession, orders: DataFrame, table: str, root: str) -> DataFrame:
    """Store orders in an Avro table whose record schema comes from a schema file, dates as epoch
    milliseconds, partitioned by order month (yyyy-MM); returns the stored rows read back.

    Avro tables are Hive tables, so the session needs Hive support.
    """
    if not has_hive_catalog(spark):
        raise RuntimeError("Avro tables need a session built with Hive support (enableHiveSupport())")
    schema_file = write_schema_file(spark, f"{root}/schema", ORDERS_AVRO_SCHEMA)
    spark.sql(f"CREATE TABLE {table} PARTITIONED BY (order_month STRING) STORED AS AVRO "
              f"LOCATION '{root}/data' TBLPROPERTIES ('avro.schema.url' = '{schema_file}')")
    rows = orders.select("order_id", epoch_millis("order_date").alias("order_date"), "order_customer_id",
                         "order_status", F.date_format("order_date", "yyyy-MM").alias("order_month"))
    view = f"orders_for_{table}"
    rows.createOrReplaceTempView(view)
    spark.conf.set("hive.exec.dynamic.partition.mode", "nonstrict")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (order_month) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    stored = spark.table(table)
    return stored.select("order_id", F.col("order_date").alias("order_date_ms"), "order_customer_id",
                         "order_status", "order_month", from_epoch_millis("order_date").alias("order_ts"))


def run_orders_avro_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    table = unique_name("orders_avro")
    return orders_avro_by_month(spark, read_table(spark, data_dir, "shop_orders"), table, fresh_dir(spark, table))


ORDERS_AVRO_BY_MONTH_SQL = """
SELECT order_id, CAST(epoch_ms(order_date) AS BIGINT) AS order_date_ms, order_customer_id, order_status,
       strftime(order_date, '%Y-%m') AS order_month, order_date AS order_ts
FROM shop_orders
"""
