"""Web server log reports: parsing raw lines, traffic per hour and product page activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.weblog import with_access_fields
from tessera.operators.quarantine import read_good, read_rejected, register_split, write_split
from tessera.session import fresh_dir, unique_name
from tessera.tables import read_table

REQUEST_COLUMNS = ["source", "ip", "request_time", "method", "path", "path_decoded", "status", "bytes", "agent"]
RAW_COLUMNS = ["source", "line"]


def _with_parsed(log: DataFrame) -> DataFrame:
    f = F.col("__request")
    parsed = F.when(f.isNotNull(), F.struct(F.col("source"), *[f[c].alias(c) for c in REQUEST_COLUMNS[1:]]))
    return with_access_fields(log, "line", "__request").withColumn("__parsed", parsed)


def requests(log: DataFrame) -> DataFrame:
    """Typed request rows of the lines that fit the log format (repeated lines kept).

    For several reports over the same log, parse once with :func:`parse_access_log` and read the
    stored table instead: a filter placed on these columns is pushed below the parse and repeats it.
    """
    return _with_parsed(log).filter(F.col("__parsed").isNotNull()).select("__parsed.*")


def parse_access_log(log: DataFrame, path: str) -> str:
    """Write typed requests and the unparsable lines (unchanged) in one pass; returns the folder."""
    return write_split(_with_parsed(log), F.col("__parsed"), RAW_COLUMNS, path)


def stored_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_good(spark, path, REQUEST_COLUMNS)


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_rejected(spark, path, RAW_COLUMNS)


def run_parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log into a request table and a reject table (two views over one written dataset)."""
    path = parse_access_log(read_table(spark, data_dir, "access_log"), fresh_dir(spark, "access_log"))
    requests_table, rejects_table = unique_name("requests"), unique_name("request_rejects")
    register_split(spark, path, requests_table, rejects_table, REQUEST_COLUMNS, RAW_COLUMNS)
    return spark.table(requests_table)


_LINE_RE = (r'^(\S+) - - \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] '
            r'"(\S+) (\S+) HTTP/1\.1" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "(.*)"$')

PARSE_ACCESS_LOG_SQL = f"""
WITH g AS (
  SELECT source, regexp_extract(line, '{_LINE_RE}',
           ['ip', 'ts', 'sign', 'oh', 'om', 'method', 'path', 'status', 'bytes', 'ref', 'agent']) AS m
  FROM access_log WHERE regexp_matches(line, '{_LINE_RE}')),
t AS (SELECT source, m, try_strptime(m.ts, '%d/%b/%Y:%H:%M:%S') AS local_time FROM g)
SELECT source, m.ip AS ip,
       local_time - (CASE WHEN m.sign = '-' THEN -1 ELSE 1 END)
                    * (CAST(m.oh AS INTEGER) * 60 + CAST(m.om AS INTEGER)) * INTERVAL 1 MINUTE AS request_time,
       m.method AS method, m.path AS path, url_decode(replace(m.path, '+', '%2B')) AS path_decoded,
       CAST(m.status AS INTEGER) AS status, TRY_CAST(m.bytes AS BIGINT) AS bytes,
       m.agent AS agent
FROM t WHERE local_time IS NOT NULL
"""


def _parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log once into a stored request table and read it back for reporting."""
    path = parse_access_log(read_table(spark, data_dir, "access_log"), fresh_dir(spark, "access_log"))
    return stored_requests(spark, path)


def access_status_per_hour(r: DataFrame) -> DataFrame:
    """Requests and bytes served per UTC hour and status, from the typed request table."""
    return (r.groupBy(F.date_trunc("hour", "request_time").cast("timestamp_ntz").alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_sent")))


def run_access_status_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_status_per_hour(_parsed_once(spark, data_dir))


ACCESS_STATUS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', request_time) AS hour, status, COUNT(*) AS requests,
       CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS bytes_sent
FROM ({PARSE_ACCESS_LOG_SQL}) r GROUP BY 1, 2
"""

PRODUCT_PATH = r"^/(product|add_to_cart)/([0-9]+)$"


def product_page_views(requests_table: DataFrame, products: DataFrame) -> DataFrame:
    """Views and add-to-cart requests (status 200) per product id, with the product's name.

    Counts are aggregated first; the product names are joined to the (small) result.
    """
    r = requests_table.filter(F.col("status") == 200)
    hits = r.select(F.regexp_extract("path_decoded", PRODUCT_PATH, 1).alias("kind"),
                    F.regexp_extract("path_decoded", PRODUCT_PATH, 2).try_cast("int").alias("product_id")) \
        .filter(F.col("kind") != "")
    counts = hits.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(F.col("kind") == "product").alias("views"),
        F.count_if(F.col("kind") == "add_to_cart").alias("adds"))
    names = products.select("product_id", "product_name")
    return counts.join(names, "product_id", "left").select("product_id", "product_name", "views", "adds")


def run_product_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_page_views(_parsed_once(spark, data_dir), read_table(spark, data_dir, "products"))


PRODUCT_PAGE_VIEWS_SQL = f"""
WITH h AS (SELECT regexp_extract(path_decoded, '{PRODUCT_PATH}', 1) AS kind,
                  TRY_CAST(regexp_extract(path_decoded, '{PRODUCT_PATH}', 2) AS INTEGER) AS product_id
           FROM ({PARSE_ACCESS_LOG_SQL}) r
           WHERE status = 200 AND regexp_matches(path_decoded, '{PRODUCT_PATH}'))
SELECT h.product_id, p.product_name, COUNT(*) FILTER (WHERE kind = 'product') AS views,
       COUNT(*) FILTER (WHERE kind = 'add_to_cart') AS adds
FROM h LEFT JOIN products p ON p.product_id = h.product_id
WHERE h.product_id IS NOT NULL
GROUP BY 1, 2
"""


def web_sessions(r: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per ip: requests that follow each other within the gap, and how far each visit got.

    Requests in one time slot as long as the gap always belong together. They are added up first, already in
    the reading tasks, so even a very busy visitor has only one row per slot when visits are put together.
    """
    ok = F.col("status") == 200

    def hits(pattern: str) -> Column:
        return F.count_if(ok & F.col("path_decoded").rlike(pattern))

    seconds = F.unix_timestamp(F.col("request_time").cast("timestamp"))
    counts = {"requests": F.count(F.lit(1)), "product_views": hits(r"\A/product/[0-9]+\z"),
              "cart_adds": hits(r"\A/add_to_cart/[0-9]+\z"), "checkouts": hits(r"\A/checkout\z")}
    slots = (r.groupBy("ip", F.floor(seconds / gap_seconds).alias("slot"))
             .agg(F.min("request_time").alias("visit_start"), F.max("request_time").alias("visit_end"),
                  *[count.alias(name) for name, count in counts.items()]))
    in_order = Window.partitionBy("ip").orderBy("slot")
    limit = F.timestamp_add("SECOND", F.lit(gap_seconds), F.lag("visit_end").over(in_order))
    begins = F.coalesce(F.col("visit_start") > limit, F.lit(True)).cast("int")
    visits = slots.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order))
    return (visits.groupBy("ip", "visit").agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                                              *[F.sum(name).alias(name) for name in counts]).drop("visit"))


def run_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_sessions(_parsed_once(spark, data_dir))


WEB_SESSIONS_SQL = f"""
WITH r AS (SELECT *, LAG(request_time) OVER (PARTITION BY ip ORDER BY request_time) AS previous FROM ({PARSE_ACCESS_LOG_SQL}) p),
v AS (SELECT *, SUM(CASE WHEN previous IS NULL OR request_time > previous + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY ip ORDER BY request_time RANGE UNBOUNDED PRECEDING) AS visit FROM r)
SELECT ip, MIN(request_time) AS visit_start, MAX(request_time) AS visit_end, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status = 200 AND regexp_full_match(path_decoded, '/product/[0-9]+')) AS product_views,
       COUNT(*) FILTER (WHERE status = 200 AND regexp_full_match(path_decoded, '/add_to_cart/[0-9]+')) AS cart_adds,
       COUNT(*) FILTER (WHERE status = 200 AND path_decoded = '/checkout') AS checkouts
FROM v GROUP BY ip, visit
"""
