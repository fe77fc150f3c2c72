"""Streams whose results may change at any time: landed rows and results written as updates per batch.

Each micro-batch writes under ``batch=<id>`` and replaces what an interrupted attempt of the same batch left
there. A query restarted from its checkpoint therefore neither loses nor doubles anything, and there is no
lateness limit: the newest batch of a key holds its current result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.weblog import requests
from tessera.sources.runs import read_if_present
from tessera.streaming.feed import write_update_batch

QUEUE_SCHEMA = "topic string, partition long, offset long, value string, timestamp timestamp_ntz"
QUEUE_KEY = ["topic", "partition", "offset"]
TRAFFIC_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, department string, requests long, batch long"
EVENT_SCHEMA = "ip string, time timestamp_ntz, product string"
ALERT_SCHEMA = "ip string, cart_time timestamp_ntz, product string"


def newest(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of all updates, the rows that each key's newest batch wrote for it."""
    last = updates.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return updates.join(last, [*keys, "batch"]).drop("batch")


# Requests per shop department -----------------------------------------------------------------------

DEPARTMENT_PATH = r"\A/department/([^/]+)/products\z"


def department_traffic(lines: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Requests for department pages per window of the web log stream (update mode).

    Windows never close, so every request counts, however late its line comes. The state is one number per
    window and department.
    """
    hits = requests(lines).select(F.col("request_time").cast("timestamp").alias("ts"),
                                  F.regexp_extract("path_decoded", DEPARTMENT_PATH, 1).alias("department"))
    counts = hits.filter("department <> ''").groupBy(F.window("ts", size).alias("window"), "department").agg(
        F.count(F.lit(1)).alias("requests"))
    return counts.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("window.end").cast("timestamp_ntz").alias("window_end"), "department", "requests")


def current_traffic(spark: SparkSession, sink: str) -> DataFrame:
    return newest(read_if_present(spark, sink, TRAFFIC_SCHEMA), ["window_start", "window_end", "department"])


# Message-queue records, each once ---------------------------------------------------------------------


def land_records(batch: DataFrame, batch_id: int, sink: str) -> None:
    """foreachBatch handler: store the records that no earlier batch has stored.

    Of the stored table only offsets in the batch's own range are looked at, which file statistics select, so
    the cost of a batch doesn't grow with the table, nor does any state.
    """
    spark = batch.sparkSession
    ends = batch.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if ends["low"] is None:
        return
    stored = (read_if_present(spark, sink, f"{QUEUE_SCHEMA}, batch long")
              .filter(F.col("offset").between(ends["low"], ends["high"]) & (F.col("batch") != batch_id)).select(QUEUE_KEY))
    write_update_batch(batch.dropDuplicates(QUEUE_KEY).join(stored, QUEUE_KEY, "left_anti"), batch_id, sink)


def landed_ranges(records: DataFrame) -> DataFrame:
    """Per topic and partition: records stored, first and last offset, and how many offsets between them are missing."""
    span = F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        span.alias("missing_offsets"))


# Carts without a checkout -----------------------------------------------------------------------------


def cart_events(lines: DataFrame) -> DataFrame:
    """Successful cart requests, with their product, and checkouts, without one."""
    product = F.regexp_extract("path_decoded", r"\A/add_to_cart/([0-9]+)\z", 1)
    return (requests(lines).filter(F.col("status") == 200)
            .select("ip", F.col("request_time").alias("time"), F.when(product != "", product).alias("product"), "path_decoded")
            .filter(F.col("product").isNotNull() | (F.col("path_decoded") == "/checkout")).drop("path_decoded"))


def abandoned_carts(events: DataFrame, wait_seconds: int = 1800) -> DataFrame:
    """Cart requests without a checkout of the same visitor up to ``wait_seconds`` later.

    Both kinds of events are first reduced to one per visitor, second and product. Checkouts are then matched
    within time slots as long as the wait, so that a busy visitor's carts don't meet all their checkouts.
    """
    def slot(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time.cast("timestamp")) / wait_seconds)

    carts = events.filter(F.col("product").isNotNull()).select("ip", F.col("time").alias("cart_time"), "product").distinct()
    paid = events.filter(F.col("product").isNull()).groupBy("ip", slot(F.col("time")).alias("slot")).agg(
        F.sort_array(F.collect_set("time")).alias("times"))
    # The first checkout at or after a cart request lies in its slot or the next one, or comes too late.
    asked = carts.select("*", F.explode(F.array(slot(F.col("cart_time")), slot(F.col("cart_time")) + 1)).alias("slot"))
    limit = F.timestamp_add("SECOND", F.lit(wait_seconds), F.col("cart_time"))
    in_time = F.exists("times", lambda t: (t >= F.col("cart_time")) & (t <= limit))
    return (asked.join(paid, ["ip", "slot"], "left").groupBy("ip", "cart_time", "product")
            .agg(F.max(F.coalesce(in_time, F.lit(False))).alias("paid")).filter(~F.col("paid")).drop("paid"))


def alert_writer(events_path: str, wait_seconds: int = 1800) -> Callable[[DataFrame, int, str], None]:
    """foreachBatch handler: keep the batch's events, and write anew the alerts of every visitor in it.

    A visitor whose alerts are all gone gets a row without a cart time, so a late checkout takes alerts back.
    """
    def handle(batch: DataFrame, batch_id: int, sink: str) -> None:
        write_update_batch(batch, batch_id, events_path)
        events = read_if_present(batch.sparkSession, events_path, f"{EVENT_SCHEMA}, batch long").filter(F.col("batch") <= batch_id)
        visitors = events.filter(F.col("batch") == batch_id).select("ip").distinct()
        alerts = abandoned_carts(events.join(visitors, "ip", "left_semi"), wait_seconds)
        write_update_batch(visitors.join(alerts, "ip", "left").select("ip", "cart_time", "product"), batch_id, sink)
    return handle


def current_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return newest(read_if_present(spark, sink, f"{ALERT_SCHEMA}, batch long"), ["ip"]).filter(F.col("cart_time").isNotNull())
