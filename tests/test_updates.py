"""Streams that correct their results: restarts, late lines and records delivered again."""

from tessera.session import fresh_dir
from tessera.streaming import feed, updates

LINE = '{ip} - - [01/Mar/2024:{time} +0000] "GET {path} HTTP/1.1" {status} 10 "-" "agent"'


def _write_lines(spark, folder, rows):
    """Made-up web log lines."""
    lines = [("log", LINE.format(ip=ip, time=time, path=path, status=status)) for ip, time, path, status in rows]
    spark.createDataFrame(lines + [("log", "junk")], "source string, line string").coalesce(1).write.mode("append").parquet(folder)


def test_traffic_counts_late_lines_after_a_restart(spark):
    folder, sink, checkpoint = fresh_dir(spark, "log"), fresh_dir(spark, "sink"), fresh_dir(spark, "checkpoint")

    def run():
        lines = feed.read_feed_files(spark, folder, schema="source string, line string")
        feed.drain_batches(updates.department_traffic(lines), sink, checkpoint, feed.write_update_batch, mode="update")
        return sorted((r.window_start.second, r.department, r.requests) for r in updates.current_traffic(spark, sink).collect())

    page = "/department/team%20sports/products"
    _write_lines(spark, folder, [("1.1.1.1", "10:00:19", page, 200), ("1.1.1.1", "23:00:20", page, 404), ("1.1.1.1", "10:00:19", "/department//products", 200)])
    assert run() == [(10, "team sports", 1), (20, "team sports", 1)]
    _write_lines(spark, folder, [("2.2.2.2", "10:00:10", page, 200)])
    assert run() == [(10, "team sports", 2), (20, "team sports", 1)] == run()


def test_late_checkout_takes_its_alerts_back(spark):
    folder, events, sink, checkpoint = (fresh_dir(spark, n) for n in ("log", "events", "alerts", "checkpoint"))

    def run():
        lines = feed.read_feed_files(spark, folder, schema="source string, line string")
        feed.drain_batches(updates.cart_events(lines), sink, checkpoint, updates.alert_writer(events))
        return sorted((r.ip, r.product) for r in updates.current_alerts(spark, sink).collect())

    _write_lines(spark, folder, [("1.1.1.1", "10:10:00", "/add_to_cart/5", 200), ("1.1.1.1", "10:10:00", "/add_to_cart/5", 200),
                                 ("1.1.1.1", "10:50:00", "/add_to_cart/6", 200), ("2.2.2.2", "10:00:00", "/add_to_cart/07", 200),
                                 ("2.2.2.2", "10:30:01", "/checkout", 200), ("3.3.3.3", "10:00:00", "/add_to_cart/1", 404)])
    assert run() == [("1.1.1.1", "5"), ("1.1.1.1", "6"), ("2.2.2.2", "07")]
    _write_lines(spark, folder, [("1.1.1.1", "10:40:00", "/checkout", 200), ("2.2.2.2", "10:00:00", "/checkout", 503)])
    assert run() == [("1.1.1.1", "6"), ("2.2.2.2", "07")]
    _write_lines(spark, folder, [("1.1.1.1", "10:50:00", "/checkout", 200)])
    assert run() == [("2.2.2.2", "07")]


def test_records_are_landed_once(spark):
    sink = fresh_dir(spark, "queue")

    def batch(*rows):
        return spark.createDataFrame([(t, p, o, None, None) for t, p, o in rows], updates.QUEUE_SCHEMA)

    first = batch(("a", 0, 5), ("a", 0, 5), ("a", 0, 9), ("b", 0, 5))
    updates.land_records(first, 0, sink)
    updates.land_records(first, 0, sink)
    updates.land_records(batch(("a", 0, 5), ("a", 0, 7), ("a", 1, 5)), 1, sink)
    updates.land_records(batch(), 2, sink)
    got = sorted(tuple(r) for r in updates.landed_ranges(spark.read.parquet(sink)).collect())
    assert got == [("a", 0, 3, 5, 9, 2), ("a", 1, 1, 5, 5, 0), ("b", 0, 1, 5, 5, 0)]
