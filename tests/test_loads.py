"""Runs that were stopped, repeated file loads, raw lines, and imports from a database's catalogue."""

import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators.quarantine import read_good, read_rejected
from tessera.plans import market, warehouse
from tessera.session import fresh_dir, unique_name
from tessera.sources import files, loads
from tessera.sources.runs import StoredRun

ORDERS = "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string"


def test_stopped_run_continues_with_the_unfinished_step(spark):
    root, written = fresh_dir(spark, "run"), []

    def write(path):
        written.append(path)
        spark.range(3).write.parquet(path)
        if len(written) == 2:
            raise RuntimeError("stopped after writing, before the step is recorded")

    with pytest.raises(RuntimeError):
        run = StoredRun(spark, root)
        run.step("one", write)
        run.step("two", write)
    again = StoredRun(spark, root)
    assert again.step("one", write) == written[0]
    assert again.step("two", write) == written[2] != written[1]
    assert len(written) == 3 and spark.read.parquet(written[2]).count() == 3


def test_each_file_is_appended_once(spark):
    existing = spark.createDataFrame([(1, "old")], "k long, v string")
    table, folder, ledger = unique_name("appended"), fresh_dir(spark, "files"), fresh_dir(spark, "ledger")
    loads.create_loaded_table(existing, table, fresh_dir(spark, "appended"))
    values = [(2, None), (3, ""), (4, 'a|b "c" \\'), (5, "two\nlines"), (6, "\\"), (7, " x ")]
    files.write_delimited(spark.createDataFrame(values, existing.schema), folder + "/a", sep="|")

    def read(paths):
        return files.read_delimited(spark, list(paths), existing.schema, sep="|", multiline=True)

    assert loads.append_new_files(spark, table, folder, read, ledger) == 1
    assert loads.append_new_files(spark, table, folder, read, ledger) == 0
    files.write_delimited(spark.createDataFrame([(8, "new")], existing.schema), folder + "/b", sep="|")

    def failing(paths):
        raise RuntimeError("stopped before the rows are written")

    with pytest.raises(RuntimeError):
        loads.append_new_files(spark, table, folder, failing, ledger)
    assert loads.append_new_files(spark, table, folder, read, ledger) == 1
    got = sorted(tuple(r) for r in spark.table(table).select("k", "v").collect())
    assert got == [(1, "old"), *values, (8, "new")]
    assert len(loads.files_in(spark, folder)) >= 2


def test_order_files_add_and_replace(spark):
    old = spark.createDataFrame([(1, "2013-05-01", 7, "CLOSED")], "order_id long, t string, order_customer_id long, order_status string")
    old = old.select("order_id", F.col("t").cast("timestamp_ntz").alias("order_date"), "order_customer_id", "order_status")
    folder = fresh_dir(spark, "order_files")
    files.write_delimited(old.withColumn("order_id", F.lit(2).cast("long")), folder, sep="|")
    got = warehouse.load_order_files(spark, old, folder, fresh_dir(spark, "tables"))
    assert sorted((r.load_mode, r.order_id) for r in got.collect()) == [("append", 1), ("append", 2), ("replace", 2)]


def test_lines_that_do_not_fit_are_rejected_unchanged(spark):
    """Made-up quote and company lines."""
    good = ["AAAAA,3-Jan-2013,1.5,2,1,,100", "BBBBB,03-Jan-2013,,,,,"]
    bad = ["AAAAA,32-Jan-2013,1,2,1,1,100", "AAAAA,3-Jan-2013,1,2,1,1", "AAAAA,3-Jan-2013,x,2,1,1,100", "", "AAAAA,3-Jan-2013,1,2,1,1,100,",
           "AAAAA,3-Jan-2013,1,2,1,NaN,5", "AAAAA,3-Jan-2013,1,2,1,1,1.5"]
    firms = ["AAAAA|First, Inc.|1.25||n/a|n/a|Tech|Chips|url", "AAAAA|too|few", "CCCCC|Bad|price||a|b|c|d|e"]
    lines = [spark.createDataFrame([(x,) for x in part], "line string") for part in (good + bad, firms)]
    root = fresh_dir(spark, "market")
    stored = market.stock_market_refresh(spark, *lines, root)
    quotes = read_good(spark, stored["quotes"], list(market.QUOTE_TYPES)).collect()
    assert sorted((q.stockticker, q.openprice, q.volume) for q in quotes) == [("AAAAA", 1.5, 100), ("BBBBB", None, None)]
    assert sorted(r.line for r in read_rejected(spark, stored["quotes"], ["line"]).collect()) == sorted(bad)
    assert read_rejected(spark, stored["companies"], ["line"]).count() == 2
    assert [tuple(r) for r in spark.read.parquet(stored["report"]).collect()] == [("Tech", "First, Inc.", "2013-01", 100)]
    assert market.stock_market_refresh(spark, *lines, root) == stored
