"""Nightly loads: late orders, untouched months and nights that were stopped."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import nightly
from tessera.session import fresh_dir, unique_name
from tessera.sources import warehouse as wh
from tests.oracle import assert_same


def test_matches_sql(spark, data_dir):
    assert_same(nightly.run_nightly_warehouse_load(spark, data_dir), nightly.NIGHTLY_WAREHOUSE_LOAD_SQL, data_dir)


def shop(spark, orders):
    """Made-up orders ``(id, month, subtotal)`` of 2014 with one line each; a null subtotal adds nothing."""
    dated = [(i, dt.datetime(2014, month, 3), 1, "CLOSED") for i, month, _ in orders]
    lines = [(10 * i, i, 1, 1, amount, amount) for i, _, amount in orders]
    return {
        "shop_orders": spark.createDataFrame(dated, "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string"),
        "order_lines": spark.createDataFrame(lines, "order_item_id long, order_item_order_id long, order_item_product_id int, "
                                             "order_item_quantity int, order_item_subtotal float, order_item_product_price float"),
        "products": spark.createDataFrame([(1, 1)], "product_id int, product_category_id int"),
        "categories": spark.createDataFrame([(1, 1, "c")], "category_id int, category_department_id int, category_name string"),
        "departments": spark.createDataFrame([(1, "toys")], "department_id int, department_name string"),
    }


def report(spark, table):
    return {r.order_month: (r.revenue, r.reloaded) for r in spark.table(table).collect()}


def test_stopped_night_loses_and_doubles_nothing(spark, monkeypatch):
    root, table = fresh_dir(spark, "nightly"), unique_name("revenue")
    tables = shop(spark, [(1, 1, 10.0), (2, 2, 5.0), (3, 2, None), (4, 1, 2.5), (5, 3, 1.0)])
    nightly.load_night(spark, tables, root, table, "a", before=4)
    first = {"2014-01": (Decimal("10.00"), True), "2014-02": (Decimal("5.00"), True)}
    assert report(spark, table) == first

    write = nightly._write_night

    def stop(*args):
        raise RuntimeError("stopped")

    def write_then_stop(*args):
        write(*args)
        stop()

    for target, name, broken in ((nightly, "_write_night", write_then_stop), (wh, "publish_version", stop)):
        with monkeypatch.context() as patch:
            patch.setattr(target, name, broken)
            with pytest.raises(RuntimeError):
                nightly.load_night(spark, tables, root, table, "b")
        assert report(spark, table) == first
    second = {"2014-01": (Decimal("12.50"), True), "2014-02": (Decimal("5.00"), False), "2014-03": (Decimal("1.00"), True)}
    for _ in range(2):
        nightly.load_night(spark, tables, root, table, "b")
        assert report(spark, table) == second
    with pytest.raises(ValueError):
        nightly.load_night(spark, tables, root, table, "a")
    nightly.load_night(spark, tables, root, table, "c")
    assert report(spark, table) == {month: (revenue, False) for month, (revenue, _) in second.items()}


def test_first_night_without_orders(spark):
    root, table = fresh_dir(spark, "nightly"), unique_name("revenue")
    tables = shop(spark, [(7, 5, 3.0)])
    nightly.load_night(spark, tables | {"shop_orders": tables["shop_orders"].filter(F.lit(False))}, root, table, "a")
    assert report(spark, table) == {}
    nightly.load_night(spark, tables, root, table, "b")
    assert report(spark, table) == {"2014-05": (Decimal("3.00"), True)}
