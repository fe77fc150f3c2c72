"""User-function operators, table helpers and column helpers against their plain equivalents."""

import uuid

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.operators.python_functions import apply_per_group, apply_per_partition
from tessera.plans import retail, stocks
from tessera.session import fresh_dir, unique_name
from tessera.sources import files
from tessera.sources import warehouse as wh
from tessera.tables import read_table


def test_group_function_matches_window_ranking(spark, data_dir):
    products = read_table(spark, data_dir, "products")

    def top_two(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(["product_price", "product_id"], ascending=[False, True], na_position="last")
        out = ordered.head(2)[["product_category_id", "product_id", "product_name", "product_price"]].copy()
        out["rank"] = range(1, len(out) + 1)
        return out

    schema = "product_category_id int, product_id int, product_name string, product_price float, rank int"
    by_function = apply_per_group(products, ["product_category_id"], top_two, schema)
    by_window = retail.top_priced_products_per_category(products, 2)
    assert sorted(by_function.collect()) == sorted(by_window.collect())


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def test_partition_function_matches_join(spark, data_dir):
    quotes = read_table(spark, data_dir, "stock_quotes").distinct()
    companies = read_table(spark, data_dir, "companies")
    names = {r.symbol: r.name.replace(",", "") for r in companies.distinct().collect()}

    def enrich(lookup, batch: pd.DataFrame) -> pd.DataFrame:
        keep = batch[batch["stockticker"].isin(lookup.keys())].copy()
        keep["company_name"] = keep["stockticker"].map(lookup)
        return keep[["stockticker", "transactiondate", "company_name"]]

    schema = "stockticker string, transactiondate string, company_name string"
    by_function = apply_per_partition(quotes, lambda: names, enrich, schema)
    by_join = stocks.enrich_stocks(quotes, companies).select("stockticker", "transactiondate", "company_name")
    assert sorted(by_function.collect(), key=_key) == sorted(by_join.collect(), key=_key)


def test_column_helpers(spark):
    df = spark.createDataFrame([(" Ab cd ", 17)], "s string, n int")
    s = relational.string_columns(df, "s").first()
    assert (s.s_trimmed, s.s_lower, s.s_prefix) == ("Ab cd", " ab cd ", " Ab")
    n = relational.numeric_columns(df, "n", 5).first()
    assert (n.n_quotient, n.n_remainder, n.n_ratio) == (3, 2, 3.4)


def test_load_table_casts_by_position(spark):
    table = unique_name("loaded")
    spark.sql(f"CREATE TABLE {table} (id BIGINT, name STRING) USING parquet LOCATION '{fresh_dir(spark, table)}'")
    wh.load_table(spark.createDataFrame([("7", "x")], "a string, b string"), table)
    wh.load_table(spark.createDataFrame([("8", "y")], "a string, b string"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(7, "x"), (8, "y")]
    wh.load_table(spark.createDataFrame([("9", "z")], "a string, b string"), table, overwrite=True)
    assert [tuple(r) for r in spark.table(table).collect()] == [(9, "z")]
    wh.sql_view(spark.table(table), "loaded_view", cache=True)
    assert spark.sql("SELECT COUNT(*) AS n FROM loaded_view").first().n == 1


def test_replicate_rows(spark):
    out = wh.replicate_rows(spark.createDataFrame([(1,), (2,)], "id int"), 3)
    assert sorted((r.id, r.copy) for r in out.collect()) == [(i, c) for i in (1, 2) for c in range(3)]


def test_parse_delimited_lines_keeps_bad_lines(spark):
    # Made-up card lines: two good, one with a text where a number belongs, one short.
    lines = spark.createDataFrame([("RED|HEART|7",), ("BLACK|SPADE|10",), ("RED|HEART|x",), ("RED",)], "value string")
    out = F.col("_corrupt").isNull()
    parsed = files.parse_delimited_lines(lines, "color STRING, suit STRING, pip INT", sep="|")
    good = sorted((r.color, r.suit, r.pip) for r in parsed.filter(out).collect())
    assert good == [("BLACK", "SPADE", 10), ("RED", "HEART", 7)]
    assert parsed.filter(~out).count() == 2


def test_sorted_compressed_copy(spark):
    path = fresh_dir(spark, "sorted_gz")
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "a")], "k int, v string")
    files.compressed_copy(df.repartition(3), path, "gzip", sort=True)
    back = files.read_delimited(spark, path, "k INT, v STRING").withColumn("f", F.col("_metadata.file_name"))
    per_file = {}
    for r in back.collect():  # one gzip file is one read task, read in file order
        per_file.setdefault(r.f, []).append(r.k)
    assert [k for f in sorted(per_file) for k in per_file[f]] == [1, 1, 2, 3]
