"""Generic projections, predicates, set operations and orderings on small hand-built rows."""

from pyspark.sql import functions as F

from tessera.operators import aggregate, ranking, relational
from tessera.plans import retail
from tessera.tables import read_table

ROWS = [(1, "ON_HOLD", " CA ", 5.0), (2, "PENDING_PAYMENT", "", 7.5), (3, None, None, None), (4, "CLOSED", "NY", 9.0),
        (4, "CLOSED", "NY", 9.0)]
SCHEMA = "id int, status string, state string, amount double"


def test_predicates(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert relational.filter_compare(df, "amount", ">=", 7.5).count() == 3
    assert relational.filter_compare(df, "status", "!=", "CLOSED").count() == 2
    assert relational.filter_pattern(df, "status", contains="PEND").count() == 1
    assert relational.filter_pattern(df, "status", prefix="ON_", suffix="HOLD").count() == 1
    assert relational.filter_in(df, "status", ["CLOSED", "ON_HOLD"]).count() == 3
    assert relational.filter_range(df, "amount", 5.0, 7.5).count() == 2
    assert sorted(r.id for r in relational.filter_present(df, ["state"]).collect()) == [1, 4, 4]


def test_projection_and_sets(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cast = relational.project_cast(df, [(0, "key", "string"), ("amount", "value", "int"), ("state", "bad", "int")])
    assert cast.columns == ["key", "value", "bad"]
    assert sorted((r.key, r.value, r.bad) for r in cast.filter("key = '1'").collect()) == [("1", 5, None)]
    assert relational.union_all(df, df).count() == 10
    assert relational.distinct_rows(df).count() == 4
    assert relational.distinct_rows(df, ["status"]).count() == 4
    nested = {r.status: r.id for r in relational.distinct_per_group(df, ["status"], "id", nested=True).collect()}
    assert nested["CLOSED"] == [4]


def test_maps_and_json(spark):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    row = relational.rows_to_map(df, ["id", "status"]).first()
    assert row.fields == {"id": "1", "status": "ON_HOLD"}
    assert relational.rows_to_json(df, ["id", "state"]).first().json == '{"id":1,"state":" CA "}'


def test_orderings_and_counts(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(30)], "g int, v int")
    assert [r.v for r in ranking.top_k(df, [F.col("v").desc()], 3).collect()] == [29, 28, 27]
    assert ranking.limit_rows(df, 4).count() == 4
    laid = ranking.distribute_sort(df, ["g"], [F.col("v")], 3)
    for part in laid.rdd.glom().collect():
        groups = [r.g for r in part]
        assert all(r1.v <= r2.v for r1, r2 in zip(part, part[1:]))
        assert len(set(groups)) <= 3
    per_part = laid.withColumn("p", F.spark_partition_id()).groupBy("g").agg(F.countDistinct("p").alias("n"))
    assert per_part.filter("n > 1").count() == 0
    counts = aggregate.row_count(spark.createDataFrame([(1,), (None,)], "x int"), "x").first()
    assert (counts.row_count, counts.non_null_count) == (2, 1)


def test_group_max_by_join_equals_window(spark, data_dir):
    products = read_table(spark, data_dir, "products")
    by_join = ranking.join_to_group_max(products, ["product_category_id"], "product_price")
    by_window = ranking.group_max_rows(products, ["product_category_id"], "product_price")
    assert sorted(r.product_id for r in by_join.collect()) == sorted(r.product_id for r in by_window.collect())
    assert by_window.count() == retail.max_price_products_per_category(products).count()
