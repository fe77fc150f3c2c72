import pytest
from pyspark.sql import functions as F

from tessera.plans import keyed, stocks, storage
from tessera.session import fresh_dir
from tessera.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("pipe_delimited_export", storage.run_pipe_delimited_export, storage.ALL_PRODUCTS_SQL),
    ("json_customer_roundtrip", storage.run_json_customer_roundtrip, storage.ALL_CUSTOMERS_SQL),
    ("sequencefile_order_copy", storage.run_sequencefile_order_copy, storage.SEQUENCEFILE_ORDER_COPY_SQL),
    ("columnar_order_copy", storage.run_columnar_order_copy, storage.COLUMNAR_ORDER_COPY_SQL),
    ("compressed_quote_copy", storage.run_compressed_quote_copy, storage.ALL_QUOTES_SQL),
    ("range_sorted_volume_files", storage.run_range_sorted_volume_files, storage.RANGE_SORTED_VOLUME_FILES_SQL),
    ("monthly_folder_scan", storage.run_monthly_folder_scan, storage.MONTHLY_FOLDER_SCAN_SQL),
    ("normalize_company_tokens", storage.run_normalize_company_tokens, storage.NORMALIZE_COMPANY_TOKENS_SQL),
    ("stock_cell_load", keyed.run_stock_cell_load, keyed.STOCK_CELL_LOAD_SQL),
    ("stock_item_upsert", keyed.run_stock_item_upsert, keyed.STOCK_ITEMS_SQL),
    ("stock_range_query", keyed.run_stock_range_query, keyed.STOCK_RANGE_QUERY_SQL),
    ("stock_filtered_scan", keyed.run_stock_filtered_scan, keyed.STOCK_FILTERED_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_range_sorted_files_do_not_overlap(spark, data_dir):
    path = fresh_dir(spark, "ranges")
    storage.range_sorted_volume_files(spark, read_table(spark, data_dir, "stock_quotes"), path, 6)
    back = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    spans = (back.groupBy("file").agg(F.min(F.struct("stockticker", "trade_month")).alias("lo"),
                                      F.max(F.struct("stockticker", "trade_month")).alias("hi"))
             .orderBy("file").collect())
    assert 1 < len(spans) <= 6
    for a, b in zip(spans, spans[1:]):
        assert tuple(a.hi) < tuple(b.lo)


def test_compressed_copy_is_gzip(spark, data_dir):
    path = fresh_dir(spark, "gz")
    storage.compressed_quote_copy(spark, read_table(spark, data_dir, "stock_quotes"), path, "gzip")
    names = [r.f for r in spark.read.text(path).select(F.col("_metadata.file_name").alias("f")).distinct().collect()]
    assert names and all(n.endswith(".csv.gz") for n in names)


def test_folder_scan_reads_only_matching_folders(spark, data_dir):
    df = storage.run_monthly_folder_scan(spark, data_dir)
    folders = {f.rsplit("/", 2)[-2] for f in df.inputFiles()}
    assert folders == {"trade_month=2013-01", "trade_month=2013-02", "trade_month=2013-03"}
    assert {r.source_month for r in df.select("source_month").distinct().collect()} == {"2013-01", "2013-02", "2013-03"}


def test_compaction_writes_n_files_and_keeps_source(spark, data_dir):
    from tessera.sources import files
    src, dst = fresh_dir(spark, "small_files"), fresh_dir(spark, "compacted")
    quotes = read_table(spark, data_dir, "stock_quotes")
    quotes.repartition(40).write.parquet(src)
    before = spark.read.parquet(src).inputFiles()
    files.compact_files(spark, src, dst, 4)
    assert len(spark.read.parquet(dst).inputFiles()) == 4
    assert sorted(spark.read.parquet(src).inputFiles()) == sorted(before)
    assert spark.read.parquet(dst).count() == quotes.count()


def test_dropping_external_table_keeps_files(spark, data_dir):
    from tessera.session import unique_name
    from tessera.sources import files
    from tessera.sources import warehouse as wh
    location = fresh_dir(spark, "ext")
    files.write_delimited(read_table(spark, data_dir, "stock_quotes"), location)
    table = unique_name("ext_quotes")
    wh.external_table(spark, table, storage.QUOTE_SCHEMA, location, "csv")
    n = spark.table(table).count()
    wh.drop_table(spark, table)
    assert files.read_delimited(spark, location, storage.QUOTE_SCHEMA).count() == n
