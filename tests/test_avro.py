"""The Avro table needs a Hive-enabled session, so it runs in a child process of its own."""

import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent('''
    import os, sys
    from pyspark.sql import SparkSession
    sys.path.insert(0, os.getcwd())
    from tessera.plans import storage
    from tests.oracle import assert_same
    scratch, data_dir = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.warehouse.dir", scratch + "/warehouse")
             .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                     "jdbc:derby:;databaseName=" + scratch + "/metastore;create=true")
             .config("spark.checkpoint.dir", scratch + "/shared")
             .enableHiveSupport().getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    df = storage.run_orders_avro_by_month(spark, data_dir)
    assert_same(df, storage.ORDERS_AVRO_BY_MONTH_SQL, data_dir)
    months = [d for _, dirs, _ in os.walk(scratch + "/shared") for d in dirs if d.startswith("order_month=")]
    assert len(months) == 24, months
    print("AVRO OK")
''')


def test_orders_avro_by_month(data_dir):
    scratch = tempfile.mkdtemp(prefix="avro-")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", SCRIPT, scratch, data_dir], cwd=repo, capture_output=True,
                         text=True, timeout=600)
    assert "AVRO OK" in out.stdout, out.stderr[-3000:]


def test_avro_needs_hive_support(spark, data_dir):
    import pytest

    from tessera.plans import storage
    with pytest.raises(RuntimeError, match="Hive support"):
        storage.run_orders_avro_by_month(spark, data_dir)
