"""Warehouse tables: stored, partitioned, bucketed and versioned tables in the session catalog.

Every stored table is an external table at an explicit location, so the data lives in the shared
folder the caller chooses and a table can be re-pointed to a new version atomically (a catalog
change) after that version has been written completely.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if missing, optionally at an explicit (shared) location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def save_table(df: DataFrame, name: str, path: str, mode: str = "overwrite", fmt: str = "parquet",
               partition_by: Sequence[str] = (), bucket_by: tuple[int, Sequence[str]] | None = None,
               sort_by: Sequence[str] = ()) -> None:
    """Store ``df`` as catalog table ``name`` at ``path``; optionally partitioned or bucketed.

    Rows of a bucketed table are first gathered by bucket, so that a small bucket is written as one file.
    Adaptive execution lets several tasks write a bucket larger than the advisory size.
    """
    if bucket_by and not partition_by:
        bucket = F.pmod(F.hash(*bucket_by[1]), F.lit(bucket_by[0]))
        df = df.withColumn("__bucket", bucket).hint("rebalance", F.col("__bucket")).drop("__bucket")
    writer = df.write.mode(mode).format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        n, cols = bucket_by
        writer = writer.bucketBy(n, *cols)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)


def clone_empty(spark: SparkSession, source: str, name: str, path: str) -> None:
    """Create table ``name`` with the columns and types of table ``source`` and no rows."""
    save_table(spark.table(source).limit(0), name, path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite") -> None:
    """Route rows to ``col=value`` folders, replacing only the partitions present in ``df``.

    Rows are gathered by partition. Adaptive execution lets several tasks write a partition larger
    than the advisory size, and one task write several small ones; nothing is sampled beforehand.
    """
    (df.hint("rebalance", *[F.col(c) for c in cols]).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def insert_static_partition(spark: SparkSession, df: DataFrame, table: str, spec: Mapping[str, str],
                            overwrite: bool = False) -> None:
    """Add the named partition if missing, then append (or replace) rows in it only.

    ``df`` holds the table's data columns; the partition values come from ``spec``.
    """
    spec_sql = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec_sql})")
    view = f"incoming_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    try:
        verb = "OVERWRITE" if overwrite else "INTO"
        spark.sql(f"INSERT {verb} {table} PARTITION ({spec_sql}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert_mixed_partitions(spark: SparkSession, df: DataFrame, table: str, static: Mapping[str, str],
                            dynamic: Sequence[str]) -> None:
    """Insert with fixed values for the ``static`` partition columns and data-driven ``dynamic`` ones.

    ``df`` holds the data columns followed by the dynamic partition columns. Only the partitions
    the rows land in are replaced.
    """
    spec = ", ".join([f"{k} = '{v}'" for k, v in static.items()] + list(dynamic))
    view = f"incoming_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)


def publish_version(df: DataFrame, table: str, root: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and only then point ``table`` at it.

    The write goes to a folder nobody reads yet; if it fails, the table still shows the previous
    version, which is never modified or removed. Returns the new version's folder.
    """
    spark = df.sparkSession
    version = f"{root}/version-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return version


def external_table(spark: SparkSession, name: str, columns_ddl: str, location: str, fmt: str = "csv",
                   options: Mapping[str, str] | None = None) -> None:
    """Declare a table over files that already exist; dropping it leaves the files."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING {fmt}{opts} LOCATION '{location}'")


def replicate_rows(df: DataFrame, copies: int) -> DataFrame:
    """Grow a table to ``copies`` copies of itself (a load-test workload), tagged with the copy number.

    Each copy is generated inside the tasks that read ``df`` (an exploded range per row), so no
    side is broadcast or collected.
    """
    return df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def load_table(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Load rows into an existing table: cast to its columns by position, then append or replace."""
    spark = df.sparkSession
    target = spark.table(table).schema
    cast = df.select(*[df[df.columns[i]].cast(f.dataType).alias(f.name) for i, f in enumerate(target.fields)])
    cast.write.insertInto(table, overwrite=overwrite)


def sql_view(df: DataFrame, name: str, cache: bool = False) -> None:
    """Name a dataset for SQL, optionally cached for repeated queries."""
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {table}")


def truncate_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"TRUNCATE TABLE {table}")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table; for external tables the files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
