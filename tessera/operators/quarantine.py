"""Splitting a parse into good rows and rejected raw rows in a single pass over the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GOOD = "parsed"
BAD = "rejected"


def write_split(df: DataFrame, parsed: Column, raw_cols: Sequence[str], path: str) -> str:
    """Write rows where ``parsed`` (a struct) is non-null as typed rows and the others unchanged.

    One scan and one write: both outcomes land in the same dataset under ``outcome=parsed`` and
    ``outcome=rejected``, and each side is read back on its own by partition pruning.
    """
    good_cols = [f.name for f in df.select(parsed.alias("__p")).schema["__p"].dataType.fields]
    tagged = df.select(
        *[F.col(c).alias(f"raw_{c}") for c in raw_cols],
        parsed.alias("__p"),
    ).select(
        F.when(F.col("__p").isNull(), F.lit(BAD)).otherwise(F.lit(GOOD)).alias("outcome"),
        *[F.when(F.col("__p").isNull(), F.col(f"raw_{c}")).alias(f"raw_{c}") for c in raw_cols],
        *[F.col(f"__p.{c}").alias(c) for c in good_cols],
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return path


def read_good(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """The typed rows of a split written by :func:`write_split` (only their folder is read)."""
    return spark.read.parquet(path).filter(F.col("outcome") == GOOD).select(*cols)


def read_rejected(spark: SparkSession, path: str, raw_cols: Sequence[str]) -> DataFrame:
    """The rejected rows, unchanged, of a split written by :func:`write_split`."""
    return (spark.read.parquet(path).filter(F.col("outcome") == BAD)
                 .select(*[F.col(f"raw_{c}").alias(c) for c in raw_cols]))


def register_split(spark: SparkSession, path: str, parsed_table: str, rejected_table: str,
                   cols: Sequence[str], raw_cols: Sequence[str]) -> None:
    """Publish a split written by :func:`write_split` as two catalog views: the typed rows and the
    rejected raw rows. Each view reads only its own partition of the dataset."""
    good = ", ".join(f"`{c}`" for c in cols)
    bad = ", ".join(f"`raw_{c}` AS `{c}`" for c in raw_cols)
    spark.sql(f"CREATE OR REPLACE VIEW {parsed_table} AS SELECT {good} FROM parquet.`{path}` "
              f"WHERE outcome = '{GOOD}'")
    spark.sql(f"CREATE OR REPLACE VIEW {rejected_table} AS SELECT {bad} FROM parquet.`{path}` "
              f"WHERE outcome = '{BAD}'")
