"""File formats: delimited text, JSON lines, key/value sequence files, ORC/Parquet, compressed
copies, folder scans and file compaction.

All reads and writes are Spark's own data sources; rows only leave the JVM at the sequence-file
boundary, which has no DataFrame source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_text(df: DataFrame, path: str, col: str = "value") -> None:
    """One record per line."""
    df.select(F.col(col).cast("string").alias("value")).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, codec: str | None = None,
                    line_sep: str = "\n") -> None:
    """Delimited text; fields holding the separator, a quote or a newline are quoted.

    Nulls are written as empty fields and empty strings as ``""``, so the two stay apart. Blanks around a
    value are kept.
    """
    writer = (df.write.mode("overwrite").option("sep", sep).option("header", header)
              .option("lineSep", line_sep).option("escapeQuotes", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if codec:
        writer = writer.option("compression", codec)
    writer.csv(path)


# Marker no writer emits: with it as the null token, an unquoted empty field reads as null while
# a quoted empty field ("") reads as the empty string.
NO_NULL_TOKEN = "\u0001"


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None, sep: str = ",",
                   header: bool = False, multiline: bool = False) -> DataFrame:
    """Delimited text with an explicit schema (or positional ``_c0..`` text columns without one).

    Empty unquoted fields are null and ``""`` is the empty string, matching :func:`write_delimited`.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("multiLine", multiline) \
        .option("mode", "PERMISSIVE").option("nullValue", NO_NULL_TOKEN)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Files with a header row; column types are inferred, quoted fields honoured. Such files cannot
    tell missing text from empty text, so both come back as empty."""
    df = (spark.read.option("sep", sep).option("header", True).option("inferSchema", True)
          .option("multiLine", True).csv(path))
    return df.fillna("", subset=[name for name, kind in df.dtypes if kind == "string"])


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields are left out."""
    df.write.mode("overwrite").json(path)


def read_json_inferred(spark: SparkSession, path: str, expected: Sequence[str] = ()) -> DataFrame:
    """JSON lines with an inferred schema. Columns in ``expected`` that no line carried (all null)
    come back as null text columns."""
    df = spark.read.json(path)
    for name in expected:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df


def write_sequence(df: DataFrame, path: str, key: str, value: str) -> None:
    """Key/value sequence files. Keys are stored as text: the writer would give small and large
    numbers different types, and one file holds only one."""
    pairs = df.select(F.col(key).cast("long").cast("string"), F.col(value).cast("string")).rdd.map(tuple)
    pairs.saveAsSequenceFile(path)


def read_sequence(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    schema = StructType([StructField(key, StringType()), StructField(value, StringType())])
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, schema).withColumn(key, F.col(key).cast("long"))


def write_columnar(df: DataFrame, path: str, fmt: str = "orc", codec: str | None = None) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if codec:
        writer = writer.option("compression", codec)
    writer.save(path)


def read_columnar(spark: SparkSession, path: str, fmt: str = "orc") -> DataFrame:
    return spark.read.format(fmt).load(path)


def compressed_copy(df: DataFrame, path: str, codec: str = "gzip", sep: str = ",", sort: bool = False) -> None:
    """Rewrite rows as compressed delimited text (every row, repeats included), optionally in a
    total order over all columns (a range-partitioned sort, so files follow one another)."""
    write_delimited(df.orderBy(*df.columns) if sort else df, path, sep=sep, codec=codec)


def parse_delimited_lines(lines: DataFrame, schema: str, col: str = "value", sep: str = ",") -> DataFrame:
    """Typed records from raw delimited lines with a fixed schema; a line whose fields do not fit
    keeps its text in ``_corrupt`` and nulls elsewhere, so bad lines never fail the job."""
    options = {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    full = f"{schema}, _corrupt STRING"
    return lines.select(F.from_csv(F.col(col), full, options).alias("r")).select("r.*")


def scan_folders(spark: SparkSession, root: str, pattern: str, schema: StructType | str,
                 folder_col: str = "source_folder", fmt: str = "parquet") -> DataFrame:
    """Read only the sub-folders of ``root`` whose names match the glob ``pattern``.

    The folder each row came from is recovered from the file path.
    """
    df = spark.read.format(fmt).schema(schema).load(f"{root.rstrip('/')}/{pattern}")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.withColumn(folder_col, folder)


def compact_files(spark: SparkSession, src: str, dst: str, n: int, fmt: str = "parquet",
                  schema: StructType | str | None = None) -> None:
    """Rewrite the many small files under ``src`` as exactly ``n`` files under ``dst``.

    Small files are packed into read tasks by Spark's split planning; the source is left alone.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    reader.load(src).repartition(n).write.mode("errorifexists").format(fmt).save(dst)


def data_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The data files of a dataset (one row per file with its row count), read from file metadata."""
    df = spark.read.format(fmt).load(path)
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
