"""Shared pieces of the corpus operators: row identity, stored intermediate tables, row selection."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """A 64-bit key of a text. With the id it names a row even where ids repeat."""
    return F.xxhash64(whole_text(text))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no more than a read, and values drawn in the
    writing tasks (row numbers, samples) stay as they were written.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_documents(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", once: bool = False) -> DataFrame:
    """The rows of ``docs`` named in ``chosen`` (columns ``id`` and ``text_key``), all columns kept.

    With ``once``, rows that repeat both id and text are reduced to one of them.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       text_key(F.col(text_col)).alias("text_key"))
    names = chosen.select(F.col("id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_key"))
    kept = rows.join(names, same, "left_semi")
    if once:
        number = F.row_number().over(Window.partitionBy("id", "text_key").orderBy(F.lit(0)))
        kept = kept.withColumn("number", number).filter("number = 1")
    return kept.select("row.*")
