"""Batch reports over the text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import words
from tessera.tables import read_table


def distinct_posts(feed: DataFrame) -> DataFrame:
    """Each post once: replayed deliveries are exact copies sharing a line id."""
    # Both columns are hashed; dropping repeats by id alone would sort the texts twice.
    return feed.select("line_id", "text").distinct()


def word_count(feed: DataFrame) -> DataFrame:
    """Case-sensitive word frequencies over all posts (words split on runs of white space).

    Hot words are pre-aggregated in every task before the shuffle on the word.
    """
    tokens = distinct_posts(feed).select(F.explode(words("text")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "feed_lines"))


WORD_COUNT_SQL = r"""
WITH p AS (SELECT DISTINCT line_id, text FROM feed_lines),
w AS (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\v]+')) AS word FROM p)
SELECT word, COUNT(*) AS occurrences FROM w WHERE word <> '' GROUP BY 1
"""
