"""Card-deck jobs: counts over a very large deck, a deck stored one folder per pip, and a count
that reads only one pip's folder.

A deck is a DataFrame of cards ``(color, suit, pip)``; records that do not make a card carry
null suit or pip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import count_by_keys
from tessera.sources.warehouse import replicate_rows

DECK_SCHEMA = "color STRING, suit STRING, pip STRING"


def cards(records: DataFrame) -> DataFrame:
    """The records that make a card (suit and pip known)."""
    return records.filter(F.col("suit").isNotNull() & F.col("pip").isNotNull())


def card_count_by_suit(records: DataFrame) -> DataFrame:
    return count_by_keys(cards(records), ["suit"], "card_count")


def card_count_by_pip_and_suit(records: DataFrame) -> DataFrame:
    return count_by_keys(cards(records), ["pip", "suit"], "card_count")


def card_row_count(records: DataFrame) -> DataFrame:
    """All records, and the records that make a card, in one pass."""
    return records.agg(F.count(F.lit(1)).alias("row_count"),
                       F.count_if(F.col("suit").isNotNull() & F.col("pip").isNotNull()).alias("card_count"))


def distribute_by_pip(records: DataFrame, path: str) -> None:
    """Store the deck one folder per pip (``pip=VALUE``); data files hold color and suit only.

    Rows are gathered by pip, and a pip larger than the advisory partition size is written by
    several tasks, so the number of tasks grows with the deck.
    """
    deck = cards(records).select("color", "suit", "pip")
    deck.hint("rebalance", F.col("pip")).write.mode("errorifexists").partitionBy("pip").parquet(path)


def read_distributed(spark: SparkSession, path: str) -> DataFrame:
    """The stored deck with the pip recovered from the folder name (kept as text)."""
    return spark.read.schema(DECK_SCHEMA).parquet(path)


def pruned_suit_count(spark: SparkSession, path: str, pip: str = "K", color: str = "RED") -> DataFrame:
    """Cards per suit for one pip and color; the pip filter prunes every other pip's folder."""
    deck = read_distributed(spark, path)
    chosen = deck.filter((F.col("pip") == pip) & (F.col("color") == color))
    return count_by_keys(chosen, ["suit"], "card_count")


def replicated_deck_by_suit(records: DataFrame, copies: int, path: str) -> None:
    """Store ``copies`` copies of the deck partitioned by suit (a bulk-load workload): each copy is
    generated inside the reading tasks, and large suits are written by several tasks."""
    deck = replicate_rows(cards(records).select("color", "suit", "pip"), copies)
    deck.hint("rebalance", F.col("suit")).write.mode("errorifexists").partitionBy("suit").parquet(path)


def replicated_counts(spark: SparkSession, path: str) -> DataFrame:
    """Cards per suit and copy count in a stored replicated deck."""
    stored = spark.read.schema("color STRING, pip STRING, copy INT, suit STRING").parquet(path)
    return stored.groupBy("suit").agg(F.count_distinct("copy").alias("copies"), F.count(F.lit(1)).alias("card_count"))
