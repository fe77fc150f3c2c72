"""Walking a parent key to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_root


def walk_parents(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Per row its ``level`` (0 at the top), ``top`` (the key there) and ``below``, the rows under it.

    A row without a parent, or with one that is no row's key, is at the top. Rows in a loop, or under one,
    have nulls in all three. Keys must be unique.

    Every round doubles how far each row looks up, so a tree of depth d takes about log2(d) rounds, each
    stored. ``ahead`` is the ancestor 2^round steps up. Rows add their count to it, which sums up subtrees.
    """
    shared_root(df.sparkSession)
    keys = df.select(F.col(key).alias("ahead"), F.lit(True).alias("known"))
    state = (df.select(F.col(key).alias("key"), F.col(parent).alias("ahead")).join(keys, "ahead", "left")
             .select("key", F.when(F.col("known"), F.col("ahead")).alias("ahead"), F.col("key").alias("top"),
                     F.lit(0).cast("long").alias("level"), F.lit(1).cast("long").alias("below")).checkpoint())
    looking, distance = state.filter(F.col("ahead").isNotNull()).count(), 1
    while looking:
        moving = state.filter(F.col("ahead").isNotNull())
        there = state.select(F.col("key").alias("ahead"), F.col("ahead").alias("next"), F.col("top").alias("next_top"),
                             F.col("level").alias("next_level"))
        gained = moving.groupBy(F.col("ahead").alias("key")).agg(F.sum("below").alias("gained"))
        moved = moving.join(there, "ahead").select("key", F.col("next").alias("ahead"), F.col("next_top").alias("top"),
                                                   (F.col("next_level") + distance).alias("level"), "below")
        state = (moved.unionByName(state.filter(F.col("ahead").isNull())).join(gained, "key", "left")
                 .withColumn("below", F.col("below") + F.coalesce("gained", F.lit(0))).drop("gained").checkpoint())
        left, distance = state.filter(F.col("ahead").isNotNull()).count(), distance * 2
        if left == looking:
            # No row reached the top, so none of these ever will.
            break
        looking = left
    ended = F.col("ahead").isNull()
    return state.select(F.col("key").alias(key), F.when(ended, F.col("level")).cast("int").alias("level"),
                        F.when(ended, F.col("top")).alias("top"), F.when(ended, F.col("below") - 1).alias("below"))
