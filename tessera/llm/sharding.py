"""Dealing records into shards of nearly equal bytes with sampled splitters.

Records are ordered by a hash of their text, then by id, so copies of a text sit together and even a
text that makes up a third of the corpus can be cut between two copies. A sample weighted by size
gives the quantiles of that order. They split it into ranges, overfull ranges are subdivided, and
each range is numbered by a task of its own. Running totals over the ranges then give every record
its exact place in the whole order, and so its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import stored, whole_text
from tessera.tables import read_table

#: Bytes that a record takes beside its text.
RECORD_OVERHEAD = 16


def sampled_splitters(records: DataFrame, total_bytes: int, ranges: int, per_range: int, seed: int) -> list:
    """Quantile boundaries of (place, id) from a sample drawn with a chance in proportion to size.

    The sample holds about ``ranges`` * ``per_range`` rows at any input size, and ``ranges`` - 1
    boundaries reach the driver.
    """
    chance = F.col("size") * (ranges * per_range / max(1, total_bytes))
    sample = records.filter(F.rand(seed) < chance).select("place", "id")
    ranked = sample.select("place", "id", F.ntile(ranges).over(Window.orderBy("place", "id")).alias("tile"))
    firsts = ranked.groupBy("tile").agg(F.min(F.struct("place", "id")).alias("first")).filter("tile > 1")
    return [row["first"] for row in firsts.orderBy("first").collect()]


def with_range(records: DataFrame, splitters: list) -> DataFrame:
    """Add ``range``: how many splitters are at or below the record, found by binary search."""
    if not splitters:
        return records.withColumn("range", F.lit(0))
    spark, kind = records.sparkSession, records.select(F.struct("place", "id").alias("s")).schema["s"].dataType
    # One row that holds all boundaries, at most a few thousand.
    table = spark.createDataFrame([(splitters,)], f"splitters array<{kind.simpleString()}>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))])
    key = F.struct("place", "id")
    search = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("splitters", at + step - 1) <= key, at + step).otherwise(at))
    return records.join(F.broadcast(table)).withColumn("range", search).drop("splitters")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  ranges_per_shard: int = 8, seed: int = 17) -> DataFrame:
    """Give every row a shard from 0 to ``shards`` - 1 and a gapless slot in it, sizes nearly equal.

    Returns one row per input row: ``id``, ``size`` (UTF-8 bytes of the text plus 16), ``crc32`` of
    the text, ``shard`` and ``slot``. Two shards differ by at most two records' sizes. Null texts
    count as empty, null ids come first within their text, repeated rows each get a slot, and an
    empty table gives an empty result.
    """
    text = whole_text(F.col(text_col))
    records = stored(
        docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("crc32"), F.xxhash64(text).alias("place")),
        "record-sizes")
    total = records.agg(F.sum("size")).first()[0] or 0
    ranged = with_range(records, sampled_splitters(records, total, shards * ranges_per_shard, 32, seed))

    # An overfull range is dealt into parts by a hash of the id.
    mean = max(1, total // (shards * ranges_per_shard))
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / F.lit(2 * mean)).alias("parts"))
    parted = (ranged.join(parts, "range")
              .withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("parts"))).drop("parts"))
    inside = Window.partitionBy("range", "part").orderBy("place", "id")
    placed = stored(
        parted.withColumn("bytes_before", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
                          - F.col("size"))
        .withColumn("rows_before", F.row_number().over(inside).cast("long") - 1),
        "record-places")

    # One row per range and part: their number depends on the shards asked for, not on the input.
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
              .select("range", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row")))
    middle = F.col("first_byte") + F.col("bytes_before") + F.expr("size div 2")
    dealt = (placed.join(starts, ["range", "part"])
             .withColumn("row", F.col("first_row") + F.col("rows_before"))
             .withColumn("middle", middle)
             .withColumn("shard", F.expr(f"cast(middle * {shards} div {max(1, total)} as int)")))
    first_rows = dealt.groupBy("shard").agg(F.min("row").alias("shard_row"))
    return (dealt.join(first_rows, "shard")
            .select("id", "size", "crc32", "shard", (F.col("row") - F.col("shard_row")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` below ``path``, one folder per shard in slot order, and return what was written.

    Ids must be unique here. The columns ``shard`` and ``slot`` are added to those of ``docs``.
    """
    places = assign_shards(docs, shards, id_col, text_col).select("id", "shard", "slot")
    rows = docs.select(F.struct("*").alias("record"), F.col(id_col).alias("id"))
    placed = rows.join(places, rows["id"].eqNullSafe(places["id"])).select("record", "shard", "slot")
    # Rebalancing writes a large shard with several tasks.
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("record.*", "slot", "shard").write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.parquet(path)


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select(F.col("id").alias("doc_id"), "size", F.col("crc32").alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
