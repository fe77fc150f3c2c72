"""Exact deduplication with an extendible-hash index in shared files.

Every text gets a 64-bit hash key. The index holds one entry for each distinct text, in buckets
that each own a range of keys. The directory starts with one bucket and doubles until no bucket is
overfull; only overfull buckets are split. Entries that share a key form a chain, told apart by
their SHA-256 digest, and the texts behind each repeated entry are compared byte by byte.

All steps are DataFrame operations. Copies are counted inside each task before the shuffle, so a
text that makes up a third of the corpus sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import ascii_lower, select_documents, stored, text_key, whole_text
from tessera.session import fresh_dir
from tessera.tables import read_table

#: Reference statement for DuckDB: the kept row and the size of each group of equal texts.
EXACT_COPIES_SQL = """
WITH normal AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM normal WINDOW same AS (PARTITION BY text_sha256)
"""


def bucket_directory(entries: DataFrame, bucket_rows: int, max_depth: int) -> DataFrame:
    """Map each key prefix of ``max_depth`` bits to its bucket, splitting overfull buckets.

    ``entries`` has a column ``prefix``. A bucket is named by the first prefix of its range. The
    result has at most 2 ** ``max_depth`` rows whatever the size of the corpus.
    """
    counts = stored(entries.groupBy("prefix").agg(F.count(F.lit(1)).alias("entries")), "prefix-counts")

    def range_start(depth: int) -> Column:
        width = max_depth - depth
        return F.shiftleft(F.shiftright("prefix", width), width)

    depth = 0
    while depth < max_depth:
        sizes = counts.groupBy(range_start(depth)).agg(F.sum("entries").alias("entries"))
        if sizes.filter(F.col("entries") > bucket_rows).isEmpty():
            break
        depth += 1
    fits = [F.when(F.sum("entries").over(Window.partitionBy(range_start(d))) <= bucket_rows, range_start(d))
            for d in range(depth)]
    return counts.select("prefix", F.coalesce(*fits, range_start(depth)).alias("bucket"))


def build_index(digests: DataFrame, bucket_rows: int = 65_536, max_depth: int = 20) -> DataFrame:
    """Write and return the index: one entry per distinct text, sorted by bucket and key.

    Columns: ``bucket``, ``key``, ``digest``, ``copies`` and ``keep`` (id and row number of the row
    with the largest id). Each owner task writes one range of buckets.
    """
    entries = stored(
        digests.groupBy("key", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("id", "row")).alias("keep"))
        .withColumn("prefix", F.shiftrightunsigned("key", 64 - max_depth).cast("int")),
        "distinct-texts")
    directory = bucket_directory(entries, bucket_rows, max_depth)
    placed = (entries.join(directory, "prefix").drop("prefix")
              .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "digest"))
    path = fresh_dir(digests.sparkSession, "text-index")
    placed.write.parquet(path)
    return digests.sparkSession.read.schema(placed.schema).parquet(path)


def differing_texts(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Repeated entries whose texts are not all the same bytes.

    ``texts`` has columns ``key`` and ``text``. Grouping by the text itself compares the bytes. The
    repeated keys are stored first, so that Spark can split a large group of copies in the join. The
    group collapses before it is shuffled again.
    """
    repeated = stored(index.filter("copies > 1").select("key").distinct(), "repeated-keys")
    distinct = texts.join(repeated, "key", "left_semi").select("text").distinct()
    return distinct.groupBy(F.sha2("text", 256).alias("digest")).agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bucket_rows: int = 65_536, key_bits: int = 64) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A to Z, and name the row that stays.

    Returns one row per input row: ``id``, ``text_key``, ``keep_id``, ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the normalised text). The row with the largest id stays; of rows that
    repeat that id too, one stays. Null texts count as empty, null ids as smaller than all others.
    An empty table gives an empty result. ``key_bits`` below 64 forces key collisions for tests.
    """
    normal = ascii_lower(whole_text(F.col(text_col)))
    key = F.shiftleft(F.xxhash64("text"), 64 - key_bits)
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), normal.alias("text"))
    digests = stored(
        texts.select("id", "text_key", key.alias("key"), F.sha2("text", 256).alias("digest"),
                     F.monotonically_increasing_id().alias("row")),
        "text-digests")
    index = build_index(digests, bucket_rows)
    if not differing_texts(texts.select(key.alias("key"), "text"), index).isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    return (digests.join(index, ["key", "digest"])
            .select("id", "text_key", F.col("keep.id").alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("keep.row")).alias("kept"), "digest"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept."""
    kept = find_exact_copies(docs, id_col, text_col).filter("kept")
    return select_documents(docs, kept, id_col, text_col, once=True)


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    found = find_exact_copies(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))
