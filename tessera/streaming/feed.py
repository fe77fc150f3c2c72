"""Structured Streaming jobs over a text feed: delivery to files, windowed word counts (tumbling,
sliding, long sliding windows built from panes), running totals, a stream-static join with a
baseline, windowed hashtag rankings, and counts over message-queue records.

A feed stream has the columns ``line_id, event_time, arrival_time, text`` (time-zone-free times).
Every job sets an event-time watermark right at the source, so replayed deliveries are removed
with bounded state and each window is emitted once, when it is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions.dates import ntz_literal
from tessera.functions.text import hashtags, words

FEED_SCHEMA = "line_id BIGINT, event_time TIMESTAMP_NTZ, arrival_time TIMESTAMP_NTZ, text STRING"
WINDOW_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, word STRING, count BIGINT"
DEFAULT_LATENESS = "30 minutes"


# Sources and sinks --------------------------------------------------------------------------------


def read_feed_files(spark: SparkSession, path: str, files_per_batch: int | None = None,
                    fmt: str = "parquet", schema: str = FEED_SCHEMA) -> DataFrame:
    """The feed as a stream of new files in a folder, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def read_queue(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Records of message-queue topics (Kafka source; needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", starting_offsets).load())


def queue_lines(records: DataFrame) -> DataFrame:
    """Queue records ``(key, value, topic, partition, offset, timestamp)`` as feed-shaped lines:
    the value decoded as UTF-8 text, timed by the record timestamp, identified by topic, partition
    and offset."""
    ident = F.xxhash64("topic", "partition", "offset")
    ts = F.col("timestamp").cast("timestamp_ntz")
    return records.select(ident.alias("line_id"), ts.alias("event_time"), ts.alias("arrival_time"),
                          F.col("value").cast("string").alias("text"))


def drain(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", fmt: str = "parquet") -> StreamingQuery:
    """Run a streaming DataFrame over everything available into a file sink and stop.

    The file sink and the checkpoint give exactly-once output: a stopped query restarted with
    the same checkpoint continues where it left off without losing or doubling rows.
    """
    query = (df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return query


def drain_batches(df: DataFrame, sink: str, checkpoint: str, per_batch, mode: str = "append") -> StreamingQuery:
    """Run a streaming DataFrame over everything available, handing each micro-batch to
    ``per_batch(batch_df, batch_id, sink)`` (which must write idempotently per batch id)."""
    query = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: per_batch(batch, batch_id, sink))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


# Shared steps -------------------------------------------------------------------------------------


def timed_posts(stream: DataFrame, time_col: str = "event_time", lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Posts with watermark column ``ts`` on ``time_col``; replayed deliveries (same line id and
    time) are dropped with state bounded by the watermark."""
    timed = stream.withColumn("ts", F.col(time_col).cast("timestamp")).withWatermark("ts", lateness)
    return timed.dropDuplicates(["line_id", "ts"])


def _window_columns(agg: DataFrame, value: str, name: str) -> DataFrame:
    return agg.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("window_end"), "word",
                      F.col(value).alias(name))


def windowed_word_counts(stream: DataFrame, size: str, slide: str | None = None, time_col: str = "event_time",
                         lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Word counts per event-time window (half-open, epoch-aligned); tumbling when ``slide`` is None."""
    posts = timed_posts(stream, time_col, lateness)
    tokens = posts.select("ts", F.explode(words("text")).alias("word"))
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = tokens.groupBy(win.alias("window"), "word").agg(F.count(F.lit(1)).alias("count"))
    return _window_columns(counts, "count", "count")


def long_window_word_counts(stream: DataFrame, size: str = "600 seconds", slide: str = "2 seconds",
                            lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Word counts over long windows with a short slide, built from slide-sized panes.

    Words are first counted per pane (one pane per post), then each pane's counts are added into
    the size/slide windows that contain it, so a post is never copied once per window.
    """
    posts = timed_posts(stream, "event_time", lateness)
    tokens = posts.select("ts", F.explode(words("text")).alias("word"))
    panes = tokens.groupBy(F.window("ts", slide).alias("pane"), "word").agg(F.count(F.lit(1)).alias("pane_count"))
    windows = (panes.groupBy(F.window(F.window_time("pane"), size, slide).alias("window"), "word")
               .agg(F.sum("pane_count").alias("count")))
    return _window_columns(windows, "count", "count")


def _sliding_window_state(size_s: int, slide_s: int):
    """Per-word state function for :func:`long_window_word_counts_by_state`.

    State: the word's counts per slide-sized pane that can still fall into an unemitted window,
    and the first window start not yet emitted. Each call adds the new posts' panes, emits every
    window whose end the watermark has passed (sums over panes via a cumulative sum), drops panes
    no later window needs, and asks to be called again when the next window closes.
    """
    import numpy as np
    import pandas as pd

    def update(key, batches, state):
        word = key[0]
        panes, emitted_from = {}, None
        if state.exists:
            starts, counts, emitted_from = state.get
            panes = dict(zip(starts, counts))
        if not state.hasTimedOut:
            for pdf in batches:
                pane_starts = (pdf["ts_s"].to_numpy() // slide_s) * slide_s
                uniq, n = np.unique(pane_starts, return_counts=True)
                for p, k in zip(uniq.tolist(), n.tolist()):
                    panes[p] = panes.get(p, 0) + k
        watermark = state.getCurrentWatermarkMs() // 1000
        if panes:
            ps = np.array(sorted(panes), dtype="int64")
            cum = np.concatenate([[0], np.cumsum([panes[p] for p in ps])])
            first = int(ps[0]) - size_s + slide_s
            if emitted_from is not None:
                first = max(first, emitted_from)
            # Windows start on the slide's grid, wherever the watermark stands.
            last = min(int(ps[-1]), watermark - size_s) // slide_s * slide_s
            if last >= first:
                window_starts = np.arange(first, last + 1, slide_s, dtype="int64")
                total = (cum[np.searchsorted(ps, window_starts + size_s, side="left")]
                         - cum[np.searchsorted(ps, window_starts, side="left")])
                keep = total > 0
                if keep.any():
                    yield pd.DataFrame({"start_s": window_starts[keep], "word": word, "count": total[keep]})
                emitted_from = last + slide_s
            if emitted_from is not None:
                panes = {p: c for p, c in panes.items() if p >= emitted_from}
        if panes:
            ordered = sorted(panes)
            next_start = ordered[0] - size_s + slide_s
            if emitted_from is not None:
                next_start = max(next_start, emitted_from)
            state.update((ordered, [panes[p] for p in ordered], emitted_from))
            state.setTimeoutTimestamp((next_start + size_s) * 1000)
        else:
            state.remove()

    return update


def long_window_word_counts_by_state(stream: DataFrame, size_s: int = 600, slide_s: int = 2,
                                     lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Word counts over long windows with a short slide, kept per word as pane counts in state.

    The counterpart of adding new panes and subtracting expired ones: each word's state holds
    only the panes an open window still needs, and closed windows are emitted once, vectorised.
    A word's posts of one micro-batch go to one task, streamed in Arrow batches, so the work per
    task is bounded by the micro-batch size, not by the stream.
    """
    posts = timed_posts(stream, "event_time", lateness)
    # The watermarked column stays in the input: event-time timeouts need it.
    tokens = posts.select("ts", F.unix_seconds("ts").alias("ts_s"), F.explode(words("text")).alias("word"))
    counted = tokens.groupBy("word").applyInPandasWithState(
        _sliding_window_state(size_s, slide_s), "start_s long, word string, count long",
        "panes array<long>, counts array<long>, emitted_from long", "append", GroupStateTimeout.EventTimeTimeout)
    return counted.select(F.timestamp_seconds("start_s").cast("timestamp_ntz").alias("window_start"),
                          F.timestamp_seconds(F.col("start_s") + size_s).cast("timestamp_ntz").alias("window_end"),
                          "word", "count")


def running_word_counts(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Total count per word since the start of the stream (update mode; keys never expire)."""
    posts = timed_posts(stream, "event_time", lateness)
    return (posts.select(F.explode(words("text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def baseline_counts(feed: DataFrame, before) -> DataFrame:
    """Static word counts over the posts (each line id once) with event time before ``before``."""
    posts = feed.filter(F.col("event_time") < ntz_literal(before)).dropDuplicates(["line_id"])
    return (posts.select(F.explode(words("text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("baseline")))


def baseline_join_counts(stream: DataFrame, baseline: DataFrame, size: str = "10 seconds",
                         lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per window, each word's count plus its baseline count, for words in the baseline only.

    The final windowed counts meet the static baseline in an inner join, so the baseline is
    added once per window and never accumulates.
    """
    counts = windowed_word_counts(stream, size, None, "event_time", lateness)
    return (counts.join(baseline, "word")
            .select("window_start", "window_end", "word", (F.col("count") + F.col("baseline")).alias("total")))


def windowed_hashtag_counts(stream: DataFrame, size: str, slide: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Occurrences of each hashtag per sliding event-time window."""
    posts = timed_posts(stream, "event_time", lateness)
    tags = posts.select("ts", F.explode(hashtags("text")).alias("word"))
    counts = tags.groupBy(F.window("ts", size, slide).alias("window"), "word").agg(F.count(F.lit(1)).alias("count"))
    return _window_columns(counts, "count", "count").withColumnRenamed("word", "hashtag")


def rank_hashtags(final_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k hashtags per window (count descending, then tag) and the number of distinct tags.

    Applied to final window counts; each window's counts arrive complete in one micro-batch.
    """
    per_window = Window.partitionBy("window_start")
    ordered = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("hashtag").asc())
    ranked = (final_counts.withColumn("distinct_tags", F.count(F.lit(1)).over(per_window))
              .withColumn("rank", F.row_number().over(ordered)).filter(F.col("rank") <= k))
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "hashtag", "count",
                         "distinct_tags")


def write_ranked_batch(k: int = 10):
    """foreachBatch handler: rank the batch's final windows and write them under ``batch=<id>``,
    replacing that batch's output if the batch is replayed after a restart."""
    def handle(batch: DataFrame, batch_id: int, sink: str) -> None:
        (rank_hashtags(batch, k).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(sink))
    return handle


def write_update_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """foreachBatch handler for update-mode totals: keep each batch's updated rows under
    ``batch=<id>``; the newest batch of a key holds its current total."""
    (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(sink))


def latest_totals(spark: SparkSession, sink: str, key: str = "word") -> DataFrame:
    """Current totals from the update batches: per key, the row of the newest batch."""
    updates = spark.read.parquet(sink)
    return updates.groupBy(key).agg(F.max_by("count", "batch").alias("count"))


def ingest(stream: DataFrame) -> DataFrame:
    """The feed rows unchanged, flagged as ingested."""
    return stream.withColumn("ingested", F.lit(True))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, stamped with their ingest time (for trials, not production)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("timestamp").cast("timestamp_ntz").alias("event_time"),
                    F.col("timestamp").cast("timestamp_ntz").alias("arrival_time"), F.col("value").alias("text")))
