"""Removing passages that occur more than once anywhere in the corpus.

Each run of ``length`` words (a window) is represented by an anchor: the word sequence with the
smallest hash inside it, as in winnowing. Equal windows have equal anchors in the same place, so
documents only need to be joined on their anchors. From each shared anchor the match is extended to
both sides: first over the whole span of windows that the anchor stands for, and where spans differ,
window by window. Neighbouring repeated windows add up to the maximal repeats.

Copies of a span are counted within each task before the shuffle and compared once, so a passage
that very many documents share costs no more than a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import stored, text_key, whole_text
from tessera.tables import read_table

MIN_WORDS = 35
ANCHOR_WORDS = 8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
# Distinct words whose hashes a task keeps.
_KNOWN_WORDS = 500_000


class WordHashes(dict):
    """Hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _KNOWN_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Sequences:
    """Hashes of any word sequences of one text: equal sequences have equal hashes wherever they start."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes) + 1, _BASE, np.uint64)
        back = np.full(len(hashes) + 1, _INVERSE, np.uint64)
        powers[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:-1])])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = ((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64)) * _MIX
        return ((mixed ^ (mixed >> np.uint64(31))) * _BASE).view(np.int64)


def find_anchors(hashes: np.ndarray, length: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """For each anchor of a text: its hash, the hash of its span, its first window and their number."""
    windows = len(hashes) - length + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 4
    sequences, starts = Sequences(hashes), np.arange(len(hashes) - anchor_words + 1)
    seeds = sequences.hash(starts, starts + anchor_words)
    inside = np.lib.stride_tricks.sliding_window_view(seeds, length - anchor_words + 1)
    anchors = np.arange(windows) + inside.argmin(axis=1)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    count = np.diff(np.append(first, windows))
    return seeds[anchors[first]], sequences.hash(first, first + count + length - 1), first, count


def anchor_rows(rows: DataFrame, length: int, anchor_words: int) -> DataFrame:
    """``id``, ``text_key``, ``anchor``, ``span``, ``first`` and ``windows`` for every anchor of every text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [find_anchors(known.of(text.as_buffer().to_pybytes().split()), length, anchor_words)
                         for text in part.column("text")]
                owners = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(owners), part.column("text_key").take(owners), *columns],
                    ["id", "text_key", "anchor", "span", "first", "windows"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(emit, f"id {kind}, text_key long, anchor long, span long, first long, windows long")


def _same_row(left: DataFrame, right: DataFrame):
    return left["id"].eqNullSafe(right["id"]) & (left["text_key"] == right["text_key"])


def extended_windows(rows: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """The windows of each span: ``anchor``, ``span``, ``copies``, ``place`` and the hash ``window``.

    ``spans`` names one document that holds the span. Its text is read once for all of its spans.
    """
    wanted = spans.groupBy("id", "text_key").agg(
        F.collect_list(F.struct("anchor", "span", "copies", "first", "windows")).alias("spans"))
    joined = rows.join(wanted, _same_row(rows, wanted)).select("text", "spans")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for text, listed in zip(batch.column("text"), batch.column("spans"), strict=True):
                sequences = Sequences(known.of(text.as_buffer().to_pybytes().split()))
                anchor, span, copies, first, windows = (c.to_numpy() for c in listed.values.flatten())
                owner = np.repeat(np.arange(len(first)), windows)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
                start = first[owner] + place
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (anchor[owner], span[owner], copies[owner], place,
                                           sequences.hash(start, start + length))],
                    ["anchor", "span", "copies", "place", "window"])

    return joined.mapInArrow(emit, "anchor long, span long, copies long, place long, window long")


def repeated_windows(rows: DataFrame, length: int, anchor_words: int) -> DataFrame:
    """Windows that occur elsewhere too: ``id``, ``text_key``, ``first`` and ``mask``.

    Bit i of ``mask`` stands for the window that starts i words after ``first``.
    """
    anchors = anchor_rows(rows, length, anchor_words)
    shared = (anchors.groupBy("anchor")
              .agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("least"), F.max("span").alias("most"))
              .filter("n > 1").select("anchor", (F.col("least") == F.col("most")).alias("alike")))
    matched = stored(anchors.join(stored(shared, "shared-anchors"), "anchor"), "matched-anchors")
    whole = matched.filter("alike").withColumn("mask", F.expr("shiftleft(1L, cast(windows as int)) - 1"))

    example = F.min(F.struct("id", "text_key", "first", "windows"))
    spans = (matched.filter("not alike").groupBy("anchor", "span")
             .agg(F.count(F.lit(1)).alias("copies"), example.alias("example"))
             .select("anchor", "span", "copies", "example.*"))
    windows = stored(extended_windows(rows, spans, length).distinct(), "compared-windows")
    # Stored before they are joined, so that Spark can split a passage that very many documents share.
    twice = stored(windows.groupBy("anchor", "window").agg(F.sum("copies").alias("found")).filter("found > 1"), "repeated-windows")
    masks = stored(windows.join(twice, ["anchor", "window"]).groupBy("anchor", "span")
                   .agg(F.bit_or(F.expr("shiftleft(1L, cast(place as int))")).alias("mask")), "span-masks")
    partly = matched.filter("not alike").join(masks, ["anchor", "span"])
    columns = ["id", "text_key", "first", "mask"]
    return whole.select(columns).unionByName(partly.select(columns))


def keep_words(words: list[bytes], repeats: list[tuple[int, int]], length: int) -> list[bytes]:
    """``words`` without those that a repeated window covers."""
    change = np.zeros(len(words) + 1, np.int64)
    for first, mask in repeats:
        while mask:
            low = (mask & -mask).bit_length() - 1
            run = (~(mask >> low) & ((mask >> low) + 1)).bit_length() - 1
            change[first + low] += 1
            change[first + low + run - 1 + length] -= 1
            mask &= ~(((1 << run) - 1) << low)
    covered = np.cumsum(change[:-1]) > 0
    return [words[i] for i in np.flatnonzero(~covered)]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MIN_WORDS,
                   anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words which also starts anywhere else.

    Words are separated by ASCII white space. Returns one row per input row: ``id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the words left, joined by one blank). All copies of a repeat go,
    and repeats are judged on the input. Null texts have no words; of repeated rows each counts as a
    place of its own; an empty table gives an empty result. ``length`` - ``anchor_words`` must be below 62.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       whole_text(F.col(text_col)).alias("text"))
    repeats = repeated_windows(rows, length, anchor_words).groupBy("id", "text_key").agg(
        F.collect_list(F.struct("first", "mask")).alias("repeats"))
    joined = rows.join(repeats, _same_row(rows, repeats), "left").select(rows["id"], "text", "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            for text, listed in zip(batch.column("text"), batch.column("repeats"), strict=True):
                words = kept = text.as_buffer().to_pybytes().split()
                if listed.is_valid:
                    kept = keep_words(words, list(zip(*(c.to_pylist() for c in listed.values.flatten()), strict=True)), length)
                totals.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept_text string")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats other text, and a digest of what is left."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                          F.sha2("kept_text", 256).alias("kept_sha256"))
