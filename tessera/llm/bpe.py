"""Byte-level BPE token ids for whole documents, each distinct word encoded once.

Documents are split into words and stored as numbers that point into a small word list per chunk of
documents. The word lists meet in one table by word, where every distinct word is encoded once. The
ids go back to each chunk by the word's place in its list, and the documents' numbers are replaced
by ids. Decoding looks every id up in the vocabulary's table of byte pieces.

The tokenizer is a file of the ``tokenizers`` library with a byte-level pre-tokenizer.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.documents import text_key, whole_text
from tessera.session import fresh_dir, unique_name
from tessera.tables import read_table

#: Words of one chunk of documents. A task holds one chunk at a time.
CHUNK_WORDS = 6_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"

# Below this code point all versions of Unicode that the libraries use sort characters alike.
_COMMON = 0x558


def _characters(group: Callable[[str], bool]) -> str:
    """The common characters of a group as ranges for a regular expression."""
    members = [code for code in range(_COMMON) if group(chr(code))]
    runs = itertools.groupby(enumerate(members), lambda pair: pair[1] - pair[0])
    spans = [[code for _, code in run] for _, run in runs]
    return "".join(f"\\u{span[0]:04x}-\\u{span[-1]:04x}" for span in spans)


_L = _characters(lambda char: unicodedata.category(char)[0] == "L")
_N = _characters(lambda char: unicodedata.category(char)[0] == "N")
# White space by Unicode; Python's own test also takes in the separators U+001C to U+001F.
_S = _characters(lambda char: char.isspace() and not "\x1c" <= char <= "\x1f")
# The split pattern of byte-level BPE.
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_RARE = re.compile(f"[^\\u0000-\\u{_COMMON - 1:04x}]")


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding; raises ValueError if it isn't plain byte-level BPE."""
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    if (parts["model"]["type"], split.get("type"), split.get("use_regex"), split.get("add_prefix_space"),
            parts["normalizer"]) != ("BPE", "ByteLevel", True, False, None):
        raise ValueError("a byte-level BPE tokenizer without normalizer and prefix blank is needed")
    # Spark already gives every core a task of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """A function that splits a text as the tokenizer does before it merges bytes."""
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def split_plain(text: str) -> list[str]:
        if not _RARE.search(text):
            return WORD.findall(text)
        return [text[start:end] for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[str]:
        if not special or not special.search(text):
            return split_plain(text)
        parts = special.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else split_plain(part))]

    return split


class _Places(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


def by_frequency(places: dict[str, int], numbers: list[np.ndarray]) -> tuple[list[str], list[np.ndarray]]:
    """The words from the most to the least frequent, and ``numbers`` renumbered to match."""
    counts = np.zeros(len(places), np.int64)
    for own in numbers:
        np.add.at(counts, own, 1)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(places), np.uint32)
    rank[order] = np.arange(len(places))
    words = list(places)
    return [words[i] for i in order], [rank[own] for own in numbers]


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, all first bytes together, then all second bytes and so on: packs well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def split_documents(docs: DataFrame, definition: str, id_col: str, text_col: str, chunk_words: int) -> DataFrame:
    """Store the documents as word numbers and each chunk's word list, both in buckets by chunk.

    Columns: ``chunk``; ``id``, ``text_key`` and ``numbers`` for a document; ``words`` for a list.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       whole_text(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, names = word_splitter(load_tokenizer(definition)), ["chunk", "id", "text_key", "numbers", "words"]
        chunk, places, held = TaskContext.get().partitionId() << 24, _Places(), 0

        owners: list[pa.RecordBatch] = []
        numbers: list[np.ndarray] = []

        def chunk_rows() -> Iterator[pa.RecordBatch]:
            words, ranked = by_frequency(places, numbers)
            at = 0
            for part in owners:
                packed = [to_planes(own) for own in ranked[at:at + len(part)]]
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(part)), *part.columns, pa.array(packed, pa.binary()),
                     pa.nulls(len(part), pa.list_(pa.string()))], names)
            if words:
                empty = [pa.nulls(1, column.type) for column in owners[0].columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), *empty, pa.nulls(1, pa.binary()), pa.array([words], pa.list_(pa.string()))], names)

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                for text in part.column("text"):
                    words = splitter(text.as_py())
                    numbers.append(np.fromiter(map(places.__getitem__, words), np.uint32, len(words)))
                    held += len(words)
                owners.append(part.select(["id", "text_key"]))
                if held >= chunk_words:
                    yield from chunk_rows()
                    chunk, places, held = chunk + 1, _Places(), 0
                    owners, numbers = [], []
        if owners:
            yield from chunk_rows()

    table = unique_name("split_documents")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.mapInArrow(split, f"chunk long, id {kind}, text_key long, numbers binary, words array<string>")
     .write.option("path", fresh_dir(spark, table)).option("compression", "zstd")
     .bucketBy(buckets, "chunk").saveAsTable(table))
    return spark.table(table)


def encode_words(entries: DataFrame, definition: str) -> DataFrame:
    """Encode each distinct word once: ``chunk`` and the packed ``places``, ``lengths`` and ``ids``.

    ``entries`` has columns ``chunk``, ``place`` and ``word``. All entries of a word meet in one task, one
    for each chunk.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last, last_ids = load_tokenizer(definition), None, []
        for batch in batches:
            words, owner = batch.column("word").to_pylist(), []
            distinct = [word for word, _ in itertools.groupby(words)]
            fresh = distinct[1:] if distinct[0] == last else distinct
            ids = [last_ids] * (distinct[0] == last) + [
                found.ids for found in tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
            last, last_ids = distinct[-1], ids[-1]
            owner = np.repeat(np.arange(len(distinct)), [sum(1 for _ in group) for _, group in itertools.groupby(words)])
            chunks, places = batch.column("chunk").to_numpy(), batch.column("place").to_numpy()
            order = np.argsort(chunks, kind="stable")
            packed = []
            for part in np.split(order, np.flatnonzero(np.diff(chunks[order])) + 1):
                own = [ids[i] for i in owner[part]]
                packed.append((chunks[part[0]], to_planes(places[part]), to_planes(np.array(list(map(len, own)))),
                               to_planes(np.fromiter(itertools.chain.from_iterable(own), np.int64))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packed, strict=True)],
                                             ["chunk", "places", "lengths", "ids"])

    return (entries.repartition("word").sortWithinPartitions("word")
            .mapInArrow(encode, "chunk long, places binary, lengths binary, ids binary"))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after the other."""
    offsets = np.cumsum(lengths) - lengths
    return values[np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)]


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The token ids of every row: ``id``, ``text_key``, ``ids`` and ``ids_sha256``.

    The digest covers the ids as 32-bit little-endian integers.

    Ids are those of the tokenizers library without special tokens around the text; the tokenizer's
    own special tokens count where they stand in the text. Null and empty texts have no ids, repeated
    rows are each encoded, and an empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    stored = split_documents(docs, definition, id_col, text_col, chunk_words)
    entries = stored.filter("words is not null").select("chunk", F.posexplode("words").alias("place", "word"))
    found = encode_words(entries, definition)
    numbered = stored.filter("numbers is not null").select("chunk", "id", "text_key", "numbers")

    def place_ids(documents: pa.Table, words: pa.Table) -> pa.Table:
        columns = [np.concatenate([np.empty(0, np.uint32), *map(from_planes, words.column(name).to_pylist())])
                   .astype(np.int64) for name in ("places", "lengths", "ids")]
        places, word_lengths, ids = columns
        starts, lengths = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        starts[places], lengths[places] = np.cumsum(word_lengths) - word_lengths, word_lengths
        ids, sizes, parts = ids.astype(np.int32), [0], []
        for packed in documents.column("numbers"):
            numbers = from_planes(packed.as_py())
            parts.append(gather(ids, starts[numbers], lengths[numbers]))
            sizes.append(len(parts[-1]))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), np.concatenate([ids[:0], *parts]))
        digests = pa.array([hashlib.sha256(own.astype("<u4")).hexdigest() for own in parts], pa.string())
        return pa.table({"id": documents.column("id"), "text_key": documents.column("text_key"), "ids": lists,
                         "ids_sha256": digests})

    kind = numbered.schema["id"].dataType.simpleString()
    return numbered.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        place_ids, f"id {kind}, text_key long, ids array<int>, ids_sha256 string")


def byte_pieces(definition: str) -> list[bytes]:
    """The bytes that each token id stands for."""
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    parts = json.loads(definition)
    pieces = {number: bytes(byte_of[char] for char in piece) for piece, number in parts["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"].encode() for token in parts["added_tokens"]}
    return [pieces.get(number, b"") for number in range(max(pieces) + 1)]


def decode_documents(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the decoded ``text`` to rows that have a column ``ids``.

    The vocabulary has a fixed size, so its table of pieces goes along with the query and every id is
    joined to its piece in place. Bytes that are not UTF-8 become replacement characters, and ids
    outside the vocabulary stand for nothing.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = F.split(F.lit(",".join(piece.hex() for piece in byte_pieces(file.read()))), ",")
    joined = F.array_join(F.transform("ids", lambda number: F.get(pieces, number)), "")
    return tokens.withColumn("text", F.make_valid_utf8(F.unhex(joined).cast("string")))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report its length in tokens and both digests."""
    path = default_tokenizer()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), path)
    return decode_documents(encoded, path).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2("text", 256).alias("decoded_sha256"))
