"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Every text gets a 64-bit fingerprint from its word shingles. Distinct fingerprints are laid out in
tiles by the population counts of their four 16-bit quarters. Two fingerprints within the radius
differ by at most the radius in the sum of those counts, so most pairs of tiles are skipped. The
remaining pairs are compared in full with exclusive-or and bit counts. Linked fingerprints are then
joined into connected components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.documents import select_documents, stored, text_key, whole_text
from tessera.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints that a task holds of one tile; larger tiles are dealt into several blocks.
BLOCK_ROWS = 16_384
# Cells of one comparison: 8 bytes each.
_CELLS = 1 << 21


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A to Z in lower case, repeats included.

    A bit is set if it is set in over half the shingles' hashes. A text with fewer words is one
    shingle; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = ends - lengths, ends[min(words_per_shingle, len(words)) - 1:]
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), 1 << 16):
        pairs = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist(), strict=False)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(ends), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``id``, ``text_key`` and ``print`` (the fingerprint as a signed long) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       whole_text(F.col(text_col)).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_buffer().to_pybytes(), words_per_shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(prints, pa.int64())],
                ["id", "text_key", "print"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, text_key long, print long")


def near_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``distance`` bits, as indices into ``left`` and ``right``."""
    return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= distance)


def star_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all near pairs do, one per fingerprint at most."""
    rows, cols = near_pairs(left, right, distance)
    nodes, places = np.unique(np.concatenate([left[rows], right[cols]]), return_inverse=True)
    a, b = places[:len(rows)], places[len(rows):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        moved = root.copy()
        np.minimum.at(moved, a, least)
        np.minimum.at(moved, b, least)
        np.minimum.at(moved, root[a], least)
        np.minimum.at(moved, root[b], least)
        moved = moved[moved]
        if np.array_equal(moved, root):
            break
        root = moved
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def _tile_steps(distance: int) -> list[int]:
    """Steps from a tile to the neighbours it is compared with: one of each two opposite steps."""
    steps = [sum(d << (5 * i) for i, d in enumerate(deltas))
             for deltas in itertools.product(range(-distance, distance + 1), repeat=4)
             if sum(map(abs, deltas)) <= distance]
    return sorted(step for step in steps if step > 0)


def tile_links(prints: DataFrame, distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values within ``distance`` bits.

    Every fingerprint lives in one block of its tile and visits the later blocks of its tile and all
    blocks of the neighbouring tiles. A task holds the residents of one block and streams visitors.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    tile = sum((F.shiftleft(count.cast("int"), 5 * i) for i, count in enumerate(quarters)), F.lit(0))
    tiled = prints.select("print", tile.alias("tile"))
    # At most 17 ** 4 rows.
    blocks = stored(tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("blocks")),
                    "tile-blocks")
    homes = tiled.join(blocks, "tile").withColumn("home", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
    residents = homes.select("tile", F.col("home").alias("block"), F.lit(0).alias("visits"), "print")
    inside = homes.filter("home + 1 < blocks").select(
        "tile", F.explode(F.sequence(F.col("home") + 1, F.col("blocks") - 1)).alias("block"), F.lit(1).alias("visits"), "print")
    neighbours = F.array(*[F.col("tile") + step for step in _tile_steps(distance)]).cast("array<int>")
    outside = tiled.select("print", F.explode(neighbours).alias("tile")).join(blocks, "tile").select(
        "tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("visits"), "print")
    meetings = (residents.unionByName(inside).unionByName(outside)
                .repartition("tile", "block").sortWithinPartitions("tile", "block", "visits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, np.empty(0, np.int64)
        for batch in batches:
            tiles, nos, visits, values = (column.to_numpy() for column in batch.columns)
            turns = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(nos) != 0) | (np.diff(visits) != 0)) + 1
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for start, end in itertools.pairwise([0, *turns.tolist(), len(values)]):
                place, group = (tiles[start], nos[start]), values[start:end]
                if place != current:
                    current, held = place, np.empty(0, np.int64)
                if not visits[start]:
                    held = np.concatenate([held, group])
                if not len(held):
                    continue
                step = max(1, _CELLS // len(held))
                found += [star_links(group[at:at + step], held, distance) for at in range(0, len(group), step)]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return meetings.mapInArrow(compare, "a long, b long")


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words_per_shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group rows whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``id``, ``text_key``, ``print``, ``component_id`` (the smallest id
    that can be reached, its own included) and ``kept`` (true for the row with that id). Null texts
    count as empty, null ids as larger than all others, rows that repeat id and text are kept or left
    together, and an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key"))
    distinct = stored(prints.groupBy("print").agg(first.alias("first")), "distinct-fingerprints")
    roots = connected_components(tile_links(distinct.select("print"), distance))
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    keepers = grouped.groupBy("root").agg(F.min("first").alias("keeper"))
    named = grouped.join(keepers, "root").select("print", "keeper")
    kept = F.col("id").eqNullSafe(F.col("keeper.id")) & (F.col("text_key") == F.col("keeper.text_key"))
    return prints.join(named, "print").select(
        "id", "text_key", "print", F.col("keeper.id").alias("component_id"), kept.alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near copies, all columns kept."""
    kept = find_near_copies(docs, id_col, text_col).filter("kept")
    return select_documents(docs, kept, id_col, text_col, once=True)


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = find_near_copies(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
