"""Finding benchmark items that leaked into documents, up to a few changed characters.

An item may differ from its copy in a document by a number of edits, its error budget. Cut into one
piece more than that, at least one piece must occur unchanged. All pieces are searched for at once
in every document. Around each hit the item is compared by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.documents import stored, text_key, whole_text
from tessera.tables import read_table

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Items shorter than this must occur unchanged.
SHORT_ITEM = 40
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 2_000_000


def normalise(text: str) -> str:
    """Lower case, white space as single blanks."""
    return " ".join(text.lower().split())


def error_budget(item: str, error_rate: float = ERROR_RATE) -> int:
    return int(len(item) * error_rate) if len(item) >= SHORT_ITEM else 0


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into ``budget`` + 1 pieces of nearly equal length, each with its place."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def closest_match(item: str, text: str, budget: int) -> int | None:
    """The fewest edits that turn ``item`` into any part of ``text``, or null if over ``budget``.

    Myers' algorithm: one column of the edit matrix is held as two bit vectors of differences.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, score, best = full, 0, len(item), len(item)
    for char in text:
        same = masks.get(char, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        score += bool(up & last) - bool(down & last)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
    return best if best <= budget else None


def piece_automaton(items: list[tuple], error_rate: float) -> ahocorasick.Automaton:
    """Finds every piece of every item; a piece's value lists its items and its places in them."""
    places: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        for start, piece in pieces(item, error_budget(item, error_rate)):
            places.setdefault(piece, []).append((number, start))
    automaton = ahocorasick.Automaton()
    for piece, found in places.items():
        automaton.add_word(piece, (len(piece), found))
    automaton.make_automaton()
    return automaton


def leaks_in(text: str, items: list[tuple], automaton: ahocorasick.Automaton, error_rate: float) -> dict[int, int]:
    """Number of each item found in ``text``, with its fewest edits."""
    text, windows = normalise(text), {}
    for end, (length, found) in automaton.iter(text):
        for number, start in found:
            windows.setdefault(number, set()).add(end + 1 - length - start)
    best: dict[int, int] = {}
    for number, starts in windows.items():
        item = items[number][1]
        budget = error_budget(item, error_rate)
        covered = -len(item) - 1
        for start in sorted(starts):
            # Hits of neighbouring pieces point to the same place; one comparison covers them.
            if start <= covered:
                continue
            covered = start + budget
            edits = closest_match(item, text[max(0, start - budget):start + len(item) + 3 * budget], budget)
            if edits is not None and edits < best.get(number, budget + 1):
                best[number] = edits
            if edits == 0:
                break
    return best


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """The distinct benchmark items in blocks of about ``block_chars`` characters."""
    block, held = [], 0
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).distinct()
    for row in rows.toLocalIterator():
        if item := normalise(row["text"] or ""):
            block.append((row["id"], item))
            held += len(item)
        if held >= block_chars:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", error_rate: float = ERROR_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document and benchmark item that it holds: ``id``, ``text_key``, ``item_id``, ``edits``.

    Case and the kind of white space do not matter. Null and empty items and texts match nothing, and
    repeated rows are each reported. Each block of items takes one pass over the documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       whole_text(F.col(text_col)).alias("text"))
    kind, item_kind = rows.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType
    item_type = to_arrow_type(item_kind)
    schema = f"id {kind}, text_key long, item_id {item_kind.simpleString()}, edits int"

    def search(items: list[tuple]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = piece_automaton(items, error_rate)
            for batch in batches:
                found = [(row, items[number][0], edits) for row, text in enumerate(batch.column("text"))
                         for number, edits in leaks_in(text.as_py(), items, automaton, error_rate).items()]
                if found:
                    at, names, edits = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(at)), batch.column("text_key").take(pa.array(at)),
                         pa.array(names, item_type), pa.array(edits, pa.int32())], ["id", "text_key", "item_id", "edits"])
        return rows.mapInArrow(scan, schema)

    found = [stored(search(block), "leaks") for block in item_blocks(benchmark, item_col, item_text_col, block_chars)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns kept."""
    leaked = find_leaks(docs, benchmark, id_col, text_col).select("id", "text_key").distinct()
    names = leaked.select(F.col("id").alias("leaked_id"), F.col("text_key").alias("leaked_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"))
    same = F.col("id").eqNullSafe(F.col("leaked_id")) & (F.col("text_key") == F.col("leaked_key"))
    return rows.join(names, same, "left_anti").select("row.*")


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edits."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "edits")
