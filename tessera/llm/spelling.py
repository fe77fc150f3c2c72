"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

The vocabulary is indexed in both directions. A word's near words share its first or its second half, so
two searches find them all: one matches the first half and goes on to the right, the other matches the
second half and goes on to the left. Each allows one error on its way. An index covers a range of the
sorted vocabulary and gives, for any string, the interval of ranks of the suffixes that begin with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.documents import ascii_lower, stored
from tessera.session import shared_root

#: Letters of a word: the English ones and the accented ones of Western European languages.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words in the index of one task, and words that it searches at once.
BLOCK_WORDS, SEARCH_WORDS = 50_000, 10_000
LAST_CHARACTER = "\U0010ffff"


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The vocabulary: ``word`` and how often it occurs, ``n``. A to Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                found.update(LETTERS.findall(text.as_py()))
            kept = [(word, n) for word, n in found.items() if len(word) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                              pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter(F.col("text").isNotNull())
    return (texts.mapInArrow(count, "word string, n long").groupBy(ascii_lower(F.col("word")).alias("word"))
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of the given lengths: each element's row, and its place in the row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class WordIndex:
    """An FM-index over words, each closed by a delimiter, that reads words from left to right.

    It sorts the reversed beginnings of all words. For each of them ``following`` is the word's next
    letter, 0 at its end. ``extend`` takes an interval of ranks one letter further.
    """

    def __init__(self, words: list[str]):
        self.words, self.letters = words, sorted(set("".join(words)))
        letters, lengths = self.codes(words)
        owner, place = _ragged(lengths + 1)
        self.size = len(owner)
        following = np.zeros(self.size, np.int64)
        following[place < lengths[owner]] = letters
        rank = np.where(place > 0, np.roll(following, 1), 0)
        step = 1
        while step <= lengths.max(initial=0):
            before = np.zeros(self.size, np.int64)
            before[step:] = rank[:-step]
            before[place < step] = 0
            values, rank = np.unique(rank * (rank.max() + 1) + before, return_inverse=True)
            if len(values) == self.size - len(words) + 1:
                break
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.following = following[order]
        #: Sorted by letter, then rank: a letter's place here is the rank of the beginning that it completes.
        self.steps = np.sort(self.following * self.size + np.arange(self.size))
        self.ends = np.flatnonzero(self.following == 0)
        self.end_words = owner[order[self.ends]]

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The letters of all words, numbered from 1 in the index's alphabet, and the words' lengths."""
        alphabet = np.array([ord(c) for c in self.letters] + [0x110000], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        found = np.searchsorted(alphabet, letters)
        return (np.where(alphabet[found] == letters, found, len(self.letters)) + 1,
                np.fromiter(map(len, words), np.int64, len(words)))

    def extend(self, low: np.ndarray, high: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.searchsorted(self.steps, letters * self.size + low), np.searchsorted(self.steps, letters * self.size + high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that can follow in each interval: the interval's number and the letter."""
        sizes, wide = high - low, len(self.letters)
        small = np.flatnonzero(sizes <= wide)
        rows, places = _ragged(sizes[small])
        letters = self.following[low[small][rows] + places]
        pairs = np.unique((small[rows] * (wide + 1) + letters)[letters > 0])
        large = np.flatnonzero(sizes > wide)
        return (np.concatenate([pairs // (wide + 1), np.repeat(large, wide)]),
                np.concatenate([pairs % (wide + 1), np.tile(np.arange(1, wide + 1), len(large))]))

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one letter after the first ``exact`` letters of the query."""
        letters, lengths = self.codes(queries)
        starts = np.cumsum(lengths) - lengths
        query = np.arange(len(queries))
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.words), np.int64)
        # Searches that have made their error: query and interval.
        nothing = np.zeros((3, 0), np.int64)
        erring, found = nothing, []
        for place in range(int(lengths.max(initial=0)) + 1):
            free = np.flatnonzero(exact[query] <= place)
            missing = free[lengths[query[free]] > place]
            later = [np.stack([query[missing], low[missing], high[missing]])]
            at, letter = self.branches(low[free], high[free])
            at = free[at]
            more = np.stack([query[at], *self.extend(low[at], high[at], letter)])
            present, now = more[1] < more[2], lengths[more[0]] > place
            own = np.zeros(more.shape[1], np.int64)
            own[now] = letters[starts[more[0][now]] + place]
            later.append(more[:, present & now & (own != letter)])
            erring = np.concatenate([erring, more[:, present]], axis=1)
            done = lengths[erring[0]] == place
            found.append(self.complete(erring[:, done]))
            erring = self.advance(erring[:, ~done], letters, starts, place)
            erring = np.concatenate([erring, *later], axis=1)
            going = lengths[query] > place
            query, low, high = self.advance(np.stack([query[going], low[going], high[going]]), letters, starts, place)
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pairs[0], pairs[1]

    def advance(self, searches: np.ndarray, letters: np.ndarray, starts: np.ndarray, place: int) -> np.ndarray:
        """Take searches over the query's letter at ``place``; those without any word left end."""
        query, low, high = searches
        low, high = self.extend(low, high, letters[starts[query] + place])
        return np.stack([query, low, high])[:, low < high]

    def complete(self, searches: np.ndarray) -> np.ndarray:
        """Query and word of each search whose interval holds the end of a word."""
        query, low, high = searches
        end = np.searchsorted(self.ends, low)
        hit = end < np.searchsorted(self.ends, high)
        return np.stack([query[hit], self.end_words[end[hit]]])


def _near_in_block(backward: bool):
    """Per word that visits a block: its near words there, found from one half of the word.

    Words come and are searched reversed if ``backward``; they are returned as they read.
    """
    reading = -1 if backward else 1

    def search(block: pd.DataFrame) -> pd.DataFrame:
        members = block[block["member"]].sort_values("word")
        words, counts = members["word"].tolist(), members["n"].to_numpy()
        index, visitors, parts = WordIndex(words), block["word"].tolist(), []
        for start in range(0, len(visitors), SEARCH_WORDS):
            queries = visitors[start:start + SEARCH_WORDS]
            halves = np.array([len(q) - len(q) // 2 if backward else len(q) // 2 for q in queries], np.int64)
            query, near = index.near(queries, halves)
            if backward:
                # The other search finds the words that share the first half.
                new = [queries[q][halves[q]:] != words[w][max(0, len(words[w]) - len(queries[q]) + halves[q]):]
                       for q, w in zip(query, near)]
                query, near = query[new], near[new]
            parts.append(pd.DataFrame({"word": [queries[q][::reading] for q in query],
                                       "near": [words[w][::reading] for w in near], "near_n": counts[near]}))
        pairs = pd.concat(parts)
        pairs = pairs.sort_values(["near_n", "near"], ascending=[False, True])
        best = pairs.groupby("word", sort=False).agg(near=("near", "first"), near_n=("near_n", "first"), found=("near", "size"))
        return best.reset_index().astype({"word": object, "near": object})[["word", "near", "near_n", "found"]]

    return search


def _near_words(vocabulary: DataFrame, backward: bool, block_words: int) -> DataFrame:
    """Near words that share the first half (``backward``: only the second half), summed up per block."""
    count = vocabulary.count()
    text = F.reverse("word") if backward else F.col("word")
    shared_root(vocabulary.sparkSession)
    ordered = (vocabulary.select(text.alias("word"), "n")
               .repartitionByRange(max(1, -(-count // block_words)), "word").checkpoint())
    # One word per block reaches the driver.
    firsts = sorted(r["first"] for r in ordered.groupBy(F.spark_partition_id()).agg(F.min("word").alias("first")).collect())
    firsts = np.array(firsts, object)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            starts = [w[:len(w) - len(w) // 2 if backward else len(w) // 2] for w in words]
            first = np.maximum(np.searchsorted(firsts, np.array(starts, object), "right") - 1, 0)
            last = np.searchsorted(firsts, np.array([s + LAST_CHARACTER for s in starts], object), "right") - 1
            home = np.searchsorted(firsts, np.array(words, object), "right") - 1
            rows, places = _ragged(last - first + 1)
            block = first[rows] + places
            yield pa.RecordBatch.from_arrays([pa.array(block), batch.column("word").take(pa.array(rows)),
                                              batch.column("n").take(pa.array(rows)), pa.array(block == home[rows])],
                                             ["block", "word", "n", "member"])

    visits = ordered.mapInArrow(visit, "block long, word string, n long, member boolean")
    return visits.groupBy("block").applyInPandas(_near_in_block(backward), "word string, near string, near_n long, found long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until no further form comes; each round doubles the steps taken.

    A form is at least twice as frequent as its word, so there are few rounds and no loops.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.drop("moved").join(ahead, "root", "left")
                         .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                         "spelling-roots")
        if reached.filter("moved").isEmpty():
            return reached.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every frequent word with the more frequent spelling that it probably stands for.

    Words are runs of letters with at least ``min_length`` letters and ``min_count`` occurrences. Two are near
    if one letter is inserted, deleted or replaced. ``form`` is the near word that occurs most (ties: the
    first in code-point order), if it occurs at least twice as often, else null; ``root`` is where the forms
    lead in the end, the word itself without a form. ``n_near`` counts near words, ``form_n`` is the form's ``n``.
    Null and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    vocabulary = stored(word_counts(docs, text_col, min_length, min_count), "vocabulary")
    near = _near_words(vocabulary, False, block_words).unionByName(_near_words(vocabulary, True, block_words))
    best = near.groupBy("word").agg(F.sum("found").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form_n = -F.col("best.rank")
    is_form = form_n >= 2 * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, form_n).alias("form_n")), "spelling-forms")
    roots = _last_forms(words.filter(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
