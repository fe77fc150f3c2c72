"""Spelling variants against a plain comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tessera.llm import spelling


def one_letter_apart(one: str, other: str) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(other) == len(one) + 1 and any(other[:i] + other[i + 1:] == one for i in range(len(other)))


def plain_variants(texts) -> set[tuple]:
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts if text for run in spelling.LETTERS.findall(text))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_letter_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best is not None and words[best] >= 2 * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


@pytest.mark.parametrize("block_words", [3, 40, 10_000])
def test_matches_plain_comparison(spark, block_words):
    """Made-up words from few letters, so that most have near words in other blocks."""
    draw = random.Random(block_words)
    words = ["".join(draw.choice("abÀÿ") for _ in range(draw.choice([4, 5, 5, 6, 7]))) for _ in range(400)]
    words += ["b" * 300, "b" * 299, "Z" + "b" * 299]
    texts = [" ".join(draw.choices(words, weights=[1 + 40 // (i + 1) for i in range(len(words))], k=800)) for _ in range(20)]
    texts += [None, "", "b" * 300 + " 1" + ("b" * 299 + ".") * 4] * 3
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {tuple(r) for r in spelling.spelling_variants(docs, block_words=block_words).collect()}
    assert got == plain_variants(texts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([("a b",), (None,)], "text string")).count() == 0
