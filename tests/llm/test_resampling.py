"""Importance weights and the sample against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import resampling


def test_weights_match_plain_sums(spark):
    """A document's log weight is the sum over its tokens of their n-grams' ratios."""
    texts = ["good words here", "bad bad bad bad bad", "", None, "good, bad! words"]
    ratios = np.random.default_rng(3).normal(size=2 * resampling.BUCKETS)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: r["log_weight"] for r in resampling.weigh(docs, ratios).collect()}
    for i, text in enumerate(texts):
        plain = sum(n * sum(min(ratios[a], ratios[b], key=abs) for a, b in resampling.ngram_buckets(token))
                    for token, n in resampling.token_counts(text or "").items())
        assert got[i] == pytest.approx(plain)


def test_largest_noisy_weights_stay(spark):
    weighted = spark.range(500).select("id", (F.col("id") * 7).alias("text_key"), (F.col("id") % 5).cast("double").alias("log_weight"))
    every = resampling.gumbel_top(weighted, 500).collect()
    assert len(every) == 500
    largest = {r["id"] for r in sorted(every, key=lambda r: -r["sample_key"])[:60]}
    assert {r["id"] for r in resampling.gumbel_top(weighted, 60).collect()} == largest


def test_labelled_documents_are_bounded(spark):
    """Made-up texts; with few labelled documents allowed the raw model still counts all texts."""
    docs = spark.createDataFrame([(i, "fine text" if i % 2 else "junk junk") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = [r["id"] for r in resampling.resample_documents(docs, labels, labelled_documents=80).collect()]
    assert len(kept) == 100
    assert sum(i % 2 for i in kept) > 80
