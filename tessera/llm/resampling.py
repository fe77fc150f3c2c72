"""Choosing documents that resemble good text by importance resampling.

Two generative models count the documents that hold each hashed n-gram (single tokens and the starts
of words): one over labelled good documents (the target), one over the whole corpus (the raw text).
The importance weight of a document is the ratio of its likelihoods under the two, with the ratios of rare
and of slightly tilted n-grams shrunk. Documents are then sampled without replacement in proportion to
their weights: Gumbel noise is added to each log weight, and the k largest sums stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import select_documents, stored, text_key, whole_text
from tessera.operators.ranking import global_sort
from tessera.tables import read_table

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Stands for a token that continues a run of at least four equal ones.
REPEAT = "\n"
#: Leading characters of a longer word that count as an n-gram of their own.
START = 4
#: Each model keeps its counts twice, under two hash functions, in so many buckets each.
BUCKETS = 1 << 18
#: Log ratios well below this one count for little: the slight tilt of common words would outweigh
#: rare but telling ones in long documents.
SLIGHT_RATIO = 0.7
#: Differences of so many standard deviations count half: of good documents from all labelled ones,
#: and of labelled documents from the corpus. The second are often mere copies of unlabelled texts.
GOOD_DEVIATIONS, LABELLED_DEVIATIONS = 1.0, 10.0
#: Labelled documents that the models learn from at most; with an id and a level each they take a few MB.
LABELLED_DOCUMENTS = 200_000


def token_counts(text: str) -> Counter:
    """Runs of word characters or of punctuation in lower case, counted; long repeats as ``REPEAT``."""
    tokens = TOKEN.findall(text.lower())
    if len(tokens) > 3:
        same = np.fromiter(map(hash, tokens), np.int64, len(tokens))
        same = same[1:] == same[:-1]
        for place in np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) + 3:
            tokens[place] = REPEAT
    return Counter(tokens)


def ngram_buckets(token: str) -> list[tuple[int, int]]:
    """The two buckets of each n-gram of a token: the whole token, and the start of a longer word."""
    grams = [token] if len(token) <= START else [token, "^" + token[:START]]
    hashes = [xxhash.xxh128_intdigest(gram.encode("utf-8", "surrogatepass")) for gram in grams]
    return [(h % BUCKETS, BUCKETS + (h >> 64) % BUCKETS) for h in hashes]


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How many documents hold each bucket's tokens: in all, among the labelled, among the good ones.

    ``texts`` has columns ``text`` and ``level`` (0 without a label, 1 labelled, 2 good). Each of the
    three rows has the buckets of the first hash function, those of the second, and the number of
    documents. A token counts once per document, since its repeats there are no further evidence.
    Tasks add up their own texts first. The numbers that reach the driver are as many at any input size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, 2 * BUCKETS + 1), np.int64)
        for batch in batches:
            tokens: list[Counter] = [Counter(), Counter(), Counter()]
            for text, level in zip(batch.column("text"), batch.column("level").to_pylist(), strict=True):
                tokens[level].update(token_counts(text.as_py()).keys())
                totals[level, -1] += 1
            for own, found in zip(totals, tokens, strict=True):
                for token, n in found.items():
                    for pair in ngram_buckets(token):
                        for bucket in pair:
                            own[bucket] += n
        totals = totals[::-1].cumsum(axis=0)[::-1]
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (seen, *totals[:, seen])],
                                         ["bucket", "every", "labelled", "good"])

    kinds = ["every", "labelled", "good"]
    rows = (texts.select("text", "level").mapInArrow(count, "bucket long, every long, labelled long, good long")
            .groupBy("bucket").agg(*[F.sum(kind).alias(kind) for kind in kinds]))
    found, counts = rows.toPandas(), np.zeros((3, 2 * BUCKETS + 1), np.int64)
    counts[:, found["bucket"].to_numpy()] = found[kinds].to_numpy().T
    return counts


def shrunk_ratios(part: np.ndarray, whole: np.ndarray, deviations: float) -> np.ndarray:
    """Log of each bucket's share of the documents in ``part`` over that in ``whole``.

    One document is added on both sides. Slight ratios, and differences of few standard deviations,
    shrink smoothly towards zero.
    """
    expected = whole[:-1] * (part[-1] / max(1, whole[-1]))
    ratios = np.log((part[:-1] + 1) / (expected + 1))
    apart = ((part[:-1] - expected) ** 2 / (expected + 1)) ** 2
    return ratios * ratios**2 / (ratios**2 + SLIGHT_RATIO**2) * apart / (apart + deviations**4)


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in good documents over that in the whole corpus.

    It is the sum of two ratios, good to labelled and labelled to all documents. A rare word that only
    unlabelled documents hold thus hardly speaks against them, and one that only labelled bad
    documents hold does.
    """
    every, labelled, good = counts
    return shrunk_ratios(good, labelled, GOOD_DEVIATIONS) + shrunk_ratios(labelled, every, LABELLED_DEVIATIONS)


class TokenWeights(dict):
    """Log weight of each token, computed once.

    Of an n-gram's two buckets the one nearer to zero counts: the other may be shared with a telling
    n-gram by chance.
    """

    def __init__(self, ratios: np.ndarray):
        super().__init__()
        self.ratios = ratios

    def __missing__(self, token: str) -> float:
        pairs = [(self.ratios[a], self.ratios[b]) for a, b in ngram_buckets(token)]
        value = self[token] = float(sum(min(pair, key=abs) for pair in pairs))
        return value


def weigh(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log importance weight of every row: ``id``, ``text_key``, ``log_weight``."""
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       whole_text(F.col(text_col)).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = TokenWeights(ratios)
            scores = [sum(n * weights[token] for token, n in token_counts(text.as_py()).items())
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(scores, pa.float64())],
                ["id", "text_key", "log_weight"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, text_key long, log_weight double")


def gumbel_top(weighted: DataFrame, count: int, seed: int = 11) -> DataFrame:
    """Sample ``count`` rows without replacement, with chances in proportion to their weights.

    The noise is drawn from a hash of the row, so a repeated run samples the same rows. All rows are
    sorted in parallel; rows with equal sums fall in an arbitrary order.
    """
    uniform = (F.pmod(F.xxhash64("id", "text_key", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    noisy = weighted.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = global_sort(noisy, [F.col("sample_key").desc(), F.col("text_key")], "position")
    return ranked.filter(F.col("position") <= count).drop("position")


def resample_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       seed: int = 11, labelled_documents: int = LABELLED_DOCUMENTS) -> DataFrame:
    """The documents that stay: ``id``, ``text_key``, ``log_weight`` and ``sample_key``.

    ``labels`` has ``id_col``, ``quality`` and ``toxic``. Good documents have quality 1 and are not
    toxic; a null label counts as bad. As many documents stay as the share of good ones among the
    labelled. The raw model counts every document. The target model learns from at most ``labelled_documents``
    labelled ones, chosen by a hash of their ids, so that texts meet their labels without being shuffled.
    Null and empty texts have the weight one. Without good labels nothing can be judged and every document
    stays. Repeated rows are each weighed.
    """
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("quality").isNotNull()
    judged = labels.agg(F.count(F.lit(1)).alias("all"), F.count(F.when(good, 1)).alias("good")).first()
    levels = (labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.when(good, 2).otherwise(1)).alias("level"))
              .orderBy(F.xxhash64("id"), "id").limit(labelled_documents))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    counts = count_ngrams(texts.join(F.broadcast(levels), "id", "left").fillna(0, ["level"]))
    known = counts[2, :-1].any()
    ratios = log_ratios(counts) if known else np.zeros(2 * BUCKETS)
    weighted = stored(weigh(docs, ratios, id_col, text_col), "document-weights")
    if not known:
        return weighted.withColumn("sample_key", F.col("log_weight"))
    return gumbel_top(weighted, round(weighted.count() * judged["good"] / judged["all"]), seed)


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that resampling leaves out, all columns kept."""
    return select_documents(docs, resample_documents(docs, labels, id_col, text_col), id_col, text_col)


def run_resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents kept by importance resampling towards the labelled good ones."""
    kept = resample_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return kept.select(F.col("id").alias("doc_id"), "log_weight", "sample_key", F.lit(True).alias("kept"))
