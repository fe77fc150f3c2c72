"""Finding personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find what is certain. Loose ones propose more spans, which may overlap. Boosted trees judge
these by their format and the words around them, and a threshold per kind, set on labelled examples that
the trees have not seen, decides which count. All of it runs as SQL expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import stored, whole_text
from tessera.llm.labelled_spans import labelled_spans
from tessera.tables import read_table

KINDS = ["email", "ip", "card", "phone"]


def _run(letters: str) -> str:
    """A whole run of these characters. Starting only at its beginning keeps long runs linear."""
    return rf"(?:(?<![{letters}])|\G)[{letters}]++"


#: Kind, whether matches are certain, a text that all matches contain, and the pattern.
GENERATORS = [
    ("email", True, "@", _run("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", True, ".", _run("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", True, None, r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", True, "+", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email", False, "at", _run("A-Za-z0-9._%+-") + r"\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++"),
    ("ip", False, ":", _run("0-9A-Fa-f") + r"(?::{1,2}[0-9A-Fa-f]{1,4}+){2,7}+"),
    ("phone", False, None, r"(?<![0-9+])[(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,14}+(?![0-9])"),
    ("phone", False, None, r"[(][0-9]{2,5}+[)]\x20?[0-9](?:[\x20-]?[0-9]){4,9}+"),
]
BEFORE, AFTER = 40, 20
#: Labelled examples used, the share of them kept for the thresholds, and the precision asked for there.
EXAMPLES, HELD_OUT, PRECISION = 4000, 0.3, 0.995


def proposed_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per match of any pattern, and one without a kind for a row of ``docs`` that has none.

    Columns: ``id``, ``row`` (names the row of ``docs``), ``generator``, ``kind``, ``certain``, ``start``,
    ``stop`` (code points), ``found`` and the text ``before`` and ``after`` it.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                        whole_text(F.col(text_col)).alias("text"))
    digits = F.col("text").rlike("[0-9]")
    matches, gaps = [], []
    for i, (_, _, part, pattern) in enumerate(GENERATORS):
        possible = digits if part is None else F.contains("text", F.lit(part))
        matches.append(F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(f"matches{i}"))
        gaps.append(F.when(possible, F.split("text", pattern, -1)).alias(f"gaps{i}"))

    def spans(i: int) -> Column:
        gap = F.col(f"gaps{i}")
        found = F.transform(f"matches{i}", lambda text, place: F.struct(
            F.lit(i).alias("generator"), place.alias("place"), F.char_length(gap[place]).alias("skipped"), text.alias("found"),
            F.right(gap[place], F.lit(BEFORE)).alias("before"), F.left(gap[place + 1], F.lit(AFTER)).alias("after")))
        return F.coalesce(found, F.array().cast("array<struct<generator:int,place:int,skipped:int,found:string,before:string,after:string>>"))

    every = texts.select("id", "row", *matches, *gaps).select("id", "row", F.flatten(F.array(*map(spans, range(len(GENERATORS))))).alias("spans"))
    rows = stored(every.select("id", "row", F.inline_outer("spans")), "proposed-spans")
    length = F.char_length("found")
    so_far = Window.partitionBy("row", "generator").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("skipped").cast("long") + length).over(so_far)
    kind = F.element_at(F.array(*[F.lit(g[0]) for g in GENERATORS]), F.col("generator") + 1)
    certain = F.element_at(F.array(*[F.lit(g[1]) for g in GENERATORS]), F.col("generator") + 1)
    found = (rows.filter(F.col("generator").isNotNull()).withColumn("stop", stop)
             .select("id", "row", "generator", kind.alias("kind"), certain.alias("certain"), (F.col("stop") - length).alias("start"),
                     "stop", "found", "before", "after"))
    none = rows.filter(F.col("generator").isNull()).select("id", "row")
    return found.unionByName(none, allowMissingColumns=True)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, without its carry; the sum ends in 0."""
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def is_valid(kind: Column, found: Column) -> Column:
    """Whether a match of a strict pattern is personal data: number ranges, lengths and check digits."""
    digits = _digits(found)
    parts = F.transform(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.forall(parts, lambda p: (F.char_length(p) <= 3) & (F.left(p, F.lit(3)).cast("int") <= 255)))
            .when(kind == "card", F.when(F.char_length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False))
            .otherwise(F.char_length(digits).between(9, 15)))


def _features(spans: DataFrame) -> DataFrame:
    """Numbers that describe a span's format, and the words around it."""
    found = F.col("found")

    def count(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern))

    groups = F.split(F.regexp_replace(found, "[^0-9]+", " "), " ")
    columns = {
        "is_email": (F.col("kind") == "email").cast("int"), "is_ip": (F.col("kind") == "ip").cast("int"),
        "length": F.char_length(found), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "groups": count("[0-9]+"),
        "longest": F.array_max(F.transform(groups, F.char_length)), "first": F.char_length(groups[0]),
        "last": F.char_length(F.element_at(groups, -1)), "zero": found.rlike("^[(]?0").cast("int"), "brackets": count("[(]"),
        "spaces": count(" "), "dots": count("[.]"), "dashes": count("-"), "slashes": count("/"), "colons": count(":"),
        "capitals": count("[A-Z]"),
    }
    around = F.concat(F.transform(F.split(F.lower("before"), "[^\\p{L}]+"), lambda w: F.concat(F.lit("<"), w)),
                      F.transform(F.split(F.lower("after"), "[^\\p{L}]+"), lambda w: F.concat(F.lit(">"), w)))
    return spans.withColumns({f"f_{k}": v for k, v in columns.items()} | {"around": around})


def _scored(model: PipelineModel, spans: DataFrame) -> DataFrame:
    out = model.transform(_features(spans)).withColumn("score", vector_to_array("probability")[1])
    return out.select(*spans.columns, "score")


def train(spark: SparkSession, examples: int = EXAMPLES) -> tuple[PipelineModel, dict[str, float]]:
    """Boosted trees over the labelled examples, and per kind the lowest score that counts.

    Trees see part of the examples. On the rest, spans at or above a kind's threshold are personal data with
    at least ``PRECISION``; no threshold is below an even chance. ``examples`` bounds both parts.
    """
    rows = [(*row, i % 10 < HELD_OUT * 10) for i, row in enumerate(labelled_spans(examples))]
    labelled = spark.createDataFrame(rows, "kind string, before string, found string, after string, label int, held_out boolean").coalesce(1)
    seen = _features(labelled.filter("not held_out")).cache()
    numbers = [c for c in seen.columns if c.startswith("f_")]
    model = Pipeline(stages=[
        HashingTF(inputCol="around", outputCol="words", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*numbers, "words"], outputCol="features"),
        GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, maxBins=32, seed=3),
    ]).fit(seen)
    seen.unpersist()
    held_out = _scored(model, labelled.filter("held_out")).select("kind", "label", "score").collect()
    thresholds = {}
    for kind in {row["kind"] for row in held_out}:
        ranked, right, thresholds[kind] = sorted((r for r in held_out if r["kind"] == kind), key=lambda r: -r["score"]), 0, 1.0
        for n, row in enumerate(ranked, 1):
            right += row["label"]
            if right >= PRECISION * n:
                thresholds[kind] = max(row["score"], 0.5)
    return model, thresholds


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every row of ``docs``: ``id``, ``row``, ``kind``, ``start``, ``stop``, ``certain``, ``score``.

    ``start`` and ``stop`` count code points. Spans of one kind that strict patterns find never overlap; a further
    span overlaps no other one. A row of ``docs`` without personal data, such as one with a null or empty
    text, gives one row with a null kind. Repeated rows each have their own ``row``.
    """
    spans = proposed_spans(docs, id_col, text_col)
    strict = spans.filter(F.col("certain") & is_valid(F.col("kind"), F.col("found")))
    sure = strict.select("id", "row", "kind", "start", "stop", "certain", F.lit(1.0).alias("score"))
    model, thresholds = train(docs.sparkSession)
    loose = _scored(model, spans.filter(~F.col("certain")))
    enough = reduce(lambda made, kind: made.when(F.col("kind") == kind, F.col("score") >= thresholds[kind]), thresholds, F.when(F.lit(False), False))
    both = sure.unionByName(loose.filter(enough).select(sure.columns))
    # Of spans that overlap, certain ones stay; without any, the one with the highest score does.
    order = Window.partitionBy("row").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cluster = both.withColumn("begins", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int")).withColumn(
        "cluster", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.row_number().over(Window.partitionBy("row", "cluster").orderBy(F.col("certain").desc(), F.col("score").desc(), "start", "stop"))
    kept = cluster.withColumn("best", best).filter(F.col("certain") | (F.col("best") == 1)).select(sure.columns)
    every = spans.select("id", "row").distinct()
    return every.join(kept.drop("id"), "row", "left")


def span_list(certain_only: bool) -> Column:
    """Aggregate: a row's spans as kind:start:stop, by kind, then start, joined by commas."""
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(number.alias("number"), "start", F.concat_ws(":", "kind", "start", "stop").alias("text"))
    wanted = F.col("kind").isNotNull() & (F.col("certain") if certain_only else F.lit(True))
    return F.array_join(F.sort_array(F.collect_list(F.when(wanted, span)))["text"], ",")


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of certain spans of each kind, their digest, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.count_if((F.col("kind") == kind) & F.col("certain")).alias(f"n_{kind}") for kind in KINDS]
    return (found.groupBy("row", F.col("id").alias("doc_id"))
            .agg(*counts, F.sha2(span_list(True), 256).alias("base_sha256"), span_list(False).alias("spans")).drop("row"))
