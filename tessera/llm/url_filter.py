"""Allowing or blocking web pages by url rules and, where no rule fits, by the host's links.

Every page that a rule allows gives its host trust, and every page that a rule blocks gives it
distrust. Personalised PageRank carries trust forward along the links between hosts. Distrust runs
against the links: a host that links to hosts with blocked pages earns part of their distrust. A
host whose share of distrust passes a threshold is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import ascii_lower, stored, whole_text
from tessera.tables import read_table

#: Rules of the registered job: verdict, then host and path prefix.
PAGE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/")]

# The host in a link's address: <a ... href="https://host/path"> or "//host/path".
LINKED_HOST = r"""(?i)<a\b[^<>]*?\shref\s*=\s*["']?(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s<>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a url; both empty without ``://`` or for null."""
    text = whole_text(url)
    start = F.locate("://", text)
    rest = F.when(start > 0, F.substring(text, start + 3, F.length(text))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """The longest rule that fits each distinct (``host``, ``path``) of ``urls``, as ``rule`` and ``rule_verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's path. Each url looks
    up only the host suffixes and path lengths that occur among the rules. Of equally long rules
    the blocking one wins.
    """
    spark = urls.sparkSession
    rows = [(verdict, text, *text.partition("/")[::2]) for verdict, text in rules]
    table = spark.createDataFrame([(v, t, host.lower(), "/" + path) for v, t, host, path in rows],
                                  "rule_verdict string, rule string, rule_host string, rule_path string")
    shapes = sorted({(host.count(".") + 1, len(path) + 1) for _, _, host, path in rows})
    shape = F.explode(F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("chars")) for n, m in shapes]))
    tried = (urls.select("host", "path").distinct().withColumn("shape", shape)
             .filter(F.length("path") >= F.col("shape.chars"))
             .select("host", "path", F.expr("substring_index(host, '.', -shape.labels)").alias("rule_host"),
                     F.expr("substring(path, 1, shape.chars)").alias("rule_path")))
    best = F.max(F.struct(F.length("rule").alias("chars"), "rule_verdict", "rule"))
    return (tried.join(table, ["rule_host", "rule_path"]).groupBy("host", "path").agg(best.alias("best"))
            .select("host", "path", "best.rule", "best.rule_verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, counted: ``source``, ``target``, ``links``.

    ``pages`` has columns ``host`` and ``html``. Links are counted in each task before the shuffle.
    """
    target = F.explode(F.regexp_extract_all(whole_text(F.col("html")), F.lit(LINKED_HOST), 1))
    return (pages.select(F.col("host").alias("source"), target.alias("target"))
            .withColumn("target", ascii_lower(F.col("target")))
            .filter("source <> target and source <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
              least: float = 1e-4) -> DataFrame:
    """Personalised PageRank: ``host`` and ``score``, in the unit of the seeds' weights.

    ``edges`` has columns ``source``, ``target`` and ``links``; ``seeds`` has ``host`` and
    ``weight``. A host's score is its own weight and what its sources pass on. Scores are not scaled
    to a common sum, so that those from different seeds can be compared. They only grow from round to
    round. The rounds end when no score grew by more than ``tolerance`` of itself and by more than ``least``.
    What a host passes on shrinks with every link, so a chain of links takes a few dozen rounds at most,
    however long it is.
    """
    start = seeds.select("host", F.col("weight").cast("double").alias("score"))
    if edges.isEmpty():
        return start
    outgoing = edges.groupBy("source").agg(F.sum("links").alias("all_links"))
    shares = stored(edges.join(outgoing, "source")
                    .select("source", "target", (F.col("links") / F.col("all_links")).alias("share")), "link-shares")
    start = stored(start, "seed-scores")
    scores, growing = start, True
    while growing:
        moved = (scores.join(shares, scores["host"] == shares["source"])
                 .select(F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")))
        rows = (moved.unionByName(start).withColumn("before", F.lit(0.0))
                .unionByName(scores.select("host", F.lit(0.0).alias("score"), F.col("score").alias("before"))))
        grown = stored(rows.groupBy("host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "host-scores")
        growth = F.col("score") - F.col("before")
        growing = not grown.filter((growth > tolerance * F.col("score")) & (growth > least)).isEmpty()
        scores = grown.drop("before")
    return scores


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", max_distrust: float = 0.5, min_distrust: float = 0.05) -> DataFrame:
    """Judge every row: ``id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    A host starts with the shares of its ruled pages that are allowed (trust) and blocked (distrust), whatever
    its size. Without a rule, a host is blocked if distrust makes up more than ``max_distrust`` of both
    together and is at least ``min_distrust``, so that traces from far away or from mostly allowed hosts
    don't count; hosts that neither rules nor links tell anything about are allowed. Null urls and urls
    without ``://`` have an empty host and path and are allowed. Repeated rows are each judged, and
    an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    located = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    urls = stored(located.select("id", "host", "path"), "page-urls")
    # Both sides of these joins come straight from storage, so Spark can split a host with very many pages.
    matched = stored(urls.join(stored(match_rules(urls, rules), "matched-rules"), ["host", "path"], "left"), "ruled-urls")
    edges = stored(host_links(located), "host-links")

    def seeds(verdict: str) -> DataFrame:
        return (matched.filter(F.col("rule_verdict").isNotNull() & (F.col("host") != ""))
                .groupBy("host").agg(F.avg((F.col("rule_verdict") == verdict).cast("int")).alias("weight")).filter("weight > 0"))

    trust = propagate(edges, seeds("allow")).withColumnRenamed("score", "trust")
    against = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = propagate(against, seeds("block")).withColumnRenamed("score", "distrust")
    blocked = (distrust.join(trust, "host", "left").fillna(0.0, ["trust"])
               .filter((F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))) & (F.col("distrust") >= min_distrust))
               .select("host", F.lit("block").alias("host_verdict")))
    return matched.join(stored(blocked, "blocked-hosts"), "host", "left").select(
        "id", "host", "path", "rule", F.coalesce("rule_verdict", "host_verdict", F.lit("allow")).alias("verdict"))


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url, by rule or by the links of its host."""
    judged = judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)
    return judged.withColumnRenamed("id", "page_id")
