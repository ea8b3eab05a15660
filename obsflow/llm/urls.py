"""URL filter: fixed rules first, then a path-template tree per host.

Fixed rules judge the URLs they fit, and so label part of the pages.  The
paths of each host form a tree of templates, in which segments that vary
become ``*``.  A template's blocked share is smoothed towards that of the same
template over all hosts, and sibling branches whose shares don't differ beyond
chance are judged together.  URLs that no rule fits take the verdict of their
template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.shared import join_sized, pinned

# (host, path prefix, verdict); a rule holds for the host and its subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
LEVELS = 8           # depth of a tree
MIN_SUPPORT = 0.02   # a segment value on a smaller share of its branch is variable
SMOOTHING = 10.0     # pages that the share over all hosts counts for
DIFFERENT = 1.96     # standard errors between branches that are kept apart
BLOCK_FROM = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty without ``://`` or a URL."""
    part = lambda i: F.coalesce(F.regexp_extract(
        url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def apply_rules(urls: DataFrame, rules=RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest fitting rule, else null."""
    fits = lambda host, path: (((F.col("host") == host) | F.col("host").endswith("." + host))
                               & F.col("path").startswith(path))
    longest = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    pick = lambda value: F.coalesce(*[F.when(fits(h, p), F.lit(value(h, p, v)))
                                      for h, p, v in longest])
    return urls.withColumns({"rule": pick(lambda h, p, v: h + p),
                             "rule_verdict": pick(lambda h, p, v: v)})


def segment_forms(path: Column) -> Column:
    """The path's segments; those with a digit vary, and only their form is kept.

    From the last of ``LEVELS`` on, segments are one, however many a path has.
    """
    return F.transform(F.split(F.regexp_replace(path, "^/", ""), "/", LEVELS), lambda s: F.when(
        s.rlike(r"[0-9]"), F.regexp_replace(s, r"(?s)^.*?(\.[A-Za-z]+)?$", "*$1")).otherwise(s))


def path_templates(urls: DataFrame) -> DataFrame:
    """``host, _segments, template`` with the URLs of known and of blocked verdict.

    Level by level, a segment's value varies (``*``) if it holds less than
    ``MIN_SUPPORT`` of its branch.  URLs of one host and form are one row.
    """
    tree = pinned(urls.groupBy("host", "_segments").agg(
        F.count(F.lit(1)).alias("n"), F.count("rule_verdict").alias("known"),
        F.count(F.when(F.col("rule_verdict") == "block", 1)).alias("blocked")).withColumn("template", F.lit("")))
    for level in range(tree.agg(F.max(F.size("_segments"))).first()[0] or 0):
        segment = F.get("_segments", F.lit(level))
        values = (tree.where(segment.isNotNull() & ~segment.startswith("*"))
                  .groupBy("host", "template", segment.alias("_value")).agg(F.sum("n").alias("_n")))
        branch = values.groupBy("host", "template").agg(F.sum("_n").alias("_all"))
        rare = (values.join(branch, ["host", "template"])
                .where(F.col("_n") < MIN_SUPPORT * F.col("_all"))
                .select("host", "template", "_value", F.lit(True).alias("_rare")))
        tree = pinned(tree.withColumn("_value", segment).join(rare, ["host", "template", "_value"], "left")
                      .withColumn("template", F.when(F.col("_value").isNull(), F.col("template")).otherwise(
                          F.concat("template", F.lit("/"), F.when(F.col("_rare"), "*").otherwise(F.col("_value")))))
                      .drop("_value", "_rare"))
    return tree


def judge_templates(tree: DataFrame) -> DataFrame:
    """``host, template, blocked_share``: smoothed, with similar siblings merged.

    Siblings are the templates below one parent, few as each holds a least share
    of it.  By ascending share, each joins the one before unless they differ
    beyond chance.  Templates without a known URL take the share of all hosts.
    """
    counts = pinned(tree.groupBy("host", "template").agg(
        F.sum("known").alias("known"), F.sum("blocked").alias("blocked")))
    ratio = lambda b, n, prior: (b + SMOOTHING * prior) / (n + SMOOTHING)
    total = counts.agg(F.sum("blocked").alias("b"), F.sum("known").alias("n")).first()
    overall = (total["b"] or 0) / max(total["n"] or 0, 1)
    everywhere = counts.groupBy("template").agg(
        ratio(F.sum("blocked"), F.sum("known"), F.lit(overall)).alias("prior"))
    siblings = ["host", F.regexp_replace("template", "/[^/]*$", ""), F.col("known") > 0]
    known, blocked, share = F.col("known"), F.col("blocked"), F.try_divide("blocked", "known")
    rising = Window.partitionBy(*siblings).orderBy(share, "template")
    known_before, blocked_before = F.lag(known).over(rising), F.lag(blocked).over(rising)
    pooled = F.try_divide(blocked + blocked_before, known + known_before)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), known) + F.try_divide(F.lit(1), known_before)))
    apart = share - F.try_divide(blocked_before, known_before) > DIFFERENT * error
    branch = counts.withColumn("_apart", F.when(apart, 1).otherwise(0)).withColumn(
        "_branch", F.sum("_apart").over(rising))
    together = Window.partitionBy(*siblings, "_branch")
    return (branch.withColumns({"_b": F.sum("blocked").over(together), "_n": F.sum("known").over(together)})
            .join(everywhere, "template")
            .select("host", "template", ratio(F.col("_b"), F.col("_n"), F.col("prior")).alias("blocked_share")))


def filter_urls(pages: DataFrame) -> DataFrame:
    """Add ``host, path, rule, template, blocked_share, verdict`` to ``pages``.

    ``pages`` needs ``url``; its columns of the added names are replaced.
    """
    host, path = split_url(F.col("url"))
    urls = apply_rules(pages.drop("template", "blocked_share").withColumns({"host": host, "path": path}))
    urls = urls.withColumn("_segments", segment_forms(F.col("path")))
    tree = path_templates(urls)
    judged = pinned(tree.join(judge_templates(tree), ["host", "template"]).select(
        "host", "_segments", "template", "blocked_share"))
    return join_sized(urls, judged, ["host", "_segments"]).withColumn(
        "verdict", F.coalesce("rule_verdict", F.when(
            F.col("blocked_share") >= BLOCK_FROM, "block").otherwise("allow"))).drop("rule_verdict", "_segments")


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Rule and verdict of every page's URL, one row each."""
    pages = spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template",
                                     "blocked_share")
