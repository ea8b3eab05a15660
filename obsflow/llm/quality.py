"""Quality rules whose cutoffs come from labelled documents with a risk bound.

Every document is measured (:func:`measure`).  Two fixed rules always hold:
too few words, or most words in repeated three-word windows.  All other rules
compare one ratio with a cutoff that :func:`calibrate` picks per language.  A
cutoff may be used only if an exact binomial test on the labelled good
documents of that language shows that it rejects at most ``RISK`` of them,
shared among the rules, with a confidence that is corrected for all the tests
made.  Among the cutoffs that pass, the one that catches most bad documents at
the fewest good ones lost is taken.  A language with too few labelled
documents to prove anything keeps the fixed rules alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.shared import count_chars, join_sized, pinned, text_words

MIN_WORDS = 50
REPEAT_PERCENT = 50
RISK = 0.04
CONFIDENCE = 0.95
# How many percent of the bad documents a cutoff must catch for each percent
# of the good ones that it loses.
GOOD_WORTH = 20
RATIOS = ("symbols", "capitals", "dup_lines", "repeats", "long_words")
GRID = (0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def repeat_words(words: Column, hashes: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    ``hashes`` has the :func:`window_hashes` of ``words``.  Only texts that
    repeat a window go on: theirs are sorted by hash, so equal ones are
    neighbours; the starts of repeated windows, in order, then tell how many
    words they cover.
    """
    def starts(ordered: Column) -> Column:
        same = lambda w, k: F.get(ordered, k)["hash"] == w["hash"]
        return F.sort_array(F.array_compact(F.transform(
            ordered, lambda w, k: F.when(same(w, k - 1) | same(w, k + 1), w["at"]))))

    ordered = F.sort_array(F.transform(
        hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # A lambda binds its argument once, so the sorted windows are not rebuilt
    # for every use.
    repeated = F.flatten(F.transform(F.array(ordered), starts))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n"),
                               (at + 3).alias("end")))["n"]
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(repeats, covered).otherwise(0).cast("long")


def window_hashes(words: Column) -> Column:
    """A 64-bit hash of every three-word window, in order."""
    return F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))).otherwise(
        F.array().cast("array<bigint>"))


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole text to ``docs``.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    (long) and the struct ``ratios``.  A null text counts as an empty one;
    columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    per_word = lambda c: _ratio(c, F.col("n_words"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumn("_words", text_words(text))
            .withColumn("_lines", lines)
            .withColumn("_hashes", window_hashes(F.col("_words")))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": count_chars(text, "#*$%&|<>").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeat_words(F.col("_words"), F.col("_hashes")),
                "_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))})
            .withColumn("ratios", F.struct(
                per_word(F.col("n_symbols")).alias("symbols"),
                _ratio(F.col("_capitals"), F.col("word_chars")).alias("capitals"),
                _ratio(F.col("n_dup_lines"), F.size("_lines")).alias("dup_lines"),
                per_word(F.col("n_repeat_words")).alias("repeats"),
                (per_word(F.col("word_chars")) / 50).alias("long_words")))
            .drop("_words", "_lines", "_hashes", "_capitals"))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")))


def chance_of_at_most(lost: Column, good: Column, rate: float) -> Column:
    """Exact binomial chance of at most ``lost`` among ``good`` at ``rate``.

    Terms follow from one another as logarithms, so many rows don't
    underflow.  1 where ``lost`` is not below the expected number.
    """
    first = good * F.lit(math.log1p(-rate))
    total = F.aggregate(
        F.when(lost > 0, F.sequence(F.lit(1).cast("long"), lost)).otherwise(
            F.array().cast("array<bigint>")),
        F.struct(first.cast("double").alias("log"), F.exp(first).alias("sum")),
        lambda a, i: F.struct(
            (a["log"] + F.log((good - i + 1) / i) + math.log(rate / (1 - rate))).alias("log"),
            (a["sum"] + F.exp(a["log"] + F.log((good - i + 1) / i)
                              + math.log(rate / (1 - rate)))).alias("sum")))["sum"]
    return F.when(lost >= good * rate, F.lit(1.0)).otherwise(total)


def calibrate(measured: DataFrame, labels: DataFrame, risk: float = RISK,
              confidence: float = CONFIDENCE) -> DataFrame:
    """One row per language with proven cutoffs: ``lang, cutoffs``.

    ``labels``: ``doc_id, quality`` (1 good, 0 bad; others and nulls are
    ignored; a document labelled twice counts as its lowest label).
    ``cutoffs`` maps a rule's name to the ratio above which it rejects.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.min("quality").alias("_quality"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col("ratios")[r].alias("value"))
                      for r in RATIOS])
    above = sum((F.col("rule.value") > g).cast("int") for g in GRID)
    counts = (measured.where(~base_failed()).select("doc_id", "lang", "ratios")
              .join(marked, "doc_id")
              .select(F.coalesce("lang", F.lit("")).alias("lang"), "_quality",
                      F.explode(rules).alias("rule"))
              .groupBy("lang", F.col("rule.rule").alias("rule"), above.alias("above"))
              .agg(F.sum("_quality").alias("good"), F.sum(1 - F.col("_quality")).alias("bad")))
    counts = pinned(counts)
    languages = counts.select("lang").distinct().count()
    tests = max(1, languages) * len(RATIOS) * len(GRID)
    rule = Window.partitionBy("lang", "rule")
    grid = F.array(*map(F.lit, GRID))
    return (counts
            # Every grid step gets a row, also where no document ends there.
            .groupBy("lang", "rule").agg(
                F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"),
                F.collect_list(F.struct("above", "good", "bad")).alias("steps"))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(GRID)))))
            .withColumn("passed", F.filter("steps", lambda s: s["above"] >= F.col("step")))
            .withColumn("lost", F.aggregate("passed", F.lit(0).cast("long"),
                                            lambda a, s: a + s["good"]))
            .withColumn("caught", F.aggregate("passed", F.lit(0).cast("long"),
                                              lambda a, s: a + s["bad"]))
            .where(chance_of_at_most(F.col("lost"), F.col("all_good"), risk / len(RATIOS))
                   <= (1 - confidence) / tests)
            .withColumn("gain", F.col("caught") / F.greatest("all_bad", F.lit(1))
                        - GOOD_WORTH * F.col("lost") / F.greatest("all_good", F.lit(1)))
            .where("gain > 0")
            .withColumn("best", F.row_number().over(rule.orderBy(F.desc("gain"), "step")))
            .where("best = 1")
            .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct(
                "rule", grid[F.col("step") - 1]))).alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured documents."""
    over = F.array_compact(F.array(*[
        F.when(F.col("ratios")[r] > F.col("_cutoffs")[r], F.lit(r)) for r in RATIOS]))
    known = pinned(cutoffs.select(F.col("lang").alias("_lang"), F.col("cutoffs").alias("_cutoffs")))
    return (join_sized(measured.withColumn("_lang", F.coalesce("lang", F.lit(""))), known, ["_lang"])
            .withColumn("base_failed", base_failed())
            .withColumn("failed_rules", over)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_lang", "_cutoffs"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns.

    Rows are pinned with their measures: a filter on lazy measures would have
    the optimizer copy their expressions into it over and over.
    """
    measured = pinned(measure(docs.select("doc_id", "text", "lang", F.struct("*").alias("_row"))).drop("text"))
    return judge(measured, calibrate(measured.drop("_row"), labels)).where("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Measures and verdict of every document, one row each."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    measured = pinned(measure(docs.select("doc_id", "lang", "text")).drop("text"))
    return judge(measured, calibrate(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.array_join("failed_rules", ",").alias("failed_rules"))
