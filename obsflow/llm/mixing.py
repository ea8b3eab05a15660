"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a target, and the ratio of both
is its rate.  A document is taken floor(rate) times, and once more with a
chance equal to the fraction left.  That draw is a hash of the document and a
seed, so a rerun, or a task that runs again, takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.shared import join_sized, pinned, text_words
from obsflow.operators.keys import number_rows

MOST_COPIES = 3
SEED = 20_240_601
WEIGHTS = (5, 2, 1)


def word_count() -> Column:
    return F.size(text_words(F.col("text"))).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Words per source, ``source, source_size``; a null source is one too."""
    return pinned(docs.groupBy("source").agg(F.sum("size").alias("source_size")))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Weigh the sources in code-point order, null last, by repeating ``weights``."""
    ordered = number_rows(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"])
    weight = F.array(*map(F.lit, weights))[((F.col("n") - 1) % len(weights)).cast("int")]
    return ordered.withColumn("weight", weight.cast("double")).drop("_last", "n")


def set_targets(weighted: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, capped.

    No target exceeds ``most`` times its source's size.  What a cap cuts off
    is shared among the other sources by weight, again until none is above;
    each pass sends two sums to the driver.
    """
    weighted = pinned(weighted)
    cap = most * F.col("source_size")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    share, free = 0.0, None
    while True:
        capped = cap < share * F.col("weight")
        row = weighted.agg(F.sum(F.when(capped, cap)).alias("full"),
                           F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
                           F.count(F.when(~capped, 1)).alias("free")).first()
        if row["free"] == free or not row["weight"]:
            break
        free, share = row["free"], (total - (row["full"] or 0)) / row["weight"]
    return weighted.withColumn("target", F.least(cap, share * F.col("weight")).cast("double"))


def take_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``source_size, target, copies`` to documents with their ``size``.

    Documents equal in id, source and size (repeated rows) share one draw.
    """
    known = targets.select(F.coalesce("source", F.lit("")).alias("_source"),
                           F.col("source").isNull().alias("_none"), "source_size", "target")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11) / 2.0**53
    keyed = docs.withColumns({"_source": F.coalesce("source", F.lit("")),
                              "_none": F.col("source").isNull()})
    return (join_sized(keyed, known, ["_source", "_none"])
            .withColumn("_rate", F.least(rate, F.lit(float(MOST_COPIES))))
            .withColumn("copies", (F.floor("_rate") + (draw < F.col("_rate") - F.floor("_rate"))
                                   .cast("int")).cast("int"))
            .drop("_source", "_none", "_rate"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken."""
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("_row"))
    targets = pinned(set_targets(cyclic_weights(source_sizes(sized))))
    return (take_copies(sized, targets)
            .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("_row.*"))


def mixed_sizes(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document the mix takes, one row each."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    sized = pinned(docs.select("doc_id", "source", word_count().alias("size")))
    targets = pinned(set_targets(cyclic_weights(source_sizes(sized))))
    return take_copies(sized, targets).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
