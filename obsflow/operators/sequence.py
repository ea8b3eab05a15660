"""Order-dependent work within groups that may be very large.

A single series can hold a large share of all observations, so nothing here
uses a window partitioned by the group alone (which would put that whole
group into one task).  Instead, rows are range-partitioned on
``(group, order)`` - which splits a large group across many tasks - and each
row's rank within its group is its rank within its partition plus the row
counts of the same group in earlier partitions.  Previous/next neighbours
and order statistics are then equi-joins on ``(group, rank)``, which no
group can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_PART = 250_000


def parts(df: DataFrame) -> int:
    """How many parts hold the rows of ``df`` if one has about ``ROWS_PER_PART``.

    Stored rows compress so well that Spark, which sizes parts by their shuffled
    bytes, gives one task millions of them.  Grouping rows that are dealt out
    over this many parts takes the same memory per task however large a table is.
    """
    return df.count() // ROWS_PER_PART + 1


def checkpointed(df: DataFrame) -> DataFrame:
    """Fix ``df`` in the session's checkpoint directory.

    Ranks and numbers rest on which partition a row is in.  A cached block
    that is lost may be computed again with other partitions, so a directory
    is required (``spark.checkpoint.dir`` or ``setCheckpointDir``).
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def rank_within(df: DataFrame, keys: list[str], order: list[str],
                out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within its ``keys`` group.

    ``order`` must make rows of a group unique.  The range-partitioned rows
    are checkpointed so every pass sees the same partition of each row.
    """
    ranged, runs = _numbered(df, keys, order, partitions)
    return (ranged.join(runs.select("_pid", *keys, "_before", "_start"), ["_pid", *keys])
            .withColumn(out, F.col("_before") + F.col("_at") - F.col("_start") + 1)
            .drop("_pid", "_at", "_before", "_start"))


def _numbered(df: DataFrame, keys: list[str], order: list[str],
              partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows sorted across partitions and numbered, and the run of each group in each partition.

    Numbers (``_at``) ascend by one within a partition, so a row's place in its
    group follows from where the group's run starts: no window over the rows.
    A run has its ``_start``, its ``_rows``, the group's rows ``_before`` it and
    the group's ``_size``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
                          .withColumns({"_pid": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranged.groupBy("_pid", *keys).agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    return ranged, checkpointed(runs.withColumns({
        "_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
        "_size": F.sum("_rows").over(Window.partitionBy(*keys))}))


def with_previous(ranked: DataFrame, keys: list[str], cols: list[str],
                  rank: str = "rank", prefix: str = "prev_") -> DataFrame:
    """Join each ranked row to the row ranked just before it in its group."""
    prev = ranked.select(*keys, (F.col(rank) + 1).alias(rank),
                         *[F.col(c).alias(prefix + c) for c in cols])
    return ranked.join(prev, [*keys, rank], "left")


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two if even).

    Rows are sorted by ``(value, row id)`` across partitions.  The sizes of
    each group's runs tell the numbers of its one or two middle rows, so only
    those are joined and no group is ever gathered into one task.
    """
    with_id = df.select(*keys, value).withColumn("_rid", F.monotonically_increasing_id())
    ranged, runs = _numbered(with_id, keys, [value, "_rid"])
    half = (F.col("_size") + 1) / 2
    place = F.col("_middle") - F.col("_before")
    mids = (runs.withColumn("_middle", F.explode(F.array_distinct(F.array(F.floor(half), F.ceil(half)))))
            .filter(place.between(1, F.col("_rows"))).select(*keys, (F.col("_start") + place - 1).alias("_at")))
    return ranged.select("_at", value).join(mids, "_at").groupBy(*keys).agg(F.avg(value).alias(out))
