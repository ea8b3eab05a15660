"""Helpers that several corpus operators use: pinned tables, sized joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A joined table is broadcast only if it was counted to have at most this many
# rows; longer ones are joined by a shuffle, which Spark splits where skewed.
BROADCAST_ROWS = 100_000
SPACE = r"[\x20\x09-\x0D]"


def text_words(text: Column, separator: str = SPACE) -> Column:
    """The words of ``text`` between runs of separators; a null text has none.

    Splitting is linear in the text's length.  Spark's functions that return
    each match copy the whole text per match.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separator}+"), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many of the characters ``chars`` a text holds; none if it is null."""
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.translate(text, chars, ""))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    ``spark.checkpoint.dir`` names it on a cluster.  Only a session without
    that setting (a local one) gets a temporary folder of its own.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = "file://" + tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for several readers."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared folder as a table, for several readers.

    Unlike a checkpoint it is compressed, its size is known to later joins and
    its small parts are read together.  Column names must differ.
    """
    folder = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_sized(df: DataFrame, other: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join ``df`` with a kept table, broadcast only where counted as small."""
    small = other.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(other) if small else other, on, how)
