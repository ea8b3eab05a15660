"""Working through a queue of archives, so that a stop loses and repeats nothing.

Receipts are taken in rounds.  A round loads all archives that its receipts
announce in one pass over the store, and writes what it leads to into a folder
of its own: the new tables, the archives that are left, and what came of each
attempt.  Only a marker written last makes it count.  So archives leave the
inbox, and messages are acknowledged, together with the tables that hold their
rows.  A later run goes on from the last marked round.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.history import changes_per_load, greatest_stored
from obsflow.plans.load import Delivery, load, materialize, write_load
from obsflow.schemas import OBS_COLUMNS, SITE_COLUMNS, TABLES
from obsflow.sources import archives as A
from obsflow.sources.folders import COMMIT_MARKER, hadoop_path, mark
from obsflow.sources.tables import Store

RECEIPTS = 10_000  # of a round, besides those received at the same moment as the last one
COUNTS = ["inserted", "updated", "deleted"]
ATTEMPTS = ("message_id string, received_at timestamp, seq long, archive_key string, outcome string, "
            "inserted long, updated long, deleted long")


def rounds_done(spark, folder: str) -> list[str]:
    """Folders of the marked rounds, in order."""
    fs, markers = hadoop_path(spark, f"{folder}/round-*/{COMMIT_MARKER}")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(markers) or [])


def _attempts(spark, done: list[str]) -> DataFrame:
    logs = [spark.read.schema(ATTEMPTS).parquet(f"{d}/attempts.parquet").withColumn("round", F.lit(n))
            for n, d in enumerate(done)]
    out = spark.createDataFrame([], f"{ATTEMPTS}, round int")
    for log in logs:
        out = out.unionByName(log)
    return out


def _next_receipts(messages: DataFrame, attempts: DataFrame, most: int) -> DataFrame:
    """The first ``most`` open receipts, decoded and numbered."""
    acknowledged = attempts.where(F.col("outcome").isin("loaded", "ignored")).select("message_id").distinct()
    tried = attempts.select("message_id", "received_at").distinct()
    left = (A.filter_notifications(messages).join(acknowledged, "message_id", "left_anti")
            .join(tried, ["message_id", "received_at"], "left_anti"))
    last = left.select("received_at").orderBy("received_at").limit(most).agg(F.max("received_at")).first()[0]
    # At most about ``most`` rows are numbered in one task.
    return materialize(left.where(F.col("received_at") <= F.lit(last)).withColumn(
        "seq", F.row_number().over(Window.orderBy("received_at", "message_id")).cast("long")))


def archive_results(delivery: Delivery, members: DataFrame, archives: DataFrame) -> DataFrame:
    """``archive_key, mode, result``: loaded, rejected or unreadable, for each archive."""
    mode = A.route_load_mode(F.col("archive_key"))
    left_over = [delivery.status(m).where("status <> 'applied'").select(F.col("batch").alias("archive_key"))
                 .where(mode == m) for m in ("upsert", "sync")]
    rejected = left_over[0].union(left_over[1]).distinct().withColumn("rejected", F.lit(True))
    unreadable = A.unreadable(members).withColumn("unreadable", F.lit(True))
    return (archives.select("archive_key").distinct().join(rejected, "archive_key", "left").join(unreadable, "archive_key", "left")
            .select("archive_key", mode.alias("mode"), F.when(F.col("unreadable"), "unreadable")
                    .when(F.col("rejected"), "rejected").otherwise("loaded").alias("result")))


def _outcomes(receipts: DataFrame, announced: DataFrame, results: DataFrame) -> DataFrame:
    """The attempts among ``receipts`` with their outcome.

    An archive that loads completely is gone for all later receipts.  After a
    message is acknowledged its other receipts are no attempts.
    """
    known = receipts.join(announced.select("seq").withColumn("known", F.lit(True)), "seq", "left").join(
        results, "archive_key", "left")
    first = F.min(F.when(F.col("known") & F.col("created"), F.col("seq"))).over(Window.partitionBy("archive_key"))
    outcome = (F.when(~F.col("created"), "ignored").when(F.col("known").isNull(), "missing")
               .when((F.col("result") == "loaded") & (F.col("seq") > first), "missing").otherwise(F.col("result")))
    acknowledged = F.min(F.when(F.col("outcome").isin("loaded", "ignored"), F.col("seq"))).over(
        Window.partitionBy("message_id"))
    return (known.withColumn("outcome", outcome).withColumn("acknowledged", acknowledged)
            .where(F.col("acknowledged").isNull() | (F.col("seq") <= F.col("acknowledged")))
            .select("message_id", "received_at", "seq", "archive_key", "mode", "outcome"))


def drain(messages: DataFrame, archives: DataFrame, store: Store, folder: str, most: int = RECEIPTS,
          rounds: int | None = None) -> DataFrame:
    """Load every announced archive; one row per message with what came of it.

    ``messages`` and ``archives`` have the shape of the queue and spool tables.
    ``folder`` keeps the rounds; call again with the same one to go on, with
    messages and archives that have come since.  ``rounds`` ends a call early.
    The last round's folder holds the current ``observation``, ``site`` and
    ``archives`` tables.
    """
    spark = messages.sparkSession
    done = rounds_done(spark, folder)
    while rounds is None or rounds > 0:
        attempts = _attempts(spark, done)
        receipts = _next_receipts(messages, attempts, most)
        if receipts.isEmpty():
            break
        # Archives that a round has loaded are gone, whatever the given table says.
        loaded = attempts.where("outcome = 'loaded'").select("archive_key").distinct()
        inbox = archives.join(loaded, "archive_key", "left_anti")
        if done:
            store = replace(store, observation=spark.read.schema(TABLES["observation"]).parquet(
                f"{done[-1]}/observation.parquet").select(*OBS_COLUMNS), site=spark.read.parquet(f"{done[-1]}/site.parquet").select(*SITE_COLUMNS))
        else:
            store = replace(store, observation=materialize(greatest_stored(store.observation)))
        done.append(_round(receipts, inbox, store, f"{folder}/round-{len(done):06d}-{uuid.uuid4().hex}"))
        rounds = rounds and rounds - 1
    last = F.struct("round", "seq")
    return _attempts(spark, done).groupBy("message_id").agg(
        F.max_by("archive_key", last).alias("archive_key"), F.count(F.lit(1)).alias("attempts"),
        F.max_by("outcome", last).alias("outcome"),
        F.max(F.when(F.col("outcome").isin("loaded", "ignored"), F.col("received_at"))).alias("acknowledged_at"),
        *[F.sum(c).alias(c) for c in COUNTS])


def _round(receipts: DataFrame, inbox: DataFrame, store: Store, folder: str) -> str:
    spark = receipts.sparkSession
    announced = materialize(receipts.where("created").join(
        inbox.select("bucket", "archive_key"), ["bucket", "archive_key"]).select("seq", "archive_key"))
    named = inbox.join(announced, "archive_key", "left_semi")
    members = materialize(A.expand_archives(named))
    delivery = Delivery(A.archive_listing(members), store)
    attempts = materialize(_outcomes(receipts, announced, archive_results(delivery, members, named)))
    plan = attempts.where(F.col("outcome").isin("loaded", "rejected")).select(
        F.col("archive_key").alias("batch"), "seq", "mode")
    result = write_load(load(delivery, store, plan, stored_unique=True), folder)
    counts = changes_per_load(store.observation, result.rows)
    (attempts.join(counts, "seq", "left").drop("mode").fillna(0, COUNTS)
     .write.parquet(f"{folder}/attempts.parquet"))
    loaded = attempts.where("outcome = 'loaded'").select("archive_key").distinct()
    inbox.join(loaded, "archive_key", "left_anti").write.parquet(f"{folder}/archives.parquet")
    mark(spark, folder)
    return folder
