"""Spooled delivery archives and the queue notifications that announce them.

An archive is a gzipped tar of one delivery directory with members named
``./name``.  :func:`expand_archives` unpacks archives on the executors with
``mapInPandas`` (Python's ``tarfile``, in memory, one archive at a time), so
archives never pass through the driver.  The result has the delivery
listing shape, with the archive key as the batch.
"""

from __future__ import annotations

import io
import tarfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.shipping import ship_by_value

ship_by_value(__name__)

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive_key", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])


def _members(key: str, blob: bytes | None) -> list[tuple]:
    """Regular-file members of one archive; ``[(key, None, None, None)]`` if unreadable."""
    try:
        out = []
        with tarfile.open(fileobj=io.BytesIO(blob or b""), mode="r:gz") as tar:
            for m in tar:
                if not m.isfile():
                    continue
                name = m.name[2:] if m.name.startswith("./") else m.name
                data = tar.extractfile(m).read()
                out.append((key, name, len(data), data.decode("utf-8", errors="replace")))
        return out
    except (tarfile.TarError, OSError, EOFError, ValueError, zlib.error):
        return [(key, None, None, None)]


def _expand(batches):
    for pdf in batches:
        rows = []
        for key, blob in zip(pdf["archive_key"], pdf["content"]):
            rows.extend(_members(key, blob))
        yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames()).astype(
            {"length": "Int64"})


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per regular file of each readable archive.

    ``(archive_key, file, length, content)``: the leading ``./`` is stripped,
    members in subdirectories keep their relative path, content is decoded as
    UTF-8.  An archive that cannot be decompressed or untarred gives one row
    with ``file``, ``length`` and ``content`` null; an empty archive gives
    none.
    """
    return archives.select("archive_key", "content").mapInPandas(_expand, MEMBER_SCHEMA)


def archive_listing(members: DataFrame) -> DataFrame:
    """Readable members as a delivery listing, each archive one directory."""
    return (members.filter(F.col("file").isNotNull())
            .select(F.concat_ws("/", "archive_key", "file").alias("path"),
                    F.col("archive_key").alias("batch"),
                    F.lit(None).cast("timestamp").alias("modified"), "length", "content"))


def unreadable(members: DataFrame) -> DataFrame:
    return members.filter(F.col("file").isNull()).select("archive_key").distinct()


def route_load_mode(archive_key: F.Column) -> F.Column:
    """``sync`` for keys matching the glob ``df.*.tar.gz``, else ``upsert``."""
    return F.when(archive_key.like("df.%.tar.gz"), F.lit("sync")).otherwise(F.lit("upsert"))


NOTIFICATION_SCHEMA = (
    "Records ARRAY<STRUCT<eventName: STRING, eventTime: STRING, "
    "s3: STRUCT<bucket: STRUCT<name: STRING>, object: STRUCT<key: STRING>>>>")


def filter_notifications(messages: DataFrame) -> DataFrame:
    """Decode queue notifications: first record only, created events flagged.

    Works on batch and streaming DataFrames alike.  ``event``, ``bucket``,
    ``archive_key`` and ``path`` are null when the body is not JSON or has
    no first record (test events); ``created`` is true only for
    ``ObjectCreated:*`` events.
    """
    # As the only member of an array, a body with text after its object fails.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"ARRAY<STRUCT<{NOTIFICATION_SCHEMA}>>")
    rec = F.get(F.when(F.size(bodies) == 1, bodies[0])["Records"], 0)
    d = messages.select("message_id", "received_at", rec.alias("r"))
    event = F.col("r.eventName")
    bucket = F.col("r.s3.bucket.name")
    key = F.col("r.s3.object.key")
    return d.select(
        "message_id", "received_at", event.alias("event"), bucket.alias("bucket"),
        key.alias("archive_key"),
        F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("path"),
        F.coalesce(event.startswith("ObjectCreated:"), F.lit(False)).alias("created"),
        F.col("r.eventTime").alias("event_time_raw"))


def dedup_notifications(messages: DataFrame) -> DataFrame:
    """One row per message: first receipt, receipts, largest receive count, body.

    A plain aggregation, so it runs as a stateful streaming aggregation too
    (state per message ID, kept in the checkpoint).
    """
    first = F.min(F.struct("received_at", "body"))
    return (messages.groupBy("message_id").agg(
        first.alias("f"), F.count(F.lit(1)).alias("receipts"),
        F.max("receive_count").alias("max_receive_count"))
        .select("message_id", F.col("f.received_at").alias("first_received_at"), "receipts",
                "max_receive_count", F.col("f.body").alias("body")))


# DuckDB SQL stating what the notification and routing queries return, over
# the queue_messages and spool_archives tables registered as views.
_FIRST = "CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[0].{}') END"

ROUTE_LOAD_MODE_SQL = """
SELECT archive_key, CASE WHEN archive_key LIKE 'df.%.tar.gz' THEN 'sync' ELSE 'upsert' END AS mode
FROM spool_archives
"""

FILTER_NOTIFICATIONS_SQL = f"""
SELECT message_id, received_at, event, bucket, archive_key,
       's3://' || bucket || '/' || archive_key AS path,
       coalesce(starts_with(event, 'ObjectCreated:'), false) AS created
FROM (SELECT message_id, received_at, {_FIRST.format('eventName')} AS event,
             {_FIRST.format('s3.bucket.name')} AS bucket,
             {_FIRST.format('s3.object.key')} AS archive_key
      FROM queue_messages)
"""

DEDUP_NOTIFICATIONS_SQL = """
SELECT message_id, min(received_at) AS first_received_at, count(*) AS receipts,
       max(receive_count) AS max_receive_count, arg_min(body, received_at) AS body
FROM queue_messages GROUP BY message_id
"""

NOTIFICATION_LAG_SQL = f"""
WITH f AS (SELECT message_id, min(received_at) AS first_received_at,
                  arg_min(body, received_at) AS body
           FROM queue_messages GROUP BY message_id),
     d AS (SELECT message_id, first_received_at,
                  {_FIRST.format('eventName')} AS event,
                  {_FIRST.format('s3.object.key')} AS archive_key,
                  TRY_CAST({_FIRST.format('eventTime')} AS TIMESTAMPTZ) AS event_time
           FROM f)
SELECT message_id, archive_key, event_time, first_received_at,
       (epoch_us(first_received_at) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM d WHERE starts_with(event, 'ObjectCreated:')
"""

UNMATCHED_NOTIFICATIONS_SQL = f"""
WITH d AS (SELECT message_id, {_FIRST.format('eventName')} AS event,
                  {_FIRST.format('s3.bucket.name')} AS bucket,
                  {_FIRST.format('s3.object.key')} AS archive_key
           FROM queue_messages)
SELECT message_id, min(bucket) AS bucket, min(archive_key) AS archive_key
FROM d
WHERE starts_with(event, 'ObjectCreated:')
  AND NOT EXISTS (SELECT 1 FROM spool_archives s
                  WHERE s.bucket = d.bucket AND s.archive_key = d.archive_key)
GROUP BY message_id
"""
