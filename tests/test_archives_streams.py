"""Archives, notifications and spool streams on small made-up inputs."""

import datetime as dt
import io
import os
import tarfile

import pytest
from deliveries import VALID_CSV, sidecar
from obsflow import jobs
from obsflow.operators.series import latest_observation_per_series
from obsflow.plans.load import Delivery, load
from obsflow.schemas import TABLES
from obsflow.sources import archives as A


def _tar(members: dict[str, str], dirs=()) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for d in dirs:
            info = tarfile.TarInfo(d)
            info.type = tarfile.DIRTYPE
            tar.addfile(info)
        for name, text in members.items():
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _archives(spark, blobs: dict[str, bytes]):
    rows = [(k, "bucket", dt.datetime(2024, 1, 1), len(v), v) for k, v in blobs.items()]
    return spark.createDataFrame(rows, TABLES["spool_archives"])


def test_expand_archives(spark):
    good = _tar({"./a.csv": VALID_CSV, "./a.json": sidecar(), "./old/b.csv": VALID_CSV},
                dirs=["./", "./old"])
    blobs = {"1.tar.gz": good, "2.tar.gz": good[:60], "3.tar.gz": _tar({})}
    got = sorted((r["archive_key"], r["file"], r["length"])
                 for r in A.expand_archives(_archives(spark, blobs)).collect())
    assert got == [("1.tar.gz", "a.csv", len(VALID_CSV)), ("1.tar.gz", "a.json", len(sidecar())),
                   ("1.tar.gz", "old/b.csv", len(VALID_CSV)), ("2.tar.gz", None, None)]


def test_route_and_notifications(spark):
    from pyspark.sql import functions as F
    keys = spark.createDataFrame([("df.1.tar.gz",), ("1.tar.gz",), ("df.tar.gz",), ("DF.1.tar.gz",),
                                  ("df..tar.gz",)], "archive_key string")
    modes = {r[0]: r[1] for r in keys.select("archive_key", A.route_load_mode(
        F.col("archive_key"))).collect()}
    assert modes == {"df.1.tar.gz": "sync", "1.tar.gz": "upsert", "df.tar.gz": "upsert",
                     "DF.1.tar.gz": "upsert", "df..tar.gz": "sync"}
    # made-up notification bodies
    rec = ('{"eventName": "%s", "s3": {"bucket": {"name": "bk"}, "object": {"key": "%s"}}}')
    bodies = [("m1", '{"Records": [%s, %s]}' % (rec % ("ObjectCreated:Put", "1.tar.gz"),
                                                 rec % ("ObjectRemoved:Delete", "2.tar.gz"))),
              ("m2", '{"Records": [%s]}' % (rec % ("ObjectRemoved:Delete", "1.tar.gz"))),
              ("m3", '{"Service": "test"}'), ("m4", '{"Records": [{"eventName": "Obj')]
    msgs = spark.createDataFrame([(m, dt.datetime(2024, 1, 1), 1, b) for m, b in bodies],
                                 TABLES["queue_messages"])
    got = {r["message_id"]: (r["event"], r["archive_key"], r["path"], r["created"])
           for r in A.filter_notifications(msgs).collect()}
    assert got["m1"] == ("ObjectCreated:Put", "1.tar.gz", "s3://bk/1.tar.gz", True)
    assert got["m2"][3] is False
    assert got["m3"] == (None, None, None, False)
    assert got["m4"] == (None, None, None, False)


@pytest.mark.parametrize("job,column", [(jobs.filter_notifications, "archive_key"), (jobs.dedup_notifications, "receipts")])
def test_queue_table_may_be_a_folder_of_files(spark, scratch, job, column):
    # made-up messages; the second is delivered twice
    body = '{"Records": [{"eventName": "ObjectCreated:Put", "s3": {"object": {"key": "1.tar.gz"}}}]}'
    rows = [(m, dt.datetime(2024, 1, day), 1, body) for m, day in [("m1", 1), ("m2", 2), ("m2", 3)]]
    (spark.createDataFrame(rows, TABLES["queue_messages"]).repartition(3)
     .write.parquet(os.path.join(scratch, "queue_messages.parquet")))
    found = sorted((r.message_id, r[column]) for r in job(spark, scratch).collect())
    assert found == ([("m1", 1), ("m2", 2)] if column == "receipts" else
                     [("m1", "1.tar.gz"), ("m2", "1.tar.gz"), ("m2", "1.tar.gz")])


def _spool(root: str, archives: list[tuple[str, bytes, int]]) -> str:
    spool = os.path.join(root, "spool")
    os.makedirs(os.path.join(spool, "bucket"), exist_ok=True)
    for key, blob, mtime in archives:
        path = os.path.join(spool, "bucket", key)
        with open(path, "wb") as fh:
            fh.write(blob)
        os.utime(path, (mtime, mtime))
    return spool
