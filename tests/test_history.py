"""Revisions, withdrawn deliveries and the inbox against a file-by-file load in plain Python."""

import datetime as dt
import io
import json
import os
import random
import tarfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deliveries import listing, sidecar, store_with
from helpers import assert_same_rows, duck, rows_of
from obsflow import jobs
from obsflow.operators import history, series
from obsflow.plans.inbox import drain, rounds_done
from obsflow.plans.load import Delivery, load
from obsflow.schemas import OBS_COLUMNS, OBS_KEY, TABLES

DAY = dt.datetime(2020, 1, 1)  # naive: the session time zone is UTC


def csv(values):
    """A made-up observation file: ``{day: value}``."""
    return "t,v,e\n" + "".join(f"{(DAY + dt.timedelta(days=d)).isoformat()}Z,{v},1\n" for d, v in values.items())


def stored_rows(spark, rows):
    return spark.createDataFrame([("S", t, "ppp-a1", "none", "none", DAY + dt.timedelta(days=d), float(v), 1.0)
                                  for t, d, v in rows], TABLES["observation"])


def table(df):
    return {(r.type_id, (r.time.replace(tzinfo=None) - DAY).days): r.value for r in df.collect()}


@pytest.fixture(scope="module")
def landed(spark):
    """Random deliveries over few keys, loaded one file at a time and at once."""
    rnd = random.Random(4)
    writes = [(f"b{b}", f"{t}{f}.csv", t, {d: rnd.randint(0, 3) for d in rnd.sample(range(8), rnd.randint(1, 5))})
              for b in range(6) for f, t in enumerate(rnd.choices("en", k=2))]
    stored = [("e", 0, 1), ("e", 0, 2), ("e", 1, 1), ("n", 2, 0), ("u", 3, 7)]
    files = {f"{b}/{name}": csv(v) for b, name, _, v in writes} | {
        f"{b}/{name[:-4]}.json": sidecar(site="S", type_id=t) for b, name, t, _ in writes}
    observation = stored_rows(spark, stored)
    store = store_with(spark, data_dir("sf0.001"), observation)
    return observation, load(Delivery(listing(spark, files), store), store, "upsert"), sorted(writes), stored


def replay(writes, stored, without=None):
    """Every (value, batch, file) of each key, in order."""
    seen = {}
    for t, d, v in sorted(stored):
        seen[t, d] = [(float(v), None, None)]
    for batch, name, t, values in writes:
        for d, v in values.items():
            versions = seen.setdefault((t, d), [])
            if batch != without and (not versions or versions[-1][0] != v):
                versions.append((float(v), batch, name))
    return {k: v for k, v in seen.items() if v}


def test_revisions_equal_single_files(landed):
    observation, loaded, writes, stored = landed
    got = {}
    for r in history.revisions(observation, loaded.rows).orderBy("version").collect():
        versions = got.setdefault((r.type_id, (r.time.replace(tzinfo=None) - DAY).days), [])
        assert r.version == len(versions) + 1
        versions.append((r.value, r.batch, r.file, r.current))
    want = replay(writes, stored)
    assert {k: [v[:3] for v in x] for k, x in got.items()} == want
    assert all([v[3] for v in x] == [False] * (len(x) - 1) + [True] for x in got.values())


@pytest.mark.parametrize("batch", ["b0", "b3", "b5", "unknown"])
def test_withdrawn_delivery_leaves_what_others_set(landed, batch):
    observation, loaded, writes, stored = landed
    changes = history.withdrawal(observation, loaded.rows, batch)
    before = {k: v[-1][0] for k, v in replay(writes, stored).items()}
    after = {k: v[-1][0] for k, v in replay(writes, stored, batch).items()}
    got = {(r.type_id, (r.time.replace(tzinfo=None) - DAY).days): (r.action, r.value) for r in changes.collect()}
    assert got == {k: ("restore", after[k]) if k in after else ("delete", None)
                   for k in before if before[k] != after.get(k)}
    assert table(history.apply_changes(loaded.observation.dropDuplicates(OBS_KEY), changes)) == after


def test_undone_corrections_equal_loading_one_by_one(spark):
    rnd = random.Random(9)
    # Made-up loads of both modes with up to two files each, over few keys and values.
    loads = [(rnd.choice(["upsert", "upsert", "sync"]),
              [(t, {d: rnd.randint(0, 2) for d in rnd.sample(range(5), rnd.randint(1, 4))})
               for t in rnd.choices("en", k=rnd.randint(1, 2))]) for _ in range(14)]
    loads.append(loads[-1])  # the same once more
    stored = [("e", 0, 1), ("e", 0, 2), ("e", 1, 1), ("n", 2, 0), ("u", 3, 7)]
    held = {(t, d): float(v) for t, d, v in sorted(stored)}
    had, last, want = {k: {v} for k, v in held.items()}, {}, set()
    for seq, (mode, files) in enumerate(loads):
        before = dict(held)
        for t, values in files:
            if mode == "sync":
                held = {k: v for k, v in held.items() if k[0] != t}
            held |= {(t, d): float(v) for d, v in values.items()}
        for k in before.keys() | held.keys():
            if before.get(k) != held.get(k):
                if held.get(k) in had.get(k, ()):
                    want.add((seq, *k, held[k], before.get(k), last[k]))
                last[k] = seq
            if k in held:
                had.setdefault(k, set()).add(held[k])
    files = {f"b{s:02}/{i}.csv": csv(v) for s, (_, x) in enumerate(loads) for i, (_, v) in enumerate(x)} | {
        f"b{s:02}/{i}.json": sidecar(site="S", type_id=t) for s, (_, x) in enumerate(loads) for i, (t, _) in enumerate(x)}
    plan = spark.createDataFrame([(f"b{s:02}", s, mode) for s, (mode, _) in enumerate(loads)], "batch string, seq long, mode string")
    store = store_with(spark, data_dir("sf0.001"), stored_rows(spark, stored))
    result = load(Delivery(listing(spark, files), store), store, plan)
    got = [(r.seq, r.type_id, (r.time.replace(tzinfo=None) - DAY).days, r.value, r.lost_value, r.changed_by)
           for r in history.undone_corrections(store.observation, result.rows).collect()]
    assert len(got) == len(set(got)) > 3 and set(got) == want
    assert not any(r[0] == len(loads) - 1 for r in got)


def archive(files):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name, text in files.items():
            info = tarfile.TarInfo(f"./{name}")
            info.size = len(text.encode())
            tar.addfile(info, io.BytesIO(text.encode()))
    return out.getvalue()


# A made-up inbox: upserts, replacements, a bad file after a good one, and a broken archive.
ARCHIVES = {
    "1.tar.gz": {"a.csv": csv({0: 5, 1: 1, 9: 9}), "a.json": sidecar(site="S")},
    "df.2.tar.gz": {"a.csv": csv({1: 1, 2: 4}), "a.json": sidecar(site="S")},
    "3.tar.gz": {"a.csv": csv({0: 3, 2: 4}), "a.json": sidecar(site="S"), "b.csv": "t\nx\n", "b.json": sidecar(site="S")},
    "4.tar.gz": None,
    "df.5.tar.gz": {"a.csv": csv({7: 7}), "a.json": sidecar(site="S")}}
RECEIPTS = [("m1", "1.tar.gz"), ("m3", "3.tar.gz"), ("m2", "df.2.tar.gz"), ("m2", "df.2.tar.gz"), ("m4", "4.tar.gz"),
            ("m3", "3.tar.gz"), ("again", "1.tar.gz"), ("m5", "df.5.tar.gz"), ("test", None), ("gone", "9.tar.gz")]


def expected_messages(stored):
    """Take the receipts one by one; the table is a dict."""
    held, left, out = dict(stored), dict(ARCHIVES), {}
    for message, key in RECEIPTS:
        row = out.setdefault(message, [0, None, 0, 0, 0])
        if row[1] in ("loaded", "ignored"):
            continue
        row[0] += 1
        if key not in left or not left[key]:
            row[1] = "ignored" if key is None else "missing" if key not in left else "unreadable"
            continue
        values = {int(line[8:10]) - 1: float(line.split(",")[1]) for line in left[key]["a.csv"].split("\n")[1:-1]}
        new = values if key.startswith("df.") else held | values
        row[2] += len(new.keys() - held.keys())
        row[3] += sum(k in held and held[k] != v for k, v in new.items())
        row[4] += len(held.keys() - new.keys())
        row[1], held = "rejected" if "b.csv" in left[key] else "loaded", new
        if row[1] == "loaded":
            del left[key]
    return {k: tuple(v) for k, v in out.items()}, held, set(left)


def test_inbox_stopped_and_resumed_equals_taking_receipts_one_by_one(spark, scratch):
    archives = spark.createDataFrame([(k, "in", DAY, 1, archive(f) if f else b"broken") for k, f in ARCHIVES.items()],
                                     TABLES["inbox_archives"])
    body = lambda key: json.dumps({"Records": [{"eventName": "ObjectCreated:Put", "s3": {
        "bucket": {"name": "in"}, "object": {"key": key}}}]}) if key else "{}"
    messages = spark.createDataFrame([(m, DAY + dt.timedelta(minutes=i), 1, body(k))
                                      for i, (m, k) in enumerate(RECEIPTS)], TABLES["inbox_messages"])
    store = store_with(spark, data_dir("sf0.001"), stored_rows(spark, [("e", 0, 1), ("e", 0, 2), ("e", 4, 4)]))
    want, table_after, left = expected_messages({0: 2.0, 4: 4.0})
    for name, most, stop in (("whole", 100, None), ("halting", 3, 1)):
        folder = f"file://{scratch}/{name}"
        if stop:
            drain(messages, archives, store, folder, most, rounds=stop)
            assert len(rounds_done(spark, folder)) == 1
        got = {r.message_id: r for r in drain(messages, archives, store, folder, most).collect()}
        assert {k: (r.attempts, r.outcome, r.inserted, r.updated, r.deleted) for k, r in got.items()} == want
        assert all((r.acknowledged_at is not None) == (r.outcome in ("loaded", "ignored")) for r in got.values())
        last = rounds_done(spark, folder)[-1]
        assert {k: v for (_, k), v in table(spark.read.parquet(f"{last}/observation.parquet")).items()} == table_after
        assert {r.archive_key for r in spark.read.parquet(f"{last}/archives.parquet").collect()} == left
        done = len(rounds_done(spark, folder))
        drain(messages, archives, store, folder, most)  # acknowledged and failed receipts are not taken again
        assert len(rounds_done(spark, folder)) == done


def test_keyed_store_splits_the_distinct_rows(spark, scratch):
    location = data_dir("odd")
    good = jobs.export_keyed_store(spark, location, scratch)
    folder = next(s.path for s in os.scandir(scratch))
    aside = spark.read.parquet(f"{folder}/quarantine.parquet")
    observation = spark.read.parquet(f"{location}/observation.parquet").select(*OBS_COLUMNS).distinct()
    assert good.count() + aside.count() == observation.count()
    assert aside.join(observation, OBS_COLUMNS, "left_semi").count() == aside.count()
    keys = ["site_pk", "type_pk", "method_pk", "sample_pk", "time"]
    assert good.groupBy(*keys).count().where("count > 1").count() == 0
    assert good.where(" or ".join(f"{k} is null" for k in keys)).count() == 0
    written = spark.read.csv(f"{folder}/observation", schema="a long, b long, c long, d long, t timestamp, v double, e double")
    assert_same_rows(rows_of(written), rows_of(good))


def test_common_mode_equals_sql_and_ignores_offsets(spark):
    for scale in ("sf0.001", "odd"):
        want = duck(data_dir(scale)).execute(series.COMMON_MODE_FILTER_SQL).df()
        assert_same_rows(rows_of(jobs.common_mode_filter(spark, data_dir(scale))), rows_of(want))
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/observation.parquet")
    site = rows.where("type_id = 'e'").select(F.min("site_id")).first()[0]
    moved = rows.withColumn("value", F.col("value") + F.when(F.col("site_id") == site, 64.0).otherwise(0.0))
    assert_same_rows(rows_of(series.common_mode_filter(moved)), rows_of(series.common_mode_filter(rows)))


def test_retired_archives_have_left_the_spool(spark, scratch):
    outcome = {r.archive_key: r.retired for r in jobs.retire_archives(spark, data_dir("sf0.01"), scratch).collect()}
    folder = next(s.path for s in os.scandir(scratch))
    left = {r.archive_key for r in spark.read.parquet(f"{folder}/spool_archives.parquet").collect()}
    assert left == {k for k, retired in outcome.items() if not retired} and any(outcome.values())
    assert spark.read.parquet(f"{folder}/observation.parquet").count() > 0
