"""Upsert, series replacement and sequences of loads on small made-up data."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import data_dir
from deliveries import VALID_CSV, listing, sidecar, store_with
from obsflow import jobs
from obsflow.operators import merge
from obsflow.plans.load import Delivery, load, write_load
from obsflow.schemas import OBS_COLUMNS, OBS_KEY, TABLES

UTC = dt.timezone.utc
EXTRA = VALID_CSV + "2015-07-08T00:00:00.000000Z,0.12,1.2\n"


def _load(spark, files, mode, observation=None, site=None):
    store = store_with(spark, data_dir("sf0.001"), observation, site)
    d = Delivery(listing(spark, files), store)
    return load(d, store, mode)


def test_write_scenarios(spark, scratch):
    # empty store, upsert the 7-row file: 1 site, 7 rows
    r1 = _load(spark, {"b/TST1_e.csv": VALID_CSV, "b/TST1_e.json": sidecar()}, "upsert")
    r1 = write_load(r1, f"{scratch}/r1")
    assert r1.site.count() == 1 and r1.observation.count() == 7
    # upsert again with one extra row: 8
    r2 = write_load(_load(spark, {"b/TST1_e.csv": EXTRA, "b/TST1_e.json": sidecar()}, "upsert",
                          r1.observation, r1.site), f"{scratch}/r2")
    assert r2.observation.count() == 8
    # sync with one row repeated: key collision, nothing changes
    rep = EXTRA + "2015-07-08T00:00:00.000000Z,0.12,1.2\n"
    r3 = _load(spark, {"b/TST1_e.csv": rep, "b/TST1_e.json": sidecar()}, "sync",
               r2.observation, r2.site)
    assert r3.observation.count() == 8
    status = r3.report.collect()[0]
    assert status["status"] == "failed"
    # sync the 7-row file: the scope now holds exactly its 7 rows
    r4 = _load(spark, {"b/TST1_e.csv": VALID_CSV, "b/TST1_e.json": sidecar()}, "sync",
               r2.observation, r2.site)
    assert r4.observation.count() == 7


def _obs_rows(spark, rows):
    return spark.createDataFrame(rows, TABLES["observation"])


def test_sync_replaces_whole_site_type_scope_at_sync_precision(spark):
    t = dt.datetime(2015, 1, 1, tzinfo=UTC)
    stored = _obs_rows(spark, [
        ("TST1", "e", "dd-net3", "none", "none", t, 1.0, 1.0),       # other method, same scope
        ("TST1", "n", "ppp-a1", "none", "none", t, 2.0, 1.0),        # other type: kept
        ("TST2", "e", "ppp-a1", "none", "none", t, 3.0, 1.0),        # other site: kept
        ("TST2", "e", "ppp-a1", "none", "none", t, 3.0, 1.0),        # repeated stored row
    ])
    csv = "t,v,e\n2015-07-01T00:00:00.9999999Z,0.0000005,-0.0000001\n"
    r = _load(spark, {"b/TST1_e.csv": csv, "b/TST1_e.json": sidecar()}, "sync", stored)
    rows = {(x["site_id"], x["type_id"], x["method_id"]): x for x in r.observation.collect()}
    assert len(rows) == 3
    new = rows[("TST1", "e", "ppp-a1")]
    assert new["time"].astimezone(UTC) == dt.datetime(2015, 7, 1, tzinfo=UTC)
    assert new["value"] == 0.0 and str(new["error"]) == "-0.0"
    assert ("TST1", "e", "dd-net3") not in rows


def test_upsert_updates_and_inserts_and_is_idempotent(spark):
    t = dt.datetime(2015, 7, 1, tzinfo=UTC)
    stored = _obs_rows(spark, [("TST1", "e", "ppp-a1", "none", "none", t, 9.0, 9.0),
                               ("TST1", "e", "dd-net3", "none", "none", t, 5.0, 5.0)])
    files = {"b/TST1_e.csv": VALID_CSV, "b/TST1_e.json": sidecar()}
    r = _load(spark, files, "upsert", stored)
    out = r.observation.collect()
    assert len(out) == 8
    hit = [x for x in out if x["method_id"] == "ppp-a1" and x["time"].astimezone(UTC) == t]
    assert hit[0]["value"] == -0.11
    again = _load(spark, files, "upsert", r.observation, r.site).observation
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out))


def test_sites_upsert_and_new_keys(spark):
    site = spark.createDataFrame(
        [(41, "TST1", "old", 1.0, 2.0, b"x", 3.0, 4.0), (7, "KEEP", "k", 1.0, 2.0, b"y", 3.0, 4.0)],
        TABLES["site"])
    files = {
        "b1/a.csv": VALID_CSV, "b1/a.json": sidecar(site="TST1", name="first"),
        "b2/a.csv": VALID_CSV, "b2/a.json": sidecar(site="TST1", name="second"),
        "b1/c.csv": VALID_CSV, "b1/c.json": sidecar(site="NEW2"),
        "b1/b.csv": VALID_CSV, "b1/b.json": sidecar(site="NEW1").replace('"name": "Test Site", ', ''),
    }
    r = _load(spark, files, "upsert", site=site)
    got = {x["site_id"]: x for x in r.site.collect()}
    assert got["TST1"]["site_pk"] == 41 and got["TST1"]["name"] == "second"
    assert got["KEEP"]["name"] == "k"
    assert got["NEW1"]["site_pk"] == 42 and got["NEW2"]["site_pk"] == 43
    assert got["NEW1"]["name"] == ""
    loc = got["TST1"]["location"]
    assert len(loc) == 25 and loc[:9] == bytes.fromhex("0020000001000010e6")


def _sequential(stored, steps):
    """Brute force: apply (mode, rows) steps one at a time to a dict table.

    Values are sets of acceptable (value, error): stored rows sharing a key
    may collapse to any one of them; a delivered row is the only choice.
    """
    table = {}
    for r in stored:
        table.setdefault(r[:6], set()).add(r[6:])
    for mode, rows in steps:
        if mode == "sync":
            scopes = {(r[0], r[1]) for r in rows}
            table = {k: v for k, v in table.items() if (k[0], k[1]) not in scopes}
        for r in rows:
            table[r[:6]] = {r[6:]}
    return table


def test_sequence_engine_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2020, 1, 1)  # naive: the session time zone is UTC
    times = [base + dt.timedelta(days=i) for i in range(6)]
    sites, types, methods = ["A", "B"], ["e", "n"], ["m0", "m1"]
    stored = [(rnd.choice(sites), rnd.choice(types), rnd.choice(methods), "none", "none",
               rnd.choice(times), float(rnd.randint(0, 9)), 1.0) for _ in range(30)]
    steps = []
    rows_out = []
    for seq in range(6):
        mode = rnd.choice(["upsert", "sync"])
        s, t = rnd.choice(sites), rnd.choice(types)
        rows = {}
        for _ in range(rnd.randint(1, 4)):
            k = (s, t, rnd.choice(methods), "none", "none", rnd.choice(times))
            rows[k] = k + (float(rnd.randint(10, 99)), 2.0)
        steps.append((mode, list(rows.values())))
        for i, r in enumerate(rows.values()):
            rows_out.append(r + ((seq, f"b{seq}", "f.csv"), i + 1, mode))
    schema = ("site_id string, type_id string, method_id string, system_id string, "
              "sample_id string, time timestamp, value double, error double, "
              "order struct<seq: bigint, batch: string, file: string>, row int, mode string")
    got = merge.apply_rows(_obs_rows(spark, stored), spark.createDataFrame(rows_out, schema))
    want = _sequential(stored, steps)
    got_rows = {tuple(r[:6]): tuple(r) for r in got.collect()}
    assert set(got_rows) == set(want)
    for k, v in want.items():
        assert got_rows[k][6:] in v


def test_distributed_numbering(spark):
    from obsflow.operators.keys import number_rows
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("k")).repartition(7)
    out = number_rows(df, ["k"], start=100, out="n").collect()
    got = sorted((r["k"], r["n"]) for r in out)
    assert [n for _, n in got] == list(range(101, 1101))


def test_columns_of_loaded_tables(spark):
    r = _load(spark, {"b/TST1_e.csv": VALID_CSV, "b/TST1_e.json": sidecar()}, "upsert")
    assert r.observation.columns == OBS_COLUMNS


def test_a_merge_that_loses_rows_is_not_reported_as_equal(spark, monkeypatch):
    location = data_dir("sf0.001")
    right = {r.batch: r for r in jobs.batch_equals_single_files(spark, location).collect()}
    assert all(r.equal and r.rows_batch == r.rows_single for r in right.values())
    monkeypatch.setattr(merge, "upsert_observations",
                        lambda stored, rows: stored.select(*OBS_COLUMNS).dropDuplicates(OBS_KEY))
    lossy = jobs.batch_equals_single_files(spark, location).collect()
    assert {r.batch for r in lossy} == set(right) and not all(r.equal for r in lossy)
    assert all(r.rows_single == right[r.batch].rows_single for r in lossy)
