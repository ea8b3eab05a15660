"""Approximate and iterative store reports against exact computations."""

import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from helpers import duck
from obsflow import jobs

SER = ["site_id", "type_id", "method_id", "system_id", "sample_id"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, scale):
    loc = data_dir(scale)
    obs = duck(loc).execute("SELECT type_id, value FROM observation").df()
    got = jobs.approx_value_quantiles(spark, loc).toPandas().set_index("type_id")
    for type_id, grp in obs.groupby("type_id"):
        vals = np.sort(grp["value"].to_numpy())
        n = len(vals)
        assert got.loc[type_id, "n"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            v = got.loc[type_id, col]
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert hi >= lo, (type_id, col, v)
            target = q * n
            assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n or lo <= target <= hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, scale):
    loc = data_dir(scale)
    exact = duck(loc).execute(
        "SELECT type_id, count(DISTINCT (site_id, method_id, system_id, sample_id)) AS s, "
        "count(DISTINCT site_id) AS t FROM observation GROUP BY type_id").df().set_index("type_id")
    got = jobs.approx_distinct_series(spark, loc).toPandas().set_index("type_id")
    assert set(got.index) == set(exact.index)
    for type_id, row in exact.iterrows():
        for est, true in ((got.loc[type_id, "series_estimate"], row["s"]),
                          (got.loc[type_id, "sites_estimate"], row["t"])):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_sample_size_and_repeatability(spark):
    loc = data_dir("sf0.01")
    n = duck(loc).execute("SELECT count(*) FROM observation").fetchone()[0]
    a = jobs.sample_observations(spark, loc)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    b = jobs.sample_observations(spark, loc)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _fit(t, v):
    tm, vm = t.mean(), v.mean()
    sxx = ((t - tm) ** 2).sum()
    vel = ((t - tm) * (v - vm)).sum() / sxx
    icp = vm - vel * tm
    rms = math.sqrt(((v - icp - vel * t) ** 2).mean())
    return vel, icp, rms


def test_sigma_clipped_velocity_matches_numpy(spark):
    loc = data_dir("sf0.01")
    obs = duck(loc).execute(
        "SELECT DISTINCT * FROM observation WHERE type_id IN ('e','n','u') AND isfinite(value)"
    ).df()
    obs["us"] = obs["time"].map(lambda x: pd.Timestamp(x).value // 1000)
    got = jobs.sigma_clipped_velocity(spark, loc).toPandas().set_index(SER)
    checked = 0
    for key, grp in obs.groupby(SER):
        if grp["time"].nunique() < 3:
            assert key not in got.index
            continue
        t = (grp["us"].to_numpy() - grp["us"].min()) / (365.25 * 86400e6)
        v = grp["value"].to_numpy()
        vel, icp, rms = _fit(t, v)
        rounds = 1
        while rounds < 10:
            keep = np.abs(v - icp - vel * t) <= 3 * rms
            if keep.all() or keep.sum() < 3:
                break
            t, v = t[keep], v[keep]
            vel, icp, rms = _fit(t, v)
            rounds += 1
        row = got.loc[key]
        assert row["n"] == len(v) and row["rounds"] == rounds, key
        assert math.isclose(row["velocity"], vel, rel_tol=1e-6, abs_tol=1e-9), key
        assert math.isclose(row["rms"], rms, rel_tol=1e-6, abs_tol=1e-9), key
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_site_location_rebuilds_stored_points(spark, scale):
    import struct
    loc = data_dir(scale)
    sites = duck(loc).execute("SELECT site_pk, longitude, latitude, location FROM site").df()
    got = {r["site_pk"]: (bytes(r["location"]), r["matches_stored"])
           for r in jobs.site_location(spark, loc).collect()}
    for pk, lon, lat, stored in zip(sites["site_pk"], sites["longitude"], sites["latitude"],
                                    sites["location"]):
        want = bytes.fromhex("0020000001000010e6") + struct.pack(">dd", lon, lat)
        assert got[pk][0] == want
        assert got[pk][1] == (bytes(stored) == want)


def test_window_extract_on_a_window_with_rows(spark):
    from helpers import assert_same_rows, rows_of
    loc = data_dir("sf0.01")
    got = jobs.series_window_extract(spark, loc, ("ZQH1", "u", "rtk-hr", "none", "none"),
                                     "2023-01-01 06:00:00Z", "2023-01-02 00:00:00Z")
    want = duck(loc).execute(
        "SELECT DISTINCT time, value, error FROM observation WHERE site_id = 'ZQH1' "
        "AND type_id = 'u' AND method_id = 'rtk-hr' AND system_id = 'none' "
        "AND sample_id = 'none' AND time >= TIMESTAMPTZ '2023-01-01 06:00:00+00' "
        "AND time < TIMESTAMPTZ '2023-01-02 00:00:00+00'").df()
    assert len(want) > 0
    assert_same_rows(rows_of(got), rows_of(want))
