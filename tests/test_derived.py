"""Daily means kept up to date, neighbours on the sphere, thinned series."""

import glob
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows, rows_of
from obsflow import jobs
from obsflow.operators import history, plots, series, strain
from obsflow.schemas import OBS_COLUMNS, SERIES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_means_equal_those_of_the_loaded_table(spark, scale, scratch):
    changes = jobs.refresh_daily_means(spark, data_dir(scale), out_dir=scratch)
    folder, = glob.glob(f"{scratch}/obsflow-daily-means-*")
    after = spark.read.parquet(f"{folder}/after/observation.parquet").select(*OBS_COLUMNS)
    before, refreshed = (spark.read.parquet(f"{folder}/{x}/daily_mean.parquet") for x in ("before", "after"))
    assert_same_rows(rows_of(refreshed), rows_of(series.daily_series_mean(after).select(*refreshed.columns)))
    day = [*SERIES, "day"]
    former = before.join(changes, day, "left_semi").select(*day, "n", "mean_value")
    known = changes.where("previous_n is not null").select(*day, "previous_n", "previous_mean")
    assert 0 < changes.count()
    assert_same_rows(rows_of(known), rows_of(former))


def test_loading_again_changes_no_day(spark):
    stored, loaded = jobs._landed(spark, data_dir("sf0.001"))
    assert history.changed_days(stored, loaded.rows).count() > 0
    assert history.changed_days(loaded.observation, loaded.rows).count() == 0


# Made-up places: a dense town, some spread over the globe, both sides of the date line, a pole, one place twice.
RANDOM = random.Random(5)
PLACES = ([(170 + RANDOM.random() / 50, -40 + RANDOM.random() / 50) for _ in range(60)]
          + [(RANDOM.uniform(-180, 180), RANDOM.uniform(-90, 90)) for _ in range(60)]
          + [(179.9, 10.0), (-179.9, 10.0), (-179.8, 10.1), (12.0, 90.0), (100.0, 89.9), (5.0, 5.0), (5.0, 5.0)])


def test_nearest_sites_equal_brute_force(spark):
    def km(a, b):
        (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))
    sites = spark.createDataFrame([(f"{i:03}", *p) for i, p in enumerate(PLACES)], "site_id string, longitude double, latitude double")
    got = {}
    for row in strain.nearest(sites).collect():
        got.setdefault(int(row.site_id), []).append(row.km)
    for i, place in enumerate(PLACES):
        want = sorted(km(place, other) for j, other in enumerate(PLACES) if j != i)[:6]
        assert sorted(got[i]) == pytest.approx(want, abs=1e-6)
    assert strain.nearest(sites.limit(6)).count() == 0


def test_strain_of_a_turning_plate(spark):
    """Made-up sites that turn around one of them: rotation only."""
    at = [(0.01 * x, 0.01 * y) for x in range(3) for y in range(3)]
    site = spark.createDataFrame([(i, f"{i}", *p) for i, p in enumerate(at)], "site_pk int, site_id string, longitude double, latitude double")
    moves = [(f"{i}", kind, "m", "none", "none", 365.25 * t, t * (-p[1] if kind == "e" else p[0]), 1.0)
             for i, p in enumerate(at) for kind in "en" for t in range(3)]
    observation = spark.createDataFrame(moves, ", ".join(f"{c} string" for c in SERIES) + ", day double, value double, error double")
    observation = observation.withColumn("time", F.timestamp_seconds(F.col("day") * 86400))
    per_km = 180 / math.pi / 6371
    rows = strain.strain_rates(observation, site).collect()
    assert len(rows) == 9
    for row in rows:
        assert (row.dilatation, row.shear, row.rotation) == pytest.approx((0, 0, per_km), abs=1e-8)


def test_sparklines_move_with_their_series(spark):
    observation = spark.read.parquet(f"{data_dir('sf0.001')}/observation.parquet")
    shifted = observation.withColumn("time", F.col("time") + F.expr("interval 24 hours"))
    back = plots.series_sparklines(shifted).withColumn("time", F.col("time") - F.expr("interval 24 hours"))
    assert_same_rows(rows_of(back), rows_of(plots.series_sparklines(observation)))
