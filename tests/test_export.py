"""Stores written as delivery directories and loaded again."""

import datetime as dt
import glob
import math

import pytest

from conftest import data_dir
from deliveries import store_with
from helpers import assert_same_rows, duck, rows_of
from obsflow import jobs
from obsflow.plans import load as L
from obsflow.schemas import OBS_COLUMNS
from obsflow.sources.deliveries import list_directories

# What can be delivered, and one row per series and time.
DELIVERABLE_SQL = """
WITH first_site AS (SELECT * FROM site QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY site_pk) = 1)
SELECT o.* FROM observation o JOIN first_site s USING (site_id)
WHERE NOT isnan(value) AND NOT isnan(error) AND system_id <> '' AND sample_id <> ''
  AND isfinite(s.longitude) AND isfinite(s.latitude) AND isfinite(s.height) AND isfinite(s.ground_relationship)
  AND EXISTS (FROM type_method m JOIN obs_type t USING (type_pk) JOIN obs_method d USING (method_pk)
              WHERE t.type_id = o.type_id AND d.method_id = o.method_id)
  AND EXISTS (FROM obs_sample a JOIN obs_system y USING (system_pk)
              WHERE y.system_id = o.system_id AND a.sample_id = o.sample_id)
QUALIFY row_number() OVER (PARTITION BY site_id, type_id, method_id, system_id, sample_id, time
                           ORDER BY value DESC, error DESC) = 1
"""
SITE = ["site_id", "name", "longitude", "latitude", "height", "ground_relationship"]


def loaded_again(spark, pattern):
    """An upsert load of the directories into empty tables; every file must pass."""
    store = store_with(spark, data_dir("sf0.001"))
    delivery = L.Delivery(list_directories(spark, pattern), store)
    assert delivery.verdict.where("not ok").count() == 0
    return L.load(delivery, store, "upsert")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_written_deliveries_restore_the_store(spark, scale, scratch):
    got = jobs.export_deliveries(spark, data_dir(scale), out_dir=scratch)
    want = duck(data_dir(scale)).execute(DELIVERABLE_SQL).df()[OBS_COLUMNS]
    assert_same_rows(rows_of(got.select(*OBS_COLUMNS)), rows_of(want), rel=0)
    folder, = glob.glob(f"{scratch}/obsflow-deliveries-*")
    stored = spark.read.parquet(f"{data_dir(scale)}/observation.parquet").count()
    assert spark.read.parquet(f"{folder}/left_out.parquet").count() == stored - len(want)
    again = loaded_again(spark, f"{folder}/files/*")
    assert_same_rows(rows_of(again.observation), rows_of(want), rel=0)
