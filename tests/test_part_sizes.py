"""Work per task stays the same as tables grow, and so do results."""

import statistics

from conftest import data_dir
from pyspark.sql import functions as F

from obsflow.operators import checks, integrity, merge, sequence, series
from obsflow.plans.load import Delivery, materialize
from obsflow.sources import deliveries
from obsflow.sources.tables import read_store, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_tables_are_grouped_in_more_parts(spark, monkeypatch):
    store = read_store(spark, data_dir("sf0.001"))
    before = {tuple(r) for r in integrity.check_unique_keys(store).collect()}
    monkeypatch.setattr(sequence, "ROWS_PER_PART", 100)
    n = store.observation.count() // 100 + 1
    found = integrity.check_unique_keys(store)
    assert f", {n}), REPARTITION_BY_NUM" in plan(found)
    assert {tuple(r) for r in found.collect()} == before
    rows = store.observation.limit(5).withColumns({"order": merge.stored_order(), "row": F.lit(1)})
    assert f", {n}), REPARTITION_BY_NUM" in plan(merge.upsert_observations(store.observation, rows))


def test_large_deliveries_are_checked_in_more_parts(spark, monkeypatch):
    files = read_table(spark, data_dir("sf0.001"), "delivery_files")
    monkeypatch.setattr(deliveries, "PART_BYTES", 1000)
    delivery = Delivery(files)
    assert delivery.partitions == files.agg(F.sum("length")).first()[0] // 1000 + 1 > 8
    assert delivery.units.rdd.getNumPartitions() == delivery.partitions
    assert Delivery(files.limit(0)).partitions == 1


def test_rounds_of_a_fit_start_from_the_one_before(spark):
    observation = read_table(spark, data_dir("sf0.001"), "observation")
    assert "Aggregate" not in plan(series.sigma_clipped_velocity(observation))


def test_ranks_and_medians_of_groups_that_lie_in_many_parts(spark):
    rows = [(g, float(i * 7 % 5)) for g, n in (("a", 1), ("b", 2), ("c", 60), ("d", 61)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    expected = {g: statistics.median(v for k, v in rows if k == g) for g in "abcd"}
    assert dict(map(tuple, sequence.exact_median(df, ["g"], "v").collect())) == expected
    ids = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    ranked = sequence.rank_within(ids, ["g"], ["id"], partitions=7)
    assert "Window" not in plan(ranked)
    assert all(r["rank"] == r["id"] // 3 + 1 for r in ranked.collect())


def test_records_are_left_out_before_their_fields_are_read(spark):
    units = Delivery(read_table(spark, data_dir("sf0.001"), "delivery_files")).units
    filters = [line for line in plan(checks.typed_records(units)).splitlines() if " Filter " in line]
    assert filters and not any("regexp_extract" in line for line in filters)


def test_interpolation_deals_rows_out_once_and_joins_none(spark):
    steps = plan(series.daily_interpolation(read_table(spark, data_dir("sf0.001"), "observation")))
    assert "Join" not in steps and "ExistingRDD" not in steps
    assert steps.count("Exchange ") == 2
