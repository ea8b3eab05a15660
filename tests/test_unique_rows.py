"""Nearly every row has a time of its own, so tasks that read rows hold no groups of them."""

import datetime as dt

from obsflow.operators import series
from obsflow.schemas import TABLES


def _observations(spark, times):
    return spark.createDataFrame([("A", "e", "m", "none", "none", t, 1.0, 0.1) for t in times], TABLES["observation"])


def test_second_duplicates_are_grouped_after_the_shuffle(spark):
    found = series.store_second_duplicates(_observations(spark, [dt.datetime(2024, 1, 1)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_times_within_a_second_are_counted_once(spark):
    at = lambda second, micros: dt.datetime(2024, 1, 1, 0, 0, second, micros)
    rows = _observations(spark, [at(0, 0), at(0, 5), at(0, 5), at(0, 9), at(1, 0), at(1, 0), at(2, 7)])
    assert [(r.second.second, r.n_times) for r in series.store_second_duplicates(rows).collect()] == [(0, 3)]
