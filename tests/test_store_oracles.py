"""Store reports and checks against DuckDB statements of what they return."""

import pytest

from conftest import data_dir
from helpers import assert_same_rows, duck, rows_of
from obsflow import jobs
from obsflow.operators import integrity, keys, plots, series, strain
from obsflow.sources import archives

CASES = [
    (jobs.series_inventory, series.SERIES_INVENTORY_SQL),
    (jobs.latest_observation_per_series, series.LATEST_OBSERVATION_PER_SERIES_SQL),
    (jobs.daily_series_mean, series.DAILY_SERIES_MEAN_SQL),
    (jobs.series_gaps, series.SERIES_GAPS_SQL),
    (jobs.site_type_coverage, series.SITE_TYPE_COVERAGE_SQL),
    (jobs.stale_series, series.STALE_SERIES_SQL),
    (jobs.monthly_counts_by_type, series.MONTHLY_COUNTS_BY_TYPE_SQL),
    (jobs.series_window_extract, series.SERIES_WINDOW_EXTRACT_SQL),
    (jobs.store_second_duplicates, series.STORE_SECOND_DUPLICATES_SQL),
    (jobs.observation_with_units, series.OBSERVATION_WITH_UNITS_SQL),
    (jobs.series_error_weighted_mean, series.SERIES_ERROR_WEIGHTED_MEAN_SQL),
    (jobs.series_linear_velocity, series.SERIES_LINEAR_VELOCITY_SQL),
    (jobs.robust_outlier_flags, series.ROBUST_OUTLIER_FLAGS_SQL),
    (jobs.daily_interpolation, series.DAILY_INTERPOLATION_SQL),
    (jobs.series_sparklines, plots.SERIES_SPARKLINES_SQL),
    (jobs.strain_rates, strain.STRAIN_RATES_SQL),
    (jobs.check_required_columns, integrity.CHECK_REQUIRED_COLUMNS_SQL),
    (jobs.check_unique_keys, integrity.CHECK_UNIQUE_KEYS_SQL),
    (jobs.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (jobs.scan_tables, integrity.SCAN_TABLES_SQL),
    (jobs.distinct_lookups, keys.DISTINCT_LOOKUPS_SQL),
    (jobs.route_load_mode, archives.ROUTE_LOAD_MODE_SQL),
    (jobs.filter_notifications, archives.FILTER_NOTIFICATIONS_SQL),
    (jobs.dedup_notifications, archives.DEDUP_NOTIFICATIONS_SQL),
    (jobs.notification_lag, archives.NOTIFICATION_LAG_SQL),
    (jobs.unmatched_notifications, archives.UNMATCHED_NOTIFICATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    loc = data_dir(scale)
    got = job(spark, loc)
    want = duck(loc).execute(sql).df()
    assert list(want.columns) == got.columns
    assert_same_rows(rows_of(got), rows_of(want), rel=1e-7)
