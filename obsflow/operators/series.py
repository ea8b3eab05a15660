"""Reports over the stored observation table.

Each function takes the observation table (and small lookup tables where
needed) and returns a DataFrame.  Per-series statistics are aggregates with
map-side partial aggregation, so a very large series costs no more than its
share of rows; order-dependent reports use :mod:`obsflow.operators.sequence`.
"Rows equal in all columns count once" is a ``distinct`` over the full row,
shuffled on every column, which no hot key can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.timefmt import MICROS_PER_DAY, utc_day, utc_second
from obsflow.operators.sequence import exact_median, parts, rank_within, with_previous
from obsflow.schemas import OBS_COLUMNS, OBS_KEY, SERIES

SECONDS_PER_YEAR = 365.25 * 86400
DISPLACEMENT_TYPES = ["e", "n", "u"]


def distinct_rows(obs: DataFrame) -> DataFrame:
    return obs.select(*OBS_COLUMNS).distinct()


def epoch_seconds(ts: str = "time") -> F.Column:
    return F.unix_micros(F.col(ts)) / F.lit(1_000_000.0)


def series_inventory(obs: DataFrame) -> DataFrame:
    """Per series: row count, time span, value range and means (distinct rows)."""
    return distinct_rows(obs).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.avg("error").alias("mean_error"))


def latest_observation_per_series(obs: DataFrame) -> DataFrame:
    """The row with the greatest time per series (ties: greatest value, error)."""
    return (obs.groupBy(*SERIES).agg(F.max(F.struct("time", "value", "error")).alias("w"))
            .select(*SERIES, "w.time", "w.value", "w.error"))


def daily_series_mean(obs: DataFrame) -> DataFrame:
    """Per series and UTC day: n, mean, min and max value, mean error."""
    d = distinct_rows(obs).withColumn("day", utc_day(F.col("time")))
    return d.groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("error").alias("mean_error"))


def series_gaps(obs: DataFrame, min_days: float = 7.0) -> DataFrame:
    """Consecutive distinct times of a series more than ``min_days`` apart."""
    times = obs.select(*SERIES, "time").distinct()
    ranked = rank_within(times, SERIES, ["time"])
    pairs = with_previous(ranked, SERIES, ["time"])
    gap = (F.unix_micros("time") - F.unix_micros("prev_time")) / F.lit(1_000_000.0)
    return (pairs.filter(gap > min_days * 86400)
            .select(*SERIES, F.col("prev_time").alias("gap_start"),
                    F.col("time").alias("gap_end"), (gap / 86400).alias("gap_days")))


def site_type_coverage(obs: DataFrame, site: DataFrame) -> DataFrame:
    """Per (site, type): series, distinct rows, span and the site's name."""
    d = distinct_rows(obs)
    cov = d.groupBy("site_id", "type_id").agg(
        F.count_distinct("method_id", "system_id", "sample_id").alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))
    names = site.groupBy("site_id").agg(F.min("name").alias("site_name"))
    return cov.join(names, "site_id", "left").select(
        "site_id", "type_id", "site_name", "n_series", "n_rows", "first_time", "last_time")


def stale_series(obs: DataFrame, silent_days: float = 30.0) -> DataFrame:
    """Series whose last time is over ``silent_days`` before the store's newest."""
    as_of = obs.select(F.max("time")).scalar()
    last = obs.groupBy(*SERIES).agg(F.max("time").alias("last_time"))
    silent = (F.unix_micros(as_of) - F.unix_micros("last_time")) / F.lit(float(MICROS_PER_DAY))
    return (last.withColumn("days_silent", silent)
            .filter(F.col("days_silent") * 86400 > silent_days * 86400)
            .select(*SERIES, "last_time", "days_silent"))


def monthly_counts_by_type(obs: DataFrame, obs_type: DataFrame, unit: DataFrame) -> DataFrame:
    """Per type and UTC month: distinct rows, series and sites, with the unit."""
    d = distinct_rows(obs).withColumn("month", F.date_format(utc_day(F.col("time")), "yyyy-MM"))
    counts = d.groupBy("type_id", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*SERIES[:1], *SERIES[2:]).alias("n_series"),
        F.count_distinct("site_id").alias("n_sites"))
    units = F.broadcast(obs_type.join(unit, "unit_pk").groupBy("type_id")
                        .agg(F.min("symbol").alias("unit_symbol")))
    return counts.join(units, "type_id", "left").select(
        "type_id", "month", "unit_symbol", "n_rows", "n_series", "n_sites")


def series_window_extract(obs: DataFrame, series: tuple[str, str, str, str, str],
                          start: str, end: str) -> DataFrame:
    """Distinct ``(time, value, error)`` of one series in ``[start, end)``.

    The equality and range predicates reach the Parquet scan, so only row
    groups and partitions that can match are read.
    """
    cond = F.lit(True)
    for c, v in zip(SERIES, series):
        cond = cond & (F.col(c) == v)
    cond = (cond & (F.col("time") >= F.lit(start).cast("timestamp"))
            & (F.col("time") < F.lit(end).cast("timestamp")))
    return obs.filter(cond).select("time", "value", "error").distinct()


def store_second_duplicates(obs: DataFrame) -> DataFrame:
    """Series and UTC seconds holding more than one distinct time.

    Nearly every second holds one time, so rows are sorted within their second
    and only steps to another time are counted.
    """
    second = [*SERIES, "second"]
    before = F.lag("time").over(Window.partitionBy(*second).orderBy("time"))
    return (obs.select(*SERIES, "time", utc_second(F.col("time")).alias("second"))
            .withColumn("before", before).filter(F.col("before") != F.col("time"))
            .groupBy(*second).agg((F.count(F.lit(1)) + 1).alias("n_times")))


def observation_with_units(obs: DataFrame, site: DataFrame, obs_type: DataFrame,
                           unit: DataFrame, obs_method: DataFrame) -> DataFrame:
    """Observations with site name and position, type, unit and method names.

    Each lookup is first reduced to one row per ID, so joins never add rows;
    catalogue lookups are broadcast, the site lookup is left to the
    optimizer since the site table grows with the store.
    """
    sites = site.groupBy("site_id").agg(
        F.min(F.struct("site_pk", "name", "longitude", "latitude")).alias("s")).select(
        "site_id", F.col("s.name").alias("site_name"), F.col("s.longitude").alias("longitude"),
        F.col("s.latitude").alias("latitude"))
    types = F.broadcast(obs_type.join(unit.select("unit_pk", F.col("symbol")), "unit_pk", "left")
                        .groupBy("type_id").agg(F.min(F.struct(
                            "type_pk", "name", "symbol")).alias("t"))
                        .select("type_id", F.col("t.name").alias("type_name"),
                                F.col("t.symbol").alias("unit_symbol")))
    methods = F.broadcast(obs_method.groupBy("method_id").agg(
        F.min(F.struct("method_pk", "name")).alias("m")).select(
        "method_id", F.col("m.name").alias("method_name")))
    return (obs.join(sites, "site_id", "left").join(types, "type_id", "left")
            .join(methods, "method_id", "left")
            .select(*OBS_COLUMNS, "site_name", "longitude", "latitude", "type_name",
                    "unit_symbol", "method_name"))


def approx_distinct_series(obs: DataFrame) -> DataFrame:
    """Distinct series and sites per type, from pre-aggregated distinct pairs.

    Each task first reduces its rows to distinct ``(type, series)`` pairs
    (map-side partial aggregation), so what is shuffled grows with the number
    of series, not of rows; a second small aggregation counts per type.  The
    counts are exact, which meets any estimate's tolerance, including exact
    small counts that a HyperLogLog sketch only reaches at a precision whose
    buffers are large.
    """
    series = obs.select("type_id", "site_id", "method_id", "system_id", "sample_id").distinct()
    per_type = series.groupBy("type_id").agg(F.count(F.lit(1)).cast("double")
                                             .alias("series_estimate"))
    sites = (obs.select("type_id", "site_id").distinct().groupBy("type_id")
             .agg(F.count(F.lit(1)).cast("double").alias("sites_estimate")))
    return per_type.join(sites, "type_id").select("type_id", "series_estimate",
                                                  "sites_estimate")


def approx_value_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 99th percentile of values per type (rank error 1/accuracy)."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (obs.groupBy("type_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("type_id", "n", *[F.col("q")[i].alias(n)
                                      for i, n in enumerate(["q25", "q50", "q75", "q99"])]))


def sample_observations(obs: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample drawn by a hash of the row, the same however files are split.

    Repeated rows are kept or left out together.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *OBS_COLUMNS), 11) / 2.0**53
    return obs.select(*OBS_COLUMNS).where(draw < fraction)


def series_error_weighted_mean(obs: DataFrame) -> DataFrame:
    """Per series and UTC day: inverse-variance weighted mean and its error."""
    finite = (~F.isnan("value") & ~F.isnan("error")
              & (F.abs("value") != F.lit(float("inf"))) & (F.abs("error") != F.lit(float("inf"))))
    d = distinct_rows(obs).filter(finite & (F.col("error") > 0)).withColumn(
        "day", utc_day(F.col("time"))).withColumn("w", 1 / (F.col("error") * F.col("error")))
    agg = d.groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("value") * F.col("w")).alias("swv"),
        F.sum("w").alias("sw"))
    return agg.select(*SERIES, "day", "n", (F.col("swv") / F.col("sw")).alias("weighted_mean"),
                      (1 / F.sqrt("sw")).alias("weighted_error"))


def _fit_rows(obs: DataFrame) -> DataFrame:
    """Displacement rows for line fits: distinct rows, finite values, t0 per series."""
    d = (distinct_rows(obs).filter(F.col("type_id").isin(*DISPLACEMENT_TYPES)
                                   & ~F.isnan("value")
                                   & (F.abs("value") != F.lit(float("inf")))))
    first = d.groupBy(*SERIES).agg(F.min("time").alias("t0"),
                                   F.count_distinct("time").alias("n_times"))
    return (d.join(first.filter(F.col("n_times") >= 3), SERIES)
            .withColumn("t", (F.unix_micros("time") - F.unix_micros("t0"))
                        / F.lit(SECONDS_PER_YEAR * 1_000_000)))


def line_fit(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares ``value = intercept + velocity * t`` per group.

    Two aggregates: means first, then centred sums of squares and products
    (numerically stable), each with map-side partial aggregation.
    """
    means = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"),
                                    F.avg("value").alias("mv"), F.max("t").alias("span_years"))
    c = rows.join(means, keys)
    dt = F.col("t") - F.col("mt")
    dv = F.col("value") - F.col("mv")
    sums = c.groupBy(*keys).agg(F.sum(dt * dt).alias("sxx"), F.sum(dt * dv).alias("sxy"),
                                F.sum(dv * dv).alias("syy"))
    fit = means.join(sums, keys)
    vel = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    ssr = F.greatest(F.col("syy") - vel * F.col("sxy"), F.lit(0.0))
    return fit.select(*keys, "n", "span_years", vel.alias("velocity"),
                      (F.col("mv") - vel * F.col("mt")).alias("intercept"),
                      F.sqrt(ssr / F.col("n")).alias("rms"))


def series_linear_velocity(obs: DataFrame) -> DataFrame:
    """Velocity per year of every displacement series with three or more times."""
    return line_fit(_fit_rows(obs), SERIES).select(
        *SERIES, "n", "span_years", "velocity", "intercept", "rms")


def sigma_clipped_velocity(obs: DataFrame, k: float = 3.0, max_rounds: int = 10) -> DataFrame:
    """Line fits that repeatedly drop rows beyond ``k`` times the residual rms.

    Each round refits the still-active series on their kept rows; a series
    stops when a round drops nothing, when fewer than 3 rows would remain
    (keeping the previous fit), or after ``max_rounds``.  The number of
    rounds is fixed, not data-dependent; the rows and fits of every round, the
    first included, are checkpointed, so no task does earlier rounds again.
    """
    spark = obs.sparkSession
    rows = _checkpoint(_fit_rows(obs).select(*SERIES, "time", "t", "value"), spark)
    fit = _checkpoint(line_fit(rows, SERIES).withColumn("rounds", F.lit(1)), spark)
    done = None
    active_rows = rows
    active_fit = fit
    for r in range(2, max_rounds + 1):
        res = active_rows.join(active_fit.select(*SERIES, "velocity", "intercept", "rms"), SERIES)
        keep = F.abs(F.col("value") - F.col("intercept") - F.col("velocity") * F.col("t")) \
            <= k * F.col("rms")
        kept = res.filter(keep).select(*SERIES, "time", "t", "value")
        kept_n = kept.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("kept"))
        status = _checkpoint(active_fit.join(kept_n, SERIES, "left").withColumn(
            "kept", F.coalesce("kept", F.lit(0))), spark)
        stop = (F.col("kept") == F.col("n")) | (F.col("kept") < 3)
        finished = status.filter(stop).drop("kept")
        go_on = status.filter(~stop).select(*SERIES)
        done = finished if done is None else done.unionByName(finished)
        active_rows = _checkpoint(kept.join(go_on, SERIES, "left_semi"), spark)
        active_fit = _checkpoint(line_fit(active_rows, SERIES).withColumn("rounds", F.lit(r)),
                                 spark)
    done = active_fit if done is None else done.unionByName(active_fit)
    return done.select(*SERIES, "n", F.col("rounds").cast("int"), "velocity", "intercept", "rms")


def _checkpoint(df: DataFrame, spark) -> DataFrame:
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def robust_outlier_flags(obs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows over ``threshold`` robust sigmas from their series median.

    ``s = 1.4826 * MAD``; both medians are exact and computed without
    gathering a series into one task.
    """
    d = distinct_rows(obs)
    m = exact_median(d, SERIES, "value", "m")
    dev = d.join(m, SERIES).withColumn("absdev", F.abs(F.col("value") - F.col("m")))
    mad = exact_median(dev, SERIES, "absdev", "mad")
    j = dev.join(mad, SERIES).withColumn("s", F.col("mad") * 1.4826)
    return (j.filter((F.col("s") > 0) & (F.col("absdev") > threshold * F.col("s")))
            .select(*SERIES, "time", "value",
                    ((F.col("value") - F.col("m")) / F.col("s")).alias("robust_z")))


def daily_interpolation(obs: DataFrame) -> DataFrame:
    """Every series on a daily UTC-midnight grid by linear interpolation.

    Rows are dealt out once, by series and UTC day, and reduced to the first
    and last observation of each day (mean value per time): a midnight lies
    between the last one before it and the first one from it on.  So only a
    row per day is put in order, which is bounded by a series' time span, not
    its row count, and days without observations are filled in from there.
    """
    us, value = F.unix_micros("time"), F.avg("value").alias("value")
    n = parts(obs)
    times = (obs.dropna(subset=OBS_KEY)
             .select(*SERIES, F.floor(us / F.lit(MICROS_PER_DAY)).alias("d"), us.alias("t_us"), "value")
             .repartition(n, *SERIES, "d").groupBy(*SERIES, "d", "t_us").agg(value))
    days = times.groupBy(*SERIES, "d").agg(
        F.min("t_us").alias("t2"), F.min_by("value", "t_us").alias("v2"),
        F.max("t_us").alias("last_t"), F.max_by("value", "t_us").alias("last_v")).repartition(n, *SERIES)
    w = Window.partitionBy(*SERIES).orderBy("d")
    j = (days.withColumns({"d1": F.lag("d").over(w), "t1": F.lag("last_t").over(w), "v1": F.lag("last_v").over(w)})
         .withColumn("d", F.explode(F.sequence(F.coalesce(F.col("d1") + 1, "d"), "d")))
         .withColumn("t_us", F.col("d") * F.lit(MICROS_PER_DAY))
         .filter(F.col("d1").isNotNull() | (F.col("t2") == F.col("t_us"))))
    frac = (F.col("t_us") - F.col("t1")) / (F.col("t2") - F.col("t1"))
    value = (F.when(F.col("t2") == F.col("t_us"), F.col("v2"))
             .otherwise(F.col("v1") + (F.col("v2") - F.col("v1")) * frac))
    return j.select(*SERIES, F.timestamp_micros(F.col("t_us")).alias("day"), value.alias("value"))


def step_offset_detection(obs: DataFrame, window_days: int = 10,
                          threshold: float = 5.0, min_values: int = 3) -> DataFrame:
    """Sudden offsets in displacement series: epoch, size and significance.

    Rows are first reduced to daily means (a series' daily table is bounded
    by its time span, not its row count, so a window per series is safe).
    At each day with data the mean of the daily values in the ``window_days``
    days from it on is compared with the mean of those in the days before;
    days may be missing, but each side must hold ``min_values`` daily values,
    so that no single day makes up a mean.  A step is reported where the
    difference exceeds ``threshold`` times the series' robust day-to-day
    scatter and is the largest within the window.
    """
    d = (distinct_rows(obs).filter(F.col("type_id").isin(*DISPLACEMENT_TYPES)
                                   & ~F.isnan("value")
                                   & (F.abs("value") != F.lit(float("inf"))))
         .withColumn("day", utc_day(F.col("time")))
         .groupBy(*SERIES, "day").agg(F.avg("value").alias("v")))
    # Windows span days, not rows, so none reaches across a gap in the data.
    d = d.withColumn("_n", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy(*SERIES).orderBy("_n")
    before = F.avg("v").over(w.rangeBetween(-window_days, -1))
    after = F.avg("v").over(w.rangeBetween(0, window_days - 1))
    n_before = F.count("v").over(w.rangeBetween(-window_days, -1))
    n_after = F.count("v").over(w.rangeBetween(0, window_days - 1))
    s = (d.withColumn("step", after - before).withColumn("nb", n_before)
         .withColumn("na", n_after)
         .withColumn("diff", F.col("v") - F.lag("v").over(w)))
    scatter = s.groupBy(*SERIES).agg(
        (F.percentile_approx(F.abs("diff"), 0.5, 1000) * 1.4826).alias("scatter"))
    j = s.join(scatter, SERIES).withColumn("z", F.abs("step") / F.col("scatter"))
    judged = (F.col("nb") >= min_values) & (F.col("na") >= min_values)
    peak = F.max(F.when(judged, F.col("z"))).over(w.rangeBetween(-window_days, window_days))
    return (j.filter(F.col("scatter") > 0).withColumn("peak", peak)
            .filter(judged & (F.col("z") > threshold) & (F.col("z") == F.col("peak")))
            .select(*SERIES, F.col("day").alias("epoch"), F.col("step").alias("offset"),
                    F.col("z").alias("significance")))


def anomaly_model_scores(obs: DataFrame, obs_type: DataFrame) -> DataFrame:
    """Score each stored observation against a per-type model of normal rows.

    Training: per series, the mean and standard deviation of its values; per
    type, the distribution of standardized deviations, summarised by its
    median and 99th percentile.  Scoring: a row's standardized deviation
    divided by its type's 99th percentile; scores above 1 are rarer than
    1% of the type's training rows.  Rows that are not finite don't train the
    model and deviate without bound.
    """
    finite = ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    stats = obs.filter(finite).groupBy(*SERIES).agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    z = obs.join(stats, SERIES, "left").withColumn(
        "z", F.when(~finite, F.lit(float("inf"))).when(F.col("sd") > 0, F.abs(F.col("value") - F.col("mu")) / F.col("sd"))
        .otherwise(F.lit(0.0)))
    model = z.filter(finite).groupBy("type_id").agg(
        F.percentile_approx("z", 0.5, 1000).alias("z50"),
        F.percentile_approx("z", 0.99, 1000).alias("z99"))
    known = F.broadcast(obs_type.select("type_id", "name").distinct())
    scored = z.join(F.broadcast(model), "type_id", "left").join(known, "type_id", "left")
    score = F.when(F.col("z99") > 0, F.col("z") / F.col("z99")).otherwise(F.col("z"))
    return scored.select(*OBS_COLUMNS, F.col("name").alias("type_name"),
                         F.col("z").alias("deviation"), score.alias("anomaly_score"),
                         (score > 1.0).alias("is_anomaly"))


# DuckDB SQL stating what the reports above return, over the stored tables
# registered as views under their names; the tests compare each report with
# its statement.
_SER = "site_id, type_id, method_id, system_id, sample_id"
_DISTINCT_OBS = f"(SELECT DISTINCT {_SER}, time, value, error FROM observation)"

SERIES_INVENTORY_SQL = f"""
SELECT {_SER}, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       avg(error) AS mean_error
FROM {_DISTINCT_OBS} GROUP BY {_SER}
"""

LATEST_OBSERVATION_PER_SERIES_SQL = f"""
SELECT {_SER}, time, value, error FROM (
  SELECT *, row_number() OVER (PARTITION BY {_SER}
                               ORDER BY time DESC, value DESC, error DESC) AS rn
  FROM observation) WHERE rn = 1
"""

DAILY_SERIES_MEAN_SQL = f"""
SELECT {_SER}, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       avg(error) AS mean_error
FROM {_DISTINCT_OBS} GROUP BY {_SER}, day
"""

SERIES_GAPS_SQL = f"""
SELECT {_SER}, prev AS gap_start, time AS gap_end,
       (epoch_us(time) - epoch_us(prev)) / 86400000000.0 AS gap_days
FROM (SELECT {_SER}, time, lag(time) OVER (PARTITION BY {_SER} ORDER BY time) AS prev
      FROM (SELECT DISTINCT {_SER}, time FROM observation))
WHERE prev IS NOT NULL AND epoch_us(time) - epoch_us(prev) > 604800000000
"""

SITE_TYPE_COVERAGE_SQL = f"""
SELECT c.site_id, c.type_id, s.site_name, c.n_series, c.n_rows, c.first_time, c.last_time
FROM (SELECT site_id, type_id,
             count(DISTINCT (method_id, system_id, sample_id)) AS n_series,
             count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time
      FROM {_DISTINCT_OBS} GROUP BY site_id, type_id) c
LEFT JOIN (SELECT site_id, min(name) AS site_name FROM site GROUP BY site_id) s
  ON c.site_id = s.site_id
"""

STALE_SERIES_SQL = f"""
WITH last AS (SELECT {_SER}, max(time) AS last_time FROM observation GROUP BY {_SER}),
     top AS (SELECT max(time) AS as_of FROM observation)
SELECT {_SER}, last_time, (epoch_us(as_of) - epoch_us(last_time)) / 86400000000.0 AS days_silent
FROM last, top
WHERE epoch_us(as_of) - epoch_us(last_time) > 2592000000000
"""

MONTHLY_COUNTS_BY_TYPE_SQL = f"""
SELECT c.type_id, c.month, u.unit_symbol, c.n_rows, c.n_series, c.n_sites
FROM (SELECT type_id, strftime(timezone('UTC', time), '%Y-%m') AS month, count(*) AS n_rows,
             count(DISTINCT (site_id, method_id, system_id, sample_id)) AS n_series,
             count(DISTINCT site_id) AS n_sites
      FROM {_DISTINCT_OBS} GROUP BY type_id, month) c
LEFT JOIN (SELECT t.type_id, min(u.symbol) AS unit_symbol
           FROM obs_type t JOIN unit u ON t.unit_pk = u.unit_pk GROUP BY t.type_id) u
  ON c.type_id = u.type_id
"""

SERIES_WINDOW_EXTRACT_SQL = """
SELECT DISTINCT time, value, error FROM observation
WHERE site_id = 'ZQH1' AND type_id = 'u' AND method_id = 'rtk-hr' AND system_id = 'none'
  AND sample_id = 'none'
  AND time >= TIMESTAMPTZ '2023-02-01 00:00:00+00' AND time < TIMESTAMPTZ '2023-03-01 00:00:00+00'
"""

STORE_SECOND_DUPLICATES_SQL = f"""
SELECT {_SER}, to_timestamp(floor(epoch_us(time) / 1000000)) AS second,
       count(DISTINCT time) AS n_times
FROM observation GROUP BY {_SER}, second HAVING count(DISTINCT time) > 1
"""

OBSERVATION_WITH_UNITS_SQL = """
SELECT o.site_id, o.type_id, o.method_id, o.system_id, o.sample_id, o.time, o.value, o.error,
       s.name AS site_name, s.longitude, s.latitude, t.name AS type_name,
       t.symbol AS unit_symbol, m.name AS method_name
FROM observation o
LEFT JOIN (SELECT site_id, arg_min(name, site_pk) AS name, arg_min(longitude, site_pk) AS longitude,
                  arg_min(latitude, site_pk) AS latitude FROM site GROUP BY site_id) s
  ON o.site_id = s.site_id
LEFT JOIN (SELECT t.type_id, arg_min(t.name, t.type_pk) AS name, arg_min(u.symbol, t.type_pk) AS symbol
           FROM obs_type t LEFT JOIN unit u ON t.unit_pk = u.unit_pk GROUP BY t.type_id) t
  ON o.type_id = t.type_id
LEFT JOIN (SELECT method_id, arg_min(name, method_pk) AS name FROM obs_method GROUP BY method_id) m
  ON o.method_id = m.method_id
"""

SERIES_ERROR_WEIGHTED_MEAN_SQL = f"""
SELECT {_SER}, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n,
       sum(value / (error * error)) / sum(1 / (error * error)) AS weighted_mean,
       1 / sqrt(sum(1 / (error * error))) AS weighted_error
FROM {_DISTINCT_OBS}
WHERE error > 0 AND isfinite(value) AND isfinite(error)
GROUP BY {_SER}, day
"""

SERIES_LINEAR_VELOCITY_SQL = f"""
WITH d AS (SELECT * FROM {_DISTINCT_OBS}
           WHERE type_id IN ('e', 'n', 'u') AND isfinite(value)),
     s AS (SELECT {_SER}, min(time) AS t0 FROM d GROUP BY {_SER}
           HAVING count(DISTINCT time) >= 3),
     r AS (SELECT d.*, (epoch_us(d.time) - epoch_us(s.t0)) / (365.25 * 86400000000.0) AS t
           FROM d JOIN s USING ({_SER})),
     f AS (SELECT {_SER}, count(*) AS n, max(t) AS span_years,
                  regr_slope(value, t) AS velocity, regr_intercept(value, t) AS intercept
           FROM r GROUP BY {_SER})
SELECT f.site_id, f.type_id, f.method_id, f.system_id, f.sample_id, f.n, f.span_years,
       f.velocity, f.intercept,
       sqrt(avg(power(r.value - f.intercept - f.velocity * r.t, 2))) AS rms
FROM f JOIN r USING ({_SER})
GROUP BY ALL
"""

ROBUST_OUTLIER_FLAGS_SQL = f"""
WITH d AS {_DISTINCT_OBS},
     m AS (SELECT {_SER}, median(value) AS m FROM d GROUP BY {_SER}),
     a AS (SELECT {_SER}, median(abs(d.value - m.m)) * 1.4826 AS s
           FROM d JOIN m USING ({_SER}) GROUP BY {_SER})
SELECT {_SER}, d.time, d.value, (d.value - m.m) / a.s AS robust_z
FROM d JOIN m USING ({_SER}) JOIN a USING ({_SER})
WHERE a.s > 0 AND abs(d.value - m.m) > 5 * a.s
"""

APPROX_VALUE_QUANTILES_SQL = """
SELECT type_id, count(*) AS n, quantile_disc(value, 0.25) AS q25, quantile_disc(value, 0.5) AS q50,
       quantile_disc(value, 0.75) AS q75, quantile_disc(value, 0.99) AS q99
FROM observation GROUP BY type_id
"""

APPROX_DISTINCT_SERIES_SQL = """
SELECT type_id, CAST(count(DISTINCT (site_id, method_id, system_id, sample_id)) AS DOUBLE)
         AS series_estimate,
       CAST(count(DISTINCT site_id) AS DOUBLE) AS sites_estimate
FROM observation GROUP BY type_id
"""

DAILY_INTERPOLATION_SQL = f"""
WITH p AS (SELECT {_SER}, time, avg(value) AS value FROM observation GROUP BY {_SER}, time),
     b AS (SELECT {_SER}, CAST(ceil(min(epoch_us(time)) / 86400000000.0) AS BIGINT) AS d0,
                  CAST(floor(max(epoch_us(time)) / 86400000000.0) AS BIGINT) AS d1
           FROM p GROUP BY {_SER}),
     g AS (SELECT {_SER}, make_timestamptz(d * 86400000000) AS day
           FROM b, range(d0, d1 + 1) AS r(d) WHERE d1 >= d0),
     lo AS (SELECT g.*, p.time AS t1, p.value AS v1 FROM g ASOF JOIN p
            ON g.site_id = p.site_id AND g.type_id = p.type_id AND g.method_id = p.method_id
            AND g.system_id = p.system_id AND g.sample_id = p.sample_id AND g.day >= p.time),
     hi AS (SELECT lo.*, p.time AS t2, p.value AS v2 FROM lo ASOF LEFT JOIN p
            ON lo.site_id = p.site_id AND lo.type_id = p.type_id AND lo.method_id = p.method_id
            AND lo.system_id = p.system_id AND lo.sample_id = p.sample_id AND lo.day < p.time)
SELECT {_SER}, day,
       CASE WHEN t1 = day THEN v1
            ELSE v1 + (v2 - v1) * (epoch_us(day) - epoch_us(t1)) / (epoch_us(t2) - epoch_us(t1))
       END AS value
FROM hi
"""


def common_mode_filter(observation: DataFrame) -> DataFrame:
    """Daily displacements without the movement that all series of a type share.

    Each series' daily means are taken relative to their own median, then the
    median over all series of the type on that day is removed.  Medians hold
    against single bad series, and a constant offset of a series has no effect.
    A median is computed from counts of equal values, which combine before the
    shuffle: one series has a value per day, one day a value per series.
    """
    rows = distinct_rows(observation.where(F.col("type_id").isin(DISPLACEMENT_TYPES)))
    daily = (rows.where(F.abs("value") < F.lit(float("inf"))).groupBy(*SERIES, utc_day(F.col("time")).alias("day"))
             .agg(F.avg("value").alias("mean")))
    middle = daily.groupBy(*SERIES).agg(F.median("mean").alias("middle"))
    moved = daily.join(middle, SERIES).select(*SERIES, "day", (F.col("mean") - F.col("middle")).alias("deviation"))
    common = moved.groupBy("type_id", "day").agg(
        F.count(F.lit(1)).alias("n_series"), F.median("deviation").alias("common"))
    return moved.join(common, ["type_id", "day"]).select(
        *SERIES, "day", "n_series", "deviation", "common", (F.col("deviation") - F.col("common")).alias("filtered"))


COMMON_MODE_FILTER_SQL = """
WITH daily AS (
  SELECT site_id, type_id, method_id, system_id, sample_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
         avg(value) AS mean
  FROM (SELECT DISTINCT * FROM observation)
  WHERE type_id IN ('e', 'n', 'u') AND isfinite(value) GROUP BY ALL),
moved AS (
  SELECT * EXCLUDE (mean), mean - median(mean) OVER (
    PARTITION BY site_id, type_id, method_id, system_id, sample_id) AS deviation FROM daily),
shared AS (
  SELECT type_id, day, count(*) AS n_series, median(deviation) AS common FROM moved GROUP BY type_id, day)
SELECT site_id, type_id, method_id, system_id, sample_id, day, n_series, deviation, common,
       deviation - common AS filtered
FROM moved JOIN shared USING (type_id, day)
"""
