"""Jobs: each reads a store location and returns one result DataFrame.

Every function here takes ``(spark, location)``, where ``location`` is a
folder holding the tables as ``<name>.parquet`` (see
:mod:`obsflow.sources.tables`).  Jobs that write - loads, merges, exports -
write to a new folder under ``out_dir``, by default a fresh folder in the
session's shared checkpoint directory (``spark.checkpoint.dir``), and return
what they wrote, read back.  The stored tables are never modified.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.numbers import ewkb_point
from obsflow.functions.timefmt import utc_day
from obsflow.operators import checks, history, integrity, keys, merge, plots, sequence, series, strain
from obsflow.plans import export
from obsflow.plans import load as L
from obsflow.plans.inbox import drain
from obsflow.schemas import OBS_COLUMNS, OBS_KEY, SERIES, SITE_COLUMNS
from obsflow.sources import archives as A
from obsflow.sources import deliveries as D
from obsflow.sources import postgres
from obsflow.sources.tables import read_store, read_table, scan_tables as _scan_tables


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new folder for a job's output: under ``out_dir`` or the shared checkpoint dir."""
    base = out_dir or spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("no output location: pass out_dir or set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/obsflow-{name}-{uuid.uuid4().hex}"


def _delivery(spark: SparkSession, location: str, catalogue: bool = True) -> L.Delivery:
    files = read_table(spark, location, "delivery_files")
    return L.Delivery(files, read_store(spark, location) if catalogue else None)


def _obs(spark, location):
    return read_table(spark, location, "observation")


# --- delivered files -------------------------------------------------------

def discover_files(spark: SparkSession, location: str) -> DataFrame:
    """Observation files each delivery directory offers for loading."""
    return D.discover_files(read_table(spark, location, "delivery_files"))


def pair_files(spark: SparkSession, location: str) -> DataFrame:
    """Discovered observation files with the same-stem sidecar of their directory."""
    return D.pair_files(read_table(spark, location, "delivery_files"))


def missing_sidecars(spark: SparkSession, location: str) -> DataFrame:
    """Observation files without a sidecar; each blocks its whole directory."""
    return D.missing_sidecars(read_table(spark, location, "delivery_files"))


def scan_observation_csv(spark: SparkSession, location: str) -> DataFrame:
    """Numbered raw records of every discovered observation file, header dropped."""
    return D.scan_observation_csv(read_table(spark, location, "delivery_files"))


def scan_source_json(spark: SparkSession, location: str) -> DataFrame:
    """Decoded sidecar of every load unit (keys matched without regard to case)."""
    return D.scan_source_json(read_table(spark, location, "delivery_files"))


def check_record_shape(spark: SparkSession, location: str) -> DataFrame:
    """Records without exactly three fields, and files with no records."""
    return checks.check_record_shape(_delivery(spark, location, False).units)


def type_time_column(spark: SparkSession, location: str) -> DataFrame:
    """Strict RFC 3339 typing of every record's time field."""
    return checks.type_time_column(_delivery(spark, location, False).units)


def type_measure_columns(spark: SparkSession, location: str) -> DataFrame:
    """Strict decimal typing of every record's value and error fields."""
    return checks.type_measure_columns(_delivery(spark, location, False).units)


def reject_nan(spark: SparkSession, location: str) -> DataFrame:
    """Records whose value or error parses to NaN."""
    return checks.reject_nan(_delivery(spark, location, False).units)


def check_point_geometry(spark: SparkSession, location: str) -> DataFrame:
    """Decoded sidecars that are not a Point with exactly two coordinates."""
    return checks.check_point_geometry(_delivery(spark, location, False).units)


def default_sample_system(spark: SparkSession, location: str) -> DataFrame:
    """Sidecar system and sample IDs with empty or missing ones set to ``none``."""
    return checks.default_sample_system(_delivery(spark, location, False).units)


def duplicate_timestamps(spark: SparkSession, location: str) -> DataFrame:
    """Files with records repeating a written second."""
    return checks.duplicate_timestamps(_delivery(spark, location, False).units)


def check_type_method(spark: SparkSession, location: str) -> DataFrame:
    """Sidecars whose type and method are not an allowed pair."""
    d = _delivery(spark, location)
    return checks.check_type_method(d.units, d.store)


def check_sample_system(spark: SparkSession, location: str) -> DataFrame:
    """Sidecars whose sample does not exist within the named system."""
    d = _delivery(spark, location)
    return checks.check_sample_system(d.units, d.store)


def _verdict(v: DataFrame) -> DataFrame:
    return v.select("batch", "file", "ok", "code", "row", "detail")


def validate_local(spark: SparkSession, location: str) -> DataFrame:
    """One verdict per delivered observation file, without catalogue or tables."""
    return _verdict(_delivery(spark, location, False).verdict_local)


def validate_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """One verdict per delivered observation file, catalogue checks included."""
    return _verdict(_delivery(spark, location).verdict)


def first_error_per_file(spark: SparkSession, location: str) -> DataFrame:
    """The first failure of each observation file in the loader's order of checks."""
    return _verdict(_delivery(spark, location).verdict)


def write_time_faults(spark: SparkSession, location: str) -> DataFrame:
    """Passing files that series replacement would still reject on write."""
    return _delivery(spark, location).write_faults.select("batch", "file", "code")


def stop_at_first_failure(spark: SparkSession, location: str) -> DataFrame:
    """Per file of each directory: applied, failed, skipped or blocked (upsert mode)."""
    return _delivery(spark, location).status("upsert").select("batch", "file", "status")


def _rows(d: L.Delivery, rows: DataFrame) -> DataFrame:
    return rows.select("batch", "file", "row", *SERIES, "time", "value", "error")


def attach_source(spark: SparkSession, location: str) -> DataFrame:
    """Typed rows of every locally valid file with the series IDs of its sidecar."""
    d = _delivery(spark, location, False)
    return _rows(d, d.attach_source())


def sync_precision(spark: SparkSession, location: str) -> DataFrame:
    """Typed rows at the precision series replacement stores."""
    d = _delivery(spark, location, False)
    return merge.sync_precision(d.attach_source()).select(
        "batch", "file", "row", "time", "value", "error")


def _applied(d: L.Delivery, mode: str = "upsert") -> DataFrame:
    return d.status(mode).filter(F.col("status") == "applied").select("batch", "stem")


def _ordered_rows(d: L.Delivery, files: DataFrame) -> DataFrame:
    return d.typed_rows(files).withColumn("order", merge.load_order(0))


def last_write_wins(spark: SparkSession, location: str) -> DataFrame:
    """Rows of applied upsert files reduced to the last written per key."""
    d = _delivery(spark, location)
    return merge.last_write_wins(_ordered_rows(d, _applied(d)))


def project_sites(spark: SparkSession, location: str) -> DataFrame:
    """Site of each locally valid sidecar: ID, name, position, height."""
    d = _delivery(spark, location, False)
    ok = d.verdict_local.filter("ok").select("batch", "stem")
    return _site_rows(d.sidecars.join(ok, ["batch", "stem"], "left_semi")).drop("file")


def _site_rows(s: DataFrame) -> DataFrame:
    return s.select("batch", "stem", "file", "site_id", "name",
                    F.get("coordinates", 0).alias("longitude"),
                    F.get("coordinates", 1).alias("latitude"), "height", "ground_relationship")


def _incoming_sites(d: L.Delivery, files: DataFrame) -> DataFrame:
    return (_site_rows(d.sidecars.join(files, ["batch", "stem"], "left_semi"))
            .withColumn("order", merge.load_order(0)))


def site_location(spark: SparkSession, location: str) -> DataFrame:
    """Each stored site's WGS84 EWKB point and whether it equals the stored one."""
    site = read_table(spark, location, "site")
    loc = ewkb_point(F.col("longitude"), F.col("latitude"))
    return site.select("site_pk", "site_id", loc.alias("location"),
                       F.coalesce(loc == F.col("location"), F.lit(False)).alias("matches_stored"))


def resolve_keys_strict(spark: SparkSession, location: str) -> DataFrame:
    """Surrogate keys of each locally valid sidecar, naming the first lookup miss."""
    d = _delivery(spark, location)
    ok = d.verdict_local.filter("ok").select("batch", "stem")
    s = d.sidecars.join(ok, ["batch", "stem"], "left_semi")
    return keys.resolve_keys_strict(s, read_table(spark, location, "site"), d.store)


def resolve_keys_lenient(spark: SparkSession, location: str) -> DataFrame:
    """Surrogate keys of typed rows; rows with any unknown ID are dropped."""
    d = _delivery(spark, location)
    return keys.resolve_keys_lenient(d.attach_source(), read_table(spark, location, "site"),
                                     d.store)


def distinct_lookups(spark: SparkSession, location: str) -> DataFrame:
    """One sample key per (system ID, sample ID), with the candidate count."""
    store = read_store(spark, location)
    return keys.distinct_lookups(store.obs_system, store.obs_sample)


def assign_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Keys for sites an upsert load adds, after the largest stored key."""
    d = _delivery(spark, location)
    site = read_table(spark, location, "site")
    inc = _incoming_sites(d, _applied(d)).groupBy("site_id").agg(
        F.min("order").alias("first_seen"))
    return merge.new_site_keys(site, inc)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_sites(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """The site table after the applied files of an upsert load upsert their sites."""
    d = _delivery(spark, location)
    site = read_table(spark, location, "site")
    new = merge.upsert_sites(site, _incoming_sites(d, _applied(d)))
    return _write_table(new.select(*SITE_COLUMNS),
                        output_dir(spark, "site", out_dir) + "/site.parquet")


def upsert_observations(spark: SparkSession, location: str,
                        out_dir: str | None = None) -> DataFrame:
    """The store after upserting the rows of every dry-run-valid file."""
    d = _delivery(spark, location)
    ok = d.verdict.filter("ok").select("batch", "stem")
    new = merge.upsert_observations(_obs(spark, location), _ordered_rows(d, ok))
    return _write_table(new, output_dir(spark, "upsert", out_dir) + "/observation.parquet")


def delete_series(spark: SparkSession, location: str) -> DataFrame:
    """Stored rows outside every (site, type) named by a dry-run-valid file."""
    d = _delivery(spark, location)
    ok = d.verdict.filter("ok").select("batch", "stem")
    scopes = d.sidecars.join(ok, ["batch", "stem"], "left_semi").select("site_id", "type_id")
    return merge.delete_series(_obs(spark, location), scopes)


def sync_observations(spark: SparkSession, location: str,
                      out_dir: str | None = None) -> DataFrame:
    """Each scope replaced by its last valid file's rows at sync precision."""
    d = _delivery(spark, location)
    cand = (d.verdict.filter("ok").select("batch", "stem")
            .join(d.write_faults.select("batch", "stem"), ["batch", "stem"], "left_anti"))
    rows = merge.sync_precision(_ordered_rows(d, cand)).withColumn("mode", F.lit("sync"))
    new = merge.apply_rows(_obs(spark, location),
                           rows.select(*OBS_COLUMNS, "order", "row", "mode"))
    return _write_table(new, output_dir(spark, "sync", out_dir) + "/observation.parquet")


def append_observations(spark: SparkSession, location: str,
                        out_dir: str | None = None) -> DataFrame:
    """Bulk insert of the applied upsert files' rows; any key collision inserts nothing."""
    d = _delivery(spark, location)
    stored = _obs(spark, location)
    table, collisions = merge.append_observations(stored, _ordered_rows(d, _applied(d)))
    if collisions.limit(1).count() > 0:
        return stored.select(*OBS_COLUMNS)
    return _write_table(table, output_dir(spark, "append", out_dir) + "/observation.parquet")


def _load(spark: SparkSession, location: str, mode: str, out_dir: str | None) -> L.LoadResult:
    d = _delivery(spark, location)
    result = L.load(d, d.store, mode)
    return L.write_load(result, output_dir(spark, f"load-{mode}", out_dir), [location])


def load_upsert(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Load every delivery directory in upsert mode; the resulting observation table."""
    return _load(spark, location, "upsert", out_dir).observation


def load_sync(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Load every delivery directory in sync mode; the resulting observation table."""
    return _load(spark, location, "sync", out_dir).observation


def load_directory(spark: SparkSession, pattern: str, location: str, mode: str = "upsert",
                   out_dir: str | None = None) -> DataFrame:
    """Load the delivery directories that match the glob ``pattern`` into the store.

    ``mode`` is ``upsert`` or ``sync``.  Returns the resulting observation table.
    """
    # Adding up lengths would read the files once more.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = L.Delivery(D.list_directories(spark, pattern), read_store(spark, location), parts)
    return L.write_load(L.load(d, d.store, mode), output_dir(spark, f"load-{mode}", out_dir),
                        [location]).observation


def load_report(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Per file and mode of a load of all deliveries: status, verdict and write-time fault.

    Both loads start from the stored tables and write theirs beside the report.
    """
    store = read_store(spark, location)
    files = read_table(spark, location, "delivery_files").unionByName(read_table(spark, location, "landing_files"))
    d = L.Delivery(files, store)
    reports = [L.write_load(L.load(d, store, mode), output_dir(spark, f"report-{mode}", out_dir), [location]).report
               for mode in L.MODES]
    return reports[0].unionByName(reports[1]).select("batch", "file", "mode", "status", "code", "row", "detail", "fault")


def _landed(spark: SparkSession, location: str) -> tuple[DataFrame, L.LoadResult]:
    """The stored observations, one row per key, and an upsert load of the landed files."""
    stored = L.materialize(history.greatest_stored(_obs(spark, location)))
    store = replace(read_store(spark, location), observation=stored)
    d = L.Delivery(read_table(spark, location, "landing_files"), store)
    return stored, L.load(d, store, "upsert", stored_unique=True)


def observation_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Every value that each observation has had, with the file that set it."""
    stored, loaded = _landed(spark, location)
    return history.revisions(stored, loaded.rows)


def withdraw_delivery(spark: SparkSession, location: str, batch: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """What undoing one delivery changes; the corrected observation table is written.

    ``batch`` is by default the first in name order that had a row applied.
    """
    stored, loaded = _landed(spark, location)
    if batch is None:
        batch = loaded.rows.agg(F.min("order.batch")).first()[0]
    changes = L.materialize(history.withdrawal(stored, loaded.rows, batch or ""))
    _write_table(history.apply_changes(loaded.observation, changes),
                 output_dir(spark, "withdrawn", out_dir) + "/observation.parquet")
    return changes


def refresh_daily_means(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed files and bring a stored table of daily means up to date.

    Returns the days that changed, with their former count and mean.  The means
    before the load, the loaded tables and the new means are written.  Only
    changed days are computed anew; all others are taken from the old means.
    """
    stored, loaded = _landed(spark, location)
    out = output_dir(spark, "daily-means", out_dir)
    before = _write_table(series.daily_series_mean(stored), f"{out}/before/daily_mean.parquet")
    after = L.write_load(loaded, f"{out}/after", [location])
    day = [*SERIES, "day"]
    days = L.materialize(history.changed_days(stored, loaded.rows))
    touched = (after.observation.withColumn("day", utc_day(F.col("time"))).join(days, day, "left_semi").drop("day"))
    former = before.select(*day, F.col("n").alias("previous_n"), F.col("mean_value").alias("previous_mean"))
    changes = _write_table(series.daily_series_mean(touched).join(former, day, "left"), f"{out}/changed_days.parquet")
    _write_table(before.join(days, day, "left_anti").unionByName(changes.select(*before.columns)),
                 f"{out}/after/daily_mean.parquet")
    return changes


def load_counts(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Files found and applied, and table sizes before and after an upsert load."""
    result = _load(spark, location, "upsert", out_dir)
    files = read_table(spark, location, "delivery_files")
    found = D.discover_files(files).select(F.count(F.lit(1))).scalar()
    applied = result.report.filter(F.col("status") == "applied").select(
        F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        found.alias("files_found"), applied.alias("files_applied"),
        read_table(spark, location, "site").select(F.count(F.lit(1))).scalar()
        .alias("sites_before"),
        _obs(spark, location).select(F.count(F.lit(1))).scalar().alias("observations_before"),
        result.site.select(F.count(F.lit(1))).scalar().alias("sites_after"),
        result.observation.select(F.count(F.lit(1))).scalar().alias("observations_after"))


def upsert_preview(spark: SparkSession, location: str) -> DataFrame:
    """Per series: delivered rows an upsert load would insert and would update."""
    d = _delivery(spark, location)
    lww = merge.last_write_wins(_ordered_rows(d, _applied(d)))
    stored = _obs(spark, location).select(*OBS_KEY).distinct().withColumn("hit", F.lit(1))
    j = lww.join(stored, OBS_KEY, "left")
    return j.groupBy(*SERIES).agg(
        F.count(F.when(F.col("hit").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("hit").isNotNull(), 1)).alias("updated"))


def sync_preview(spark: SparkSession, location: str) -> DataFrame:
    """Per (site, type) scope a sync load replaces: rows deleted and inserted."""
    d = _delivery(spark, location)
    applied = d.status("sync").filter(F.col("status") == "applied").select("batch", "stem", "file")
    files = (d.sidecars.drop("file").join(applied, ["batch", "stem"])
             .join(d.facts.select("batch", "stem", "n_rows"), ["batch", "stem"]))
    last = files.groupBy("site_id", "type_id").agg(
        F.max(F.struct("batch", "file", "n_rows")).alias("w"))
    deleted = (_obs(spark, location).join(last.select("site_id", "type_id"),
                                          ["site_id", "type_id"], "left_semi")
               .groupBy("site_id", "type_id").agg(
                   F.count(F.lit(1)).alias("deleted"),
                   F.array_sort(F.collect_set("method_id")).alias("methods")))
    return (last.join(deleted, ["site_id", "type_id"], "left")
            .select("site_id", "type_id", F.coalesce("deleted", F.lit(0)).alias("deleted"),
                    F.col("w.n_rows").alias("inserted"),
                    F.coalesce("methods", F.array().cast("array<string>")).alias("methods")))


def register_catalogue(spark: SparkSession, location: str,
                       out_dir: str | None = None) -> DataFrame:
    """type_method after registering pairs that valid deliveries name but lack.

    Both IDs must exist; keys are found by natural ID.  The new table is
    checked for repeated pairs and unknown references before it is written.
    """
    d = _delivery(spark, location)
    store = d.store
    cand = checks.check_type_method(d.units, store).select("type_id", "method_id").distinct()
    types = store.obs_type.groupBy("type_id").agg(F.min("type_pk").alias("type_pk"))
    methods = store.obs_method.groupBy("method_id").agg(F.min("method_pk").alias("method_pk"))
    new = cand.join(types, "type_id").join(methods, "method_id").select("type_pk", "method_pk")
    table = store.type_method.unionByName(new).distinct()
    bad = (table.join(store.obs_type.select("type_pk"), "type_pk", "left_anti")
           .unionByName(table.join(store.obs_method.select("method_pk"), "method_pk",
                                   "left_anti")))
    if bad.limit(1).count() > 0:
        raise ValueError("type_method would reference an unknown type or method")
    return _write_table(table, output_dir(spark, "catalogue", out_dir) + "/type_method.parquet")


def batch_equals_single_files(spark: SparkSession, location: str) -> DataFrame:
    """Per batch: does upserting it at once equal upserting its files one by one?

    ``A`` is what the load's merge makes of the store and the batch.  ``B``
    does without the merge: the batch's applied files take turns in name
    order, stored rows come first, and the last turn to write a key wins.

    One merge serves all batches: each gets a copy of the stored (site, type)
    scopes it names, told apart by a prefix of the site ID.  The whole store
    is merged once more without a delivery and stands for all other scopes.
    """
    d = _delivery(spark, location)
    rows = L.materialize(_ordered_rows(d, _applied(d)).select("batch", "file", "row", "order", *OBS_COLUMNS))
    scopes = rows.select("batch", *merge.SCOPE).distinct()
    # A load may keep any of the stored rows that share a key; here they share their values too.
    stored = (_obs(spark, location).groupBy(*OBS_KEY)
              .agg(F.min(F.struct("value", "error")).alias("w"), F.count(F.lit(1)).alias("n"))
              .select(*OBS_KEY, "w.value", "w.error", F.explode(F.expr("sequence(1, n)")).alias("_"))).drop("_")
    copies = L.materialize(stored.join(scopes, merge.SCOPE).select("batch", *OBS_COLUMNS).unionByName(
        stored.select(F.lit("").alias("batch"), *OBS_COLUMNS)))

    marked = lambda df: df.withColumn("site_id", F.concat("batch", F.lit("\0"), "site_id"))
    parts = F.split("site_id", "\0", 2)
    a = (merge.upsert_observations(marked(copies).select(*OBS_COLUMNS), marked(rows))
         .withColumns({"batch": F.coalesce(parts[0], F.lit("")), "site_id": parts[1]}))
    turns = sequence.rank_within(rows.select("batch", "file").distinct(), ["batch"], ["file"], out="turn")
    written = rows.join(turns.select("batch", "file", "turn"), ["batch", "file"])
    b = (copies.withColumns({"turn": F.lit(0).cast("long"), "row": F.lit(0)})
         .unionByName(written.select("batch", *OBS_COLUMNS, F.col("turn").cast("long"), "row"))
         .groupBy("batch", *OBS_KEY).agg(F.max_by(F.struct("value", "error"), F.struct("turn", "row")).alias("w"))
         .select("batch", *OBS_KEY, "w.value", "w.error"))

    side = lambda df, in_a: df.select("batch", *OBS_COLUMNS, F.lit(in_a).alias("a"), F.lit(1 - in_a).alias("b"))
    counts = ["a", "b", "differ"]
    per_scope = L.materialize(
        side(a, 1).unionByName(side(b, 0)).groupBy("batch", *OBS_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .groupBy("batch", *merge.SCOPE).agg(F.sum("a").alias("a"), F.sum("b").alias("b"),
                                            F.count(F.when(F.col("a") != F.col("b"), 1)).alias("differ")))
    alone = per_scope.filter("batch = ''").drop("batch")
    replaced = alone.join(scopes, merge.SCOPE).select("batch", *[(-F.col(c)).alias(c) for c in counts])
    changes = (per_scope.filter("batch <> ''").select("batch", *counts).unionByName(replaced)
               .groupBy("batch").agg(*[F.sum(c).alias(c) for c in counts]))
    whole = alone.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"all_{c}") for c in counts])
    total = lambda c: F.col(f"all_{c}") + F.coalesce(c, F.lit(0))
    return (d.verdict.select("batch").distinct().join(changes, "batch", "left").crossJoin(F.broadcast(whole))
            .select("batch", total("a").alias("rows_batch"), total("b").alias("rows_single"),
                    (total("differ") == 0).alias("equal")))


# --- stored tables ----------------------------------------------------------

def scan_tables(spark: SparkSession, location: str) -> DataFrame:
    """Row count of every stored table, read with its declared schema."""
    return _scan_tables(spark, location)


def check_required_columns(spark: SparkSession, location: str) -> DataFrame:
    """Columns of the stored tables that hold nulls."""
    return integrity.check_required_columns(read_store(spark, location))


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Repeated primary or unique key values in the stored tables."""
    return integrity.check_unique_keys(read_store(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Stored references without a parent row."""
    return integrity.check_foreign_keys(read_store(spark, location))


def store_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    """Every broken constraint of the stored tables, one row per problem key."""
    return integrity.store_integrity_report(read_store(spark, location))


def series_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Per series: rows, time span and value range."""
    return series.series_inventory(_obs(spark, location))


def latest_observation_per_series(spark: SparkSession, location: str) -> DataFrame:
    """The most recent stored observation of every series."""
    return series.latest_observation_per_series(_obs(spark, location))


def daily_series_mean(spark: SparkSession, location: str) -> DataFrame:
    """Every series resampled to UTC days."""
    return series.daily_series_mean(_obs(spark, location))


def series_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Gaps of more than seven days between consecutive observations of a series."""
    return series.series_gaps(_obs(spark, location))


def site_type_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Series, rows and span per site and measured type."""
    return series.site_type_coverage(_obs(spark, location), read_table(spark, location, "site"))


def stale_series(spark: SparkSession, location: str) -> DataFrame:
    """Series silent for 30 days before the newest observation of the store."""
    return series.stale_series(_obs(spark, location))


def monthly_counts_by_type(spark: SparkSession, location: str) -> DataFrame:
    """Observations, series and sites per type and UTC month, with the unit."""
    return series.monthly_counts_by_type(_obs(spark, location),
                                         read_table(spark, location, "obs_type"),
                                         read_table(spark, location, "unit"))


# The series and window a plot request asks for in the default report.
WINDOW_SERIES = ("ZQH1", "u", "rtk-hr", "none", "none")
WINDOW_START, WINDOW_END = "2023-02-01 00:00:00Z", "2023-03-01 00:00:00Z"


def series_window_extract(spark: SparkSession, location: str,
                          series_ids: tuple[str, str, str, str, str] = WINDOW_SERIES,
                          start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """One series over a time window, as a plot request reads it."""
    return series.series_window_extract(_obs(spark, location), series_ids, start, end)


def store_second_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Series with several distinct times inside one UTC second."""
    return series.store_second_duplicates(_obs(spark, location))


def observation_with_units(spark: SparkSession, location: str) -> DataFrame:
    """Observations denormalised with site, type, unit and method names."""
    s = read_store(spark, location)
    return series.observation_with_units(s.observation, s.site, s.obs_type, s.unit,
                                         s.obs_method)


def approx_distinct_series(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct series and sites per type."""
    return series.approx_distinct_series(_obs(spark, location))


def approx_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimated quartiles and 99th percentile of values per type."""
    return series.approx_value_quantiles(_obs(spark, location))


def sample_observations(spark: SparkSession, location: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of stored observations."""
    return series.sample_observations(_obs(spark, location))


def series_linear_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Straight-line velocity per year of every displacement series."""
    return series.series_linear_velocity(_obs(spark, location))


def sigma_clipped_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Displacement velocities fitted with iterative three-sigma clipping."""
    return series.sigma_clipped_velocity(_obs(spark, location))


def robust_outlier_flags(spark: SparkSession, location: str) -> DataFrame:
    """Observations more than five robust sigmas from their series median."""
    return series.robust_outlier_flags(_obs(spark, location))


def daily_interpolation(spark: SparkSession, location: str) -> DataFrame:
    """Every series on a daily UTC-midnight grid by linear interpolation."""
    return series.daily_interpolation(_obs(spark, location))


def step_offset_detection(spark: SparkSession, location: str) -> DataFrame:
    """Sudden offsets in displacement series with their epochs and sizes."""
    return series.step_offset_detection(_obs(spark, location))


def anomaly_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Per-type model of normal behaviour and an anomaly score per observation."""
    return series.anomaly_model_scores(_obs(spark, location),
                                       read_table(spark, location, "obs_type"))


def common_mode_filter(spark: SparkSession, location: str) -> DataFrame:
    """Daily displacements without the movement that all series of a type share."""
    return series.common_mode_filter(_obs(spark, location))


def series_sparklines(spark: SparkSession, location: str, width: int = 100) -> DataFrame:
    """The observations that a plot of ``width`` pixels needs to show each series."""
    return plots.series_sparklines(_obs(spark, location), width)


def strain_rates(spark: SparkSession, location: str) -> DataFrame:
    """How fast the ground stretches, shears and turns around each site."""
    return strain.strain_rates(_obs(spark, location), read_table(spark, location, "site"))


def series_error_weighted_mean(spark: SparkSession, location: str) -> DataFrame:
    """Per series and UTC day: error-weighted mean and combined error."""
    return series.series_error_weighted_mean(_obs(spark, location))


# --- spooled archives and queue notifications -------------------------------

def _archives(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "spool_archives")


def _members(spark: SparkSession, location: str) -> DataFrame:
    return L.materialize(A.expand_archives(_archives(spark, location)))


def expand_archives(spark: SparkSession, location: str) -> DataFrame:
    """Every regular file of every spooled archive; unreadable archives flagged."""
    return A.expand_archives(_archives(spark, location))


def route_load_mode(spark: SparkSession, location: str) -> DataFrame:
    """Per spooled archive: ``sync`` for ``df.*.tar.gz`` keys, else ``upsert``."""
    return _archives(spark, location).select(
        "archive_key", A.route_load_mode(F.col("archive_key")).alias("mode"))


def _spool_delivery(spark: SparkSession, location: str) -> tuple[L.Delivery, DataFrame]:
    members = _members(spark, location)
    return L.Delivery(A.archive_listing(members), read_store(spark, location)), members


def validate_spool(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run verdicts of every observation file inside every spooled archive."""
    d, members = _spool_delivery(spark, location)
    files = d.verdict.select(F.col("batch").alias("archive_key"), "file", "ok", "code", "row",
                             "detail")
    bad = A.unreadable(members).select(
        "archive_key", F.lit(None).cast("string").alias("file"), F.lit(False).alias("ok"),
        F.lit("bad_archive").alias("code"), F.lit(None).cast("int").alias("row"),
        F.lit("archive cannot be decompressed or untarred").alias("detail"))
    return files.unionByName(bad)


def _archive_outcome(spark: SparkSession, location: str) -> DataFrame:
    """Per archive: mode, readable, retired, and the reason and file if not."""
    d, members = _spool_delivery(spark, location)
    arch = _archives(spark, location).select(
        "archive_key", A.route_load_mode(F.col("archive_key")).alias("mode"))
    up = d.status("upsert").select("batch", "stem", "file", F.col("status").alias("s_up"))
    sy = d.status("sync").select("batch", "stem", F.col("status").alias("s_sync"))
    st = (up.join(sy, ["batch", "stem"])
          .join(d.facts.select("batch", "stem", "code", "fault"), ["batch", "stem"])
          .join(arch.withColumnRenamed("archive_key", "batch"), "batch")
          .withColumn("status", F.when(F.col("mode") == "sync", F.col("s_sync"))
                      .otherwise(F.col("s_up"))))
    per = st.groupBy("batch").agg(
        F.min(F.when(F.col("status") != "applied", F.lit(1)).otherwise(F.lit(0))).alias("_x"),
        F.count(F.when(F.col("status") != "applied", 1)).alias("not_applied"),
        F.max(F.col("status") == "blocked").alias("blocked"),
        F.min(F.when(F.col("status") == "failed", F.struct(
            "file", F.coalesce("code", "fault").alias("reason")))).alias("first"))
    bad = A.unreadable(members).select("archive_key", F.lit(True).alias("unreadable"))
    j = (arch.join(per.withColumnRenamed("batch", "archive_key"), "archive_key", "left")
         .join(bad, "archive_key", "left"))
    unread = F.coalesce(F.col("unreadable"), F.lit(False))
    retired = ~unread & (F.coalesce(F.col("not_applied"), F.lit(0)) == 0)
    reason = (F.when(unread, "bad_archive").when(F.col("blocked"), "missing_sidecar")
              .otherwise(F.col("first.reason")))
    file = F.when(unread | F.col("blocked"), F.lit(None).cast("string")).otherwise(
        F.col("first.file"))
    return j.select("archive_key", "mode", retired.alias("retired"), reason.alias("reason"),
                    file.alias("file"))


def retire_archives(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Load the spool; per archive, whether it loaded completely and has left the spool.

    Archives load in the order of their times.  The tables are written first,
    then the spool without the archives that they hold completely.
    """
    d, _ = _spool_delivery(spark, location)
    archives = _archives(spark, location)
    plan = archives.select(F.col("archive_key").alias("batch"), F.unix_micros("modified").alias("seq"),
                           A.route_load_mode(F.col("archive_key")).alias("mode"))
    out = output_dir(spark, "retired", out_dir)
    L.write_load(L.load(d, d.store, plan), out, [location])
    outcome = L.materialize(_archive_outcome(spark, location).select("archive_key", "retired"))
    left = outcome.filter(~F.col("retired")).select("archive_key")
    archives.join(left, "archive_key", "left_semi").write.mode("errorifexists").parquet(f"{out}/spool_archives.parquet")
    return outcome


def archive_quarantine(spark: SparkSession, location: str,
                       out_dir: str | None = None) -> DataFrame:
    """Archives to set aside, with the reason; copies and reports are written.

    Each listed archive is copied (its bytes) to ``rejects.parquet`` and its
    verdict report to ``reports.parquet`` under a new output folder, so the
    stream can go on past it.
    """
    outcome = _archive_outcome(spark, location).filter(~F.col("retired"))
    listed = L.materialize(outcome.select("archive_key", "reason", "file"))
    out = output_dir(spark, "quarantine", out_dir)
    (_archives(spark, location).join(listed, "archive_key", "left_semi")
     .write.mode("errorifexists").parquet(f"{out}/rejects.parquet"))
    (validate_spool(spark, location).join(listed.select("archive_key"), "archive_key",
                                          "left_semi")
     .write.mode("errorifexists").parquet(f"{out}/reports.parquet"))
    return listed


def _messages(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "queue_messages")


def _first_receipts(spark: SparkSession, location: str) -> DataFrame:
    """The earliest receipt of every message, decoded."""
    decoded = A.filter_notifications(_messages(spark, location))
    first = decoded.groupBy("message_id").agg(F.min(F.struct(
        "received_at", "event", "bucket", "archive_key", "path", "created",
        "event_time_raw")).alias("f"))
    return first.select("message_id", "f.*")


def filter_notifications(spark: SparkSession, location: str,
                         out_dir: str | None = None) -> DataFrame:
    """Decoded notifications, first record only, read from the queue as a stream."""
    from obsflow.streaming.spool import run_filter_notifications
    return run_filter_notifications(spark, location, output_dir(spark, "notices", out_dir))


def dedup_notifications(spark: SparkSession, location: str,
                        out_dir: str | None = None) -> DataFrame:
    """One row per queue message (first receipt, receipts), as a streaming aggregation."""
    from obsflow.streaming.spool import run_dedup_notifications
    return run_dedup_notifications(spark, location, output_dir(spark, "dedup", out_dir))


def notification_lag(spark: SparkSession, location: str) -> DataFrame:
    """Delay between each object-created event and its first receipt."""
    from obsflow.functions.timefmt import parse_rfc3339
    first = _first_receipts(spark, location).filter("created")
    t = parse_rfc3339(F.col("event_time_raw"))
    return first.select(
        "message_id", "archive_key", t["time"].alias("event_time"),
        F.col("received_at").alias("first_received_at"),
        ((F.unix_micros("received_at") - F.unix_micros(t["time"])) / F.lit(1e6))
        .alias("lag_seconds"))


def unmatched_notifications(spark: SparkSession, location: str) -> DataFrame:
    """Created notifications naming no spooled archive (or another bucket)."""
    created = A.filter_notifications(_messages(spark, location)).filter("created")
    spool = _archives(spark, location).select("bucket", "archive_key")
    miss = created.join(spool, ["bucket", "archive_key"], "left_anti")
    return miss.groupBy("message_id").agg(F.min(F.struct("bucket", "archive_key")).alias("m")) \
        .select("message_id", "m.bucket", "m.archive_key")


def queue_driven_load(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """The observation table after loading every archive the queue announces.

    Messages act in (first receipt, message ID) order; redeliveries are
    skipped; only created events whose archive exists and is readable load,
    each as one directory in the mode its key names.  The whole sequence is
    applied in one set-based merge (see :mod:`obsflow.operators.merge`), so
    a stopped job leaves the old tables and a rerun gives the same result.
    """
    store = read_store(spark, location)
    first = _first_receipts(spark, location).filter("created")
    spool = _archives(spark, location).select("bucket", "archive_key", "content")
    acts = first.join(spool.select("bucket", "archive_key"), ["bucket", "archive_key"])
    plan = acts.select(
        F.concat_ws("|", "message_id", "archive_key").alias("batch"), "archive_key",
        F.unix_micros("received_at").alias("seq"),
        A.route_load_mode(F.col("archive_key")).alias("mode"))
    needed = spool.join(acts.select("archive_key").distinct(), "archive_key", "left_semi")
    members = L.materialize(A.expand_archives(needed))
    listing = (A.archive_listing(members).withColumnRenamed("batch", "archive_key")
               .join(plan.select("batch", "archive_key"), "archive_key")
               .select(F.concat_ws("/", "batch", F.expr(
                   "substring(path, length(archive_key) + 2)")).alias("path"),
                       "batch", "modified", "length", "content"))
    d = L.Delivery(listing, store)
    result = L.load(d, store, plan.select("batch", "seq", "mode"))
    return L.write_load(result, output_dir(spark, "queue-load", out_dir), [location]).observation


def drain_inbox(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Load every archive that the inbox queue announces; one row per message.

    A run that gets the folder of an earlier one as ``out_dir`` goes on from it.
    """
    return drain(read_table(spark, location, "inbox_messages"), read_table(spark, location, "inbox_archives"),
                 read_store(spark, location), out_dir or output_dir(spark, "inbox"))


def undone_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Archives of the inbox that put old observations back over later corrections.

    All archives load one after another, in the order of their times.
    """
    inbox = read_table(spark, location, "inbox_archives")
    store = read_store(spark, location)
    plan = L.materialize(keys.number_rows(inbox.select("modified", "archive_key"), ["modified", "archive_key"], out="seq")
                         .select(F.col("archive_key").alias("batch"), "seq",
                                 A.route_load_mode(F.col("archive_key")).alias("mode")))
    d = L.Delivery(A.archive_listing(L.materialize(A.expand_archives(inbox))), store)
    undone = history.undone_corrections(store.observation, L.load(d, store, plan).rows)
    name = lambda key, seq: plan.select(F.col("batch").alias(key), F.col("seq").alias(seq))
    return (undone.withColumnRenamed("changed_by", "_by").join(name("archive_key", "seq"), "seq")
            .join(name("changed_by", "_by"), "_by", "left")
            .select("archive_key", *OBS_KEY, "value", "error", "lost_value", "lost_error", "changed_by"))


def export_keyed_store(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the store as files for an integer-keyed PostgreSQL schema.

    Returns the observations written.  Rows that would break a key or a
    reference are set aside in ``quarantine.parquet`` with the reason.
    """
    store = read_store(spark, location)
    rows = L.materialize(keys.keyed_observations(store.observation, store.site, store))
    good = rows.filter(F.col("reason").isNull()).select(
        "site_pk", "type_pk", "method_pk", "sample_pk", "time", "value", "error")
    out = output_dir(spark, "keyed", out_dir)
    (rows.filter(F.col("reason").isNotNull()).select(*OBS_COLUMNS, "reason")
     .write.mode("errorifexists").parquet(f"{out}/quarantine.parquet"))
    postgres.write_store(store, good, out)
    return good


def export_deliveries(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the store as delivery directories, to fill or restore another store.

    Returns the observations read back from the files, with the directory and
    file that holds each.  Those that the loader would refuse are set aside in
    ``left_out.parquet`` with the reason.
    """
    store = read_store(spark, location)
    rows = L.materialize(export.sort_out(store))
    out = output_dir(spark, "deliveries", out_dir)
    (rows.filter(F.col("reason").isNotNull()).select(*OBS_COLUMNS, "reason")
     .write.mode("errorifexists").parquet(f"{out}/left_out.parquet"))
    export.write_deliveries(rows.filter(F.col("reason").isNull()), export.first_sites(store.site), f"{out}/files")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = L.Delivery(D.list_directories(spark, f"{out}/files/*"), store, parts)
    return written.typed_rows().select(*OBS_COLUMNS, "batch", "file")


def export_to_database(spark: SparkSession, location: str, url: str | None = None,
                       max_connections: int = 2) -> DataFrame:
    """Deliver the site and observation tables to a relational database.

    ``url`` is any JDBC URL whose driver is on the classpath; by default an
    embedded in-memory database private to this JVM.  The result is the
    target observation table read back, with columns in the stored order.
    """
    from obsflow.sources import jdbc
    target = url or f"jdbc:derby:memory:obsflow{uuid.uuid4().hex[:8]};create=true"
    s = read_store(spark, location)
    out = jdbc.export_tables(s.site, s.observation, target, max_connections=max_connections)
    return out.toDF(*[c.lower() for c in out.columns]).select(*OBS_COLUMNS)
