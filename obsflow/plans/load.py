"""Loading delivery directories: validate, decide, merge, write.

:class:`Delivery` holds the lazily built DataFrames of one set of delivered
files - load units, decoded sidecars, typed records, verdicts - so that each
report and each load mode reads the same plan.  :func:`load` applies the
accepted files to a store and returns the new tables; :func:`write_load`
writes them to a new location so the old tables stay readable whatever
happens to the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators import checks
from obsflow.operators.merge import apply_rows, load_order, sync_precision, upsert_sites
from obsflow.schemas import OBS_COLUMNS, SERIES, SITE_COLUMNS, TABLES
from obsflow.sources import deliveries
from obsflow.sources.tables import Store


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate table that several branches read.

    With a checkpoint directory (the cluster's shared folder) the table is
    checkpointed there eagerly, which also gives the planner its real size;
    otherwise it is persisted and recomputed from lineage if an executor is
    lost.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)

MODES = ("upsert", "sync")


class Delivery:
    """Every delivered file of a listing, with its checks and verdicts.

    ``files``: ``path, batch, modified, length, content`` (the
    ``delivery_files`` shape).  ``store``: the catalogue used by the dry-run
    checks (``None`` checks files only).  ``partitions`` says over how many parts
    the files are dealt out, by default as many as their lengths ask for.
    """

    def __init__(self, files: DataFrame, store: Store | None = None,
                 partitions: int | None = None):
        self.files = files
        self.store = store
        self.partitions = partitions or deliveries.parts(files)

    @cached_property
    def units(self) -> DataFrame:
        # Hash-partition load units on their key once; every per-file check
        # groups on the same key and reuses this partitioning.
        return deliveries.load_units(self.files).repartition(
            self.partitions, "batch", "stem")

    @cached_property
    def sidecars(self) -> DataFrame:
        """Decoded sidecars with system and sample IDs defaulted to ``none``."""
        return self.facts.filter(F.col("json_path").isNotNull()).select(
            "batch", "stem", "file", "parse_ok", "geo_type", "coordinates", "site_id", "name",
            "type_id", "method_id", "system_id", "sample_id", "height", "ground_relationship")

    @cached_property
    def facts(self) -> DataFrame:
        """Per-file facts and codes (see :func:`checks.file_facts`), materialized.

        Every verdict, status and report of the delivery reads this one
        small table (a row per file), so the files are parsed once for it.
        """
        return materialize(checks.file_facts(self.units, self.store))

    @cached_property
    def verdict_local(self) -> DataFrame:
        return checks.verdict_of(self.facts, "code_local")

    @cached_property
    def verdict(self) -> DataFrame:
        """Dry-run verdicts (catalogue included when a store is given)."""
        return checks.verdict_of(self.facts, "code")

    @cached_property
    def write_faults(self) -> DataFrame:
        return checks.write_time_faults(self.facts)

    def status(self, mode: str = "upsert") -> DataFrame:
        """Per file: ``applied``, ``failed``, ``skipped`` or ``blocked``."""
        return stop_at_first_failure(self.verdict, self.write_faults if mode == "sync" else None)

    def typed_rows(self, files: DataFrame | None = None) -> DataFrame:
        """Data records with typed fields and series IDs.

        With ``files`` (``batch, stem``), only those files are parsed.
        """
        units = self.units
        if files is not None:
            units = units.join(files.select("batch", "stem"), ["batch", "stem"], "left_semi")
        rec = checks.typed_records(units)
        ids = self.sidecars.filter("parse_ok").select("batch", "stem", *SERIES)
        return rec.join(ids, ["batch", "stem"])

    def attach_source(self) -> DataFrame:
        """Typed rows of every file whose local verdict is ok."""
        ok = self.verdict_local.filter("ok").select("batch", "stem")
        return self.typed_rows().join(ok, ["batch", "stem"], "left_semi")


def stop_at_first_failure(verdict: DataFrame, faults: DataFrame | None = None) -> DataFrame:
    """Decide per file of each batch whether it is applied.

    Files are taken in name order (byte order) within their batch.  A batch
    with a missing sidecar applies nothing (``blocked``); otherwise the first
    file whose verdict is not ok (or that has a write-time fault) is
    ``failed``, later files ``skipped``, earlier ones ``applied``.  The
    per-batch facts are one aggregate joined back on ``batch``, so a large
    batch is never gathered into one task.
    """
    v = verdict.select("batch", "stem", "file", "ok", "code")
    if faults is not None:
        v = (v.join(faults.select("batch", "stem", F.col("code").alias("fault")),
                    ["batch", "stem"], "left")
             .withColumn("ok", F.col("ok") & F.col("fault").isNull()))
    per_batch = v.groupBy("batch").agg(
        F.max(F.col("code") == "missing_sidecar").alias("blocked"),
        F.min(F.when(~F.col("ok"), F.col("file"))).alias("first_bad"))
    return v.join(per_batch, "batch").select("batch", "stem", "file", _status(F.col("first_bad")).alias("status"))


def _status(first_bad: F.Column) -> F.Column:
    return (F.when(F.col("blocked"), "blocked")
            .when(first_bad.isNull() | (F.col("file") < first_bad), "applied")
            .when(F.col("file") == first_bad, "failed")
            .otherwise("skipped"))


@dataclass
class Changes:
    """What accepted files do to a store, before they are merged into it."""

    rows: DataFrame  # observation columns, ``order``, ``row`` and ``mode``
    sites: DataFrame
    report: DataFrame


def accept(delivery: Delivery, plan: DataFrame) -> Changes:
    """Decide which files apply, and read their rows and sites.

    ``plan`` is ``(batch, seq, mode)``, as for :func:`load`.
    """
    bad = lambda found: F.min(F.when(found, F.col("file")))
    failed, fault = F.col("code").isNotNull(), F.col("fault").isNotNull()
    per_batch = delivery.facts.groupBy("batch").agg(
        F.max(F.col("code") == "missing_sidecar").alias("blocked"), bad(failed).alias("bad_upsert"),
        bad(failed | fault).alias("bad_sync"))
    sync = F.col("mode") == "sync"
    files = checks.verdict_of(delivery.facts, "code", "fault", *SERIES, "name", "coordinates", "height",
                              "ground_relationship")
    decided = materialize(files.join(per_batch, "batch").join(plan, "batch").withColumn(
        "status", _status(F.when(sync, F.col("bad_sync")).otherwise(F.col("bad_upsert")))))
    applied = decided.filter("status = 'applied'").withColumn("order", load_order(F.col("seq")))
    parsed = checks.typed_records(delivery.units.join(applied.select("batch", "stem"), ["batch", "stem"], "left_semi"))
    rows = parsed.drop("file").join(applied.select("batch", "stem", "order", "mode", *SERIES), ["batch", "stem"])
    return Changes(
        sync_precision(rows, sync).select(*OBS_COLUMNS, "order", "row", "mode"),
        applied.select("order", "site_id", "name", F.get("coordinates", 0).alias("longitude"),
                       F.get("coordinates", 1).alias("latitude"), "height", "ground_relationship"),
        decided.select("batch", "file", "mode", "status", "ok", "code", "row", "detail", "fault"))


@dataclass
class LoadResult:
    observation: DataFrame
    site: DataFrame
    report: DataFrame
    rows: DataFrame | None = None  # what was applied, in the shape that the merge takes


def load(delivery: Delivery, store: Store, plan: DataFrame | str,
         stored_unique: bool = False) -> LoadResult:
    """Apply every accepted file of ``delivery`` to ``store``.

    ``plan`` is a mode (``upsert`` or ``sync``) for directories applied in
    batch-name order, or a DataFrame ``(batch, seq, mode)`` giving each
    batch's position in the load sequence and its mode; a batch that stands there
    several times is loaded as often.  Files are accepted
    per batch as :func:`stop_at_first_failure` decides (sync batches also
    stop at write-time faults).  Each accepted file upserts its site; upsert
    files then upsert their rows and sync files replace their (site, type)
    scope at sync precision.  ``stored_unique`` says the stored observation
    table already holds one row per key (the output of an earlier load), so
    it need not be deduplicated.
    """
    if isinstance(plan, str):
        if plan not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        plan = (delivery.verdict.select("batch").distinct()
                .select("batch", F.lit(0).cast("long").alias("seq"),
                        F.lit(plan).alias("mode")))
    changes = accept(delivery, plan.select("batch", "seq", "mode"))
    # The delivered rows feed both the scope cuts and the merge; keeping
    # them once avoids parsing the files twice.
    rows = materialize(changes.rows)
    observation = apply_rows(store.observation, rows, stored_unique)
    site = upsert_sites(store.site, changes.sites)
    return LoadResult(observation.select(*OBS_COLUMNS), site.select(*SITE_COLUMNS), changes.report, rows)


def write_load(result: LoadResult, out_dir: str, inputs: list[str] | None = None) -> LoadResult:
    """Write a load's tables and report under ``out_dir`` and read them back.

    ``out_dir`` must be a new location: writing over a table the plan reads
    would destroy it, so a location among ``inputs`` is refused.  The old
    tables are never touched, so a failed job leaves them readable.  The
    observation table is partitioned by ``type_id`` and sorted by series and
    time within files, which keeps type filters and series scans cheap.
    """
    out = out_dir.rstrip("/")
    for i in inputs or []:
        if i.rstrip("/") == out or out.startswith(i.rstrip("/") + "/"):
            raise ValueError(f"refusing to write {out} inside an input location {i}")
    spark = result.observation.sparkSession
    result.report.write.mode("errorifexists").parquet(f"{out}/report.parquet")
    result.site.write.mode("errorifexists").parquet(f"{out}/site.parquet")
    # The merge output is already spread evenly by observation key (no
    # site or type can skew it), so each task sorts its rows and writes one
    # sorted run per type; no second shuffle or sampling pass is needed.
    order = ["type_id", "site_id", "method_id", "system_id", "sample_id", "time"]
    (result.observation.sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy("type_id").parquet(f"{out}/observation.parquet"))
    obs = (spark.read.schema(TABLES["observation"]).parquet(f"{out}/observation.parquet")
           .select(*OBS_COLUMNS))
    return LoadResult(obs, spark.read.parquet(f"{out}/site.parquet"),
                      spark.read.parquet(f"{out}/report.parquet"), result.rows)
