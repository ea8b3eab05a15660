"""Catalogue lookups, surrogate keys and distributed numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.sequence import checkpointed
from obsflow.schemas import OBS_COLUMNS

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[str], start: F.Column | int = 0,
                out: str = "n", partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, without one task.

    Rows are range-partitioned and sorted on ``order``; each row's index in
    its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from a per-partition count (one small row per
    partition).  The ranged rows are checkpointed: range bounds come from a
    sample, so computing them again could place rows, and number them,
    differently.  ``order`` must identify rows uniquely.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_mid", F.monotonically_increasing_id())
                          .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_pid", (F.sum("_c").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (start_col + F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
                        .cast("long"))
            .drop("_mid", "_pid", "_off"))


def distinct_lookups(obs_system: DataFrame, obs_sample: DataFrame) -> DataFrame:
    """One sample key per ``(system_id, sample_id)``: the lowest matching one.

    ``candidates`` counts matching samples; it exceeds 1 when a system ID
    repeats, which is why lookups must not join the raw tables.
    """
    return (obs_sample.join(obs_system.select("system_pk", "system_id"), "system_pk")
            .groupBy("system_id", "sample_id")
            .agg(F.min("sample_pk").alias("sample_pk"),
                 F.count(F.lit(1)).alias("candidates")))


def type_method_keys(obs_type: DataFrame, obs_method: DataFrame,
                     type_method: DataFrame) -> DataFrame:
    """``(type_id, method_id, type_pk)`` for every allowed pair."""
    return (type_method.join(obs_type.select("type_pk", "type_id"), "type_pk")
            .join(obs_method.select("method_pk", "method_id"), "method_pk")
            .groupBy("type_id", "method_id").agg(F.min("type_pk").alias("type_pk")))


def resolve_keys_strict(sidecars: DataFrame, site: DataFrame, store) -> DataFrame:
    """Map sidecar IDs to keys as series replacement does, naming the first miss.

    ``sidecars`` has ``batch, stem, site_id, type_id, method_id, system_id,
    sample_id`` (IDs already defaulted).  Lookups are left joins against the
    small catalogue (broadcast) and the site table (left to the optimizer,
    since it grows).  ``code`` is the first null in the order site, sample,
    method, type (the type lookup also requires the pair).
    """
    sites = site.groupBy("site_id").agg(F.min("site_pk").alias("site_pk"))
    samples = F.broadcast(distinct_lookups(store.obs_system, store.obs_sample)
                          .select("system_id", "sample_id", "sample_pk"))
    methods = F.broadcast(store.obs_method.groupBy("method_id")
                          .agg(F.min("method_pk").alias("method_pk")))
    types = F.broadcast(type_method_keys(store.obs_type, store.obs_method, store.type_method))
    j = (sidecars.join(sites, "site_id", "left")
         .join(samples, ["system_id", "sample_id"], "left")
         .join(methods, "method_id", "left")
         .join(types, ["type_id", "method_id"], "left"))
    code = (F.when(F.col("site_pk").isNull(), "unknown_site")
            .when(F.col("sample_pk").isNull(), "unknown_sample")
            .when(F.col("method_pk").isNull(), "unknown_method")
            .when(F.col("type_pk").isNull(), "unknown_type_method"))
    return j.select("batch", "stem", "site_pk", "sample_pk", "method_pk", "type_pk",
                    code.alias("code"))


def resolve_keys_lenient(rows: DataFrame, site: DataFrame, store) -> DataFrame:
    """Map typed rows to keys as upsert does: any miss silently drops the row.

    Inner joins replace the scalar lookups; the type/method pair is not
    checked.  Each lookup is reduced to one key per ID first, so no join can
    multiply rows.
    """
    sites = site.groupBy("site_id").agg(F.min("site_pk").alias("site_pk"))
    samples = F.broadcast(distinct_lookups(store.obs_system, store.obs_sample)
                          .select("system_id", "sample_id", "sample_pk"))
    methods = F.broadcast(store.obs_method.groupBy("method_id")
                          .agg(F.min("method_pk").alias("method_pk")))
    types = F.broadcast(store.obs_type.groupBy("type_id")
                        .agg(F.min("type_pk").alias("type_pk")))
    j = (rows.join(sites, "site_id").join(samples, ["system_id", "sample_id"])
         .join(methods, "method_id").join(types, "type_id"))
    return j.select("batch", "file", "row", "site_pk", "type_pk", "method_pk", "sample_pk",
                    "time", "value", "error")


def keyed_observations(observation: DataFrame, site: DataFrame, store) -> DataFrame:
    """Distinct stored rows with their integer keys and, if they break one, a ``reason``.

    An ID without a key names the first lookup that misses (``unknown_site``,
    ``unknown_type``, ``unknown_method``, ``unknown_sample``).  Rows that share
    all keys and the time but differ otherwise are all a ``repeated_key``.
    """
    one = lambda table, name: table.groupBy(f"{name}_id").agg(F.min(f"{name}_pk").alias(f"{name}_pk"))
    samples = distinct_lookups(store.obs_system, store.obs_sample).select("system_id", "sample_id", "sample_pk")
    rows = (observation.select(*OBS_COLUMNS).distinct().join(one(site, "site"), "site_id", "left")
            .join(F.broadcast(one(store.obs_type, "type")), "type_id", "left")
            .join(F.broadcast(one(store.obs_method, "method")), "method_id", "left")
            .join(F.broadcast(samples), ["system_id", "sample_id"], "left"))
    keys = [f"{name}_pk" for name in ("site", "type", "method", "sample")]
    unknown = F.coalesce(*[F.when(F.col(k).isNull(), f"unknown_{k[:-3]}") for k in keys])
    repeated = F.count(F.lit(1)).over(Window.partitionBy(*keys, "time"))
    known = rows.withColumn("reason", unknown)
    fits = known.where(F.col("reason").isNull()).withColumn(
        "reason", F.when(repeated > 1, "repeated_key"))
    return fits.unionByName(known.where(F.col("reason").isNotNull()))


# DuckDB SQL stating what distinct_lookups returns.
DISTINCT_LOOKUPS_SQL = """
SELECT y.system_id, s.sample_id, min(s.sample_pk) AS sample_pk, count(*) AS candidates
FROM obs_sample s JOIN obs_system y ON s.system_pk = y.system_pk
GROUP BY y.system_id, s.sample_id
"""
