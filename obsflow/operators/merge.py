"""Merging delivered rows into the site and observation tables.

All merges are pure functions from the old table to the new one; callers
write the result to a new location.  A load is a sequence of applied files,
each in upsert or sync mode, ordered by ``load_order`` - a struct
``(seq, batch, file)`` compared field by field.  Upserts replace value and
error per (series, time); a sync file replaces its whole (site, type) scope.
Because every verdict depends only on a file and the catalogue, a whole
sequence is applied in one pass:

* per scope, the *cut* is the greatest order of a sync file naming it;
* stored rows survive only in scopes without a cut;
* delivered rows survive if they come after their scope's cut, or belong
  to the sync file at the cut;
* per observation key the row with the greatest order wins.

That is one aggregation over the store plus the delivered rows, shuffled on
the full observation key (series and time), which no site can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.numbers import ewkb_point, six_decimals
from obsflow.operators.keys import number_rows
from obsflow.operators.sequence import parts
from obsflow.schemas import OBS_COLUMNS, OBS_KEY, SITE_COLUMNS

SCOPE = ["site_id", "type_id"]


def stored_order() -> F.Column:
    """Order of stored rows: before every delivered row."""
    return F.struct(F.lit(-1).cast("long").alias("seq"), F.lit("").alias("batch"),
                    F.lit("").alias("file"), F.lit(-1).alias("row"))


def load_order(seq: F.Column | int = 0) -> F.Column:
    s = seq if isinstance(seq, F.Column) else F.lit(seq)
    return F.struct(s.cast("long").alias("seq"), F.col("batch"), F.col("file"))


def row_order() -> F.Column:
    o = F.col("order")
    return F.struct(o["seq"].alias("seq"), o["batch"].alias("batch"),
                    o["file"].alias("file"), F.col("row").alias("row"))


def sync_precision(rows: DataFrame, where: F.Column | None = None) -> DataFrame:
    """Rows at the precision series replacement stores.

    ``time`` is the written instant cut down to the whole second (before
    any microsecond rounding); value and error are rounded to six decimals
    as ``%f`` prints them (null when not finite).  Rows outside ``where`` stay
    as they are.
    """
    stored = {"time": F.timestamp_micros(F.col("second_micros")), "value": six_decimals(F.col("value")),
              "error": six_decimals(F.col("error"))}
    return rows.withColumns({c: x if where is None else F.when(where, x).otherwise(F.col(c)) for c, x in stored.items()})


def last_write_wins(rows: DataFrame) -> DataFrame:
    """One row per observation key: the greatest ``(order, row)`` wins.

    Partial aggregation (``max`` of a struct) combines on the map side, so
    repeated keys in one file never travel twice.
    """
    best = F.max(F.struct(row_order().alias("o"), F.col("value"), F.col("error"),
                          F.col("batch"), F.col("file"), F.col("row")))
    return (rows.groupBy(*OBS_KEY).agg(best.alias("w"))
            .select(*OBS_KEY, "w.value", "w.error", "w.batch", "w.file", "w.row"))


def apply_rows(existing: DataFrame, rows: DataFrame, stored_unique: bool = False) -> DataFrame:
    """The observation table after applying delivered rows in load order.

    ``rows``: observation columns plus ``order``, ``row`` and ``mode``
    (``upsert`` or ``sync``; sync rows must already be at sync precision).
    Sync files replace their scope; later files win per key; stored rows
    sharing a key collapse to one.

    Only the delivered rows are reduced per key (a small aggregation); the
    store is filtered by two anti-joins - replaced scopes and replaced keys,
    both small sides the optimizer can broadcast - and deduplicated with a
    hash aggregate, its one shuffle.  With ``stored_unique`` (a table already
    holding one row per key, as a load's own output does) the dedup is
    skipped and the store is not shuffled at all.
    """
    cuts = (rows.filter(F.col("mode") == "sync").groupBy(*SCOPE)
            .agg(F.max("order").alias("cut")))
    kept = (rows.join(cuts, SCOPE, "left")
            .filter(F.col("cut").isNull() | (F.col("order") > F.col("cut"))
                    | ((F.col("mode") == "sync") & (F.col("order") == F.col("cut")))))
    winners = (kept.groupBy(*OBS_KEY)
               .agg(F.max(F.struct("order", "row", "value", "error")).alias("w"))
               .select(*OBS_KEY, "w.value", "w.error"))
    stored = existing.select(*OBS_COLUMNS).join(cuts.select(*SCOPE), SCOPE, "left_anti")
    if not stored_unique:
        stored = stored.repartition(parts(existing), *OBS_KEY).dropDuplicates(OBS_KEY)
    stored = stored.join(winners.select(*OBS_KEY), OBS_KEY, "left_anti")
    return stored.unionByName(winners)


def upsert_observations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: incoming value and error on a key match, insert otherwise.

    ``incoming`` has observation columns plus ``order`` and ``row``; later
    rows win per key.  Nothing is deleted; stored rows sharing a key collapse
    to one.
    """
    return apply_rows(existing, incoming.withColumn("mode", F.lit("upsert")))


def delete_series(existing: DataFrame, scopes: DataFrame) -> DataFrame:
    """Stored rows outside the given (site, type) scopes, repeated rows kept."""
    return existing.join(scopes.select(*SCOPE).distinct(), SCOPE, "left_anti")


def append_observations(existing: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plain insert: ``(table, collisions)``.

    ``collisions`` lists incoming keys that repeat among incoming rows or
    already exist in the store.  The caller must check it is empty before
    writing ``table`` (the store plus every incoming row); on a collision
    the store is left unchanged.
    """
    inc = incoming.select(*OBS_COLUMNS)
    repeated = inc.groupBy(*OBS_KEY).count().filter("count > 1").select(*OBS_KEY)
    clash = inc.join(existing.select(*OBS_KEY).distinct(), OBS_KEY, "left_semi").select(*OBS_KEY)
    return existing.select(*OBS_COLUMNS).unionByName(inc), repeated.unionByName(clash)


def upsert_sites(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The site table after each applied file upserts its site.

    ``incoming``: ``order, site_id, name, longitude, latitude, height,
    ground_relationship``.  Per site the greatest order wins; a stored site
    keeps its key and takes every other column from incoming (location
    rebuilt); new sites are numbered after the largest stored key in
    first-seen order.
    """
    last = (incoming.groupBy("site_id").agg(
        F.max(F.struct("order", "name", "longitude", "latitude", "height",
                       "ground_relationship")).alias("w"),
        F.min("order").alias("first_seen"))
        .select("site_id", "first_seen", "w.name", "w.longitude", "w.latitude", "w.height",
                "w.ground_relationship"))
    last = last.withColumn("location", ewkb_point(F.col("longitude"), F.col("latitude")))
    known = existing.select("site_id", "site_pk")
    updated = last.join(known, "site_id").select(*SITE_COLUMNS)
    new = new_site_keys(existing, last)
    added = last.join(new, "site_id").select(*SITE_COLUMNS)
    untouched = existing.join(last.select("site_id"), "site_id", "left_anti").select(*SITE_COLUMNS)
    return untouched.unionByName(updated).unionByName(added)


def new_site_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """``(site_id, site_pk)`` for incoming sites the table lacks.

    Numbered ``max(site_pk) + 1, + 2, ...`` in first-seen order; stored sites
    keep their keys and give no row.
    """
    new = (incoming.groupBy("site_id").agg(F.min("first_seen").alias("first_seen"))
           .join(existing.select("site_id"), "site_id", "left_anti"))
    top = existing.select(F.coalesce(F.max("site_pk"), F.lit(0))).scalar()
    numbered = number_rows(new, ["first_seen", "site_id"], start=top, out="site_pk")
    return numbered.select("site_id", "site_pk")
