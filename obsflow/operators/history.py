"""What a sequence of loads did to each observation.

All functions take the stored observations as they were before and the rows
that the loads applied (observation columns, ``order``, ``row`` and ``mode`` as
:func:`obsflow.operators.merge.apply_rows` takes them).  Every write of a key,
the stored row first, is put in order within the key.  A key includes the time,
so no site or series gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.timefmt import utc_day
from obsflow.operators.merge import SCOPE, last_write_wins, row_order
from obsflow.schemas import OBS_COLUMNS, OBS_KEY, SERIES


def _turns():
    """The loads of a key in order, the stored row first."""
    return Window.partitionBy(*OBS_KEY).orderBy(F.col("seq").asc_nulls_first())


def greatest_stored(observation: DataFrame) -> DataFrame:
    """One row per key: of stored rows that share it, the greatest value, then error."""
    return (observation.groupBy(*OBS_KEY).agg(F.max(F.struct("value", "error")).alias("w"))
            .select(*OBS_KEY, "w.value", "w.error"))


def same(value: str, error: str) -> Column:
    """Whether value and error equal the given ones; -0.0 equals 0.0, NaN equals NaN."""
    return F.col("value").eqNullSafe(F.col(value)) & F.col("error").eqNullSafe(F.col(error))


def revisions(observation: DataFrame, rows: DataFrame) -> DataFrame:
    """Every value an observation has had, from ``rows`` of upsert loads.

    A write that repeats the value before it starts no version.  Keys that no
    row names keep their stored row as the only version and are not sorted.
    """
    stored = greatest_stored(observation).select(
        *OBS_COLUMNS, F.lit(None).cast("string").alias("batch"), F.lit(None).cast("string").alias("file"))
    written = rows.select(*OBS_COLUMNS, row_order().alias("at"))
    keys = rows.select(*OBS_KEY).distinct()
    first = stored.join(keys, OBS_KEY, "left_semi").withColumn("at", F.lit(None).cast(written.schema["at"].dataType))
    turns = Window.partitionBy(*OBS_KEY).orderBy(F.col("at").asc_nulls_first())
    changes = (first.unionByName(written.withColumns({"batch": F.col("at.batch"), "file": F.col("at.file")}))
               .withColumns({"n": F.row_number().over(turns), "_value": F.lag("value").over(turns),
                             "_error": F.lag("error").over(turns)})
               .where((F.col("n") == 1) | ~same("_value", "_error")))
    versions = changes.withColumns({"version": F.row_number().over(turns),
                                    "current": F.lead("n").over(turns).isNull()})
    untouched = stored.join(keys, OBS_KEY, "left_anti").withColumns({"version": F.lit(1), "current": F.lit(True)})
    columns = [*OBS_KEY, "version", "value", "error", "batch", "file", "current"]
    return versions.select(*columns).unionByName(untouched.select(*columns))


def withdrawal(observation: DataFrame, rows: DataFrame, batch: str) -> DataFrame:
    """What has to change so that ``batch`` never was: ``action, value, error`` per key.

    One aggregation finds the last writer of each key, with and without the
    batch.  Keys that a later delivery has set again give no row; ``restore``
    puts back what an earlier delivery or the store held, ``delete`` removes
    what only the batch has brought.
    """
    other = F.col("order.batch") != batch
    write = F.struct(row_order().alias("at"), "value", "error")
    touched = (rows.groupBy(*OBS_KEY).agg(F.max(write).alias("last"), F.max(F.when(other, write)).alias("rest"))
               .where(F.col("last.at.batch") == batch))
    stored = greatest_stored(observation.join(touched.select(*OBS_KEY), OBS_KEY, "left_semi"))
    before = lambda c: F.when(F.col("rest").isNull(), F.col(c)).otherwise(F.col(f"rest.{c}")).alias(c)
    joined = touched.join(stored, OBS_KEY, "left").select(
        *OBS_KEY, F.col("last.value").alias("_value"), F.col("last.error").alias("_error"),
        before("value"), before("error"))
    return joined.where(~same("_value", "_error")).select(
        *OBS_KEY, F.when(F.col("value").isNull(), "delete").otherwise("restore").alias("action"), "value", "error")


def apply_changes(observation: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after the rows of :func:`withdrawal`; ``observation`` has one row per key."""
    kept = observation.select(*OBS_COLUMNS).join(changes.select(*OBS_KEY), OBS_KEY, "left_anti")
    return kept.unionByName(changes.where("action = 'restore'").select(*OBS_COLUMNS))


def changed_days(observation: DataFrame, rows: DataFrame) -> DataFrame:
    """Series and UTC days on which ``rows`` of upsert loads changed an observation.

    ``observation`` has one row per key.  Rows that only repeat stored numbers
    change nothing.
    """
    before = observation.select(*OBS_KEY, F.col("value").alias("_value"), F.col("error").alias("_error"))
    written = last_write_wins(rows.withColumns({"batch": F.col("order.batch"), "file": F.col("order.file")}))
    return (written.join(before, OBS_KEY, "left").where(~same("_value", "_error"))
            .select(*SERIES, utc_day(F.col("time")).alias("day")).distinct())


def _followed(observation: DataFrame, rows: DataFrame) -> DataFrame:
    """``seq``, key, value and error of the stored rows and of what each load wrote.

    A series replacement deletes the keys of its (site, type) that it does not
    bring again.  ``gone`` is the load that did so before the next write of the
    key, if any.  Stored rows have no ``seq``, loads have one each.
    """
    rows = rows.withColumn("seq", F.col("order.seq"))
    cuts = rows.where("mode = 'sync'").groupBy("seq", *SCOPE).agg(F.max("order").alias("cut"))
    written = (rows.join(cuts, ["seq", *SCOPE], "left").where(F.col("cut").isNull() | (F.col("order") == F.col("cut")))
               .groupBy("seq", *OBS_KEY).agg(F.max(F.struct(row_order().alias("at"), "value", "error")).alias("w"))
               .select("seq", *OBS_KEY, "w.value", "w.error"))
    named = observation.join(rows.select(*SCOPE).distinct(), SCOPE, "left_semi")
    stored = greatest_stored(named).withColumn("seq", F.lit(None).cast("long"))
    replaced = cuts.groupBy(*SCOPE).agg(F.collect_set("seq").alias("replaced"))
    later = F.array_min(F.filter("replaced", lambda s: F.col("seq").isNull() | (s > F.col("seq"))))
    return (stored.unionByName(written).join(replaced, SCOPE, "left")
            .withColumns({"later": later, "next": F.lead("seq").over(_turns())})
            .withColumn("gone", F.when(F.col("next").isNull() | (F.col("later") < F.col("next")), F.col("later")))
            .drop("replaced", "later", "next"))


def changes_per_load(observation: DataFrame, rows: DataFrame) -> DataFrame:
    """``seq, inserted, updated, deleted``: keys that each load changed.

    Each load compares with the table just before it.
    """
    before = {c: F.lag(c).over(_turns()) for c in ("value", "error", "gone")}
    seen = _followed(observation, rows).withColumns(
        {f"_{c}": x for c, x in before.items()} | {"n": F.row_number().over(_turns())})
    new = (F.col("n") == 1) | F.col("_gone").isNotNull()
    count = lambda condition: F.when(condition, 1).otherwise(0)
    writes = seen.where(F.col("seq").isNotNull()).select(
        "seq", count(new).alias("inserted"), count(~new & ~same("_value", "_error")).alias("updated"),
        F.lit(0).alias("deleted"))
    deletes = seen.where(F.col("gone").isNotNull()).select(
        F.col("gone").alias("seq"), F.lit(0).alias("inserted"), F.lit(0).alias("updated"), F.lit(1).alias("deleted"))
    return writes.unionByName(deletes).groupBy("seq").agg(
        *[F.sum(c).alias(c) for c in ("inserted", "updated", "deleted")])


def undone_corrections(observation: DataFrame, rows: DataFrame) -> DataFrame:
    """Writes that put an observation back to what it had been before a correction.

    One row per load (``seq``) and key whose value and error change to a pair
    that the key has held before.  ``lost_value`` and ``lost_error`` stood there
    until then (null if the key was absent), set or deleted by load ``changed_by``.
    """
    followed = _followed(observation, rows)
    none = F.lit(None).cast("double")
    deleted = followed.where("gone is not null").select(
        F.col("gone").alias("seq"), *OBS_KEY, none.alias("value"), none.alias("error"))
    before = {f"_{c}": F.lag(c).over(_turns()) for c in ("value", "error")}
    changes = (followed.drop("gone").unionByName(deleted)
               .withColumns(before | {"n": F.row_number().over(_turns())}).where((F.col("n") == 1) | ~same("_value", "_error"))
               .withColumns({"changed_by": F.lag("seq").over(_turns())}))
    # Neighbouring changes differ, so a pair that comes a second time has been away.
    again = F.row_number().over(Window.partitionBy(*OBS_KEY, "value", "error").orderBy(F.col("seq").asc_nulls_first()))
    return (changes.withColumn("times", again).where("times > 1 and value is not null")
            .select("seq", *OBS_KEY, "value", "error", F.col("_value").alias("lost_value"),
                    F.col("_error").alias("lost_error"), "changed_by"))
