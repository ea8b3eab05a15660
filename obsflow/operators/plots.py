"""Series thinned for plots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.schemas import OBS_KEY, SERIES


def series_sparklines(observation: DataFrame, width: int = 100) -> DataFrame:
    """The observations that a plot ``width`` pixels wide needs to show each series' line.

    A line through all observations covers, in each pixel column, the span from
    the lowest to the highest value, and enters and leaves it at the first and
    last.  So these four are kept per pixel (the earliest of equal values), each
    once.  Values that are not finite are left out; of rows with one time the
    greatest value counts.

    Both steps are aggregates that combine before the shuffle, so a long series
    costs no more than its share of rows.
    """
    points = (observation.where(F.abs("value") < F.lit(float("inf")))
              .groupBy(*OBS_KEY).agg(F.max("value").alias("value")).withColumn("us", F.unix_micros("time")))
    spans = points.groupBy(*SERIES).agg(F.min("us").alias("first"), F.max("us").alias("last"))
    # Spans of thousands of years, multiplied by the width, are too large for 64 bits.
    column = F.expr(f"(cast(us - first AS decimal(20, 0)) * {int(width)}) div cast(last - first AS decimal(20, 0))")
    pixel = F.when(F.col("us") == F.col("first"), 0).when(F.col("us") == F.col("last"), width - 1).otherwise(column)
    point = F.struct("time", "value")
    kept = (points.join(spans, SERIES).groupBy(*SERIES, pixel.cast("int").alias("pixel")).agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.min(F.struct("value", "time")).alias("low"),
        F.max(F.struct("value", (-F.col("us")).alias("age"), "time")).alias("high")))
    four = F.array("first", "last", *[F.struct(f"{c}.time", f"{c}.value") for c in ("low", "high")])
    return (kept.select(*SERIES, "pixel", F.explode(F.array_distinct(four)).alias("point"))
            .select(*SERIES, "point.time", "pixel", "point.value"))


SERIES_SPARKLINES_SQL = """
WITH points AS (
  SELECT site_id, type_id, method_id, system_id, sample_id, time, max(value) AS value
  FROM observation WHERE isfinite(value) GROUP BY ALL),
spans AS (
  SELECT *, epoch_us(time) - min(epoch_us(time)) OVER series AS since,
         max(epoch_us(time)) OVER series - min(epoch_us(time)) OVER series AS span
  FROM points WINDOW series AS (PARTITION BY site_id, type_id, method_id, system_id, sample_id)),
placed AS (
  SELECT *, CASE WHEN span = 0 THEN 0 ELSE least(99, CAST(since AS HUGEINT) * 100 // span) END::INTEGER AS pixel
  FROM spans)
SELECT site_id, type_id, method_id, system_id, sample_id, time, pixel, value
FROM placed
QUALIFY 1 IN (
  row_number() OVER (PARTITION BY site_id, type_id, method_id, system_id, sample_id, pixel ORDER BY time),
  row_number() OVER (PARTITION BY site_id, type_id, method_id, system_id, sample_id, pixel ORDER BY time DESC),
  row_number() OVER (PARTITION BY site_id, type_id, method_id, system_id, sample_id, pixel ORDER BY value, time),
  row_number() OVER (PARTITION BY site_id, type_id, method_id, system_id, sample_id, pixel ORDER BY value DESC, time))
"""
