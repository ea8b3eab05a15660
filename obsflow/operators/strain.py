"""How fast the ground deforms around each site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators.sequence import checkpointed
from obsflow.operators.series import SERIES_LINEAR_VELOCITY_SQL, series_linear_velocity

EARTH_RADIUS_KM = 6371.0
NEIGHBOURS = 6
LEAST_YEARS = 1.0
LEVELS = 16        # cubes halve from level to level; the last ones are 400 m wide
STRAIGHT = 1e-12   # unexplained share of the variance below which points are on one line


def site_velocities(observation: DataFrame, site: DataFrame) -> DataFrame:
    """``site_id, longitude, latitude, east, north`` of sites that have all four."""
    fits = series_linear_velocity(observation).where(F.col("span_years") >= LEAST_YEARS)
    mean = lambda kind: F.avg(F.when(F.col("type_id") == kind, F.col("velocity")))
    moving = (fits.groupBy("site_id").agg(mean("e").alias("east"), mean("n").alias("north"))
              .where("east is not null and north is not null"))
    places = site.groupBy("site_id").agg(F.min(F.struct("site_pk", "longitude", "latitude")).alias("s"))
    finite = lambda c: F.abs(c) < F.lit(float("inf"))
    return (places.select("site_id", "s.longitude", "s.latitude").where(finite("longitude") & finite("latitude"))
            .join(moving, "site_id"))


def distance_km(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(latitude, other_latitude) + (F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
                                          * half(longitude, other_longitude))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest(sites: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each site with its ``k`` nearest others: ``site_id, other, km``, ties by ID.

    The sphere lies in a cube that is halved again and again.  A site looks
    around in the smallest cube that it shares with ``k`` others: these are
    within the cube's diagonal, so the nearest ones are at most two cubes away.
    Sites with fewer than ``k`` others give no row.
    """
    longitude, latitude = F.radians("longitude"), F.radians("latitude")
    on_sphere = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    placed = sites.select("site_id", "longitude", "latitude", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"),
                          F.array(*on_sphere).alias("at"))
    across = F.pow(F.lit(2.0), F.col("level"))
    cube = F.transform("at", lambda x: F.least(F.floor((x + 1) / 2 * across), across - 1).cast("int"))
    placed = placed.withColumn("cube", cube).drop("at")
    full = placed.groupBy("level", "cube").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k).drop("n")
    own = (placed.join(full, ["level", "cube"]).groupBy("site_id", "longitude", "latitude")
           .agg(F.max(F.struct("level", "cube")).alias("own")).select("site_id", "longitude", "latitude", "own.*"))
    for axis in range(3):
        own = own.withColumn(f"c{axis}", F.explode(F.sequence(F.col("cube")[axis] - 2, F.col("cube")[axis] + 2)))
    around = own.select("site_id", "longitude", "latitude", "level", F.array("c0", "c1", "c2").alias("cube"))
    others = placed.select("level", "cube", F.col("site_id").alias("other"), F.col("longitude").alias("_longitude"),
                           F.col("latitude").alias("_latitude"))
    km = distance_km(F.col("longitude"), F.col("latitude"), F.col("_longitude"), F.col("_latitude"))
    return (around.join(others, ["level", "cube"]).where("site_id <> other").withColumn("km", km)
            .selectExpr("site_id", "other", "km", "row_number() OVER (PARTITION BY site_id ORDER BY km, other) AS place")
            .where(F.col("place") <= k).drop("place"))


def strain_rates(observation: DataFrame, site: DataFrame) -> DataFrame:
    """Dilatation, shear and rotation rates around each site.

    Planes are fitted to the east and north velocities of a site and its six
    nearest others.  Rates are in units of velocity per km.  Sites on one line
    with all their neighbours give no row.
    """
    sites = checkpointed(site_velocities(observation, site))
    near = nearest(sites)
    group = near.unionByName(sites.select("site_id", F.col("site_id").alias("other"), F.lit(0.0).alias("km")))
    centre = sites.select("site_id", F.col("longitude").alias("_longitude"), F.col("latitude").alias("_latitude"))
    members = group.join(sites.withColumnRenamed("site_id", "other"), "other").join(centre, "site_id")
    turn = F.col("longitude") - F.col("_longitude")
    turn = turn - 360 * F.round(turn / 360)  # the short way round
    x = EARTH_RADIUS_KM * F.cos(F.radians("_latitude")) * F.radians(turn)
    y = EARTH_RADIUS_KM * F.radians(F.col("latitude") - F.col("_latitude"))
    pairs = {"xx": ("x", "x"), "xy": ("x", "y"), "yy": ("y", "y"), "xe": ("x", "east"), "ye": ("y", "east"),
             "xn": ("x", "north"), "yn": ("y", "north")}
    sums = (members.withColumns({"x": x, "y": y}).groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n"), F.max("km").alias("radius_km"),
                 *[F.covar_pop(a, b).alias(name) for name, (a, b) in pairs.items()])
            .withColumn("det", F.expr("xx * yy - xy * xy"))
            .where((F.col("n") == NEIGHBOURS + 1) & (F.col("det") > STRAIGHT * F.col("xx") * F.col("yy"))))
    slopes = sums.selectExpr("site_id", "radius_km", "(yy * xe - xy * ye) / det AS ex", "(xx * ye - xy * xe) / det AS ey",
                             "(yy * xn - xy * yn) / det AS nx", "(xx * yn - xy * xn) / det AS ny")
    return slopes.selectExpr("site_id", "radius_km", "ex + ny AS dilatation",
                             "sqrt(pow(ex - ny, 2) + pow(ey + nx, 2)) AS shear", "(nx - ey) / 2 AS rotation")


STRAIN_RATES_SQL = f"""
WITH fits AS ({SERIES_LINEAR_VELOCITY_SQL}),
moving AS (
  SELECT site_id, avg(velocity) FILTER (type_id = 'e') AS east, avg(velocity) FILTER (type_id = 'n') AS north
  FROM fits WHERE span_years >= 1 GROUP BY site_id),
places AS (
  SELECT site_id, arg_min(longitude, site_pk) AS lon, arg_min(latitude, site_pk) AS lat FROM site GROUP BY site_id),
s AS (
  SELECT * FROM moving JOIN places USING (site_id)
  WHERE east IS NOT NULL AND north IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
pairs AS (
  SELECT a.site_id, b.site_id AS other, b.east, b.north,
         2 * 6371 * asin(sqrt(least(1, power(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) AS km,
         6371 * cos(radians(a.lat)) * radians(b.lon - a.lon - 360 * round((b.lon - a.lon) / 360)) AS x,
         6371 * radians(b.lat - a.lat) AS y
  FROM s a, s b),
near AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY other <> site_id, km, other) <= 7),
sums AS (
  SELECT site_id, max(km) AS radius_km, var_pop(x) AS xx, covar_pop(x, y) AS xy, var_pop(y) AS yy,
         covar_pop(x, east) AS xe, covar_pop(y, east) AS ye, covar_pop(x, north) AS xn, covar_pop(y, north) AS yn
  FROM near GROUP BY site_id HAVING count(*) = 7),
slopes AS (
  SELECT site_id, radius_km, (yy * xe - xy * ye) / (xx * yy - xy * xy) AS ex, (xx * ye - xy * xe) / (xx * yy - xy * xy) AS ey,
         (yy * xn - xy * yn) / (xx * yy - xy * xy) AS nx, (xx * yn - xy * xn) / (xx * yy - xy * xy) AS ny
  FROM sums WHERE xx * yy - xy * xy > 1e-12 * xx * yy)
SELECT site_id, radius_km, ex + ny AS dilatation, sqrt(power(ex - ny, 2) + power(ey + nx, 2)) AS shear,
       (nx - ey) / 2 AS rotation
FROM slopes
"""
