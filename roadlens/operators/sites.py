"""Where to station rescue teams so that they reach as many accidents as possible.

The best next site is always the one that reaches most accidents that no chosen site
reaches. Taken one by one, each site would cost a pass over all accidents. But a site that
reaches more than every other site it shares accidents with is certain to be chosen with
just that number, whatever happens elsewhere. Each pass therefore settles such sites all
over the map at once, and their order follows from their numbers.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.geo import EARTH_RADIUS_M, haversine_m
from roadlens.plans.store import Model
from roadlens.session import new_path, remove_own_path, work_path

#: Leading sites that a pass compares with each other.
LEADING = 2_000


def _whole(low: Column, high: Column) -> Column:
    """The whole numbers from ``low`` to ``high``, none if there are none between them."""
    first, last = F.ceil(low), F.floor(high)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def sites_in_reach(points: DataFrame, radius_m: float, per_degree: int) -> DataFrame:
    """``sites``, the sites within ``radius_m`` of a point, and ``n``, how many points have just these.

    ``points`` has one row per ``lat, lon`` with its number ``n``. Sites stand at every
    ``1 / per_degree`` degrees and are numbered from south to north, then west to east.
    Longitude 180 is left to its equal, -180. However many points there are, the rows of the
    result are bounded by the ways in which the circles around sites overlap.
    """
    around = 360 * per_degree
    margin = math.degrees(radius_m / EARTH_RADIUS_M) + 1e-9
    rows = points.select("lat", "lon", "n", _whole(
        F.greatest(F.col("lat") - margin, F.lit(-90.0)) * per_degree,
        F.least(F.col("lat") + margin, F.lit(90.0)) * per_degree).alias("row"))
    site_lat = F.col("row") / per_degree
    # How far east and west the circle reaches in this row; at a pole all the way round.
    room = math.sin(radius_m / EARTH_RADIUS_M / 2) ** 2 - F.pow(F.sin(F.radians(F.col("lat") - site_lat) / 2), 2)
    shrink = F.cos(F.radians("lat")) * F.cos(F.radians(site_lat))
    wide = F.when(room >= shrink, 180.0).otherwise(F.degrees(2 * F.asin(F.sqrt(F.greatest(room, F.lit(0.0)) / shrink))) + 1e-6)
    cells = rows.withColumn("wide", wide).select("lat", "lon", "n", "row", _whole(
        (F.col("lon") - F.col("wide")) * per_degree, (F.col("lon") + F.col("wide")) * per_degree).alias("column"))
    near = cells.where(haversine_m(F.col("lat"), F.col("lon"), site_lat, F.col("column") / per_degree) <= radius_m)
    number = (F.col("row") + 90 * per_degree) * around + F.pmod(F.col("column") + 180 * per_degree, F.lit(around))
    return near.groupBy("lat", "lon", "n").agg(F.sort_array(F.collect_set(number)).alias("sites")).groupBy("sites").agg(
        F.sum("n").alias("n"))


def _place(site: int, per_degree: int) -> tuple[float, float]:
    row, column = divmod(site, 360 * per_degree)
    return (row - 90 * per_degree) / per_degree, (column - 180 * per_degree) / per_degree


def _unrivalled(sites: list[int], radius_m: float, per_degree: int) -> list[int]:
    """Positions in ``sites``, best first, of those with no better one that could share an accident."""
    lat, lon = np.radians([_place(s, per_degree) for s in sites]).T
    at = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    angle = min(math.pi, 2 * radius_m / EARTH_RADIUS_M)
    return np.flatnonzero(~np.tril(at @ at.T >= math.cos(angle) - 1e-9, -1).any(axis=1)).tolist()


def rescue_sites(spark: SparkSession, m: Model, sites: int = 50, radius_m: float = 30_000.0,
                 per_degree: int = 10, leading: int = LEADING) -> DataFrame:
    """Up to ``sites`` sites in the order of choice, with the accidents that each adds and the total so far.

    Ties go to the smaller latitude, then longitude. Accidents without a position on the
    globe take no part; fewer sites are returned once every accident is reached.
    ``leading`` changes only the number of passes.
    """
    points = m["Acidente"].where("Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180").groupBy(
        F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon")).agg(F.count(F.lit(1)).alias("n"))
    path = new_path(spark, work_path(spark, "sites", uuid.uuid4().hex))
    sites_in_reach(points, radius_m, per_degree).write.parquet(path)
    reach = spark.read.parquet(path)
    settled: list[tuple[int, int]] = []  # (-accidents, site), which sorts in the order of choice
    while True:
        left = reach if not settled else reach.where(
            ~F.arrays_overlap("sites", F.array(*(F.lit(s).cast("long") for _, s in settled))))
        best = [(-r.n, r.site) for r in left.select(F.explode("sites").alias("site"), "n").groupBy("site").agg(
            F.sum("n").alias("n")).orderBy(F.desc("n"), "site").limit(leading).collect()]
        settled.sort()
        if not best or (len(settled) >= sites and settled[sites - 1] < best[0]):
            break
        settled += [best[k] for k in _unrivalled([s for _, s in best], radius_m, per_degree)]
    remove_own_path(spark, path)
    rows, total = [], 0
    for rank, (less, site) in enumerate(settled[:sites], 1):
        total -= less
        rows.append((rank, *_place(site, per_degree), -less, total))
    return spark.createDataFrame(rows, "rank int, lat double, lon double, newly_covered long, covered_total long")
