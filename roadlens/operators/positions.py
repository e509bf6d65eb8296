"""Positions for accidents that were recorded without a usable one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.safety import highway_number
from roadlens.operators.stretches import accidents_once


def fill_missing_positions(landed: DataFrame) -> DataFrame:
    """A position for each accident without one that has a state, a highway and a kilometre.

    Located accidents at the same kilometre of a road give a marker at their median position. An accident is
    placed between the nearest markers on either side, in proportion to its kilometre; ``km_apart`` is the
    distance of these two. Beyond a road's last marker it gets that marker's position. A road's accidents are
    first reduced to distinct kilometres, so that a busy road is no larger than it is long.
    """
    accidents = accidents_once(landed, "uf", "br", "km", "latitude", "longitude").withColumn("br", highway_number("br"))
    on_road = accidents.where("uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    spots = ["uf", "br", "km"]
    places = on_road.groupBy(*spots).agg(
        F.median(F.when(located, F.col("latitude"))).alias("lat"),
        F.median(F.when(located, F.col("longitude"))).alias("lon"))
    marker = F.when(F.col("lat").isNotNull(), F.struct("km", "lat", "lon"))
    road = Window.partitionBy("uf", "br").orderBy("km")
    between = places.select(
        *spots, F.last(marker, ignorenulls=True).over(road.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.first(marker, ignorenulls=True).over(road.rowsBetween(0, Window.unboundedFollowing)).alias("b"))
    apart = F.col("b.km") - F.col("a.km")
    part = F.when(apart > 0, (F.col("km") - F.col("a.km")) / apart).otherwise(0.0)

    def placed(c: str) -> F.Column:
        inside = F.col(f"a.{c}") + part * (F.col(f"b.{c}") - F.col(f"a.{c}"))
        return F.coalesce(inside, F.col(f"a.{c}"), F.col(f"b.{c}"))

    return on_road.where(~located).select("id", *spots).join(between, spots).select(
        F.col("id").alias("ID"), placed("lat").alias("lat"), placed("lon").alias("lon"), apart.alias("km_apart"))
