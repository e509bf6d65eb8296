"""Where and when a highway is worse than its traffic and the rest of the network let expect."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import clean_text, decimal_comma_number, lenient_real
from roadlens.operators.clean import clean_staging
from roadlens.operators.safety import highway_number
from roadlens.plans.store import Model
from roadlens.session import ship_package

#: Parts of an expected accident that are told apart: sums of whole parts are exact.
PARTS = 1_000_000
LEVELS = "Br string, from_month date, to_month date, Acidentes long, percentual double"


def kilometre(c: str = "km") -> F.Column:
    """A km marker in which a point before a decimal comma groups thousands (``1.234,5``)."""
    text = clean_text(c)
    grouped = text.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+,[0-9]*\z")
    return F.when(grouped, decimal_comma_number(F.translate(text, ".", ""))).otherwise(lenient_real(text))


def accidents_once(landed: DataFrame, *columns: str) -> DataFrame:
    """One row per accident with the smallest non-null value of each column; ``km`` reads grouped thousands."""
    lines = clean_staging(landed.withColumn("_km", kilometre()), ["_km"]).drop("km").withColumnRenamed("_km", "km")
    return lines.where("id IS NOT NULL").groupBy("id").agg(*(F.min(c).alias(c) for c in columns))


def worst_stretches(landed: DataFrame, volumes: DataFrame, factor: int = 2) -> DataFrame:
    """Each highway's run of kilometres whose accidents most exceed ``factor`` times what its traffic lets expect.

    Accidents and traffic are first added up by kilometre. The best stretch that ends at a kilometre begins where
    the running excess was lowest before it, so one pass over a highway's kilometres finds the best of all.
    Accidents count only where and when traffic was counted; ties go to the shorter, then the earlier stretch.
    """
    readings = volumes.dropna().where("km_to > km_from").dropDuplicates(["reading_id"]).select(
        highway_number("br").alias("Br"), F.trunc("month", "month").alias("month"), "km_from", "km_to", "vehicles")
    touched = F.explode(F.sequence(F.floor("km_from"), F.ceil("km_to") - 1)).alias("km")
    shared = F.least("km_to", F.col("km") + 1) - F.greatest("km_from", F.col("km"))
    traffic = readings.select("Br", "km_from", "km_to", "vehicles", touched).groupBy("Br", "km").agg(
        F.sum(F.col("vehicles") * shared).alias("traffic"))

    places = accidents_once(landed, "data_inversa", "br", "km").where("br IS NOT NULL AND km IS NOT NULL").select(
        "id", highway_number("br").alias("Br"), F.trunc("data_inversa", "month").alias("month"),
        F.col("km").alias("place"), F.floor("km").alias("km"))
    stretches = readings.select("Br", "month", "km_from", "km_to", touched).distinct()
    covered = places.join(stretches, ["Br", "month", "km"]).where("place >= km_from AND place < km_to").select(
        "id", "Br", "km").distinct().groupBy("Br", "km").agg(F.count(F.lit(1)).alias("n"))

    highway = Window.partitionBy("Br")
    expected = F.try_divide(F.sum("n").over(highway) * F.col("traffic"), F.sum("traffic").over(highway))
    by_km = traffic.join(covered, ["Br", "km"], "left").na.fill(0, ["n"]).withColumn(
        "expected", F.round(expected * PARTS).cast("long")).where("expected IS NOT NULL").withColumn(  # some traffic
        "excess", F.col("n") * PARTS - factor * F.col("expected"))
    so_far = highway.orderBy("km").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = by_km.select("Br", "km", *(F.sum(c).over(so_far).alias(c) for c in ("excess", "n", "expected")),
                        *((F.sum(c).over(so_far) - F.col(c)).alias(f"{c}_before") for c in ("excess", "n", "expected")))
    # The lowest sum before a kilometre at or before this one; of equal ones the nearest.
    start = F.min(F.struct(F.col("excess_before").alias("e"), (-F.col("km")).alias("km"), F.col("n_before").alias("n"),
                           F.col("expected_before").alias("x"))).over(so_far)
    best = sums.withColumn("s", start).groupBy("Br").agg(F.min(F.struct(
        (F.col("s.e") - F.col("excess")).alias("less"), (F.col("km") + F.col("s.km")).alias("longer"),
        (-F.col("s.km")).alias("km_from"), (F.col("km") + 1).alias("km_to"), (F.col("n") - F.col("s.n")).alias("n"),
        (F.col("expected") - F.col("s.x")).alias("x"))).alias("b"))
    return best.where("b.less < 0").select(
        "Br", "b.km_from", "b.km_to", F.col("b.n").alias("Acidentes"), (F.col("b.x") / PARTS).alias("esperados"),
        (-F.col("b.less") / PARTS).alias("excesso"))


def best_split(counts: list[int], totals: list[int]) -> list[int]:
    """The last month of each run of the cheapest split; of equally cheap ones that with fewer runs, then earlier ends.

    A run costs ln(months) - a * ln(a / t) for a accidents of the highway among t of all.
    """
    m = len(counts)
    own, all_ = [0], [0]
    for a, t in zip(counts, totals):
        own.append(own[-1] + a)
        all_.append(all_[-1] + t)

    def cost(i: int, j: int) -> float:
        a, t = own[j] - own[i], all_[j] - all_[i]
        return math.log(m) - (a * math.log(a / t) if a else 0.0)

    costs = [[cost(i, j) if j > i else math.inf for j in range(m + 1)] for i in range(m)]
    # rest[k][i]: the least cost of months i and later in k + 1 runs.
    rest = [[costs[i][m] for i in range(m)]]
    while len(rest) < m:
        last = rest[-1]
        rest.append([min((costs[i][j] + last[j] for j in range(i + 1, m)), default=math.inf) for i in range(m)])
    least = min(round(r[0], 6) for r in rest if r[0] < math.inf)
    runs = next(k for k, r in enumerate(rest) if r[0] < math.inf and round(r[0], 6) == least)
    ends, start, spent = [], 0, 0.0
    for k in range(runs, 0, -1):
        end = next(j for j in range(start + 1, m) if round(spent + costs[start][j] + rest[k - 1][j], 6) <= least)
        spent += costs[start][end]
        ends.append(end - 1)
        start = end
    return [*ends, m - 1]


def level_changes(m: Model) -> DataFrame:
    """Each highway's months in runs of a steady share of all accidents.

    Accidents are added up by highway and month before a highway's months, one row each, are split together.
    The totals by month, as few as the calendar has months, go to every task.
    """
    spark = m["Acidente"].sparkSession
    ship_package(spark)
    dated = m["Acidente"].select("TID", F.trunc("Data", "month").alias("month"))
    totals = sorted((r[0], r[1]) for r in dated.where("month IS NOT NULL").groupBy("month").count().collect())
    months, network = [t[0] for t in totals], [t[1] for t in totals]
    per_segment = dated.where("TID IS NOT NULL AND month IS NOT NULL").groupBy("TID", "month").agg(
        F.count(F.lit(1)).alias("n"))
    roads = m["Trecho"].where("Br IS NOT NULL").select(F.col("ID").alias("TID"), highway_number("Br").alias("Br"))
    by_month = per_segment.join(roads, "TID").groupBy("Br", "month").agg(F.sum("n").alias("n"))

    def split(highway: pd.DataFrame) -> pd.DataFrame:
        found: dict[dt.date, int] = dict(zip(highway["month"], highway["n"].tolist()))
        counts = [found.get(x, 0) for x in months]
        rows, first = [], 0
        for last in best_split(counts, network):
            a, t = sum(counts[first:last + 1]), sum(network[first:last + 1])
            rows.append((highway["Br"].iloc[0], months[first], months[last], a, 100.0 * a / t))
            first = last + 1
        return pd.DataFrame(rows, columns=["Br", "from_month", "to_month", "Acidentes", "percentual"])

    return by_month.groupBy("Br").applyInPandas(split, LEVELS)
