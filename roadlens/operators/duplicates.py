"""Accidents that were filed twice under different ids."""

from __future__ import annotations

import math
import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.plans.store import Model
from roadlens.session import new_path, work_path

#: Filings further apart than this are different accidents.
WITHIN_S = 3600
WITHIN_KM = 2.0
ROAD = ["UF", "Br", "Sentido_via"]
FILING = "ID long, time long, UF string, Br string, Sentido_via string, Km double, people array<string>, vehicles array<string>"
COMPARED = ["people", "vehicles", "time", "km"]
#: Levels of each comparison, from agreement to disagreement.
LEVELS = 3


def filings(m: Model) -> DataFrame:
    """What is known of each accident wherever it is filed: time, road, and its people and vehicles without their ids."""
    part = lambda i: F.substring("Horario", i, 2).try_cast("long")
    time = F.unix_date("Data").cast("long") * 86400 + part(1) * 3600 + part(4) * 60 + part(7)
    described = lambda *columns: F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in columns))
    people = m["Envolveu_vitima"].join(m["Vitima"].select(F.col("ID").alias("PID"), "Sexo"), "PID").groupBy(
        F.col("AID").alias("ID")).agg(F.collect_list(described("Sexo", "Idade", "Estado_fisico")).alias("people"))
    vehicles = m["Envolveu_veiculo"].join(m["Veiculo"].withColumnRenamed("ID", "VID"), "VID").groupBy(
        F.col("AID").alias("ID")).agg(F.collect_list(F.struct("VID", described("Tipo", "Marca", "Ano_fabricacao").alias("v"))).alias("v"))
    towns = m["Municipio"].select(F.col("ID").alias("MID"), "UF")
    roads = m["Trecho"].select(F.col("ID").alias("TID"), "Br", "Km", "Sentido_via", "MID").join(towns, "MID")
    return m["Acidente"].select("ID", "TID", time.alias("time")).join(roads, "TID").join(people, "ID", "left").join(
        vehicles, "ID", "left").select("ID", "time", *ROAD, "Km", "people", F.array_sort("v")["v"].alias("vehicles"))


def _numbered(c: str) -> Column:
    """The values of an array with a number for each repeat, so that sets of them compare like lists."""
    values = F.array_sort(F.coalesce(F.col(c), F.array().cast("array<string>")))
    return F.transform(values, lambda x, i: F.concat(x, F.lit("#"), (i - F.array_position(values, x)).cast("string")))


def _levels(pairs: DataFrame) -> DataFrame:
    """0 for agreement to 2 for disagreement of each comparison of the filings ``a`` and ``b``."""
    def shared(c: str) -> Column:
        fewer = F.least(F.size(f"a.{c}"), F.size(f"b.{c}"))  # one filing may leave some out
        part = F.try_divide(F.size(F.array_intersect(f"a.{c}", f"b.{c}")), fewer)
        return F.when(part == 1, 0).when(part >= 0.5, 1).when(part.isNotNull(), 2).otherwise(1)
    seconds, km = F.abs(F.col("a.time") - F.col("b.time")), F.round(F.abs(F.col("a.Km") - F.col("b.Km")), 3)
    return pairs.select(
        F.least("a.ID", "b.ID").alias("ID_1"), F.greatest("a.ID", "b.ID").alias("ID_2"),
        shared("people").alias("people"), shared("vehicles").alias("vehicles"),
        F.when(seconds <= WITHIN_S / 4, 0).when(seconds <= WITHIN_S / 2, 1).otherwise(2).alias("time"),
        F.when(km <= WITHIN_KM / 4, 0).when(km <= WITHIN_KM / 2, 1).otherwise(2).alias("km"))


def match_chances(candidates: Counter, others: Counter, turns: int = 100) -> dict[tuple, float]:
    """The chance that pairs with each pattern of levels are one crash, by expectation maximisation.

    ``others`` are pairs of surely different accidents: they tell how often people and vehicles agree by chance.
    Time and place of different accidents that happen to be close are spread evenly.
    """
    by_chance = [[(sum(n for p, n in others.items() if p[c] == level) + 1) / (sum(others.values()) + LEVELS)
                  for level in range(LEVELS)] for c in range(2)] + [[0.25, 0.25, 0.5]] * 2
    same = [[0.8, 0.15, 0.05]] * len(COMPARED)
    prior, total = 0.5, sum(candidates.values())
    chances: dict[tuple, float] = {}
    for _ in range(turns if total else 0):
        for pattern in candidates:
            a = prior * math.prod(same[c][x] for c, x in enumerate(pattern))
            b = (1 - prior) * math.prod(by_chance[c][x] for c, x in enumerate(pattern))
            chances[pattern] = a / (a + b)
        found = sum(chances[p] * n for p, n in candidates.items())
        prior = (found + 1) / (total + 2)
        same = [[(sum(chances[p] * n for p, n in candidates.items() if p[c] == x) + start) / (found + 1)
                 for x, start in enumerate((0.8, 0.15, 0.05))] for c in range(len(COMPARED))]
    return chances


def _close(rows: DataFrame) -> DataFrame:
    """The numbers ``first`` and ``second`` of filings that are close; people and vehicles don't travel for it."""
    places = rows.select(F.struct("a.time", "a.Km", "a.ID", "number").alias("a"), *ROAD)
    hour, band = F.floor(F.col("a.time") / WITHIN_S), F.floor(F.col("a.Km") / WITHIN_KM)
    home = places.select(*ROAD, F.col("a").alias("b"), hour.alias("hour"), band.alias("band"))
    near = places.withColumn("hour", F.explode(F.array(hour - 1, hour))).withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    # The earlier filing comes second; of two at the same second, that with the smaller place and then id.
    before = F.struct("b.time", "b.Km", "b.ID") < F.struct("a.time", "a.Km", "a.ID")
    return near.join(home, [*ROAD, "hour", "band"]).where(
        before & (F.col("a.time") - F.col("b.time") <= WITHIN_S) & (F.abs(F.col("a.Km") - F.col("b.Km")) <= WITHIN_KM)).select(
        F.col("a.number").alias("first"), F.col("b.number").alias("second"))


def duplicate_accidents(given: DataFrame, at_least: float = 0.5) -> DataFrame:
    """Pairs of ``filings`` that are probably one crash, with the estimated chance ``p_same``.

    Only filings on the same road and in the same direction, close in time and place, are compared: they meet in
    cells of an hour and two kilometres. Ids take no part in the search.
    """
    spark = given.sparkSession
    path = new_path(spark, work_path(spark, "duplicates", uuid.uuid4().hex))
    # Written once, with a number for each filing: ids may repeat.
    given.where("time IS NOT NULL AND Km IS NOT NULL AND UF IS NOT NULL AND Br IS NOT NULL AND Sentido_via IS NOT NULL").select(
        F.monotonically_increasing_id().alias("number"),
        F.struct("ID", "time", "Km", _numbered("people").alias("people"), _numbered("vehicles").alias("vehicles")).alias("a"),
        *ROAD).write.parquet(f"{path}/filings")
    rows = spark.read.parquet(f"{path}/filings")
    close = _close(rows).join(rows.select(F.col("number").alias("first"), "a"), "first").join(
        rows.select(F.col("number").alias("second"), F.col("a").alias("b")), "second")
    _levels(close).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    following = Window.partitionBy(*ROAD, F.floor(F.col("a.time") / (86400 * 7))).orderBy("a.time", "a.Km")
    apart = _levels(rows.withColumn("b", F.lag("a").over(following)).where(F.col("a.time") - F.col("b.time") > WITHIN_S))
    count = lambda df: Counter({tuple(r)[:-1]: r[-1] for r in df.groupBy(*COMPARED).count().collect()})
    chances = match_chances(count(pairs), count(apart))
    table = spark.createDataFrame([(*p, c) for p, c in chances.items()], ", ".join(f"{c} int" for c in COMPARED) + ", p_same double")
    return pairs.join(F.broadcast(table), COMPARED).where(F.col("p_same") >= at_least).select("ID_1", "ID_2", "p_same")
