"""Circumstances, causes and vehicles that often occur together, and how deadly each combination is."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.store import Model
from roadlens.session import ship_package

FATAL = "Fatal"
#: Part of all accidents that must have a combination.
MIN_SHARE = 0.01
#: Combinations that are counted in one pass over the fatal accidents.
SETS_AT_ONCE = 100_000


def accident_conditions(m: Model) -> DataFrame:
    """(ID, fatal, conditions) of every accident: its distinct conditions, written ``kind=value``."""
    def named(kind: str, value: str) -> F.Column:
        return F.concat(F.lit(f"{kind}="), F.col(value))

    weather = m["Condicao_climatica"].select(F.col("ID").alias("CID"), F.array(
        named("clima", "Descricao"), named("fase", "Fase_dia")).alias("weather"))
    roads = m["Trecho"].select(F.col("ID").alias("TID"), F.array(named("pista", "Tipo_pista")).alias("road"))
    layouts = m["Tracado_via"].groupBy("TID").agg(F.collect_set(named("tracado", "Tipo")).alias("layouts"))
    causes = m["Tem_causa"].join(m["Causa"].select(F.col("ID").alias("CID"), "Descricao"), "CID").groupBy(
        F.col("AID").alias("ID")).agg(F.collect_set(named("causa", "Descricao")).alias("causes"))
    vehicles = m["Envolveu_veiculo"].join(m["Veiculo"].select(F.col("ID").alias("VID"), "Tipo"), "VID").groupBy(
        F.col("AID").alias("ID")).agg(F.collect_set(named("veiculo", "Tipo")).alias("vehicles"))
    none = F.array().cast("array<string>")
    parts = [F.coalesce(c, none) for c in ("weather", "road", "layouts", "causes", "vehicles")]
    return m["Acidente"].select("ID", "TID", "CID", (F.col("Classificacao") == FATAL).alias("fatal")).join(
        weather, "CID", "left").join(roads, "TID", "left").join(layouts, "TID", "left").join(
        causes, "ID", "left").join(vehicles, "ID", "left").select(
        "ID", "fatal", F.array_distinct(F.array_compact(F.concat(*parts))).alias("conditions"))


def count_sets(sets: list[list[str]], rows: list[list[str]]) -> np.ndarray:
    """How many rows hold each of the sorted ``sets`` in full.

    A condition is a row of bits, one for each accident; sets with the same beginning share its bits.
    """
    has: dict[str, np.ndarray] = {}
    for k, row in enumerate(rows):
        for condition in row:
            if condition not in has:
                has[condition] = np.zeros(len(rows), bool)
            has[condition][k] = True
    bits, none = {c: np.packbits(v) for c, v in has.items()}, np.zeros((len(rows) + 7) // 8, np.uint8)
    counts, path = np.zeros(len(sets), np.int64), []
    for k, conditions in enumerate(sets):
        shared = 0
        while shared < min(len(path), len(conditions)) and path[shared][0] == conditions[shared]:
            shared += 1
        del path[shared:]
        for c in conditions[shared:]:
            path.append((c, bits.get(c, none) & path[-1][1] if path else bits.get(c, none)))
        counts[k] = np.bitwise_count(path[-1][1]).sum()
    return counts


def _fatal_counts(fatal: DataFrame, sets: list[list[str]]) -> DataFrame:
    """(conditions, fatal) for each of ``sets``, in one pass."""
    shared = fatal.sparkSession.sparkContext.broadcast(sorted(sets))

    def run(batches):
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            total += count_sets(shared.value, batch.column(0).to_pylist())
        at = np.flatnonzero(total)
        for part in np.array_split(at, len(at) // 10_000 + 1):
            yield pa.RecordBatch.from_pydict({"conditions": pa.array([shared.value[k] for k in part], pa.list_(pa.string())),
                                              "fatal": pa.array(total[part], pa.int64())})

    return fatal.select("conditions").mapInArrow(run, "conditions array<string>, fatal long")


def frequent_sets(accidents: DataFrame, total: int, min_share: float) -> DataFrame:
    """(conditions, accidents) of every set that ``min_share`` of the ``total`` accidents have, kept once it is found."""
    # The share given to FP-growth is a little lower, so that rounding loses no set; the exact test follows.
    mined = FPGrowth(itemsCol="conditions", minSupport=min_share * (1 - 1e-9)).fit(accidents).freqItemsets
    often = mined.where(F.col("freq") >= F.lit(min_share) * total - 1e-6).select(
        F.array_sort("items").alias("conditions"), F.col("freq").alias("accidents")).persist(StorageLevel.MEMORY_AND_DISK)
    often.count()  # finds the sets of all partitions at once; an iterator over the rows would wait for one after the other
    return often


def fatal_condition_sets(m: Model, min_share: float = MIN_SHARE, sets_at_once: int = SETS_AT_ONCE) -> DataFrame:
    """Every set of conditions that at least ``min_share`` of all accidents have, and how much deadlier it is.

    How many sets there are depends on the share, not on the number of accidents. They are found by FP-growth;
    their fatal accidents are then counted for up to ``sets_at_once`` sets in one pass.
    """
    spark = m["Acidente"].sparkSession
    ship_package(spark)
    accidents = accident_conditions(m).persist(StorageLevel.MEMORY_AND_DISK)
    total, fatal = accidents.agg(F.count(F.lit(1)), F.count_if("fatal")).first()
    schema = "conditions array<string>, accidents long, fatal long, lift double"
    if not total:
        return spark.createDataFrame([], schema)
    often = frequent_sets(accidents, total, min_share)
    counts, sets = [], []
    for row in often.select("conditions").toLocalIterator():
        sets.append(row[0])
        if len(sets) == sets_at_once:
            counts.append(_fatal_counts(accidents.where("fatal"), sets))
            sets = []
    counts.append(_fatal_counts(accidents.where("fatal"), sets))
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    found = found.groupBy("conditions").agg(F.sum("fatal").alias("fatal"))
    lift = F.lit(None).cast("double") if not fatal else F.col("fatal") / F.col("accidents") / F.lit(fatal / total)
    return often.join(found, "conditions", "left").select(
        "conditions", "accidents", F.coalesce("fatal", F.lit(0)).alias("fatal")).withColumn("lift", lift)
