"""The dashboard's reports and picker lists over the accident model.

Pattern used throughout: facts are first reduced to one row per foreign key
with a count (map-side partial aggregation, so the shuffle carries distinct
keys rather than fact rows), then joined to the dimension, which is broadcast
only when the written model's row counts prove it small. Joining counts with
an inner join and summing them gives exactly the counts of the plain SQL join.
Top-k lists use ``orderBy().limit()`` (a per-partition top-k, then a merge);
per-group top-k uses ``row_number() <= k``, which Spark evaluates with a
partial group limit before the shuffle, so no group ever gathers all its rows
in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.plans.store import Model

DEATH = "Óbito"
CATCH_ALL_VEHICLE_TYPE = "Outros"


def _count(name: str = "n"):
    return F.count(F.lit(1)).alias(name)


def _sum(name: str = "n"):
    return F.sum("n").cast("long").alias(name)


def row_count(m: Model, table: str) -> int:
    if m.counts is not None and table in m.counts:
        return m.counts[table]
    return m[table].count()


def vehicles_by_type(m: Model) -> DataFrame:
    """Vehicles per type except the catch-all ``Outros`` (and null), most first."""
    return (
        m["Veiculo"].where(F.col("Tipo") != F.lit(CATCH_ALL_VEHICLE_TYPE))
        .groupBy("Tipo").agg(_count("quantidade"))
        .orderBy(F.desc("quantidade"), F.asc("Tipo"))
    )


def municipalities_in_state(m: Model, uf: str) -> DataFrame:
    """The state's municipality names, ascending."""
    return m["Municipio"].where(F.col("UF") == F.lit(uf)).select("Nome").orderBy("Nome")


def accidents_by_weather(m: Model) -> DataFrame:
    """Accidents per weather description across day phases, most first."""
    per_cid = m["Acidente"].where("CID IS NOT NULL").groupBy("CID").agg(_count())
    weather = m.small("Condicao_climatica").select(F.col("ID").alias("CID"), "Descricao")
    return (
        per_cid.join(weather, "CID")
        .groupBy(F.col("Descricao").alias("Condicao_Climatica")).agg(_sum("Total_Acidentes"))
        .orderBy(F.desc("Total_Acidentes"), F.asc("Condicao_Climatica"))
    )


def _accidents_per_segment(m: Model, acc: DataFrame | None = None) -> DataFrame:
    acc = m["Acidente"] if acc is None else acc
    return acc.where("TID IS NOT NULL").groupBy("TID").agg(_count())


def top_highway_km(m: Model, br: str, k: int = 10) -> DataFrame:
    """The highway's whole kilometres with most accidents (km truncated toward zero)."""
    segs = m["Trecho"].where(F.col("Br") == F.lit(br)).select(
        F.col("ID").alias("TID"), F.col("Km").cast("long").alias("KM_Trecho"))
    counted = _accidents_per_segment(m).join(segs, "TID").groupBy("KM_Trecho").agg(_sum("Quantidade"))
    return counted.orderBy(F.desc("Quantidade"), F.asc("KM_Trecho")).limit(k)


def top_km_all_highways(m: Model, k: int = 10) -> DataFrame:
    """For every highway, its k whole kilometres with most accidents, ranked."""
    segs = m.small("Trecho").where("Br IS NOT NULL").select(
        F.col("ID").alias("TID"), "Br", F.col("Km").cast("long").alias("KM_Trecho"))
    per_km = _accidents_per_segment(m).join(segs, "TID").groupBy("Br", "KM_Trecho").agg(
        _sum("Quantidade"))
    w = Window.partitionBy("Br").orderBy(F.desc("Quantidade"), F.asc("KM_Trecho"))
    return (
        per_km.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("Br", "KM_Trecho", "Quantidade", F.col("rank").cast("int"))
    )


def top_stations_after(m: Model, after: _dt.date | str, k: int = 10) -> DataFrame:
    """Stations with most accidents strictly after a date."""
    after = _dt.date.fromisoformat(after) if isinstance(after, str) else after
    per_station = (
        m["Acidente"].where((F.col("Data") > F.lit(after)) & F.col("DID").isNotNull())
        .groupBy(F.col("DID").alias("ID")).agg(_count())
    )
    return (
        per_station.join(m.small("Delegacia").select("ID"), "ID")
        .groupBy("ID").agg(_sum("Quantidade"))
        .orderBy(F.desc("Quantidade"), F.asc("ID")).limit(k)
    )


def condition_probability(m: Model, classification: str | None = None) -> DataFrame:
    """Each (weather, day phase, layout) of a severity as a share of all accidents.

    Percentages are of all Acidente rows, rounded to 3 decimals; an accident
    counts once per layout of its segment; a null weather is a group, an
    accident without a layout is out. ``classification=None`` gives every
    severity at once.
    """
    total = row_count(m, "Acidente")
    acc = m["Acidente"]
    if classification is not None:
        acc = acc.where(F.col("Classificacao") == F.lit(classification))
    per = acc.where("TID IS NOT NULL").groupBy("Classificacao", "CID", "TID").agg(_count())
    layouts = m["Tracado_via"].where("Tipo IS NOT NULL").select("TID", F.col("Tipo").alias("Tipo_trecho"))
    weather = m.small("Condicao_climatica").select(F.col("ID").alias("CID"), "Descricao", "Fase_dia")
    grouped = (
        per.join(layouts, "TID")
        .groupBy("Classificacao", "CID", "Tipo_trecho").agg(_sum("n"))
        .join(weather, "CID", "left")
        .groupBy("Classificacao", "Descricao", "Fase_dia", "Tipo_trecho").agg(_sum("n"))
    )
    pct = F.round(F.col("n").cast("double") * F.lit(100.0) / F.lit(float(max(total, 1))), 3)
    out = grouped.select(
        "Classificacao", "Descricao", "Fase_dia", "Tipo_trecho",
        F.when(F.lit(total) > 0, pct).alias("Probabilidade"),
    )
    order = [F.desc("Probabilidade"), F.asc("Descricao"), F.asc("Fase_dia"), F.asc("Tipo_trecho")]
    if classification is None:
        order = [F.asc("Classificacao")] + order
    return out.orderBy(*order)


def _people_times(m: Model, state: str | None) -> DataFrame:
    people = m["Envolveu_vitima"]
    people = (people.where(F.col("Estado_fisico") == F.lit(state)) if state is not None
              else people.where("Estado_fisico IS NOT NULL"))
    per_acc = people.groupBy("Estado_fisico", "AID").agg(_count())
    acc = m["Acidente"].where("CID IS NOT NULL").select(F.col("ID").alias("AID"), "Horario", "CID")
    weather = m.small("Condicao_climatica").select(F.col("ID").alias("CID"), "Fase_dia")
    return (
        per_acc.join(acc, "AID").groupBy("Estado_fisico", "Horario", "CID").agg(_sum("n"))
        .join(weather, "CID").groupBy("Estado_fisico", "Horario", "Fase_dia").agg(
            _sum("Total_Estado"))
    )


def top_times_by_outcome(m: Model, physical_state: str, k: int = 10) -> DataFrame:
    """Exact times and day phases with most people in a physical state."""
    return (
        _people_times(m, physical_state).select("Horario", "Fase_dia", "Total_Estado")
        .orderBy(F.desc("Total_Estado"), F.asc("Horario"), F.asc("Fase_dia")).limit(k)
    )


def top_times_all_outcomes(m: Model, k: int = 10) -> DataFrame:
    """For every recorded physical state, its k busiest (time, day phase), ranked."""
    w = Window.partitionBy("Estado_fisico").orderBy(
        F.desc("Total_Estado"), F.asc("Horario"), F.asc("Fase_dia"))
    return (
        _people_times(m, None).withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Estado_fisico", "Horario", "Fase_dia", "Total_Estado", F.col("rank").cast("int"))
    )


def _makes_by_weather(m: Model, weather: str | None) -> DataFrame:
    w = m.small("Condicao_climatica")
    w = (w.where(F.col("Descricao") == F.lit(weather)) if weather is not None
         else w.where("Descricao IS NOT NULL"))
    acc = m["Acidente"].select(F.col("ID").alias("AID"), F.col("CID")).join(
        w.select(F.col("ID").alias("CID"), "Descricao"), "CID")
    per_vehicle = (
        m["Envolveu_veiculo"].join(acc.select("AID", "Descricao"), "AID")
        .groupBy("Descricao", "VID").agg(_count())
    )
    vehicles = m["Veiculo"].select(F.col("ID").alias("VID"), "Marca")
    return per_vehicle.join(vehicles, "VID").groupBy("Descricao", "Marca").agg(
        _sum("Total_Acidentes"))


def top_makes_in_weather(m: Model, weather: str = "Chuva", k: int = 6) -> DataFrame:
    """Makes with most vehicle-accident pairs under one weather."""
    return (
        _makes_by_weather(m, weather).select("Marca", "Total_Acidentes")
        .orderBy(F.desc("Total_Acidentes"), F.asc("Marca")).limit(k)
    )


def top_makes_all_weathers(m: Model, k: int = 6) -> DataFrame:
    """For every weather description, its k most involved makes, ranked."""
    w = Window.partitionBy("Descricao").orderBy(F.desc("Total_Acidentes"), F.asc("Marca"))
    return (
        _makes_by_weather(m, None).withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Descricao", "Marca", "Total_Acidentes", F.col("rank").cast("int"))
    )


def top_cause_per_state(m: Model) -> DataFrame:
    """Each state's most frequent cause (main or not); ties to the first cause text."""
    acc = m["Acidente"].where("TID IS NOT NULL").select(F.col("ID").alias("AID"), "TID")
    per_seg = (
        m["Tem_causa"].select("AID", "CID").join(acc, "AID")
        .groupBy("TID", "CID").agg(_count())
    )
    segs = m.small("Trecho").select(F.col("ID").alias("TID"), "MID")
    towns = m.small("Municipio").select(F.col("ID").alias("MID"), "UF")
    causes = m.small("Causa").select(F.col("ID").alias("CID"), F.col("Descricao").alias("Causa"))
    per_state = (
        per_seg.join(segs, "TID").groupBy("MID", "CID").agg(_sum("n"))
        .join(towns, "MID").join(causes, "CID")
        .groupBy(F.col("UF").alias("Estado"), "Causa").agg(_sum("Total_Acidentes"))
    )
    w = Window.partitionBy("Estado").orderBy(F.desc("Total_Acidentes"), F.asc("Causa"))
    return (
        per_state.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        .select("Estado", "Causa", "Total_Acidentes").orderBy("Estado")
    )


def deaths_per_highway(m: Model) -> DataFrame:
    """Deaths (people in state ``Óbito``) per highway of their accident; null is a group."""
    deaths = m["Envolveu_vitima"].where(F.col("Estado_fisico") == F.lit(DEATH)).groupBy(
        "AID").agg(_count())
    acc = m["Acidente"].select(F.col("ID").alias("AID"), "TID")
    per_tid = deaths.join(acc, "AID").groupBy("TID").agg(_sum("n"))
    segs = m.small("Trecho").select(F.col("ID").alias("TID"), "Br")
    return per_tid.join(segs, "TID", "left").groupBy("Br").agg(_sum("Mortes"))


def deadliest_highways(m: Model, k: int = 10) -> DataFrame:
    """The k highways with most deaths; ties by Br ascending, null first."""
    return deaths_per_highway(m).orderBy(F.desc("Mortes"), F.asc_nulls_first("Br")).limit(k)


def distinct_states(m: Model) -> DataFrame:
    return m["Municipio"].select("UF").distinct()


def distinct_highways(m: Model) -> DataFrame:
    return m["Trecho"].select("Br").where("Br IS NOT NULL").distinct()


def distinct_classifications(m: Model) -> DataFrame:
    return m["Acidente"].select("Classificacao").distinct()


def distinct_physical_states(m: Model) -> DataFrame:
    return m["Envolveu_vitima"].select("Estado_fisico").distinct()


def accidents_by_weekday_hour(m: Model) -> DataFrame:
    """Accidents and fatal accidents per ISO weekday (1 = Monday) and hour of day."""
    acc = m["Acidente"].select(
        (F.weekday("Data") + 1).alias("weekday"),
        F.substring("Horario", 1, 2).try_cast("int").alias("hour"),
        (F.col("Classificacao") == "Fatal").alias("fatal"),
    )
    return acc.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if("fatal").alias("fatal_accidents")
    ).orderBy("weekday", "hour")


def deaths_by_vehicle_type(staging: DataFrame) -> DataFrame:
    """People who died per vehicle type of their own line, most first.

    A person counts once per accident; of several types in their lines the
    first in order counts.
    """
    dead = staging.where(F.col("estado_fisico") == DEATH).groupBy("pesid", "id").agg(
        F.min("tipo_veiculo").alias("Tipo"))
    return dead.groupBy("Tipo").agg(F.count(F.lit(1)).alias("Mortes")).orderBy(
        F.desc("Mortes"), F.asc_nulls_first("Tipo"))
