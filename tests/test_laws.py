"""Laws linking reports: all-parameter variants equal the single-parameter ones."""

import pytest
from pyspark.sql import functions as F

from roadlens.operators import reports
from roadlens.plans.build import load_or_build
from roadlens.sources.landed import read_landed


@pytest.fixture(scope="module")
def m(spark, data_dir):
    return load_or_build(spark, read_landed(spark, f"{data_dir}/sf0.01"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_weather_totals_sum_to_located_accidents(m):
    total = sum(r.Total_Acidentes for r in reports.accidents_by_weather(m).collect())
    assert total == m["Acidente"].where("CID IS NOT NULL").count()


def test_all_highways_equal_one_highway(m):
    every = reports.top_km_all_highways(m).where(F.col("Br") == "116").orderBy("rank")
    assert rows(every.select("KM_Trecho", "Quantidade")) == rows(reports.top_highway_km(m, "116"))


def test_all_outcomes_equal_one_outcome(m):
    every = reports.top_times_all_outcomes(m).where(F.col("Estado_fisico") == "Óbito").orderBy("rank")
    assert rows(every.select("Horario", "Fase_dia", "Total_Estado")) == rows(
        reports.top_times_by_outcome(m, "Óbito"))


def test_all_weathers_equal_one_weather(m):
    every = reports.top_makes_all_weathers(m).where(F.col("Descricao") == "Chuva").orderBy("rank")
    assert rows(every.select("Marca", "Total_Acidentes")) == rows(
        reports.top_makes_in_weather(m, "Chuva"))


def test_all_severities_equal_one_severity(m):
    every = reports.condition_probability(m, None).where(F.col("Classificacao") == "Fatal")
    assert sorted(rows(every), key=repr) == sorted(rows(reports.condition_probability(m, "Fatal")),
                                                    key=repr)
