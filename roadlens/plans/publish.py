"""The dashboard's batch run: every report, list and map data set, written."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import geo, reports
from roadlens.plans.build import load_or_build

PUBLISH_THREADS = 4


def report_frames(m, uf: str, br: str, after: _dt.date, classification: str,
                  physical_state: str, weather: str, limit: int) -> dict[str, DataFrame]:
    return {
        "vehicles_by_type": reports.vehicles_by_type(m),
        "municipalities_in_state": reports.municipalities_in_state(m, uf),
        "accidents_by_weather": reports.accidents_by_weather(m),
        "top_highway_km": reports.top_highway_km(m, br),
        "top_stations_after": reports.top_stations_after(m, after),
        "condition_probability": reports.condition_probability(m, classification),
        "top_times_by_outcome": reports.top_times_by_outcome(m, physical_state),
        "top_makes_in_weather": reports.top_makes_in_weather(m, weather),
        "top_cause_per_state": reports.top_cause_per_state(m),
        "deadliest_highways": reports.deadliest_highways(m),
        "distinct_states": reports.distinct_states(m),
        "distinct_highways": reports.distinct_highways(m),
        "distinct_classifications": reports.distinct_classifications(m),
        "distinct_physical_states": reports.distinct_physical_states(m),
        "state_hotspots": geo.state_hotspots(m, uf, limit),
        "deadly_highway_points": geo.deadly_highway_points(m),
        "state_hex_map": geo.state_hex_map(m, uf, limit),
        "deadly_hex_map": geo.deadly_hex_map(m),
    }


def publish_reports(spark: SparkSession, landed: DataFrame, out_root: str, *, uf: str = "MG",
                    br: str = "116", after: _dt.date = _dt.date(2024, 6, 30),
                    classification: str = "Fatal", physical_state: str = "Óbito",
                    weather: str = "Chuva", limit: int = 1000,
                    model_root: str | None = None) -> DataFrame:
    """Build or reuse the model, then write each result to ``out_root/<name>``.

    Results are independent Spark jobs run concurrently; each folder is
    replaced as a whole. Returns one row per result with its row count.
    """
    m = load_or_build(spark, landed, model_root)
    frames = report_frames(m, uf, br, after, classification, physical_state, weather, limit)

    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}")
        return name, spark.read.parquet(f"{out_root.rstrip('/')}/{name}").count()

    with ThreadPoolExecutor(PUBLISH_THREADS) as pool:
        counts = list(pool.map(write, frames.items()))
    return spark.createDataFrame(counts, "report string, row_count bigint")
