"""Physical plan shapes: pushdown, pruning, partial limits, no Cartesian products."""

import re

import pytest

from roadlens.operators import reports
from roadlens.plans import jobs
from roadlens.plans.build import load_or_build
from roadlens.sources.landed import read_landed


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return load_or_build(spark, read_landed(spark, f"{data_dir}/sf0.001"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(model):
    text = plan(reports.top_highway_km(model, "116"))
    assert "PushedFilters: [IsNotNull(Br), EqualTo(Br,116)" in text
    text = plan(reports.top_times_by_outcome(model, "Óbito"))
    assert "EqualTo(Estado_fisico,Óbito)" in text


def test_scans_read_only_needed_columns(model):
    text = plan(reports.vehicles_by_type(model))
    assert "ReadSchema: struct<Tipo:string>" in text


def test_bounded_dimensions_are_broadcast(model):
    text = plan(reports.accidents_by_weather(model))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_top_k_is_take_ordered(model):
    assert "TakeOrderedAndProject" in plan(reports.deadliest_highways(model))


@pytest.mark.parametrize("job", [jobs.check_constraints_job, jobs.find_orphans_job])
def test_checks_of_unbuilt_tables_clean_the_lines_once(spark, data_dir, tmp_path, job):
    read_landed(spark, f"{data_dir}/sf0.001").write.parquet(str(tmp_path / "crash_records.parquet"))
    report = job(spark, str(tmp_path))
    assert "FileScan" not in plan(report)  # it is worked out, and doesn't clean the lines for each table
    assert report.count() > 10
