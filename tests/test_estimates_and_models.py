"""Queries without a single exact answer: bounds, laws and held-out quality."""

import math

import pytest
from pyspark.sql import functions as F
from roadlens.operators.learn import death_risk_model, fatal_accident_model
from roadlens.operators.profile import approx_age_quartiles, approx_state_points, table_profile
from roadlens.operators.revisions import apply_revisions
from roadlens.plans.build import load_or_build
from roadlens.plans.publish import publish_reports
from roadlens.sources.landed import read_landed, read_revisions


@pytest.fixture(scope="module")
def sf01(spark, data_dir):
    raw = read_landed(spark, f"{data_dir}/sf0.01")
    return raw, load_or_build(spark, raw)


def auc(rows, score):
    pos = [r[score] for r in rows if r.label == 1]
    neg = [r[score] for r in rows if r.label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_fatal_model_quality(spark, sf01, tmp_path):
    raw, m = sf01
    scored, quality = fatal_accident_model(spark, m, raw, str(tmp_path / "fatal"))
    rows = scored.collect()
    held_out = m["Acidente"].where(F.col("ID") % 5 == 0).count()
    assert len(rows) == held_out and all(r.ID % 5 == 0 for r in rows)
    assert all(0.0 <= r.p_fatal <= 1.0 for r in rows)
    assert auc(rows, "p_fatal") >= 0.60
    share = sum(r.label for r in rows) / len(rows)
    mean = sum(r.p_fatal for r in rows) / len(rows)
    assert abs(mean - share) <= 0.3 * share
    assert abs(quality["auc"] - auc(rows, "p_fatal")) < 1e-6


def test_death_model_quality(spark, sf01, data_dir, tmp_path):
    raw, m = sf01
    from roadlens.operators.clean import clean_staging

    scored, _ = death_risk_model(spark, m, clean_staging(raw), raw, str(tmp_path / "death"))
    rows = scored.collect()
    assert all(r.PID % 5 == 0 for r in rows)
    assert auc(rows, "p_death") >= 0.58
    share = sum(r.label for r in rows) / len(rows)
    mean = sum(r.p_death for r in rows) / len(rows)
    assert abs(mean - share) <= 0.3 * share


def test_approximate_profile_within_bounds(sf01):
    _, m = sf01
    exact = {(r.table_name, r.cid): r for r in table_profile(m).collect()}
    for r in table_profile(m, approx=True).collect():
        e = exact[(r.table_name, r.cid)]
        assert (r.row_count, r.notnull_count) == (e.row_count, e.notnull_count)
        assert abs(r.unique_count - e.unique_count) <= max(2, 0.05 * e.unique_count)
        assert r.unique_count <= r.notnull_count


def test_approximate_state_points_within_bounds(sf01):
    _, m = sf01
    acc = m["Acidente"].join(m["Trecho"].select(F.col("ID").alias("TID"), "MID"), "TID") \
        .join(m["Municipio"].select(F.col("ID").alias("MID"), "UF"), "MID")
    exact = {r.UF: (r.accidents, r.points) for r in acc.groupBy("UF").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_distinct("Latitude", "Longitude").alias("points")).collect()}
    for r in approx_state_points(m).collect():
        accidents, points = exact[r.UF]
        assert r.accidents == accidents
        assert abs(r.points - points) <= max(2, 0.05 * points) and r.points <= r.accidents


def test_age_quartiles_rank_bounds(sf01):
    _, m = sf01
    ages = {}
    for r in m["Envolveu_vitima"].where("Estado_fisico IS NOT NULL AND Idade IS NOT NULL").collect():
        ages.setdefault(r.Estado_fisico, []).append(r.Idade)
    for r in approx_age_quartiles(m).collect():
        values = sorted(ages.get(r.Estado_fisico, []))
        assert r.people == len(values)
        for q, got in ((25, r.p25), (50, r.p50), (75, r.p75)):
            target = math.ceil(q / 100 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_publish_writes_every_result(spark, data_dir, tmp_path):
    raw = read_landed(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "published")
    counts = {r.report: r.row_count for r in publish_reports(spark, raw, out).collect()}
    assert len(counts) == 18
    for name, n in counts.items():
        assert spark.read.parquet(f"{out}/{name}").count() == n


def test_revision_merge_is_idempotent_and_order_free(spark, data_dir):
    raw = read_landed(spark, f"{data_dir}/sf0.001")
    rev = read_revisions(spark, f"{data_dir}/sf0.001")
    once = sorted(map(tuple, apply_revisions(raw, rev).collect()), key=repr)
    shuffled = apply_revisions(raw, rev.repartition(7).orderBy(F.rand(5)))
    assert sorted(map(tuple, shuffled.collect()), key=repr) == once
    merged = apply_revisions(apply_revisions(raw, rev).drop("revision_id"), rev)
    assert sorted(map(tuple, merged.collect()), key=repr) == once


def test_exact_profile_of_made_up_causes(spark):
    from roadlens.plans.store import Model
    from roadlens.schema import TABLES

    tables = {n: spark.createDataFrame([], t.ddl) for n, t in TABLES.items()}
    tables["Causa"] = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b")], TABLES["Causa"].ddl)
    rows = {(r.table_name, r.name): r for r in table_profile(Model(tables)).collect()}
    assert len(rows) == sum(len(t.columns) for t in TABLES.values())
    text = rows["Causa", "Descricao"]
    assert (text.row_count, text.notnull_count, text.unique_count, text.pk) == (4, 3, 2, 0)
    key = rows["Causa", "ID"]
    assert (key.row_count, key.notnull_count, key.unique_count, key.pk) == (4, 4, 4, 1)
    empty = rows["Municipio", "ID"]
    assert (empty.row_count, empty.notnull_count, empty.unique_count) == (0, 0, 0)
