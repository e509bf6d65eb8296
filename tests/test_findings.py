"""Reports on combinations, stretches, levels, drift and positions against brute force."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.functions.text import clean_text
from roadlens.operators.clean import clean_staging
from roadlens.operators.drift import CHECKED_COLUMNS, batch_drift, each_line_once
from roadlens.operators.duplicates import FILING, ROAD, _close, duplicate_accidents
from roadlens.operators.factors import FACTORS, death_risk_factors, people_at_risk
from roadlens.operators.known import figures_as_known
from roadlens.operators.patterns import  frequent_sets
from roadlens.operators.positions import fill_missing_positions
from roadlens.operators.reports import deaths_by_vehicle_type
from roadlens.operators.revisions import apply_revisions
from roadlens.operators.stretches import best_split, worst_stretches
from roadlens.schema import REQUIRED_COLUMNS
from roadlens.sources.landed import read_landed, read_revisions
from tests.fixtures import BASE, edge_frame


def lines(spark, *rows):
    return edge_frame(spark, [tuple({**BASE, **r}[c] for c in REQUIRED_COLUMNS) for r in rows])


def random_accidents(n: int, seed: int = 1) -> list[dict]:
    """Made-up accidents on two highways over a year."""
    r = random.Random(seed)
    return [{"id": str(i), "pesid": str(1000 + i), "id_veiculo": str(5000 + i), "br": r.choice(["10", "010", "20"]),
             "km": f"{r.choice(['', '1.'])}{r.randrange(100, 112)},{r.randrange(10)}", "data_inversa": f"2024-{r.randrange(1, 7):02d}-10",
             "classificacao_acidente": r.choice(["Fatal", "Com feridos", "Com feridos"]),
             "condicao_metereologica": r.choice(["Chuva", "Sol", "NA"]), "tipo_veiculo": r.choice(["Moto", "Carro"]),
             "causa_acidente": r.choice(["Sono", "Chuva", "Pista"])} for i in range(n)]


def test_worst_stretches(spark):
    accidents = random_accidents(80, 4)
    r = random.Random(9)
    readings = [(k, dt.date(2024, month, 1), br, float(a), a + length, v) for k, (month, br, a, length, v) in enumerate(
        (m, b, a, r.choice([0.5, 1.0, 3.0]), r.choice([0, 10, 70])) for m in range(1, 6) for b in ("10", "020")
        for a in (100, 101, 103, 106, 109, 1100, 1104))] + [(900, dt.date(2024, 1, 1), "30", 1.0, 9.0, 0), (901, None, "10", 1.0, 2.0, 5)]
    volumes = spark.createDataFrame(readings + readings[:3], "reading_id long, month date, br string, km_from double, km_to double, vehicles long")
    expected = {}
    for br in ("10", "20"):
        own = [x for x in readings if x[1] and x[2].lstrip("0") == br]
        traffic, n = Counter(), Counter()
        for _, _, _, a, b, v in own:
            for k in range(int(a), math.ceil(b)):
                traffic[k] += v * (min(b, k + 1) - max(a, k))
        for x in accidents:
            km, month = float(x["km"].replace(".", "").replace(",", ".")), int(x["data_inversa"][5:7])
            if x["br"].lstrip("0") == br and any(m.month == month and a <= km < b for _, m, _, a, b, _ in own):
                n[int(km)] += 1
        x = {k: round(sum(n.values()) * t / sum(traffic.values()), 6) for k, t in traffic.items()}
        tries = []
        for a, b in itertools.combinations_with_replacement(sorted(traffic), 2):
            span = range(a, b + 1)
            extra = sum(n[k] - 2 * x.get(k, 0) for k in span)
            tries.append((-round(extra, 6), b + 1 - a, a, b + 1, sum(n[k] for k in span)))
        best = min(tries)
        expected[br] = (best[2], best[3], best[4], -best[0])
    got = {x.Br: (x.km_from, x.km_to, x.Acidentes, x.excesso) for x in worst_stretches(lines(spark, *accidents), volumes).collect()}
    assert got.keys() == expected.keys()
    for br, values in got.items():
        assert values == pytest.approx(expected[br])


def test_every_split_of_short_series():
    r = random.Random(3)
    for _ in range(60):
        m = r.randrange(1, 7)
        totals = [r.randrange(5, 60) for _ in range(m)]
        counts = [r.choice([0, t // 5, t // 2]) for t in totals]
        tries = []
        for k in range(m):
            for ends in itertools.combinations(range(m - 1), k):
                cost, first = 0.0, 0
                for last in [*ends, m - 1]:
                    a, t = sum(counts[first:last + 1]), sum(totals[first:last + 1])
                    cost += math.log(m) - (a * math.log(a / t) if a else 0)
                    first = last + 1
                tries.append((round(cost, 6), k, [*ends, m - 1]))
        assert best_split(counts, totals) == min(tries)[2]


def test_batch_drift(spark, data_dir):
    landed = read_landed(spark, f"{data_dir}/sf0.001")
    rows = landed.dropDuplicates(["source_file", "line_no"]).select(
        "batch_id", "received_at", *(clean_text(c).alias(c) for c in CHECKED_COLUMNS)).collect()
    batches = defaultdict(list)
    for r in rows:
        batches[r.batch_id].append(r)
    order = sorted(batches, key=lambda b: (min(r.received_at for r in batches[b]), b))
    expected = {}
    for c in CHECKED_COLUMNS:
        before = Counter()
        for b in order:
            now, total = Counter(r[c] for r in batches[b]), sum(before.values())
            new = [v for v in now if v is not None and v not in before]
            shift = total and sum(abs(now[v] / len(batches[b]) - before[v] / total) for v in now | before) / 2
            expected[b, c] = (len(batches[b]), now[None], len(new), sum(now[v] for v in new), round(shift, 9) if total else None)
            before += now
    got = {(r.batch_id, r.column_name): (r.lines, r.missing, r.new_values, r.new_lines, r.shift if r.shift is None else round(r.shift, 9))
           for r in batch_drift(landed).collect()}
    assert got == expected


def test_figures_as_known(spark, data_dir):
    landed, revisions = read_landed(spark, f"{data_dir}/sf0.001"), read_revisions(spark, f"{data_dir}/sf0.001")
    got = defaultdict(set)
    for r in figures_as_known(landed, revisions).collect():
        got[r.known_on].add((r.month, r.Acidentes, r.Mortes))
    last = max(landed.agg(F.max("received_at")).first()[0], revisions.agg(F.max("published_at")).first()[0])
    assert max(got) == (last.date().replace(day=1) + dt.timedelta(32)).replace(day=1)
    for date in [min(got), sorted(got)[len(got) // 2], sorted(got)[-3], max(got)]:
        until = F.lit(dt.datetime(date.year, date.month, 1, tzinfo=dt.timezone.utc))
        known = apply_revisions(landed.where(F.col("received_at") < until), revisions.where(F.col("published_at") < until))
        whole = known.select(*(clean_text(c).alias(c) for c in ("id", "data_inversa", "pesid", "estado_fisico"))).groupBy("id").agg(
            F.trunc(F.min("data_inversa"), "month").alias("month"),
            F.count_distinct(F.when(F.col("estado_fisico") == "Óbito", F.col("pesid"))).alias("d")).where("month IS NOT NULL")
        assert got[date] == {tuple(r) for r in whole.groupBy("month").agg(F.count(F.lit(1)), F.sum("d")).collect()}


def test_positions_between_markers(spark):
    spot = lambda i, km, lat="NA", lon="NA", **more: {"id": str(i), "km": km, "latitude": lat, "longitude": lon, **more}
    got = {r.ID: tuple(r)[1:] for r in fill_missing_positions(lines(
        spark, spot(1, "10", "-20,0", "-40"), spot(2, "10", "-22,0", "-42"), spot(3, "1.010,0", "-30", "-50"), spot(4, "260"), spot(5, "9,5"),
        spot(6, "10"), spot(7, "2.000,5", br="0381"), spot(8, "5", uf="SP"), spot(9, "NA"), spot(10, "260", "-1", "NA"), spot(11, "7", "NA", "NA", br="NA")
    )).collect()}
    assert got == {4: (-23.25, -43.25, 1000.0), 5: (-21.0, -41.0, None), 6: (-21.0, -41.0, 0.0), 7: (-30.0, -50.0, None),
                   8: (None, None, None), 10: (-23.25, -43.25, 1000.0)}


def test_risk_factors_minimise_the_loss(spark, data_dir):
    landed = read_landed(spark, f"{data_dir}/sf0.001")
    people = people_at_risk(landed).collect()
    values = sorted({(c, r[c]) for r in people for c in FACTORS}, key=repr)
    at = {v: k for k, v in enumerate(values, 1)}
    x, y = np.zeros((len(people), len(values) + 1)), np.array([r.died for r in people], float)
    x[:, 0] = 1
    for row, r in zip(x, people):
        row[[at[c, r[c]] for c in FACTORS]] = 1
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], 0.0001)
    penalty[0] = 0
    for _ in range(40):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), x.T @ (p - y) / len(y) + penalty * w)
    for r in (got := death_risk_factors(landed).collect()):
        first = min((o for o in got if o.factor == r.factor), key=lambda o: (-o.people, o.value is not None, o.value))
        assert r.odds_ratio == pytest.approx(math.exp(w[at[r.factor, r.value]] - w[at[r.factor, first.value]]), rel=1e-3)
        assert r.people == sum(o[r.factor] == r.value for o in people)
    assert {r.odds_ratio for r in death_risk_factors(lines(spark, {})).collect()} == {None}  # everybody died


def test_a_death_counts_once_whatever_its_lines_say(spark):
    rows = clean_staging(lines(spark, {}, {"tipo_veiculo": "Moto"}, {"pesid": "12", "tipo_veiculo": "Moto"}, {"pesid": "13", "estado_fisico": "Ileso"}))
    assert [tuple(r) for r in deaths_by_vehicle_type(rows).collect()] == [("Automóvel", 1), ("Moto", 1)]


def test_duplicates_are_told_from_neighbours(spark):
    """Made-up filings: some crashes twice, others only close in time and place."""
    r = random.Random(8)
    people = lambda: [f"{r.choice('MF')}|{r.randrange(18, 80)}|Ileso" for _ in range(r.randrange(1, 4))]
    cars = lambda: [f"Carro|{r.randrange(60)}|{r.randrange(1990, 2024)}" for _ in range(r.randrange(1, 3))]
    rows, right = [], set()
    for k in range(300):
        time, km = r.randrange(40_000_000), r.randrange(5000) / 10
        mine = (people(), cars())
        rows.append((k, time, "MG", r.choice(["10", "20"]), "C", km, *mine))
        if k % 10 == 0:
            rows.append((k + 1000, time + r.randrange(1800), "MG", rows[-1][3], "C", km + r.randrange(11) / 10, mine[0], mine[1][-1:]))
            right.add((k, k + 1000))
        elif k % 10 == 5:
            rows.append((k + 1000, time + r.randrange(1800), "MG", rows[-1][3], "C", km + r.randrange(11) / 10, people(), cars()))
    rows += [(5000, None, "MG", "10", "C", 1.0, None, None), (5001, 5, "MG", "10", "C", 1.0, None, None)]
    found = {(x.ID_1, x.ID_2) for x in duplicate_accidents(spark.createDataFrame(rows, FILING)).collect()}
    assert len(found & right) >= 0.9 * len(right) and len(found & right) >= 0.9 * len(found)
    assert duplicate_accidents(spark.createDataFrame([], FILING)).count() == 0


def test_pairs_of_filings_are_found_without_their_people(spark):
    r = random.Random(3)
    rows = [(k, k * 600, "MG", "10", "C", r.randrange(9) / 2, ["M|3|Ileso"], ["Carro|A|2000"]) for k in [*range(300), 5, 5]]
    close = _close(spark.createDataFrame(rows, FILING).select(
        F.monotonically_increasing_id().alias("number"), F.struct("ID", "time", "Km", "people", "vehicles").alias("a"), *ROAD))
    expected = sum((a[1], a[5], a[0]) > (b[1], b[5], b[0]) and a[1] - b[1] <= 3600 and abs(a[5] - b[5]) <= 2
                   for a in rows for b in rows)
    assert close.count() == expected > 0
    shuffled = [x for x in close._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in x]
    assert shuffled and not any("people" in x for x in shuffled)


def test_only_copied_lines_are_shuffled_whole(spark):
    # Made-up lines: the second of file a landed twice.
    landed = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("b", 2, "y")], "source_file string, line_no long, km string")
    once = each_line_once(landed)
    assert sorted(tuple(x) for x in once.collect()) == [("a", 1, "x"), ("a", 2, "y"), ("b", 2, "y")]
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan


def test_frequent_sets_are_found_in_all_partitions_at_once(spark):
    accidents = spark.createDataFrame([(["a", "b"],), (["a"],), (["c", "a"],), (["b", "a"],)], "conditions array<string>")
    often = frequent_sets(accidents, 4, 0.5)
    assert often.storageLevel.useMemory
    held = [r for r in spark.sparkContext._jsc.sc().getRDDStorageInfo() if r.numPartitions() == often.rdd.getNumPartitions()]
    assert any(r.numCachedPartitions() == r.numPartitions() for r in held)
    assert sorted(tuple(r) for r in often.collect()) == [(["a"], 4), (["a", "b"], 2), (["b"], 2)]
