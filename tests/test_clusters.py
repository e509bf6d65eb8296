"""Hotspot clusters against a brute-force union-find over all pairs."""

import math

import numpy as np
import pandas as pd

from roadlens.operators.clusters import LINK_M, _test_pairs, connected_components, hotspot_clusters
from roadlens.plans.store import Model
from roadlens.schema import TABLES

R = 6_371_000.0


def brute_force(ids, lat, lon, link=LINK_M, min_size=5):
    n = len(ids)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    la, lo = np.radians(lat), np.radians(lon)
    limit = math.sin(link / R / 2) ** 2
    for i in range(n):
        h = np.sin((la - la[i]) / 2) ** 2 + np.cos(la[i]) * np.cos(la) * np.sin((lo - lo[i]) / 2) ** 2
        for j in np.nonzero(h <= limit)[0]:
            a, b = find(i), find(int(j))
            if a != b:
                parent[a] = b
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(ids[i])
    return {frozenset(g) for g in groups.values() if len(g) >= min_size}


def accident_model(spark, rows):
    cols = TABLES["Acidente"].ddl
    full = [(i, None, "00:00:00", la, lo, "Fatal", None, None, None) for i, la, lo in rows]
    acc = spark.createDataFrame(full, cols)
    return Model({"Acidente": acc})


def clusters_of(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.cluster, set()).add(r.ID)
    sizes = {r.cluster: r.cluster_size for r in df.collect()}
    assert all(len(groups[c]) == sizes[c] for c in groups)
    return {frozenset(g) for g in groups.values()}


def test_made_up_chains(spark):
    step = 106.0 / R * 180 / math.pi  # 106 m north and 106 m east: 150 m a step
    rows = []
    # A chain of 12 points 150 m apart heading north-east across many cells.
    for k in range(12):
        rows.append((k, -19.9 + k * step, -44.1 + k * step / math.cos(math.radians(19.9))))
    # Five accidents at one spot, one more 190 m east: all six linked.
    for k in range(5):
        rows.append((100 + k, -23.5, -46.6))
    rows.append((105, -23.5, -46.6 + 190.0 / (R * math.cos(math.radians(23.5))) * 180 / math.pi))
    # Four accidents at one spot: too few for a cluster.
    for k in range(4):
        rows.append((200 + k, -10.0, -50.0))
    # Two points 210 m apart never link.
    rows.append((300, 0.0, -60.0))
    rows.append((301, 0.0, -60.0 + 210.0 / R * 180 / math.pi))
    got = clusters_of(hotspot_clusters(spark, accident_model(spark, rows)))
    ids = [r[0] for r in rows]
    expected = brute_force(ids, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
    assert got == expected
    assert frozenset(range(12)) in got and frozenset(range(100, 106)) in got


def test_matches_brute_force_on_landed_data(spark, data_dir):
    from roadlens.plans.build import load_or_build
    from roadlens.sources.landed import read_landed

    m = load_or_build(spark, read_landed(spark, f"{data_dir}/sf0.01"))
    pts = m["Acidente"].where("Latitude IS NOT NULL AND Longitude IS NOT NULL").select(
        "ID", "Latitude", "Longitude").collect()
    expected = brute_force([p.ID for p in pts], np.array([p.Latitude for p in pts]),
                           np.array([p.Longitude for p in pts]))
    assert clusters_of(hotspot_clusters(spark, m)) == expected


def test_dense_cells_are_tested_in_blocks(spark):
    # Made-up crowds of 300 points in 100 m; the second is linked to the first by its
    # nearest points only, the third is out of reach.
    rng = np.random.default_rng(5)
    lat = -15.0 + rng.uniform(0, 9e-4, 900)
    lon = -45.0 + rng.uniform(0, 9e-4, 900) + np.repeat([0.0, 26.5e-4, 80e-4], 300)
    ids = list(range(900))
    rows = [(i, float(a), float(b)) for i, a, b in zip(ids, lat, lon)]
    expected = brute_force(ids, lat, lon)
    assert expected == {frozenset(range(600)), frozenset(range(600, 900))}
    assert clusters_of(hotspot_clusters(spark, accident_model(spark, rows), block=40)) == expected


def test_other_link_distance(spark):
    step = 300.0 / R * 180 / math.pi  # 300 m apart in latitude
    rows = [(k, -12.0 + k * step, -40.0) for k in range(6)] + [(50, -12.0 + 9 * step, -40.0)]
    ids = [r[0] for r in rows]
    lat = np.array([r[1] for r in rows])
    lon = np.array([r[2] for r in rows])
    got = clusters_of(hotspot_clusters(spark, accident_model(spark, rows), link_m=350.0))
    assert got == brute_force(ids, lat, lon, link=350.0) == {frozenset(range(6))}


def test_long_chains_take_few_rounds(spark, tmp_path):
    # A chain of 800 nodes whose ids are in no order along it, a pair and a lone node.
    chain = [int(x) for x in np.random.default_rng(7).permutation(800)]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (901, 900)], "a long, b long")
    nodes = spark.createDataFrame([(n,) for n in [*range(800), 900, 901, 950]], "node long")
    labels = dict(map(tuple, connected_components(spark, nodes, edges, str(tmp_path)).collect()))
    assert labels == dict.fromkeys(range(800), 0) | {900: 900, 901: 900, 950: 950}
    assert len(list(tmp_path.glob("round-*"))) <= 12


def test_pairs_of_all_sizes_are_tested_alike():
    rng = np.random.default_rng(11)
    parts, expected = [], []
    for pair in range(400):
        sizes = (700, 600) if pair % 100 == 7 else rng.integers(1, 9, 2)
        apart = 300.0 if pair % 2 else 150.0
        sides = [pd.DataFrame({"a": pair, "b": pair + 1, "block_a": 0, "block_b": 0, "side": side,
                               "lat": -15.0 + rng.uniform(0, 4e-4, n),
                               "lon": -45.0 + np.degrees(side * apart / R) + rng.uniform(0, 4e-4, n)})
                 for side, n in enumerate(sizes)]
        points = [np.radians(s[["lat", "lon"]].to_numpy()) for s in sides]
        (p1, l1), (p2, l2) = points[0].T[:, :, None], points[1].T[:, None, :]
        h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
        expected.append(bool((h <= math.sin(LINK_M / R / 2) ** 2).any()))
        parts += sides
    got = _test_pairs(pd.concat(parts, ignore_index=True), LINK_M)
    assert got["a"].tolist() == list(range(400)) and got["linked"].tolist() == expected
    assert {True, False} == set(expected)
