"""Rescue sites against choosing them one by one from all sites."""

import math
import random

import pytest

from roadlens.operators.sites import rescue_sites
from roadlens.plans.store import Model


def metres(a, b):
    (p, x), (q, y) = (map(math.radians, v) for v in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(min(1.0, math.sqrt(h)))


def one_by_one(points, sites, radius, per_degree):
    grid = [(i / per_degree, j / per_degree) for i in range(-90 * per_degree, 90 * per_degree + 1)
            for j in range(-180 * per_degree, 180 * per_degree + 1)]
    reach = {g: {k for k, p in enumerate(points) if abs(g[0] - p[0]) < 3 and metres(g, p) <= radius} for g in grid}
    reach = {g: own for g, own in reach.items() if own}
    rows, total = [], 0
    while len(rows) < sites:
        best = min(reach, key=lambda g: (-len(reach[g]), g), default=None)
        if best is None or not reach[best]:
            break
        new = set(reach[best])
        total += len(new)
        rows.append((len(rows) + 1, *best, len(new), total))
        reach = {g: own - new for g, own in reach.items()}
    return rows


def accidents(spark, points):
    return Model({"Acidente": spark.createDataFrame(points, "Latitude double, Longitude double")})


@pytest.mark.parametrize("leading, sites", [(2000, 12), (3, 12), (2000, 500)])
def test_sites_equal_a_choice_one_by_one(spark, leading, sites):
    r = random.Random(5)
    points = [(r.uniform(-12, 2), r.uniform(-8, 8)) for _ in range(60)] + [(-3.5, 1.5)] * 4
    points += [(90.0, 12.0), (-89.6, 100.0), (10.0, 179.9), (10.5, -179.8), (10.0, 180.0)]  # poles and date line
    odd = [(None, 1.0), (91.0, 1.0), (1.0, -180.5), (float("nan"), 0.0)]
    got = rescue_sites(spark, accidents(spark, points + odd), sites, 250_000.0, 1, leading)
    assert [tuple(x) for x in got.collect()] == one_by_one(points, sites, 250_000.0, 1)


def test_no_accidents(spark):
    assert rescue_sites(spark, accidents(spark, [])).count() == 0
