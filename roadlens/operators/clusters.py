"""Spatial hotspot clusters: chains of accidents within a link distance.

Two accidents are linked when their great-circle distance is at most
``link_m``; clusters are the connected components of these links. Computing
it without comparing all pairs of accidents:

1. Accidents at equal coordinates are one point (they always share a cluster).
2. Points fall into grid cells whose diagonal is just under ``link_m`` (141 m
   cells for the default 200 m), so all points of a cell are linked to each
   other: a cell is one graph node.
   Cells are laid out in latitude rows; within a row, longitudes are scaled by
   the row's cosine, so cell sides are true metres.
3. Two nodes are joined when any point of one lies within ``link_m`` of any
   point of the other. Only cells up to two rows/columns apart can be that
   close; the points of each candidate pair of non-empty cells are brought
   together by a shuffle on the pair, sorted, and tested in one streaming
   Python pass per partition with vectorized NumPy distances. Cells of many
   points are tested block by block, in different tasks. Two blocks yield a
   single row, never a row per point pair.
4. Connected components of the cell graph are found in rounds that halve the
   length of chains, each written to the shared folder to cut the lineage.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.geo import EARTH_RADIUS_M
from roadlens.plans.store import Model
from roadlens.session import new_path, remove_own_path, ship_package, work_path

LINK_M = 200.0
MIN_CLUSTER = 5
# Cell side as a share of the link distance: the diagonal stays a hair under
# it, so points sharing a cell are always linked (the margin covers the
# planar approximation within a cell).
CELL_SHARE = 1 / math.sqrt(2) * 0.999
# Points per block in the pairwise distance test of two cells.
BLOCK = 2048
# Distances worked out in one go, and those of a pair that is tested along with others.
AT_ONCE = 1 << 18
SMALL_PAIR = 2048
# What is tested together: two cells and a block of points of each.
PAIR = ["a", "b", "block_a", "block_b"]
ROW_OFFSET = 1 << 21
COL_OFFSET = 1 << 30


def _row(lat: Column, cell_m: float) -> Column:
    return F.floor(F.radians(lat) * F.lit(EARTH_RADIUS_M / cell_m))


def _row_cos(row: Column, cell_m: float) -> Column:
    """Cosine of a row's centre latitude."""
    return F.cos((row + F.lit(0.5)) * F.lit(cell_m / EARTH_RADIUS_M))


def _col(lon: Column, row: Column, cell_m: float) -> Column:
    return F.floor(F.radians(lon) * F.lit(EARTH_RADIUS_M / cell_m) * _row_cos(row, cell_m))


def _cell_id(row: Column, col: Column) -> Column:
    return (row + F.lit(ROW_OFFSET)) * F.lit(1 << 32) + (col + F.lit(COL_OFFSET))


def _neighbour_cells(cells: DataFrame, link_m: float) -> DataFrame:
    """Candidate cell pairs (a < b) that may hold points within the link distance."""
    cell_m = link_m * CELL_SHARE
    reach_rows = math.ceil(link_m / cell_m)
    scale = EARTH_RADIUS_M / cell_m
    c = cells.select("cell", "row", "col")
    # Longitude span of the cell, widened by the link distance at the
    # cell's poleward edge (the narrowest longitude metres).
    cos_r = _row_cos(F.col("row"), cell_m)
    lo = F.col("col") / (F.lit(scale) * cos_r)
    hi = (F.col("col") + 1) / (F.lit(scale) * cos_r)
    edge_lat = (F.abs(F.col("row") + F.lit(0.5)) + F.lit(reach_rows + 1)) * F.lit(cell_m / EARTH_RADIUS_M)
    widen = F.lit(link_m / EARTH_RADIUS_M) / F.greatest(F.cos(F.least(edge_lat, F.lit(1.5))),
                                                         F.lit(1e-6))
    near = c.withColumn("drow", F.explode(F.sequence(F.lit(-reach_rows), F.lit(reach_rows))))
    near = near.withColumn("row2", F.col("row") + F.col("drow"))
    cos2 = _row_cos(F.col("row2"), cell_m)
    near = near.withColumn("col2", F.explode(F.sequence(
        F.floor((lo - widen) * F.lit(scale) * cos2), F.floor((hi + widen) * F.lit(scale) * cos2))))
    pairs = near.select(F.col("cell").alias("a"), _cell_id(F.col("row2"), F.col("col2")).alias("b"))
    pairs = pairs.where(F.col("a") < F.col("b"))
    present = cells.select(F.col("cell").alias("b"))
    return pairs.join(present, "b", "left_semi").distinct()


def _near(lat: np.ndarray, lon: np.ndarray, i, j, link_m: float) -> np.ndarray:
    """Whether points ``i`` and ``j``, given in radians, lie within ``link_m`` of each other."""
    # Haversine: d <= L  <=>  hav(d/R) <= hav(L/R).
    h = np.sin((lat[j] - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[j]) * np.sin((lon[j] - lon[i]) / 2) ** 2
    return h <= math.sin(link_m / EARTH_RADIUS_M / 2) ** 2


def _test_pairs(rows: pd.DataFrame, link_m: float) -> pd.DataFrame:
    """Whether any points of the two sides of each pair are linked; rows are sorted by pair and side.

    The distances of many small pairs are worked out together, as a pair alone costs more than its distances.
    """
    lat, lon = np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
    keys = rows[PAIR].to_numpy()
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    end = np.r_[first[1:], len(rows)]
    second = end - np.add.reduceat(rows["side"].to_numpy().astype(np.int64), first)
    n_b = end - second
    distances = (second - first) * n_b
    linked = np.zeros(len(first), bool)
    small = np.flatnonzero((distances > 0) & (distances <= SMALL_PAIR))
    for pairs in np.split(small, np.flatnonzero(np.diff(np.cumsum(distances[small]) // AT_ONCE)) + 1):
        pair = np.repeat(pairs, distances[pairs])
        k = np.arange(len(pair)) - np.repeat(np.cumsum(distances[pairs]) - distances[pairs], distances[pairs])
        near = _near(lat, lon, first[pair] + k // n_b[pair], second[pair] + k % n_b[pair], link_m)
        linked[pair[near]] = True
    for p in np.flatnonzero(distances > SMALL_PAIR):
        step = max(1, AT_ONCE // n_b[p])
        linked[p] = any(_near(lat, lon, np.arange(i, min(i + step, second[p]))[:, None],
                              np.arange(second[p], end[p])[None, :], link_m).any()
                        for i in range(first[p], second[p], step))
    return pd.DataFrame({"a": keys[first, 0], "b": keys[first, 1], "linked": linked})


def _linked_pairs(batches, link_m: float):
    """Test pairs of blocks from rows sorted by pair; one cut by a batch boundary is carried over."""
    carry = None
    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        tail = (batch[PAIR] == batch[PAIR].iloc[-1]).all(axis=1)
        carry = batch[tail]
        done = batch[~tail]
        if len(done):
            yield _test_pairs(done, link_m)
    if carry is not None and len(carry):
        yield _test_pairs(carry, link_m)


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         scratch: str) -> DataFrame:
    """Component label (smallest node id) of every node of an undirected graph.

    Links point from a node to a smaller one. In each round every node passes its smallest neighbour
    on, first to its larger and then to its smaller neighbours. This about halves the length of chains,
    until every node is linked to the smallest of its component alone. Every round is written below
    ``scratch``.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    rounds = 0
    while True:
        path = f"{scratch}/round-{rounds}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        up = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        ends = links.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
            up.select("a", F.lit(0).alias("down"), F.lit(1).alias("up"))).groupBy("a").agg(
            F.sum("down").alias("down"), F.max("up").alias("up"))
        if ends.where("down > 1 OR down = 1 AND up = 1").isEmpty():
            return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("label")), "node", "left").select(
                "node", F.coalesce("label", "node").alias("label"))
        rounds += 1
        least = links.unionByName(up).groupBy("a").agg(F.min("b").alias("least"))
        larger = up.join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))).distinct()


def hotspot_clusters(spark: SparkSession, m: Model, link_m: float = LINK_M,
                     min_size: int = MIN_CLUSTER, block: int = BLOCK) -> DataFrame:
    """Accidents in clusters of at least ``min_size`` chained within ``link_m`` metres.

    ``block`` is about how many points of a cell are tested in one go.

    One row per clustered accident: ``ID``, ``cluster`` (the smallest cell
    id of the component) and ``cluster_size`` (accidents in it). The result
    is written below the shared folder and read back.
    """
    ship_package(spark)
    cell_m = link_m * CELL_SHARE
    run = new_path(spark, work_path(spark, "clusters", uuid.uuid4().hex))
    acc = m["Acidente"].where("Latitude IS NOT NULL AND Longitude IS NOT NULL").select(
        "ID", F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"))
    row = _row(F.col("lat"), cell_m)
    points = acc.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")).select(
        "lat", "lon", "n", row.alias("row"), _col(F.col("lon"), row, cell_m).alias("col"))
    points = points.withColumn("cell", _cell_id(F.col("row"), F.col("col")))
    points.write.parquet(f"{run}/points")
    points = spark.read.parquet(f"{run}/points")
    cells = points.groupBy("cell", "row", "col").agg(
        F.sum("n").alias("n"), F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    pairs = _neighbour_cells(cells, link_m)
    for side in ("a", "b"):
        pairs = pairs.join(cells.select(F.col("cell").alias(side), F.col("blocks").alias(f"blocks_{side}")), side)
    # The points of a dense cell are dealt out to blocks, and each block meets every
    # block of the other cell: no task holds the whole of a dense pair.
    sides = []
    for number, (own, other) in enumerate((("a", "b"), ("b", "a"))):
        dealt = F.pmod(F.xxhash64("lat", "lon"), F.col(f"blocks_{own}")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other}") - 1))
        sides.append(pairs.join(points.select(F.col("cell").alias(own), "lat", "lon"), own).select(
            "a", "b", "lat", "lon", F.lit(number).alias("side"), dealt.alias(f"block_{own}"),
            every.alias(f"block_{other}")))
    # Rows of one pair are brought together and sorted, then streamed through
    # one Python pass per partition (no per-pair task or call overhead).
    rows = sides[0].unionByName(sides[1]).repartition(*PAIR).sortWithinPartitions(*PAIR, "side")
    tested = rows.mapInPandas(lambda batches: _linked_pairs(batches, link_m),
                              "a long, b long, linked boolean")
    tested.where("linked").select("a", "b").distinct().write.parquet(f"{run}/edges")
    edges = spark.read.parquet(f"{run}/edges")
    labels = connected_components(spark, cells.select(F.col("cell").alias("node")), edges,
                                  f"{run}/labels")
    sized = cells.join(labels.withColumnRenamed("node", "cell"), "cell")
    sizes = sized.groupBy("label").agg(F.sum("n").cast("long").alias("cluster_size"))
    kept = sized.join(sizes.where(F.col("cluster_size") >= min_size), "label")
    result = (
        acc.join(points.select("lat", "lon", "cell"), ["lat", "lon"])
        .join(kept.select("cell", "label", "cluster_size"), "cell")
        .select("ID", F.col("label").alias("cluster"), "cluster_size")
    )
    result.write.parquet(f"{run}/result")
    out = spark.read.parquet(f"{run}/result")
    for part in ["points", "edges", "labels"]:
        remove_own_path(spark, f"{run}/{part}")
    return out
