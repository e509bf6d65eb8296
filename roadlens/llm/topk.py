"""Exact nearest vectors by inner product, with distributed histogram selection.

Every query is scored against every vector. Histograms of the scores, refined
a few bits at a time, locate the k-th best score of each query over all
partitions; then only scores that reach it are kept and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.llm.blocks import checkpointed
from roadlens.session import ship_package

K = 5
#: Queries that are scored together; they and their histograms fit into any task.
QUERY_BLOCK = 4096
#: Bits of a score that each histogram resolves.
STEP_BITS = 8
#: Scores that a task holds at a time.
CELLS = 1 << 22


def scored(batch: pa.RecordBatch, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """(vector ids, scores by query and vector, whether each pair counts) for parts of a batch."""
    vectors = np.array(batch.column("vector").flatten()).reshape(len(batch), -1)
    own = np.array(batch.column("vec_id"))
    # Sums below 2^53 are exact in floating point, which multiplies faster.
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64
    queries, rows = queries.astype(kind), max(1, CELLS // len(ids))
    for k in range(0, len(own), rows):
        part = own[k:k + rows]
        yield part, (queries @ vectors[k:k + rows].astype(kind).T).astype(np.int64), ids[:, None] != part


def kth_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """A score for each query that exactly its k best reach, but for ties; the least possible if it has fewer."""
    spark = vectors.sparkSession
    least = np.iinfo(np.int64).min
    low = np.full(len(ids), least)  # the k-th score is in [low, low + 2^bits)
    rest = np.full(len(ids), k)  # its place among those below low + 2^bits
    bits = 64
    peak = vectors.agg(F.max(F.expr("aggregate(vector, 0D, (a, x) -> greatest(a, abs(double(x))))"))).first()[0] or 0
    bound = 2 * peak * float(np.abs(queries.astype(float)).sum(axis=1).max()) + 2
    if bound < 1 << 62:  # no score needs more bits than this
        bits = int(bound).bit_length() + 1
        low = np.full(len(ids), -(1 << (bits - 1)))
    while bits:
        step = min(STEP_BITS, bits)
        bits -= step
        shared = spark.sparkContext.broadcast((ids, queries, low))

        def count(batches, shift=np.uint64(bits), bins=1 << step):
            ids, queries, low = shared.value
            total = np.zeros((len(ids), bins), np.int64)
            for batch in batches:
                for _, scores, counts in scored(batch, ids, queries):
                    place = (scores.view(np.uint64) - low.view(np.uint64)[:, None]) >> shift
                    inside = counts & (scores >= low[:, None]) & (place < bins)
                    row, _ = np.nonzero(inside)
                    np.add.at(total, (row, place[inside].astype(np.int64)), 1)
            row, place = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"query": row, "bin": place, "n": total[row, place]})

        # From the best bin down, the first one with which k scores are reached holds the k-th.
        w = W.partitionBy("query").orderBy(F.desc("bin"))
        found = vectors.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(
            F.sum("n").alias("n")).withColumn("reached", F.sum("n").over(w))
        needed = spark.createDataFrame([(i, int(r)) for i, r in enumerate(rest)], "query long, needed long")
        rows = found.join(F.broadcast(needed), "query").where("reached >= needed").groupBy("query").agg(
            F.max_by(F.struct("bin", (F.col("needed") - F.col("reached") + F.col("n")).alias("rest")), "bin").alias("x")
        ).select("query", "x.*").collect()
        reached = np.zeros(len(ids), bool)
        for r in rows:
            reached[r["query"]] = True
            low.view(np.uint64)[[r["query"]]] += np.uint64(r["bin"] << bits)
            rest[r["query"]] = r["rest"]
        low[~reached] = least  # fewer than k vectors: all of them count
        shared.unpersist()
    return low


def nearest_vectors(df: DataFrame, is_query: str, k: int = K, scale: int = 256,
                    query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` greatest inner products of each query with all other vectors, ties to the smaller id.

    ``df`` has ``vec_id`` and ``embedding``; rows where the condition ``is_query`` holds are queries.
    Components become ``floor(scale * x)``, so scores are exact integers. Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do rows without an id. Of vectors
    of several lengths, each is compared with those of its own. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, which must fit into 64 bits. Repeated ids each take a rank, but none is its own neighbour.
    """
    ship_package(df.sparkSession)
    usable = ("vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x)"
              " AND abs(double(x)) < double('Infinity'))")
    rows = df.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.expr(f"transform(embedding, x -> cast(floor({scale} * double(x)) AS bigint))").alias("vector"),
        F.expr(is_query).alias("is_query"))
    rows = checkpointed(rows.withColumn("width", F.size("vector")))
    results = [df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    for width, n in sorted(map(tuple, rows.where("is_query").groupBy("width").count().collect())):
        same = rows.where(F.col("width") == width)
        vectors = same.select("vec_id", "vector")
        blocks = -(-n // query_block)
        chosen = same.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        for block in range(blocks):
            found = chosen.where(F.col("block") == block).dropDuplicates(["vec_id"]).orderBy("vec_id").collect()
            if found:
                results.append(_block(vectors, np.array([r.vec_id for r in found]),
                                      np.array([r.vector for r in found], np.int64), k))
    out = results[0]
    for r in results[1:]:
        out = out.union(r)
    return out


def _block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, kth_scores(vectors, ids, queries, k)))

    def keep(batches):
        ids, queries, least = shared.value
        for batch in batches:
            for own, scores, counts in scored(batch, ids, queries):
                row, column = np.nonzero(counts & (scores >= least[:, None]))
                score = scores[row, column]
                # Of many ties, those with the smallest ids can win.
                order = np.lexsort((own[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                won = place < k
                yield pa.RecordBatch.from_pydict(
                    {"query_id": ids[row[won]], "vec_id": own[column[won]], "score": score[won]})

    w = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(keep, "query_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(w)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
