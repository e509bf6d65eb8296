"""Balanced shards of documents whose copies stay together, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import checkpointed, with_offsets
from roadlens.session import ship_package

SHARDS = 24
#: Bytes that storing a document takes besides its text.
ROW_BYTES = 8
#: Documents whose groups one task schedules.
CELL_ROWS = 500_000
GROUP = ["text_hash", "text_crc32", "size"]


def schedule(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size: the largest first, always to the bin with the least so far."""
    heap = [(0, b) for b in range(bins)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, b = heap[0]
        heapq.heapreplace(heap, (load + sizes[i], b))
        placed[i] = b
    return placed


def assign_shards(df: DataFrame, shards: int = SHARDS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal bytes; equal texts share a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and ``ROW_BYTES``), ``text_crc32``, ``shard`` and ``slot``
    (the row's place in its shard, gapless from 0). A null text has no bytes; all null texts are one
    group. Repeated rows each get a slot.

    Groups are dealt to cells by their hash. Each cell schedules its own groups into as many bins as
    there are shards; then the bins of all cells are scheduled onto the shards in the same way. Only
    the sizes of bins reach the driver, a few for each half million documents.
    """
    ship_package(df.sparkSession)
    text = F.col("text").cast("binary")
    rows = df.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    rows = checkpointed(rows)
    cells = math.ceil((rows.count() + 1) / cell_rows)
    groups = rows.groupBy(*GROUP).agg(F.sum("size").alias("bytes")).withColumn(
        "cell", F.pmod(F.xxhash64("text_hash"), F.lit(cells)))

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in GROUP])
        return table.append_column("bin", pa.array(schedule(table["bytes"].to_pylist(), shards), pa.int32()))

    binned = checkpointed(groups.groupBy("cell").applyInArrow(
        deal, "text_hash long, text_crc32 long, size long, bytes long, cell long, bin int"))
    bins = binned.groupBy("cell", "bin").agg(F.sum("bytes").alias("bytes")).orderBy("cell", "bin").collect()
    shard_of = df.sparkSession.createDataFrame(
        [(r.cell, r.bin, s) for r, s in zip(bins, schedule([r.bytes for r in bins], shards))],
        "cell long, bin int, shard int")
    placed = rows.join(binned.join(F.broadcast(shard_of), ["cell", "bin"]).select(*GROUP, "shard"), GROUP)
    return with_offsets(checkpointed(placed.drop("text_hash")), "shard", ["doc_id", "text_crc32"], "slot")
