"""Arrow blocks of documents and the NumPy window arithmetic that the text operators share.

Texts reach Python as Arrow batches of bytes and are worked on in blocks of a
few megabytes, so a task's memory does not depend on how many rows a partition has.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from roadlens.session import shared_dir, ship_package

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 200_000
#: Stands for a missing document id, so that such rows still meet their own results.
NO_ID = -(1 << 63)
_RNG = np.random.default_rng(20240229)
#: A random odd factor for polynomials modulo 2^64, and a random value for each byte.
FACTOR = np.uint64(int(_RNG.integers(1 << 62, dtype=np.int64)) * 2 + 1)
BYTE_VALUES = _RNG.integers(1, 1 << 63, 256).astype(np.uint64)
SEPARATORS = (0x20, 0x0A)
#: Lower-cases A-Z and turns all other ASCII but digits and letters into spaces; the length stays.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def keyed_text(df: DataFrame) -> DataFrame:
    """(doc long, text binary) of documents; a missing text is empty."""
    ship_package(df.sparkSession)
    return df.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                     F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def text_digest() -> Column:
    """XXH64 of the text's bytes, which tells documents of the same id apart; a missing text is empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, stored in the cluster's checkpoint folder: computed once, safe from lost executors."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def with_offsets(df: DataFrame, by: str, order: list[str], name: str, size: str = "1",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the same ``by`` that come before.

    The order is by blocks of rows, then by ``order``: each block is numbered on its own, and only the
    sums of the blocks are added up one after another. A large group thus isn't sorted in one task.
    """
    blocks = math.ceil((df.count() + 1) / block_rows)
    rows = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = lambda what, w: F.coalesce(F.sum(what).over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    inner = rows.withColumn("_inner", before(F.expr(size), W.partitionBy(by, "_block").orderBy(*order)))
    outer = rows.groupBy(by, "_block").agg(F.sum(F.expr(size)).alias("_sum")).withColumn(
        "_outer", before("_sum", W.partitionBy(by).orderBy("_block"))).drop("_sum")
    return inner.join(outer, [by, "_block"]).withColumn(name, (F.col("_inner") + F.col("_outer")).cast("long")).drop(
        "_block", "_inner", "_outer")


def total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def doc_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES
               ) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of about ``size`` bytes at a time, by ascending id within each block."""
    for batch in batches:
        docs = batch.column("doc").to_numpy(zero_copy_only=False)
        texts = batch.column("text")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        first = 0
        while first < len(docs):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size)))
            order = np.argsort(docs[first:last], kind="stable")
            part = texts.slice(first, last - first).to_pylist()
            yield docs[first:last][order], [part[i] for i in order]
            first = last


def mapped(df: DataFrame, f: Callable, schema: str, size: int = BLOCK_BYTES) -> DataFrame:
    """``f(ids, texts)`` on every block of documents; it yields dictionaries of columns."""
    def run(batches):
        for docs, texts in doc_blocks(batches, size):
            for out in f(docs, texts):
                rows = pa.RecordBatch.from_pydict(out)
                if rows.num_rows:  # empty lists have no type, and all batches of a task need the same
                    yield rows
    return keyed_text(df).mapInArrow(run, schema)


def with_text_columns(df: DataFrame, f: Callable, new: dict[str, tuple[DataType, pa.DataType]]) -> DataFrame:
    """All columns of ``df`` and those that ``f(texts, columns)`` makes, as lists by name.

    It gets blocks of texts, and the other columns as Arrow arrays by name. A missing text is empty there. Each text
    travels once. Columns of ``df`` with the names of new ones are replaced.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c not in new]
    rows = df.select(*(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept) if c != "text"),
                     F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("doc"))

    def run(batches):
        for batch in batches:
            done = 0
            filled = pa.RecordBatch.from_arrays([batch.column("doc"), pc.fill_null(batch.column("text"), b"")], ["doc", "text"])
            for _, texts in doc_blocks([filled]):
                part, done = batch.slice(done, len(texts)), done + len(texts)
                old = {c: part.column("text" if c == "text" else f"_{i}") for i, c in enumerate(kept)}
                out = f(texts, old)
                yield pa.RecordBatch.from_arrays(
                    [*old.values(), *(pa.array(out[c], k) for c, (_, k) in new.items())], [*kept, *new])

    schema = StructType([*(StructField(c, BinaryType() if c == "text" else df.schema[c].dataType) for c in kept),
                         *(StructField(c, k) for c, (k, _) in new.items())])
    return rows.mapInArrow(run, schema).withColumn("text", F.col("text").cast("string"))


def rows_where(df: DataFrame, mark: Callable[[DataFrame], DataFrame], condition: Column | str) -> DataFrame:
    """The rows of ``df`` for which ``condition`` holds among the columns that ``mark`` adds to their texts.

    The other columns travel as one, so that none is replaced by an added one.
    """
    rest = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in df.columns if c != "text")).alias("_rest")
    return mark(df.select(rest, "text")).where(condition).select(
        *(F.col("text") if c == "text" else F.col(f"_rest.`{c}`") for c in df.columns))


class Words:
    """The words of texts that hold one separator after each word, and a line feed after each text."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero((self.bytes == SEPARATORS[0]) | (self.bytes == SEPARATORS[1]))
        self.starts = np.concatenate(([0], self.ends[:-1] + 1))
        last = self.bytes[self.ends] == SEPARATORS[1]
        self.text_of = np.cumsum(last) - last
        self.hashes = self._hashes()
        full = self.ends > self.starts  # an empty text has no word
        if not full.all():
            self.ends, self.starts, self.text_of, self.hashes = (
                x[full] for x in (self.ends, self.starts, self.text_of, self.hashes))
        counts = np.bincount(self.text_of, minlength=len(texts))
        self.counts = counts
        self.firsts = np.cumsum(counts) - counts

    def __len__(self) -> int:
        return len(self.starts)

    def _hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        powers = np.full(int(lengths.max()) + 1, FACTOR)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        place = np.arange(len(self.bytes), dtype=np.int32)
        place -= np.repeat(self.starts.astype(np.int32), lengths + 1)
        values = BYTE_VALUES.copy()
        values[list(SEPARATORS)] = 0
        terms = values[self.bytes]
        terms *= powers[place]
        return mixed(np.add.reduceat(terms, self.starts))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all of its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive values, by doubling."""
    if len(values) < width:
        return values[:0]
    out, covered, power, span, factor = None, 0, values, 1, int(FACTOR)
    while True:
        if width & span:
            n = len(values) - covered - span + 1
            out = power[:n] if out is None else out[:n] * np.uint64(factor) + power[covered:covered + n]
            covered += span
        span *= 2
        if span > width:
            return out
        power = power[:-(span // 2)] * np.uint64(factor) + power[span // 2:]
        factor = factor * factor % (1 << 64)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


def runs(flags: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags; a set break starts a new run."""
    before = np.concatenate(([False], flags[:-1]))
    after = np.concatenate((flags[1:], [False]))
    if breaks is not None:
        before = before & ~breaks
        after = after & ~np.concatenate((breaks[1:], [True]))
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after)
