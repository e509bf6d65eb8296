"""Exact search for repeated windows, dealt out by minimiser.

A window is ``width`` consecutive units (words or bytes) of one document. Its
minimiser is the least hash among the short grams inside it, a function of its
content alone, so equal windows always have equal minimisers. Neighbouring
windows mostly share theirs: each such run of windows travels as one packed
string to the bucket of its minimiser, which then holds every copy of its
windows and can find the repeats alone.

Equal packed strings are combined before the shuffle and again in the bucket:
the first one stands for all, and the windows of the others are known to repeat.
A passage that a third of all documents share therefore costs its bucket one
string per block of documents, not one per document.

Where the passage begins and ends, strings also hold its different surroundings and
so are all different. A minimiser that has more text of this kind than one task
should hold is split: its windows are dealt out one by one, by their digests.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from roadlens.llm.blocks import BLOCK_BYTES, NO_ID, checkpointed, doc_blocks, mapped, text_digest, total_bytes
from roadlens.session import ship_package

#: Text that a bucket receives on average, before compression.
BUCKET_BYTES = 8 << 20
#: Different strings under one minimiser, in bytes, from which on it is split.
SPLIT_BYTES = 4 << 20
#: Texts of this size are always looked at to find such minimisers, shorter ones as often as they are long.
SAMPLED_BYTES = 256 << 10
DIGEST_BYTES = 16
#: Memory that a window takes in a bucket of digests, about, over that of a byte of text in other buckets.
WINDOW_COST = 16
PACKED = "bucket long, places binary, keys binary, known binary, text binary"
ZSTD_LEVEL = 5
SPANS = "doc long, tie long, start long, stop long"
#: Columns that tell documents apart while their repeats are searched.
DOC, TIE = "_place_doc", "_place_tie"
#: Ids of several texts that are sent to all tasks at most; more of them are joined by a shuffle.
SENT_IDS = 100_000


@dataclass
class Packed:
    """Packed strings in order of their documents and starts, with the keys of their minimisers."""

    docs: np.ndarray
    starts: np.ndarray
    texts: list[bytes]
    keys: np.ndarray


def chosen(p: Packed, keep: np.ndarray) -> Packed:
    """The strings whose flag is set."""
    keep = np.flatnonzero(keep)
    return Packed(p.docs[keep], p.starts[keep], [p.texts[i] for i in keep], p.keys[keep])


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers by bytes of equal weight, as most of the high ones are zero."""
    planes = np.ascontiguousarray(numbers.astype(np.int64).reshape(-1, 1).view(np.uint8).T)
    return zstandard.compress(planes.tobytes(), ZSTD_LEVEL)


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64)[:, 0]


def combined(p: Packed, counts: Callable[[bytes], int]) -> tuple[Packed, np.ndarray]:
    """The first of each set of equal strings, and the (doc, start, stop) that the others repeat."""
    seen: dict[bytes, int] = {}
    first = np.fromiter((seen.setdefault(t, i) for i, t in enumerate(p.texts)), np.int64, len(p.texts))
    new = first == np.arange(len(first))
    # A row that is there twice doesn't repeat itself: only an earlier place counts.
    again = np.flatnonzero(~new & ((p.docs != p.docs[first]) | (p.starts != p.starts[first])))
    stops = p.starts[again] + np.fromiter((counts(p.texts[i]) for i in again), np.int64, len(again))
    keep = np.flatnonzero(new)
    return (Packed(p.docs[keep], p.starts[keep], [p.texts[i] for i in keep], p.keys[keep]),
            np.stack([p.docs[again], p.starts[again], stops], axis=1).astype(np.int64))


def told_apart(df: DataFrame) -> DataFrame:
    """``df`` with the document's id and a number that tells different texts of the same id apart.

    That is the text's digest where the id is missing or several texts have it, and zero elsewhere,
    which takes no room in the shuffle.
    """
    rows = df.withColumn(DOC, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    digests = rows.where(F.col(DOC) != NO_ID).select(DOC, text_digest().alias("_digest"))
    shared = checkpointed(digests.groupBy(DOC).agg(F.min("_digest").alias("a"), F.max("_digest").alias("b")).where(
        "a != b").select(DOC, F.lit(True).alias(TIE)))
    several, n = F.col(DOC) == NO_ID, shared.count()
    if n:
        rows = rows.join(F.broadcast(shared) if n <= SENT_IDS else shared, DOC, "left")
        several = several | F.col(TIE).isNotNull()
    return rows.withColumn(TIE, F.when(several, text_digest()).otherwise(0))


def numbered(docs: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each document that sorts like it, and the (doc, tie) of each number."""
    order = np.lexsort((ties, docs))
    pairs = np.stack([docs, ties], axis=1)[order]
    new = np.concatenate(([True], (pairs[1:] != pairs[:-1]).any(axis=1)))[:len(pairs)]
    numbers = np.empty(len(docs), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, pairs[new]


def crowded(df: DataFrame, pack: Callable, counts: Callable, width: int, block: int) -> tuple[np.ndarray, int]:
    """Minimisers with over ``SPLIT_BYTES`` of different strings, and how many windows these hold.

    Both are estimated from a sample. It only decides where windows meet, not which are found.
    """
    def weigh(docs, texts):
        packed = pack(np.arange(len(texts)), texts)
        weights = np.maximum(1, SAMPLED_BYTES / np.maximum(1, np.fromiter(map(len, texts), np.int64, len(texts))))
        sizes = np.fromiter(map(len, packed.texts), np.int64, len(packed.texts))
        windows = np.fromiter(map(counts, packed.texts), np.int64, len(packed.texts)) - width + 1
        yield {"key": packed.keys.view(np.int64),
               "string": np.fromiter(map(xxhash.xxh64_intdigest, packed.texts), np.uint64, len(sizes)).view(np.int64),
               "size": sizes * weights[packed.docs], "windows": windows * weights[packed.docs]}

    sample = df.where(F.rand(1) * SAMPLED_BYTES < F.octet_length("text"))
    strings = mapped(sample, weigh, "key long, string long, size double, windows double", block).groupBy(
        "key", "string").agg(F.max("size").alias("size"), F.max("windows").alias("windows"))
    found = strings.groupBy("key").agg(F.sum("size").alias("size"), F.sum("windows").alias("windows")).where(
        F.col("size") > SPLIT_BYTES).collect()
    return np.array([r.key for r in found], np.int64).view(np.uint64), math.ceil(sum(r.windows for r in found))


def split(p: Packed, windows: Callable, width: int) -> tuple[Packed, np.ndarray]:
    """Digests of the different windows of strings where they come first, and the (doc, start, stop) of the others."""
    seen: dict[bytes, tuple[int, int]] = {}
    known: list[list[int]] = []
    for doc, first, text in zip(p.docs.tolist(), p.starts.tolist(), p.texts):
        for start, window in enumerate(windows(text), first):
            if seen.setdefault(blake2b(window, digest_size=DIGEST_BYTES).digest(), (doc, start)) == (doc, start):
                continue
            if known and known[-1][0] == doc and known[-1][1] <= start <= known[-1][2]:
                known[-1][2] = start + width
            else:
                known.append([doc, start, start + width])
    docs, starts = np.array(list(seen.values()), np.int64).reshape(-1, 2).T
    return Packed(docs, starts, list(seen), np.zeros(len(seen), np.uint64)), np.array(known, np.int64).reshape(-1, 3)


def repeated_spans(df: DataFrame, pack: Callable, find: Callable, counts: Callable, windows: Callable,
                   width: int, growth: float, block: int = BLOCK_BYTES) -> DataFrame:
    """(doc, tie, start, stop) of runs of units that are covered by windows that start earlier elsewhere.

    ``df`` is what ``told_apart`` returns.
    ``pack(docs, texts)`` returns the packed strings of a block, ``find(packed)`` the spans that
    repeat among different strings, ``counts(string)`` its units and ``windows(string)`` its
    windows of ``width`` units. ``growth`` is the text that is packed for each byte of input; with it
    the number of buckets follows the input.
    """
    packed_bytes = total_bytes(df) * growth
    buckets = math.ceil((packed_bytes + 1) / BUCKET_BYTES)
    hot, hot_windows = crowded(df, pack, counts, width, block) if packed_bytes > SPLIT_BYTES else (np.zeros(0, np.uint64), 0)
    digest_buckets = math.ceil((hot_windows + 1) * WINDOW_COST / BUCKET_BYTES)  # numbered from ``buckets`` on

    def deal(docs, ties, texts):
        numbers, pairs = numbered(docs, ties)
        order = np.argsort(numbers, kind="stable")
        packed = pack(numbers[order], [texts[i] for i in order])
        if not len(packed.docs):
            return None
        packed, known = combined(packed, counts)
        bucket = (packed.keys >> np.uint64(20)).astype(np.int64) % buckets
        crowd = np.isin(packed.keys, hot)
        if crowd.any():
            digests, others = split(chosen(packed, crowd), windows, width)
            packed = chosen(packed, ~crowd)
            leads = np.frombuffer(b"".join(digests.texts), np.uint64)[::DIGEST_BYTES // 8]
            bucket = np.concatenate([bucket[~crowd], buckets + (leads % np.uint64(digest_buckets)).astype(np.int64)])
            packed = Packed(*(np.concatenate([getattr(packed, c), getattr(digests, c)]) if c != "texts"
                              else packed.texts + digests.texts for c in ("docs", "starts", "texts", "keys")))
            known = np.concatenate([known, others])
        known = np.concatenate([pairs[known[:, 0]], known[:, 1:]], axis=1)
        own_docs, own_ties = pairs[packed.docs].T
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        zstd = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        share = -(-len(known) // (len(edges) - 1))  # what is known already travels with any bucket
        rows = {name: [] for name in ("bucket", "places", "keys", "known", "text")}
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            own = order[a:b]
            parts = [packed.texts[i] for i in own]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            for name, value in (
                    ("bucket", int(bucket[own[0]])),
                    ("places", squeeze(np.stack([
                        np.diff(own_docs[own], prepend=0), own_ties[own], packed.starts[own], sizes]))),
                    ("keys", packed.keys[own].astype(np.uint32).tobytes()),
                    ("known", known[k * share:(k + 1) * share].tobytes()),
                    ("text", zstd.compress(b"".join(parts)))):
                rows[name].append(value)
        return rows

    def deal_all(batches):
        for batch in batches:
            docs, ties = (batch.column(c).to_numpy(zero_copy_only=False) for c in (DOC, TIE))
            places = pa.RecordBatch.from_arrays([pa.array(np.arange(len(docs))), batch.column("text")], ["doc", "text"])
            for at, texts in doc_blocks([places], block):
                if rows := deal(docs[at], ties[at], texts):
                    yield pa.RecordBatch.from_pydict(rows)

    def settle(table: pa.Table) -> pa.Table:
        places = [expand(x).reshape(4, -1) for x in table["places"].to_pylist()]
        docs = np.concatenate([np.cumsum(p[0]) for p in places])
        ties, starts, sizes = np.concatenate([p[1:] for p in places], axis=1)
        numbers, pairs = numbered(docs, ties)
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
        known = np.frombuffer(b"".join(table["known"].to_pylist()), np.int64).reshape(-1, 4)
        data = b"".join(map(zstandard.ZstdDecompressor().decompress, table["text"].to_pylist()))
        ends = np.cumsum(sizes)
        order = np.lexsort((starts, numbers))
        texts = [data[a:b] for a, b in zip((ends - sizes)[order].tolist(), ends[order].tolist())]
        packed = Packed(numbers[order], starts[order], texts, keys[order])
        if table["bucket"][0].as_py() >= buckets:
            found = combined(packed, lambda digest: width)[1]
        else:
            packed, again = combined(packed, counts)
            found = np.concatenate([again, find(packed)])
        found = np.concatenate([known, np.concatenate([pairs[found[:, 0]], found[:, 1:]], axis=1)])
        return pa.table(dict(zip(("doc", "tie", "start", "stop"), found.T)))

    ship_package(df.sparkSession)
    texts = df.select(DOC, TIE, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(deal_all, PACKED).groupBy("bucket").applyInArrow(settle, SPANS)


def without_spans(df: DataFrame, spans: DataFrame, cut: Callable[[bytes, list], tuple],
                  binary: bool) -> DataFrame:
    """All rows of ``df`` with ``text`` cut by its spans, and n_units, n_removed and n_spans.

    ``df`` is what ``told_apart`` returns; what that added is left out.
    ``cut(text, [(start, stop)])`` gets merged spans in order. Columns of ``df`` with the names of
    the new ones are replaced.
    """
    by_doc = spans.groupBy(F.col("doc").alias(DOC), F.col("tie").alias(TIE)).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans"))
    kind = (BinaryType(), pa.binary()) if binary else (StringType(), pa.string())
    new = {"text": kind} | {c: (LongType(), pa.int64()) for c in ("n_units", "n_removed", "n_spans")}
    kept = [c for c in df.columns if c not in new and c not in (DOC, TIE)]
    rows = df.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)],
                     F.col("text").cast("binary").alias("_text"), DOC, TIE)
    rows = rows.join(by_doc, [DOC, TIE], "left").drop(DOC, TIE)

    def run(batches):
        for batch in batches:
            out = {k: [] for k in new}
            for text, found in zip(batch.column("_text"), batch.column("_spans")):
                merged: list[list[int]] = []
                for s in found.as_py() or ():
                    if merged and s["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["stop"])
                    else:
                        merged.append([s["start"], s["stop"]])
                text = text.as_py()
                left, units = cut(text or b"", merged)
                out["text"].append(None if text is None else left if binary else left.decode(errors="replace"))
                out["n_units"].append(units)
                out["n_removed"].append(sum(b - a for a, b in merged))
                out["n_spans"].append(len(merged))
            columns = [batch.column(f"_{i}") for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(out[c], k) for c, (_, k) in new.items()], [*kept, *new])

    schema = StructType([*(StructField(c, df.schema[c].dataType) for c in kept),
                         *(StructField(c, k) for c, (k, _) in new.items())])
    return rows.mapInArrow(run, schema)
