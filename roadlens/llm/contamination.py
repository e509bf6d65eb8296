"""Benchmark decontamination: find test items inside training documents and remove what they touch."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType

from roadlens.llm.blocks import PLAIN, Words, checkpointed, mixed, rows_where, runs, total_bytes, window_hashes, with_text_columns

GRAM = 13
#: A document is contaminated when at least this share of its words is hit.
SHARE = 0.05
#: Benchmark text whose n-grams are broadcast at once; a larger benchmark takes several passes.
PART_BYTES = 2 << 20
FILTER_BITS = 20
NEW = {"n_words": (LongType(), pa.int64()), "n_hit": (LongType(), pa.int64()),
       "items": (ArrayType(StringType()), pa.list_(pa.string())), "contaminated": (BooleanType(), pa.bool_()),
       "clean_text": (StringType(), pa.string()), "_hits": (BinaryType(), pa.binary()),
       "_found": (ArrayType(StringType()), pa.list_(pa.string()))}


def item_grams(rows: list[tuple], n: int) -> dict[int, dict[bytes, list]]:
    """By length in words: each n-gram of the items and the numbers of the items that hold it."""
    grams: dict[int, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
    for k, (_, text) in enumerate(rows):
        words = (text or "").encode().translate(PLAIN).split()
        size = min(n, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            found = grams[size][b" ".join(words[i:i + size])]
            if k not in found:
                found.append(k)
    return {size: dict(g) for size, g in grams.items()}


def find_test_items(df: DataFrame, benchmark: DataFrame, n: int = GRAM, share: float = SHARE,
                    part_bytes: int = PART_BYTES, clean: bool = True) -> DataFrame:
    """Mark the words of documents that occur in windows of ``n`` words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, without regard to the case of A-Z.
    An item of fewer than ``n`` words is one window; one without words matches nothing. Returns all
    columns of ``df`` with ``n_words``, ``n_hit``, ``items`` (sorted distinct ids of the items
    found; an item without an id hits words but isn't named), ``contaminated`` (some words are hit,
    and at least ``share`` of all) and, if ``clean``, ``clean_text`` (the text without the hit words, null if it is null).
    """
    parts = math.ceil((total_bytes(benchmark) + 1) / part_bytes)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    for part in range(parts):
        rows = [tuple(r) for r in items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        if part:
            df = checkpointed(df)
        df = _scanned(df, item_grams(rows, n), [r[0] for r in rows], share, clean)
    return df.drop("_hits", "_found")


def _scanned(df: DataFrame, grams: dict, names: list, share: float, clean: bool) -> DataFrame:
    """One pass; ``_hits`` (a bit for each word) and ``_found`` bring what earlier passes have found."""
    shared = df.sparkSession.sparkContext.broadcast((grams, names))
    new = {name: kinds for name, kinds in NEW.items() if clean or name != "clean_text"}

    def scan(texts: list[bytes], columns: dict) -> dict:
        grams, names = shared.value
        words = Words([t.translate(PLAIN) for t in texts])
        hit, found = np.zeros(len(words) + 1, np.int64), [set() for _ in texts]
        for size, known in grams.items():
            spans = len(words) - size + 1
            if spans <= 0:
                continue
            listed = Words(list(known))
            maybe = np.zeros(1 << FILTER_BITS, bool)
            shift = np.uint64(64 - FILTER_BITS)
            maybe[mixed(window_hashes(listed.hashes, size)[listed.firsts]) >> shift] = True
            near = maybe[mixed(window_hashes(words.hashes, size)) >> shift]
            near &= words.text_of[:spans] == words.text_of[size - 1:]
            for i in np.flatnonzero(near).tolist():
                text = words.data[words.starts[i]:words.ends[i + size - 1]]
                if (own := known.get(b" ".join(text.split()))) is not None:
                    hit[i] += 1
                    hit[i + size] -= 1
                    found[words.text_of[i]].update(own)
        hit = np.cumsum(hit[:-1]) > 0
        begins = np.cumsum([0, *map(len, texts)]) + np.arange(len(texts) + 1)
        out: dict[str, list] = {name: [] for name in new}
        for k, text in enumerate(texts):
            own = slice(words.firsts[k], words.firsts[k] + words.counts[k])
            flags, items = hit[own], {names[i] for i in found[k]} - {None}
            if "_hits_before" in columns:
                before = np.frombuffer(columns["_hits_before"][k].as_py(), np.uint8)
                flags = flags | np.unpackbits(before, count=len(flags)).astype(bool)
                items |= set(columns["_found_before"][k].as_py())
            n_hit = int(flags.sum())
            for name, value in (
                    ("n_words", len(flags)), ("n_hit", n_hit), ("items", sorted(items)), ("_found", sorted(items)),
                    ("contaminated", n_hit > 0 and n_hit >= share * len(flags)), ("_hits", np.packbits(flags).tobytes())):
                out[name].append(value)
            if clean:
                edges = [0]
                for a, b in zip(*runs(flags)) if n_hit else ():
                    edges += [words.starts[own][a] - begins[k], words.ends[own][b] - begins[k]]
                edges.append(len(text))
                out["clean_text"].append(None if not columns["text"][k].is_valid else b"".join(
                    text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode(errors="replace"))
        return out

    df = df.withColumnsRenamed({"_hits": "_hits_before", "_found": "_found_before"})
    return with_text_columns(df, scan, new).drop("_hits_before", "_found_before")


def drop_contaminated(df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that aren't contaminated, with the columns they came with."""
    return rows_where(df, lambda texts: find_test_items(texts, benchmark, clean=False, **options), "NOT contaminated")
