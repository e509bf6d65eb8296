"""Exact removal of repeated byte strings with suffix arrays.

Documents are dealt out so that all copies of a ``width``-byte string meet in
one bucket (see ``repeats``). There the strings that may hold a repeat are laid
out in shards of bounded size. Each shard gets a suffix array by
Larsson-Sadakane refinement and common prefixes by Kasai's rule; strings that
occur in several shards are found by binary search in the arrays of the earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from roadlens.llm.blocks import BYTE_VALUES, mixed, runs, sliding_min, window_hashes
from roadlens.llm.repeats import Packed, repeated_spans, told_apart, without_spans

WIDTH = 100
#: Bytes of the grams whose least hash is a string's minimiser.
GRAM = 12
#: Bytes of text under one suffix array.
SHARD_BYTES = 1 << 20
BLOCK_BYTES = 2 << 20
#: Neighbouring suffixes that Kasai's rule visits one after another; all such lanes advance together.
LANE = 256


def leading_words(text: np.ndarray, beyond: int) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them; zeros follow the text."""
    w = np.zeros(len(text) + beyond + 8, np.uint64)
    w[:len(text)] = text
    for size in (1, 2, 4):
        w = (w << np.uint64(8 * size)) | np.concatenate((w[size:], np.zeros(size, np.uint64)))
    return w[:len(text) + beyond]


def suffix_array(words: np.ndarray, n: int) -> np.ndarray:
    """All suffixes of ``n`` bytes in sorted order.

    Each round sorts what is still tied by the rank of the suffix that begins where the compared
    part ends, which doubles that part; suffixes that are alone in their group are left out.
    """
    order = np.argsort(words[:n], kind="stable")
    slots = np.arange(n)
    lead = words[order]
    group = np.maximum.accumulate(np.where(np.concatenate(([True], lead[1:] != lead[:-1])), slots, 0))
    rank = np.zeros(n, np.int64)
    rank[order] = group
    compared = 8
    while True:
        alone = group == slots
        tied = np.flatnonzero(~(alone & np.concatenate((alone[1:], [True]))))
        if not len(tied):
            return order
        own = order[tied]
        after = own + compared
        key = group[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        key = key[by]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        order[tied] = own[by]
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rank[order[tied]] = group[tied]
        compared *= 2


def common_prefixes(words: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before it, up to ``limit``.

    Kasai's rule: what a suffix shares is at most one byte less than what the suffix that starts one
    byte earlier shares, so a lane of suffixes compares each byte of the text about once.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    lanes = np.arange(0, n, LANE)
    h = np.zeros(len(lanes), np.int64)
    for step in range(min(LANE, n)):
        i = lanes[lanes + step < n] + step
        j = before[i]
        h = np.where(j >= 0, np.maximum(h[:len(i)] - 1, 0), 0)
        going = np.flatnonzero((j >= 0) & (h < limit))
        while len(going):
            differ = words[i[going] + h[going]] ^ words[j[going] + h[going]]
            same = sum((differ < np.uint64(1 << k)).astype(np.int64) for k in range(8, 64, 8)) + (differ == 0)
            h[going] += same
            going = going[(same == 8) & (h[going] < limit)]
        h = np.minimum(h, np.minimum(limit, n - np.maximum(i, j)))
        shared[i] = h
    return shared[order]


class Shard:
    """Strings under one suffix array, in order of their documents and starts."""

    def __init__(self, p: Packed, width: int):
        self.width = width
        sizes = np.fromiter(map(len, p.texts), np.int64, len(p.texts))
        text = np.frombuffer(b"".join(p.texts), np.uint8)
        n = len(text)
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.inner = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.docs, self.starts = p.docs[self.owner], p.starts[self.owner] + self.inner
        whole = self.inner + width <= sizes[self.owner]  # the window doesn't run into the next string
        self.words = leading_words(text, width)
        order = suffix_array(self.words, n)
        new = common_prefixes(self.words, order, width) < width
        new[0] = True
        group = np.cumsum(new) - 1
        self.first = np.minimum.reduceat(np.where(whole[order], order, n), np.flatnonzero(new))
        self.group = np.empty(n, np.int64)
        self.group[order] = group
        lead = np.minimum(self.first[self.group], n - 1)
        self.repeats = whole & ((self.docs != self.docs[lead]) | (self.starts != self.starts[lead]))
        self.whole = whole
        self.distinct = np.flatnonzero(self.first < n)  # groups in sorted order that hold a window

    def _compare(self, at: np.ndarray, other: Shard, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether own windows sort before those of ``other``, and whether they are equal."""
        less, equal = np.zeros(len(at), bool), np.zeros(len(at), bool)
        going = np.arange(len(at))
        for k in [*range(0, self.width - 8, 8), self.width - 8]:
            a, b = self.words[at[going] + k], other.words[to[going] + k]
            less[going[a < b]] = True
            going = going[a == b]
        equal[going] = True
        return less, equal

    def mark_known(self, earlier: Shard) -> None:
        """Mark the windows that ``earlier`` holds too, by binary search in its sorted windows."""
        own, known = self.first[self.distinct], earlier.first[earlier.distinct]
        if not len(own) or not len(known):
            return
        low, high = np.zeros(len(own), np.int64), np.full(len(own), len(known))
        while (going := np.flatnonzero(low < high)).size:
            middle = (low[going] + high[going]) // 2
            less, _ = earlier._compare(known[middle], self, own[going])
            low[going] = np.where(less, middle + 1, low[going])
            high[going] = np.where(less, high[going], middle)
        near = np.minimum(low, len(known) - 1)
        _, equal = earlier._compare(known[near], self, own)
        found = np.zeros(len(self.first), np.int64) - 1
        found[self.distinct[equal]] = known[near[equal]]
        lead = found[self.group]
        self.repeats |= self.whole & (lead >= 0) & (
            (self.docs != earlier.docs[lead]) | (self.starts != earlier.starts[lead]))

    def spans(self) -> np.ndarray:
        a, b = runs(self.repeats, self.inner == 0)
        return np.stack([self.docs[a], self.starts[a], self.starts[b] + self.width], axis=1)


def _packer(width: int, gram: int):
    def pack(docs, texts) -> Packed:
        data = b"".join(texts)
        n = len(data) - width + 1
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        if n <= 0:
            return Packed(docs[:0], docs[:0], [], np.zeros(0, np.uint64))
        values = BYTE_VALUES[np.frombuffer(data, np.uint8)]
        keys = sliding_min(mixed(window_hashes(values, gram)), width - gram + 1)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        a, b = runs(owner[:n] == owner[width - 1:], np.concatenate(([True], keys[1:] != keys[:-1])))
        own = owner[a]
        texts = [data[i:j] for i, j in zip(a.tolist(), (b + width).tolist())]
        return Packed(docs[own], a - (np.cumsum(sizes) - sizes)[own], texts, keys[a])
    return pack


def sliced(p: Packed, size: int) -> Iterator[Packed]:
    """The strings in parts of about ``size`` bytes."""
    sizes = np.fromiter(map(len, p.texts), np.int64, len(p.texts))
    edges = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        yield Packed(p.docs[a:b], p.starts[a:b], p.texts[a:b], p.keys[a:b])


def flanks(p: Packed, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, side, hash) of the text on either side of each place where a string holds its minimiser.

    Equal windows hold it in the same place, and half of what else they hold is on one side of it:
    a string that has no flank in common with another place holds no repeat.
    """
    span = gram + (width - gram + 1) // 2
    sizes = np.fromiter(map(len, p.texts), np.int64, len(p.texts))
    ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
    values = BYTE_VALUES[np.frombuffer(b"".join(p.texts), np.uint8)]
    grams = mixed(window_hashes(values, gram)).astype(np.uint32)
    at = np.flatnonzero(grams == p.keys.astype(np.uint32)[owner[:len(grams)]])
    hashes, own = window_hashes(values, span), owner[at]
    found = []
    for side, first in enumerate((at, at + gram - span)):
        inside = (first >= (ends - sizes)[own]) & (first + span <= ends[own])
        found.append((own[inside], np.full(inside.sum(), side), hashes[first[inside]]))
    return tuple(map(np.concatenate, zip(*found)))


def with_common_flanks(p: Packed, width: int, gram: int, part_bytes: int) -> Packed:
    """The strings that have a flank of their minimiser in common with another place."""
    keep, done, found = np.zeros(len(p.texts), bool), 0, []
    for part in sliced(p, part_bytes):
        own, side, hashes = flanks(part, width, gram)
        found.append((own + done, side, hashes))
        done += len(part.texts)
    if found:
        own, side, hashes = map(np.concatenate, zip(*found))
        for k in (0, 1):
            _, back, times = np.unique(hashes[side == k], return_inverse=True, return_counts=True)
            keep[own[side == k][times[back] > 1]] = True
    keep = np.flatnonzero(keep)
    return Packed(p.docs[keep], p.starts[keep], [p.texts[i] for i in keep], p.keys[keep])


def _finder(width: int, gram: int, shard_bytes: int):
    def find(p: Packed) -> np.ndarray:
        p = with_common_flanks(p, width, gram, shard_bytes)
        shards: list[Shard] = []
        for part in sliced(p, shard_bytes):
            shard = Shard(part, width)
            for earlier in shards:
                shard.mark_known(earlier)
            shards.append(shard)
        return np.concatenate([np.empty((0, 3), np.int64), *(s.spans() for s in shards)])
    return find


def _cut_bytes(text: bytes, spans: list) -> tuple[bytes, int]:
    edges = [0, *(x for s in spans for x in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(text)


def remove_repeated_bytes(df: DataFrame, width: int = WIDTH, gram: int = GRAM,
                          shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut every byte that lies in a ``width``-byte string which also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start; strings never
    cross documents and are judged on the input. Returns all columns of ``df`` with ``text`` as the
    remaining bytes (a cut may fall inside a character), ``n_units`` (bytes), ``n_removed`` and
    ``n_spans`` (maximal cut runs). A null text stays null and has no bytes, and rows with a null
    ``doc_id`` come first in the order. Different texts of the same or no ``doc_id`` are different
    documents, in the order of their digests; rows that are equal in both count as one document.
    """
    df = told_apart(df)
    spans = repeated_spans(df, _packer(width, gram), _finder(width, gram, shard_bytes), len,
                           lambda t: (t[i:i + width] for i in range(len(t) - width + 1)), width,
                           (3 * width - gram) / (width - gram + 2) + 0.3, BLOCK_BYTES)
    return without_spans(df, spans, _cut_bytes, binary=True)
