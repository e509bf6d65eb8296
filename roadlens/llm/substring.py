"""Substring deduplication over windows of words, by super-k-mer partitioning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from roadlens.llm.blocks import Words, mixed, runs, sliding_min, window_hashes
from roadlens.llm.repeats import Packed, repeated_spans, told_apart, without_spans

WINDOW = 20
#: Words of the grams whose least hash is a window's minimiser.
GRAM = 5


def _packer(width: int, gram: int):
    def pack(docs, texts) -> Packed:
        words = Words([b" ".join(t.split()) for t in texts])
        n = len(words) - width + 1
        if n <= 0:
            return Packed(docs[:0], docs[:0], [], words.hashes[:0])
        keys = sliding_min(mixed(window_hashes(words.hashes, gram)), width - gram + 1)
        inside = words.text_of[:n] == words.text_of[width - 1:]
        a, b = runs(inside, np.concatenate(([True], keys[1:] != keys[:-1])))
        begins, ends, own = words.starts[a].tolist(), words.ends[b + width - 1].tolist(), words.text_of[a]
        return Packed(docs[own], a - words.firsts[own], [words.data[i:j] for i, j in zip(begins, ends)], keys[a])
    return pack


def _finder(width: int):
    def find(p: Packed) -> np.ndarray:
        """Sort all windows by hash; a later one that equals the first of its group word by word repeats."""
        if not p.texts:
            return np.empty((0, 3), np.int64)
        words = Words(p.texts)
        n = len(words) - width + 1
        hashes = window_hashes(words.hashes, width)
        starts = np.flatnonzero(words.text_of[:n] == words.text_of[width - 1:])
        order = starts[np.argsort(hashes[starts], kind="stable")]
        new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.flatnonzero(~new)
        text = lambda i: words.data[words.starts[i]:words.ends[i + width - 1]]
        flags = np.zeros(n + 1, bool)
        others: dict[bytes, int] = {}  # of windows that share a hash with a different one
        place = lambda i: (p.docs[words.text_of[i]], p.starts[words.text_of[i]] + i - words.firsts[words.text_of[i]])
        for i, j in zip(order[later].tolist(), first[later].tolist()):
            own = text(i)
            if own != text(j):
                j = others.setdefault(own, i)
            flags[i] = place(i) > place(j)
        a, b = runs(flags, np.diff(words.text_of[:n + 1], prepend=-1) != 0)
        own = words.text_of[a]
        shift = p.starts[own] - words.firsts[own]
        return np.stack([p.docs[own], a + shift, b + shift + width], axis=1).astype(np.int64)
    return find


def _windows(words: list[bytes], width: int) -> Iterator[bytes]:
    return (b" ".join(words[i:i + width]) for i in range(len(words) - width + 1))


def _cut_words(text: bytes, spans: list) -> tuple[bytes, int]:
    """Cut runs of words with the white space after them; also count the words."""
    words = text.split()
    if not spans:
        return text, len(words)
    starts, at = [], 0
    for w in words:
        at = text.index(w, at)
        starts.append(at)
        at += len(w)
    starts.append(len(text))
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at:starts[a]])
        at = starts[b]
    return b"".join([*kept, text[at:]]), len(words)


def remove_repeated_passages(df: DataFrame, width: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Cut every word that lies in a window of ``width`` words which also starts earlier.

    Words are runs of anything but ASCII white space. Earlier means a smaller ``doc_id``, or the
    same document and an earlier start. Windows are judged on the input, not on what is left.
    Returns all columns of ``df`` with ``text`` cut, and ``n_units`` (words), ``n_removed`` and
    ``n_spans``. A null text stays null and has no words, and rows with a null ``doc_id`` come first
    in the order. Different texts of the same or no ``doc_id`` are different documents, in the order
    of their digests; rows that are equal in both count as one document.
    """
    df = told_apart(df)
    spans = repeated_spans(df, _packer(width, gram), _finder(width), lambda t: t.count(b" ") + 1,
                           lambda t: _windows(t.split(b" "), width), width,
                           (3 * width - gram) / (width - gram + 2) + 0.3)
    return without_spans(df, spans, _cut_words, binary=False)
