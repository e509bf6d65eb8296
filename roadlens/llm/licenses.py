"""License notices in documents: exact phrases, and misspelt ones by bounded-error search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from roadlens.llm.blocks import PLAIN, with_text_columns

#: Phrases that count exactly, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Short notices that are also found when misspelt.
NOTICES = PHRASES | {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl", "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by", "all rights reserved": "all-rights-reserved"}
#: Characters of a notice for each edit (insertion, deletion or substitution) that is allowed in it.
CHARS_PER_EDIT = 10
_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("edits", pa.int64())])
NEW = {"n_words": (LongType(), pa.int64()), "n_exact": (LongType(), pa.int64()),
       "first_word": (LongType(), pa.int64()), "last_word": (LongType(), pa.int64()),
       "exact_labels": (ArrayType(StringType()), pa.list_(pa.string())),
       "labels": (ArrayType(StringType()), pa.list_(pa.string())), "score": (DoubleType(), pa.float64()),
       "notices": (ArrayType(StructType([
           StructField("label", StringType()), *(StructField(c, LongType()) for c in ("start", "stop", "edits"))])),
           pa.list_(_SPAN))}


def places(data: bytes, part: bytes) -> Iterator[int]:
    """Every place where ``part`` starts, overlapping ones included."""
    at = data.find(part)
    while at >= 0:
        yield at
        at = data.find(part, at + 1)


class Notice:
    """A notice, cut into one more piece than it may have edits: one of them is always there unchanged."""

    def __init__(self, phrase: str, label: str, chars_per_edit: int):
        text = phrase.encode()
        self.label, self.text, self.edits = label, text, len(text) // chars_per_edit
        cuts = np.linspace(0, len(text), self.edits + 2).astype(int).tolist()
        self.seeds = [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?be)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(text), self.edits))

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, stop, edits) in words that are parted and surrounded by single spaces."""
        found = set()
        reach = self.edits + 1
        checked = -1  # candidates of other seeds mostly lie at the same place
        for place in sorted({found - at for seed, at in self.seeds for found in places(data, seed)}):
            if place <= checked:
                continue
            checked = place + self.edits
            low = max(0, place - reach)
            for m in self.pattern.finditer(data, low, place + len(self.text) + 2 * reach):
                if b"\n" not in m[0]:
                    found.add((m.start(), m.end(), sum(m.fuzzy_counts)))
        return sorted(found)


def find_licenses(df: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Mark license notices in documents.

    Words are runs of letters, digits and non-ASCII characters, without regard to the case of A-Z.
    Returns all columns of ``df`` with ``n_words``; ``n_exact``, the places where the words of one of
    ``phrases`` stand, with ``first_word`` and ``last_word`` (least and greatest start, words from 0;
    null if there is none) and their ``exact_labels``; ``notices``, the places of ``notices`` with at
    most one edit for ``chars_per_edit`` characters, as spans of words; ``labels`` of either kind; and
    ``score``: 1 for an exact phrase or notice, less with edits, 0 without any. A null text has no words.
    """
    listed = list(notices.items())

    def scan(texts: list[bytes], _) -> dict:
        searched = [Notice(phrase, label, chars_per_edit) for phrase, label in listed]
        plain = [b" ".join(t.translate(PLAIN).split()) for t in texts]
        data = b"".join(b" %s \n" % t for t in plain)
        ends = np.cumsum([len(t) + 3 for t in plain])
        word = lambda k, at: data.count(b" ", ends[k] - len(plain[k]) - 3, at) - 1
        exact: list[list] = [[] for _ in texts]
        spans: list[list] = [[] for _ in texts]
        for phrase, label in phrases.items():
            for at in places(data, b" %s " % phrase.encode()):
                k = int(np.searchsorted(ends, at, "right"))
                exact[k].append((word(k, at + 1), label))
        for notice in searched:
            for a, b, edits in notice.find(data):
                k = int(np.searchsorted(ends, a, "right"))
                spans[k].append({"label": notice.label, "start": word(k, a), "stop": word(k, b) + 1, "edits": edits,
                                 "score": 1 - edits / len(notice.text)})
        out: dict[str, list] = {name: [] for name in NEW}
        for text, own, near in zip(plain, exact, spans):
            starts, sure = [s for s, _ in own], {x for _, x in own}
            for name, value in (
                    ("n_words", text.count(b" ") + 1 if text else 0), ("n_exact", len(own)),
                    ("first_word", min(starts, default=None)), ("last_word", max(starts, default=None)),
                    ("exact_labels", sorted(sure)), ("labels", sorted(sure | {s["label"] for s in near})),
                    ("score", 1.0 if own else max((s["score"] for s in near), default=0.0)),
                    ("notices", [{c: s[c] for c in ("label", "start", "stop", "edits")} for s in near])):
                out[name].append(value)
        return out

    return with_text_columns(df, scan, NEW)
