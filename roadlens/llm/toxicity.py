"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

The lexicon is learned from labelled documents: words, and beginnings of words
(languages that inflect and compound need them), that occur in toxic documents far more
often than chance allows. So are its exceptions: an entry with the word before or after it,
where the two together stand in clean documents. A document's score weighs what it matches
against its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from roadlens.llm.blocks import checkpointed, mapped, rows_where, with_text_columns

#: Labelled documents that a lexicon is fitted on at most; the lowest hashes of their ids.
SAMPLE_ROWS = 20_000
#: Lengths of the word beginnings that may become entries.
STEMS = (4, 5, 6)
#: Phrases in which a word is harmless, whatever is learned.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "worthless check", "pond scum")
#: Text on either side of a match in which its neighbouring word is looked for.
REACH = 40
#: Letters that look like Latin ones, and digits and signs that stand for letters.
FOLDS = str.maketrans("аеорсухіјѕԁһкмтвαοερικτυν013457@$|", "aeopcyxijsdhkmtbaoepiktuvoieastasi")
NEW = {"score": (DoubleType(), pa.float64()), "matches": (ArrayType(StringType()), pa.list_(pa.string()))}


@dataclass
class ToxicityModel:
    """``lexicon``: weight by entry, one that ends in ``*`` is the beginning of a word.
    ``curve``: factors of 1, the log of the summed weights and the log of the length."""

    lexicon: dict[str, float]
    curve: tuple[float, float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS


def folded(text: str) -> str:
    return text.lower().translate(FOLDS)


class Matcher:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for entry in [*model.lexicon, *map(folded, model.exceptions)]:
            self.automaton.add_word(entry.rstrip("*"), [])
        for entry, weight in model.lexicon.items():
            self.automaton.get(entry.rstrip("*")).append((entry, weight))
        for phrase in map(folded, model.exceptions):
            self.automaton.get(phrase).append((phrase, None))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[str, float]]:
        """Entries at the beginnings of words, but for those inside an exception phrase."""
        return [(entry, weight) for _, _, entry, weight in self.places(folded(text))]

    def places(self, text: str) -> list[tuple[int, int, str, float]]:
        """First and last character of what ``find`` finds in a folded text."""
        hits, safe = [], []
        for last, entries in self.automaton.iter(text) if self.automaton.kind == ahocorasick.AHOCORASICK else ():
            for entry, weight in entries:
                first = last + 1 - len(entry.rstrip("*"))
                if first and text[first - 1].isalnum():
                    continue
                if not entry.endswith("*") and text[last + 1:last + 2].isalnum():
                    continue
                hits.append((first, last, entry, weight)) if weight is not None else safe.append((first, last))
        return [hit for hit in hits if not any(c <= hit[0] and hit[1] <= d for c, d in safe)]


def phrases(text: str, first: int, last: int) -> list[str]:
    """The word at ``first`` with the word before it, and with the one after it, one space between them."""
    end = last + 1 + re.match(r"\w*", text[last + 1:last + REACH]).end()
    before = re.search(r"\w+ \Z", text[max(0, first - REACH):first])
    after = re.match(r" \w+", text[end:end + REACH])
    return [part for part in (before and before[0] + text[first:end], after and text[first:end] + after[0]) if part]


def surprise(toxic: Column, clean: Column, rate: Column | float) -> Column:
    """How unlikely such a share of toxic documents is by chance if it should be ``rate``.

    A bound on the binomial tail, as a negative logarithm. It must outweigh the number of things tried.
    """
    n, rate = toxic + clean, F.lit(rate) if isinstance(rate, float) else rate
    term = lambda count, odds: F.when(count > 0, count * F.log(count / n / odds)).otherwise(0.0)
    return term(toxic, rate) + term(clean, 1 - rate)


def features(found: list[tuple[str, float]], text: str) -> tuple[float, float, float]:
    return 1.0, math.log1p(sum(w for _, w in found)), math.log1p(len(text) / 100)


def _chosen(rows: DataFrame, sample_rows: int) -> DataFrame:
    """(doc_id, toxic, _hash) of one document for each text and label, those with the lowest hashes of their ids."""
    return rows.groupBy("_hash", "toxic").agg(F.min("doc_id").alias("doc_id")).orderBy(  # copies say nothing new
        F.xxhash64("doc_id"), "toxic", "_hash").limit(sample_rows)


def labelled_sample(df: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``sample_rows`` documents of ``df`` with ``toxic`` (0 or 1) from ``labels``, to fit a lexicon on.

    They are chosen by ids and hashes, so that whole texts aren't shuffled to meet their labels.
    """
    rows = df.withColumn("_hash", F.xxhash64("text"))
    keys = rows.select("doc_id", "_hash").join(labels.where("toxic IN (0, 1)").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    return rows.drop("toxic").join(F.broadcast(checkpointed(_chosen(keys, sample_rows))), ["doc_id", "_hash"]).drop("_hash")


def fit_toxicity(df: DataFrame, toxic: Column | str, exceptions: tuple[str, ...] = EXCEPTIONS,
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn a lexicon, its exceptions and its curve from labelled documents (``toxic``: 0 or 1; others are left out).

    At most ``sample_rows`` documents are used. ``exceptions`` are kept beside the learned ones. Without both kinds of documents the lexicon is
    empty, and every score is the share of toxic documents.
    """
    toxic = (F.col(toxic) if isinstance(toxic, str) else toxic).cast("int")
    rows = df.where(toxic.isin(0, 1)).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), toxic.alias("toxic"), "text", F.xxhash64("text").alias("_hash"))
    sample = rows.join(F.broadcast(_chosen(rows, sample_rows)), ["doc_id", "toxic", "_hash"]).dropDuplicates(["doc_id", "toxic", "_hash"])
    number = F.shiftleft("doc_id", 1) + F.col("toxic")  # the lowest bit is the label
    sample = sample.select(number.alias("doc_id"), "text")
    sample = checkpointed(sample.repartition(sample.sparkSession.sparkContext.defaultParallelism))
    sizes = {r[0]: r[1] for r in sample.groupBy(F.col("doc_id").bitwiseAND(1)).count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    flat = ToxicityModel({}, (math.log(share / (1 - share)), 0.0, 0.0), exceptions)
    if not n_toxic or not n_clean:
        return flat

    def entries(docs, texts):
        counts = (Counter(), Counter())
        for doc, text in zip(docs.tolist(), texts):
            words = {w.strip(".,;:!?\"'()[]") for w in folded(text.decode(errors="replace")).split()}
            stems = {w[:k] + "*" for w in words for k in STEMS if len(w) > k}
            counts[doc & 1].update({w for w in words if w.isalnum() and len(w) > 2} | {s for s in stems if s[:-1].isalnum()})
        names = list(counts[0] | counts[1])
        yield {"entry": names, "toxic": [counts[1][w] for w in names], "clean": [counts[0][w] for w in names]}

    counted = checkpointed(mapped(sample, entries, "entry string, toxic long, clean long").groupBy("entry").agg(
        F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    sure = surprise(F.col("t"), F.col("c"), share)
    best = counted.where((F.col("t") >= 3) & (F.col("t") > F.col("c"))).withColumn("sure", sure).where(
        F.col("sure") > 3 + math.log(counted.count() + 1)).orderBy(
        F.desc("sure"), F.desc(F.endswith("entry", F.lit("*"))), F.desc(F.length("entry")), "entry").collect()
    lexicon: dict[str, float] = {}
    beginnings: set[str] = set()  # of the entries so far
    for r in best:  # of entries that overlap the surest stays, and of equal ones the longest beginning
        word = r.entry.rstrip("*")
        if word not in beginnings and not any(word[:k] + "*" in lexicon for k in STEMS):
            beginnings.update(word[:k] for k in range(min(STEMS), len(word) + 1))
            lexicon[r.entry] = math.log((r.t + 0.5) / (n_toxic + 1)) - math.log((r.c + 0.5) / (n_clean + 1))
    if not lexicon:
        return flat
    model = ToxicityModel(lexicon, flat.curve, exceptions)
    model.exceptions += tuple(_harmless(sample, model, share))

    def measured(docs, texts):
        matcher = Matcher(model)
        x = [features(matcher.find(t), t) for t in (t.decode(errors="replace") for t in texts)]
        yield {"toxic": (docs & 1).tolist(), "found": [v[1] for v in x], "size": [v[2] for v in x]}

    rows = np.array(mapped(sample, measured, "toxic long, found double, size double").collect(), float)
    model.curve = _logistic(np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0])
    return model


def _harmless(sample: DataFrame, model: ToxicityModel, share: float) -> list[str]:
    """Phrases around an entry that are toxic no more often than any document, though the entry is.

    The lowest bit of the sample's ``doc_id`` is the label.
    """
    def around(docs, texts):
        matcher, counts = Matcher(model), (Counter(), Counter())
        for doc, text in zip(docs.tolist(), texts):
            text = folded(text.decode(errors="replace"))
            found = matcher.places(text)
            counts[doc & 1].update({(e, p) for a, b, e, _ in found for p in ("", *phrases(text, a, b))})
        pairs = list(counts[0] | counts[1])
        yield {"entry": [e for e, _ in pairs], "phrase": [p for _, p in pairs],
               "toxic": [counts[1][p] for p in pairs], "clean": [counts[0][p] for p in pairs]}

    counted = checkpointed(mapped(sample, around, "entry string, phrase string, toxic long, clean long").groupBy(
        "entry", "phrase").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    usual = counted.where("phrase = ''").select("entry", ((F.col("t") + 0.5) / (F.col("t") + F.col("c") + 1)).alias("usual"))
    clean = counted.where("phrase != ''").join(usual, "entry").where(
        (F.col("t") <= share * (F.col("t") + F.col("c"))) & (F.col("usual") > share)
        & (surprise(F.col("t"), F.col("c"), F.col("usual")) > 3 + math.log(counted.count() + 1)))
    return sorted(r.phrase for r in clean.select("phrase").distinct().collect())


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple:
    """Ridge logistic regression by Newton's method."""
    w, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T * (p * (1 - p)) @ x + keep, x.T @ (y - p) - keep @ w)
        w = w + np.clip(step, -5, 5)
    return tuple(w.tolist())


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``df`` with ``score`` (0 to 1) and ``matches``, the distinct entries found.

    A null text scores as an empty one; stray bytes are read as U+FFFD.
    """
    matchers: list[Matcher] = []  # one for each task

    def scan(texts: list[bytes], _) -> dict:
        if not matchers:
            matchers.append(Matcher(model))
        out = {"score": [], "matches": []}
        for text in (t.decode(errors="replace") for t in texts):
            found = matchers[0].find(text)
            z = sum(a * b for a, b in zip(model.curve, features(found, text)))
            out["score"].append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
            out["matches"].append(sorted({e for e, _ in found}))
        return out

    return with_text_columns(df, scan, NEW)


def drop_toxic(df: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with the columns they came with."""
    return rows_where(df, lambda texts: score_toxicity(texts, model), F.col("score") < threshold)
