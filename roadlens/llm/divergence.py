"""How far the sources of each language differ in the words that they use.

Each source is a sparse row of word shares. A word that a source lacks still has a small share, its zero
baseline, so every pair of sources differs in every word. A row's distances to all of its peers are added up
in one dense accumulator: each word of the row is looked up in the index by word, and what the peers found
there change against the baselines is scattered to their places. No pair is ever written for a single word.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.llm.blocks import checkpointed
from roadlens.session import ship_package

#: Documents of a language that must hold a term.
MIN_DOCS = 30
#: Occurrences added to each term's count, and the whole that shares are parts of.
PRIOR, WHOLE = 5, 1_000_000_000
TOP_TERMS = 50
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 400_000
#: Places of terms in sources that one accumulation works on.
BLOCK_PLACES = 500_000
#: Lower-cases A-Z and makes all other ASCII but letters into spaces.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
COUNTS = "lang string, source string, term binary, n long, docs long"


def count_terms(batches):
    """Occurrences and documents of each term, by language and source, added up before they are shuffled."""
    found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush():
        for (lang, source), (n, docs) in found.items():
            terms = list(n)
            for k in range(0, len(terms), 100_000):
                part = terms[k:k + 100_000]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(part), pa.string()), "source": pa.array([source] * len(part), pa.string()),
                    "term": pa.array(part, pa.binary()), "n": pa.array([n[t] for t in part], pa.int64()),
                    "docs": pa.array([docs[t] for t in part], pa.int64())})
        found.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0), batch.column(1), batch.column(2)):
            words = text.as_py().translate(LETTERS).split()
            n, docs = found[lang.as_py(), source.as_py()]
            n.update(words)
            docs.update(set(words))
        if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def share(n: str, total: str, terms: str, prior: int, whole: int) -> F.Column:
    """The exact whole part of a term's smoothed share, which is at least 1."""
    return F.expr(f"1 + (CAST({whole} AS DECIMAL(10, 0)) * CAST({n} + {prior} AS DECIMAL(19, 0))) "
                  f"div CAST({total} + {prior} * {terms} AS DECIMAL(19, 0))")


def accumulated(term: np.ndarray, peer: np.ndarray, p: np.ndarray, zeros: np.ndarray):
    """For each source, what it adds to its distances to all peers; a pair's distance is the sum of both.

    ``term``, ``peer`` and ``p`` are the places of the index: a term, a source that has it, and its share there.
    ``zeros`` holds each source's share of a term that it lacks.
    """
    order = np.lexsort((peer, term))
    term, peer, p = term[order], peer[order], p[order]
    first = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1]))) if len(term) else np.zeros(0, int)
    edges = np.append(first, len(term))
    ends = np.repeat(edges[1:], np.diff(edges))
    rows = np.split(np.argsort(peer, kind="stable"), np.cumsum(np.bincount(peer, minlength=len(zeros)))[:-1])
    for g, mine in enumerate(rows):
        apart = np.abs(zeros[g] - zeros)
        own = np.sort(p[mine])
        sums = np.concatenate(([0], np.cumsum(own)))
        below = np.searchsorted(own, zeros)
        # The row's own terms against the baseline of every peer.
        out = zeros * below - sums[below] + sums[-1] - sums[below] - zeros * (len(own) - below) - len(own) * apart
        out[g + 1:] += len(first) * apart[g + 1:]
        # Later peers that have the same terms.
        counts = ends[mine] - mine - 1
        at = np.arange(counts.sum()) + np.repeat(mine + 1 - (np.cumsum(counts) - counts), counts)
        a, b, h = np.repeat(p[mine], counts), p[at], peer[at]
        change = np.abs(a - b) - np.abs(a - zeros[h]) - np.abs(zeros[g] - b) + apart[h]
        out += np.bincount(h, change, len(zeros)).astype(np.int64)  # whole numbers far below 2^53
        yield g, out


def _accumulate(batches):
    for batch in batches:
        for k in range(len(batch)):
            lang, zeros = batch.column("lang")[k].as_py(), np.array(batch.column("zeros")[k].values, np.int64)
            places = batch.column("places")[k].values
            term, peer, p = (np.array(places.field(i), np.int64) for i in range(3)) if places is not None else (
                np.zeros(0, np.int64) for _ in range(3))
            for g, row in accumulated(term, peer, p, zeros):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang], pa.string()), "a": pa.array([g], pa.int32()),
                    "row": pa.array([row], pa.list_(pa.int64()))})


def source_divergence(df: DataFrame, by: str = "source", within: str = "lang", min_docs: int = MIN_DOCS,
                      prior: int = PRIOR, whole: int = WHOLE, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Terms are runs of letters, with A-Z in lower case; each language keeps those in at least ``min_docs`` of its
    documents. A term's share is ``1 + whole * (n + prior) / (total + prior * terms)``, rounded down. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: part ``pair`` has every other source of the
    language with the summed difference of all shares (0 if the language keeps no term), part ``term`` the
    ``top_terms`` terms whose share most exceeds the language's. Ties go to the smaller item. Null texts and
    names count as empty ones; repeated rows count each time; an empty table gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    docs = df.select(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(a) for c, a in ((within, "lang"), (by, "source"))),
                     F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counts = docs.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    index = checkpointed(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("found")
    ).where(F.col("docs") >= min_docs).withColumn("term_id", F.monotonically_increasing_id()))
    places = index.select("lang", "term", "term_id", "n_lang", F.inline("found"))

    terms = index.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("lang_total"),
                                      F.sum(F.size("found")).alias("places"))
    groups = docs.select("lang", "source").distinct().join(
        places.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        terms, "lang", "left").na.fill(0).withColumn(
        "peer", F.row_number().over(W.partitionBy("lang").orderBy("source")) - 1)
    # A language without terms has no shares: all of its distances are 0.
    groups = checkpointed(groups.withColumn("zero", F.when(F.col("terms") > 0, share("0", "total", "terms", prior, whole))
                                            .otherwise(F.lit(0).cast("long"))))
    shares = places.join(groups, ["lang", "source"]).select(
        "lang", "source", "peer", "term", "term_id", share("n", "total", "terms", prior, whole).alias("p"),
        share("n_lang", "lang_total", "terms", prior, whole).alias("q"),
        F.pmod(F.xxhash64("term"), F.ceil(F.col("places") / BLOCK_PLACES)).alias("block"))

    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("peer", "zero"))).alias("z")).select(
        "lang", F.col("z.zero").alias("zeros"))
    blocks = shares.groupBy("lang", "block").agg(F.collect_list(F.struct("term_id", "peer", "p")).alias("places"))
    rows = langs.join(blocks, "lang", "left").select("lang", "zeros", "places").mapInArrow(
        _accumulate, "lang string, a int, row array<long>")
    pairs = rows.select("lang", "a", F.posexplode("row").alias("b", "part")).where("a <> b").groupBy(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("part").alias("value"))
    both = pairs.select("lang", "value", F.inline(F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    named = lambda place, name: groups.select("lang", F.col("peer").alias(place), F.col("source").alias(name))
    pair = both.join(named("a", "source"), ["lang", "a"]).join(named("b", "item"), ["lang", "b"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    term = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"),
                                        F.col("term").cast("string").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(order))
    return ranked(pair).unionByName(ranked(term).where(F.col("rank") <= top_terms))
