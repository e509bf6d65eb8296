"""SimHash near-duplicate groups: fingerprints a few bits apart, found by a binary trie self-join."""

from __future__ import annotations

import uuid
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import NO_ID, Words, checkpointed, mapped, text_digest
from roadlens.operators.clusters import connected_components
from roadlens.session import new_path, remove_own_path, work_path

SHINGLE = 4
MAX_BITS = 4
BITS = 64
#: Seed of XXH64, the one that Spark's own function has.
SEED = 42
#: Bytes of text, and shingles, that a task works on at a time.
TEXT_BYTES = 1 << 20
PIECE = 1 << 14
#: Blocks that fingerprints must agree in before the trie compares them. Larger makes smaller groups
#: and more of them.
SHARED_BLOCKS = 2
#: Pairs of nodes that are taken a level down together.
FRONTIER = 1 << 18


def text_fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """Each bit is the majority of the hashes of a text's shingles; no words make zero.

    A shingle's bits take much more room than its text, so that only ``PIECE`` shingles are spread out at a time.
    """
    words = Words([b" ".join(t.lower().split()) for t in texts])
    first = np.arange(len(words))
    last = np.minimum(first + shingle, (words.firsts + words.counts)[words.text_of]) - 1
    whole = (last - first == shingle - 1) | (first == words.firsts[words.text_of])
    first, last, own = first[whole], last[whole], words.text_of[whole]
    ones = np.zeros((len(texts), BITS), np.int64)
    for k in range(0, len(first), PIECE):
        piece = slice(k, k + PIECE)
        spans = zip(words.starts[first[piece]].tolist(), words.ends[last[piece]].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(words.data[a:b], SEED) for a, b in spans), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        here, at = np.unique(own[piece], return_index=True)
        ones[here] += np.add.reduceat(bits, at, axis=0, dtype=np.int32)
    most = ones * 2 > np.bincount(own, minlength=len(texts))[:, None]
    return np.packbits(most, axis=1, bitorder="little").view(np.int64)[:, 0]


def fingerprints(df: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc, digest, fingerprint) of documents, by ``text_fingerprints``.

    Words are runs of anything but ASCII white space, without regard to the case of A-Z. A text of
    fewer words than a shingle is one shingle. ``digest`` is that of the text as ``text_digest`` has it.
    """
    def sketch(docs, texts):
        digests = np.fromiter((xxhash.xxh64_intdigest(t, SEED) for t in texts), np.uint64, len(texts)).view(np.int64)
        yield {"doc": docs, "digest": digests, "fingerprint": text_fingerprints(texts, shingle)}

    return mapped(df, sketch, "doc long, digest long, fingerprint long", TEXT_BYTES)


class Forest:
    """Which positions are linked; each points to the least one of its tree."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.edges = np.arange(n)  # ends of runs of positions in the same tree

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
        changes = np.flatnonzero(np.diff(self.root, append=-1)) + 1
        self.edges = changes[np.searchsorted(changes, np.arange(len(self.root)), "right")]

    def joined(self, pairs: np.ndarray) -> np.ndarray:
        """Whether all positions under both nodes are in one tree already."""
        a, a_end, b, b_end = pairs[:4]
        return (self.root[a] == self.root[b]) & (self.edges[a] >= a_end) & (self.edges[b] >= b_end)


def trie_self_join(groups: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of the same group that differ in ``max_bits`` bits at most; (fingerprint, root).

    Sorted fingerprints are the leaves of a binary trie, and a node is a range of them. Pairs of
    nodes go down together, bit by bit, from (root, root). Taking different branches costs one of
    the bits that may differ; a pair that has none left ends there, and so does one whose leaves are
    all linked. A dense group is thus not compared pair by pair.
    """
    values = np.concatenate([np.unique(g.view(np.uint64)) for g in groups])
    ends = np.cumsum([len(np.unique(g)) for g in groups])
    starts = np.concatenate(([0], ends[:-1]))
    forest = Forest(len(values))
    stack = [(BITS, np.stack([starts, ends, starts, ends, np.zeros_like(ends)]))]
    prefix: dict[int, np.ndarray] = {}
    while stack:
        level, pairs = stack.pop()
        pairs = pairs[:, ~forest.joined(pairs)]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, half:]), (level, pairs[:, :half])]
            continue
        if not level:
            forest.link(pairs[0], pairs[2])
            continue
        level -= 1
        if level not in prefix:
            prefix[level] = np.concatenate(([0], np.cumsum(values >> np.uint64(level) & np.uint64(1)))).astype(np.int32)
        ones = prefix[level]
        a, a_end, b, b_end, cost = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        down = np.concatenate([
            np.stack([a, a_mid, b, b_mid, cost]), np.stack([a_mid, a_end, b_mid, b_end, cost]),
            np.stack([a, a_mid, b_mid, b_end, cost + 1]),
            np.stack([a_mid, a_end, b, b_mid, cost + 1])[:, other]], axis=1)
        alone = (down[0] == down[2]) & (down[1] - down[0] == 1)
        stack.append((level, down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= max_bits) & ~alone]))
    linked = np.flatnonzero(forest.root != np.arange(len(values)))
    return values[linked].view(np.int64), values[forest.root[linked]].view(np.int64)


def linked_documents(df: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                     shared_blocks: int = SHARED_BLOCKS) -> DataFrame:
    """(doc, digest, fingerprint, first): ``first`` is the least (doc, digest) of the document's group.

    An id alone doesn't tell documents apart, as it may be missing or be there for several texts.

    The bits are cut into ``max_bits + shared_blocks`` blocks. Fingerprints that are near enough agree
    in some ``shared_blocks`` of them, so each distinct fingerprint goes to a group for each choice of
    these, and a trie joins every group with itself. A group returns a tree of links, not its pairs.
    """
    spark = df.sparkSession
    docs = checkpointed(fingerprints(df, shingle))
    distinct = docs.groupBy("fingerprint").agg(F.min(F.struct("doc", "digest")).alias("first"))
    cuts = np.linspace(0, BITS, max_bits + shared_blocks + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(blocks, shared_blocks)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks)))
    groups = distinct.select("fingerprint", keys.alias("choice", "part")).groupBy("choice", "part").agg(
        F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")

    def join(batches):
        for batch in batches:
            members = batch.column("members")
            for k in range(0, len(members), 1000):
                part = members.slice(k, 1000)
                a, b = trie_self_join([np.array(m.values) for m in part], max_bits)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    edges = checkpointed(groups.mapInArrow(join, "a long, b long").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    scratch = new_path(spark, work_path(spark, "near-duplicates", uuid.uuid4().hex))
    try:
        labels = checkpointed(connected_components(spark, nodes, edges, scratch))
    finally:
        remove_own_path(spark, scratch)
    firsts = labels.join(distinct.withColumnRenamed("fingerprint", "node"), "node")
    least = firsts.groupBy("label").agg(F.min("first").alias("least"))
    linked = labels.join(least, "label").select(F.col("node").alias("fingerprint"), "least")
    found = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("first"))
    return docs.join(found, "fingerprint")


def near_duplicates(df: DataFrame, **options) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` differing bits at most.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the least ``doc_id`` that can be
    reached (rows without one come first and make it null). Repeated rows are in the same group.
    ``options`` are those of ``linked_documents``.
    """
    id_or_null = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return linked_documents(df, **options).select(
        id_or_null("doc").alias("doc_id"), "fingerprint", id_or_null("first.doc").alias("component_id"))


def drop_near_duplicates(df: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group, the one with the least ``doc_id``, with all its columns.

    Documents without an id come first; among those of the same id the digest of the text decides.
    """
    kept = linked_documents(df, **options).where("doc = first.doc AND digest = first.digest").select(
        F.col("doc").alias("_doc"), F.col("digest").alias("_digest")).distinct()
    own = df.select(F.struct("*").alias("_row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_doc"),
                    text_digest().alias("_digest"))
    return own.join(kept, ["_doc", "_digest"]).groupBy("_doc", "_digest").agg(F.first("_row").alias("_row")).select("_row.*")
