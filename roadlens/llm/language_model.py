"""Log-likelihood of documents under a hidden Markov model of words.

Latent states follow each other by learned odds, and each has its own odds for
every frequent word and for classes of the other words (by their first and last
letters, so that unknown words have a class too). Within its class a word keeps its share of all training words:

    P(word | state) = P(class | state) * P(word) / P(class)

So a text's likelihood is that of its words alone, times what the states make
of its classes. Baum-Welch trains the states on counts that Spark adds up over
all partitions; the scaled forward recursion then gives the exact likelihood.

Documents are read once, into stored blocks that number their words. Word
counts of the whole corpus are added up by ranges of word ids, and each block
gets back the totals of its own words; nothing of the vocabulary's size reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import NO_ID, Words, checkpointed, mapped, mixed, total_bytes

STATES = 6
CLASS_BITS = 12
#: The class of what follows a document's last word.
END = 1 << CLASS_BITS
#: A word is a class of its own from this many training tokens on, if it is also at least one in so many of
#: them all. So there are never more than ``OWN_SHARE`` such words.
OWN_TOKENS = 100
OWN_SHARE = 1 << 14
ROUNDS = 4
#: Tokens that training takes one after another; the stretches of a document run side by side.
STRETCH = 128
#: Text whose distinct words one task counts, on average.
PART_BYTES = 16 << 20
ENCODED = "block long, docs binary, sizes binary, words binary, ids binary"


@dataclass
class HiddenMarkovModel:
    """``start`` and ``move``: odds of states; ``emit``: a state's odds for a class, over the class's share.

    ``own``: sorted ids of the words that are classes of their own, which come after all others.
    """

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # by class and state
    own: np.ndarray


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _expand(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def encode(docs: np.ndarray, texts: list[bytes]):
    """A block of documents: words as numbers of the block's sorted distinct word ids.

    The highest bits of a word's id are its class.
    """
    words = Words([b" ".join(t.lower().split()) for t in texts])
    first = words.bytes[words.starts].astype(np.uint64)
    shape = first << np.uint64(24) | words.bytes[np.minimum(words.starts + 1, words.ends - 1)].astype(np.uint64) << np.uint64(16)
    shape |= words.bytes[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << np.uint64(8)
    shape |= words.bytes[words.ends - 1]
    rest = np.uint64(64 - CLASS_BITS)
    ids, numbers = np.unique(mixed(shape) >> rest << rest | words.hashes >> np.uint64(CLASS_BITS), return_inverse=True)
    encode.blocks = getattr(encode, "blocks", 0) + 1
    block = TaskContext.get().taskAttemptId() << 24 | encode.blocks & 0xFFFFFF
    yield {"block": [block], "docs": [docs.tobytes()], "sizes": [_squeeze(words.counts.astype(np.int32))],
           "words": [_squeeze(numbers.astype(np.int32))], "ids": [ids.tobytes()]}


def word_totals(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, part, totals, shares): training counts of each block's words, in the order of their ids.

    One row of each part, without a block, has the classes' sums instead, and the part's frequent words.
    """
    def deal(batches):
        for batch in batches:
            for r in batch.to_pylist():
                ids = np.frombuffer(r["ids"], np.uint64)
                counts = np.bincount(_expand(r["words"], np.int32), minlength=len(ids)) * r["learn"]
                part = ((ids >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(ids) else [0]
                for a, b in zip(edges[:-1], edges[1:]):
                    yield pa.RecordBatch.from_pydict({
                        "block": [r["block"]], "part": [int(part[a])], "ids": [ids[a:b].tobytes()],
                        "counts": [_squeeze(counts[a:b].astype(np.int32))]})

    def total(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in table["ids"].to_pylist()]
        counts = np.concatenate([_expand(x, np.int32) for x in table["counts"].to_pylist()])
        ids, back = np.unique(np.concatenate(own), return_inverse=True)
        sums = np.bincount(back, counts).astype(np.int64)
        ends = np.cumsum([len(x) for x in own])
        totals = [_squeeze(x) for x in np.split(sums[back], ends[:-1])]
        known = sums > 0
        kinds = (ids[known] >> np.uint64(64 - CLASS_BITS)).astype(np.int64)
        shares = np.stack([np.bincount(kinds, minlength=END), np.bincount(kinds, sums[known], END)])
        part, none = table["part"][0].as_py(), [None] * len(own)
        often = sums >= max(OWN_TOKENS, sums.sum() / OWN_SHARE)
        return pa.table({"block": [*table["block"].to_pylist(), None], "part": [part] * (len(own) + 1),
                         "totals": [*totals, None], "shares": [*none, _squeeze(shares.astype(float))],
                         "often": [*none, np.stack([ids[often].view(np.int64), sums[often]]).tobytes()]})

    return blocks.mapInArrow(deal, "block long, part long, ids binary, counts binary").groupBy("part").applyInArrow(
        total, "block long, part long, totals binary, shares binary, often binary")


def class_sums(totals: DataFrame) -> np.ndarray:
    """By class: its distinct words and its tokens in training."""
    def add(batches):
        found = np.zeros((2, END))
        for batch in batches:
            for x in batch.column("shares").to_pylist():
                found += _expand(x, float).reshape(2, END)
        used = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_pydict({"kind": used, "words": found[0][used], "tokens": found[1][used]})

    out = np.zeros((2, END))
    for r in totals.where("block IS NULL").select("shares").mapInArrow(
            add, "kind long, words double, tokens double").groupBy("kind").agg(F.sum("words"), F.sum("tokens")).collect():
        out[:, r[0]] = r[1:]
    return out


def frequent_words(totals: DataFrame, tokens: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids of the words that are classes of their own, with their training tokens."""
    def list_words(batches):
        for batch in batches:
            for x in batch.column("often").to_pylist():
                ids, n = np.frombuffer(x, np.int64).reshape(2, -1)
                yield pa.RecordBatch.from_pydict({"id": ids, "n": n})

    found = totals.where("block IS NULL").select("often").mapInArrow(list_words, "id long, n long").where(
        F.col("n") >= tokens / OWN_SHARE).collect()
    ids = np.array([r["id"] for r in found], np.int64).view(np.uint64)
    order = np.argsort(ids)
    return ids[order], np.array([r["n"] for r in found], float)[order]


def _kinds(row: dict, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of the tokens of a block, each document's first token, and how many it has with its end."""
    ids, words = np.frombuffer(row["ids"], np.uint64), _expand(row["words"], np.int32)
    sizes = _expand(row["sizes"], np.int32).astype(np.int64)
    kinds = (ids >> np.uint64(64 - CLASS_BITS)).astype(np.int64)
    if len(own):
        place = np.minimum(np.searchsorted(own, ids), len(own) - 1)
        kinds = np.where(own[place] == ids, END + 1 + place, kinds)
    return np.insert(kinds[words], np.cumsum(sizes), END), np.cumsum(sizes + 1) - sizes - 1, sizes + 1


def _across_cuts(model: HiddenMarkovModel, emit: np.ndarray, inner: np.ndarray, cut: np.ndarray):
    """For each stretch, the odds of the state before it and what the text after it makes of its last state.

    ``inner`` numbers a document's stretches, and ``cut`` tells which are of a document with several.
    The product of a stretch's steps takes any odds from one end of it to the other.
    """
    before, after = np.zeros((len(inner), STATES)), np.ones((len(inner), STATES))
    cut = np.flatnonzero(cut)
    if not len(cut):
        return before, after
    number = inner[cut]
    through = np.where(number[:, None, None] == 0, np.eye(STATES), model.move) * emit[0][cut][:, None]
    for t in range(1, len(emit)):
        through = (through.reshape(-1, STATES) @ model.move).reshape(through.shape) * emit[t][cut][:, None]
        if t % 16 == 0:
            through /= through.sum(axis=(1, 2), keepdims=True)
    through /= through.sum(axis=(1, 2), keepdims=True)
    turns = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])
    reached = np.tile(model.start, (len(cut), 1))
    for turn, at in enumerate(turns):
        if turn:
            before[cut[at]] = reached[at - 1]
            reached[at] = reached[at - 1]
        ahead = np.einsum("ns,nst->nt", reached[at], through[at])
        reached[at] = ahead / ahead.sum(axis=1, keepdims=True)
    for at in turns[:0:-1]:
        back = np.einsum("nst,nt->ns", through[at], after[cut[at]])
        after[cut[at] - 1] = back / back.sum(axis=1, keepdims=True)
    return before, after


def expected_counts(model: HiddenMarkovModel, row: dict) -> np.ndarray:
    """Baum-Welch: expected starts, moves and emissions of a block's whole documents."""
    classes = len(model.emit)
    kinds, firsts, sizes = _kinds(row, model.own)
    pieces = -(-sizes // STRETCH)
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(firsts, pieces) + inner * STRETCH
    length = np.minimum(STRETCH, np.repeat(firsts + sizes, pieces) - begin)
    steps = np.arange(length.max())
    real = steps[:, None] < length
    # After its end a stretch emits what every state is as likely to emit, which changes nothing.
    kinds = np.where(real, kinds[np.minimum(begin + steps[:, None], len(kinds) - 1)], classes)
    emit = np.vstack([model.emit, np.ones(STATES)])[kinds]
    before, after = _across_cuts(model, emit, inner, np.repeat(pieces > 1, pieces))
    ahead, scale = np.empty_like(emit), np.empty(kinds.shape)
    now = np.where(inner[:, None] == 0, model.start, before @ model.move) * emit[0]
    for t in steps:
        if t:
            now = (ahead[t - 1] @ model.move) * emit[t]
        scale[t] = now.sum(axis=1)
        ahead[t] = now / scale[t][:, None]
    back, moves = after / (ahead[-1] * after).sum(axis=1, keepdims=True), np.zeros((STATES, STATES))
    for t in steps[::-1]:
        later = emit[t] * back / scale[t][:, None]
        ahead[t] *= back
        moves += ((ahead[t - 1] * real[t][:, None]) if t else before).T @ later
        back = later @ model.move.T
    starts = ahead[0][inner == 0].sum(axis=0)
    weights = [np.bincount(kinds.ravel(), ahead[:, :, s].ravel(), classes + 1)[:classes] for s in range(STATES)]
    return np.concatenate([starts, (moves * model.move).ravel(), np.concatenate(weights)])


def train(blocks: DataFrame, share: np.ndarray, own: np.ndarray, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Fit the states by Baum-Welch on all blocks. ``share``: P(class) by class; ``own``: words with their own."""
    classes = len(share)
    noise = np.random.default_rng(1).uniform(0.5, 1.5, (classes, STATES))
    smooth = share / share.sum()
    model = HiddenMarkovModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
                              smooth[:, None] * noise / (smooth @ noise) / share[:, None], own)
    for _ in range(rounds):
        shared = blocks.sparkSession.sparkContext.broadcast(model)

        def count(batches):
            found = None
            for batch in batches:
                for row in batch.to_pylist():
                    own = expected_counts(shared.value, row)
                    found = own if found is None else found + own
            if found is not None:
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict({"cell": used, "n": found[used]})

        sums = np.zeros(STATES * (1 + STATES + classes))
        for cell, n in blocks.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
            sums[cell] = n
        shared.unpersist()
        start, move, emit = np.split(sums, [STATES, STATES * (1 + STATES)])
        move, emit = move.reshape(STATES, STATES) + 0.1, emit.reshape(STATES, classes).T + smooth[:, None]
        model = HiddenMarkovModel((start + 0.1) / (start + 0.1).sum(), move / move.sum(axis=1, keepdims=True),
                                  emit / emit.sum(axis=0) / share[:, None], own)
    return model


def log_odds(model: HiddenMarkovModel, row: dict) -> np.ndarray:
    """Exact log10 likelihood of each document's classes over that of its words alone.

    All documents of a block take the scaled forward recursion together, the longest first.
    """
    kinds, firsts, sizes = _kinds(row, model.own)
    order = np.argsort(-sizes, kind="stable")
    firsts, ends = firsts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max()))
    out = np.zeros(len(sizes))
    now = np.tile(model.start, (len(sizes), 1))
    for t, active in enumerate(ends):
        now = now[:active] @ model.move if t else now
        now = now * model.emit[kinds[firsts[:active] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        out[:active] += np.log10(scale)
    return out[np.argsort(order)]


def score_texts(df: DataFrame, learn: str, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every document, learned from those where the condition ``learn`` holds.

    Words are runs of anything but ASCII white space, without regard to the case of A-Z, and an end
    follows them. Returns ``doc_id``, ``n_tokens`` (with the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (words alone, with half a count added to each and for
    an unknown one) and ``score``. A null text is empty. Without training rows every token is
    unknown, and the score is the base score. Repeated rows are scored each.
    """
    condition = F.coalesce(F.expr(learn), F.lit(False))
    blocks = checkpointed(mapped(df.where(condition), encode, ENCODED).withColumn("learn", F.lit(1)).union(
        mapped(df.where(~condition), encode, ENCODED).withColumn("learn", F.lit(0))))
    training = blocks.where("learn = 1")
    totals = checkpointed(word_totals(blocks, math.ceil((total_bytes(df) + 1) / PART_BYTES)))
    words, tokens = class_sums(totals)
    ends = training.agg(F.sum(F.octet_length("docs") / 8)).first()[0] or 0
    n, distinct = int(tokens.sum() + ends), int(words.sum() + (ends > 0))
    weight = n + 0.5 * (distinct + 1)
    own, often = frequent_words(totals, tokens.sum())
    rest = tokens + 0.5 * words + 0.5 - np.bincount((own >> np.uint64(64 - CLASS_BITS)).astype(np.int64), often + 0.5, END)
    model = train(training, np.concatenate([rest, [ends + 0.5], often + 0.5]) / weight, own, rounds) if n else None
    shared = df.sparkSession.sparkContext.broadcast(model)
    by_block = totals.where("block IS NOT NULL").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("found"))

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = _expand(row["sizes"], np.int32)
                counts = np.concatenate([np.zeros(0, np.int64), *(_expand(x["totals"], np.int64) for x in row["found"] or ())])
                per_token = np.insert(counts[_expand(row["words"], np.int32)], np.cumsum(sizes), int(ends))
                firsts = np.cumsum(sizes + 1) - sizes - 1
                base = np.add.reduceat(np.log10((per_token + 0.5) / weight), firsts)
                more = log_odds(shared.value, row) if shared.value else 0
                docs = np.frombuffer(row["docs"], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs, mask=docs == NO_ID), "n_tokens": sizes.astype(np.int64) + 1,
                    "n_known": np.add.reduceat((per_token > 0).astype(np.int64), firsts),
                    "train_tokens": np.full(len(sizes), n), "base_score": base, "score": base + more})

    return blocks.join(by_block, "block", "left").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
