"""Likelihoods against direct sums over small invented texts."""

import math
import random
from collections import Counter

from itertools import product

import numpy as np
import pytest

from roadlens.llm import language_model
from roadlens.llm.language_model import END, STATES, HiddenMarkovModel, _squeeze, expected_counts, log_odds, score_texts


def tokens(text):
    return [w for w in (text or "").encode().lower().split()] + [None]


def test_scores(spark):
    r = random.Random(1)
    tongues = [[f"{a}{r.randrange(400)}{b}" for _ in range(300)] for a, b in (("th", "ed"), ("ñu", "ión"), ("q", "x"))]
    rows = [(i, " ".join(r.choice(tongues[i % 3]) for _ in range(r.choice([1, 5, 80, 400])))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "Never SEEN words"), (None, "no id"), (7, "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {x.doc_id: x for x in score_texts(df.where("coalesce(text, '') <> 'again'"), "doc_id % 5 <> 1").collect()}
    counts = Counter(w for d, t in rows if d is not None and d % 5 != 1 and t != "again" for w in tokens(t))
    n, weight = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for d, t in rows:
        if t == "again":
            continue
        own = tokens(t)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(got[d].base_score, sum(math.log10((counts[w] + 0.5) / weight) for w in own), rel_tol=1e-9)
    held = [x for d, x in got.items() if d is not None and d % 5 == 1]
    assert sum(x.score for x in held) > sum(x.base_score for x in held) + 0.2 * sum(x.n_tokens for x in held)
    alone = score_texts(df, "false").collect()
    assert len(alone) == len(rows) and all(x.score == x.base_score and x.n_known == 0 for x in alone)
    assert score_texts(df.where("false"), "true").collect() == []


@pytest.fixture
def block():
    """Made-up odds, a block of three documents, and the classes that each of them holds."""
    r = np.random.default_rng(2)
    odds = lambda *shape: (x := r.random(shape)) / x.sum(axis=-1, keepdims=True)
    ids = np.sort(r.integers(0, 1 << 62, 9).astype(np.uint64))
    own = ids[[1, 4]]  # these two words are classes of their own
    model = HiddenMarkovModel(odds(STATES), odds(STATES, STATES), r.random((END + 3, STATES)), own)
    words, sizes = np.array([3, 1, 4, 8, 2, 2], np.int32), np.array([4, 0, 2], np.int32)
    kinds = (ids >> np.uint64(64 - 12)).astype(int)
    kinds[[1, 4]] = END + 1, END + 2
    kinds = kinds[words].tolist()
    row = {"ids": ids.tobytes(), "words": _squeeze(words), "sizes": _squeeze(sizes)}
    return model, row, ([*kinds[:4], END], [END], [*kinds[4:], END])


def paths(model, kinds):
    """Every path of states through a document, with its odds."""
    for path in product(range(STATES), repeat=len(kinds)):
        p = model.start[path[0]] * model.emit[kinds[0], path[0]]
        for a, b, k in zip(path, path[1:], kinds[1:]):
            p *= model.move[a, b] * model.emit[k, b]
        yield path, p


def test_forward_recursion_sums_over_all_paths(block):
    model, row, docs = block
    for value, kinds in zip(log_odds(model, row), docs):
        assert math.isclose(value, math.log10(sum(p for _, p in paths(model, kinds))), rel_tol=1e-9)


@pytest.mark.parametrize("stretch", [1, 2, 3, 128])
def test_expected_counts_are_those_of_whole_documents(block, monkeypatch, stretch):
    monkeypatch.setattr(language_model, "STRETCH", stretch)
    model, row, docs = block
    starts, moves, emissions = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, len(model.emit)))
    for kinds in docs:
        total = sum(p for _, p in paths(model, kinds))
        for path, p in paths(model, kinds):
            starts[path[0]] += p / total
            np.add.at(moves, (path[:-1], path[1:]), p / total)
            np.add.at(emissions, (path, kinds), p / total)
    assert np.allclose(expected_counts(model, row), np.concatenate([starts, moves.ravel(), emissions.ravel()]))
