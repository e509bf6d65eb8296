"""The other text operators against brute force on small invented rows."""

import math
import os
import random
import re
import tracemalloc
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.blocks import Words, mapped
from roadlens.llm.contamination import drop_contaminated, find_test_items
from roadlens.llm.licenses import find_licenses
from roadlens.llm.packing import VOCABULARY, fill, pack_documents
from roadlens.llm.sharding import assign_shards, schedule
from roadlens.llm.simhash import drop_near_duplicates, near_duplicates, text_fingerprints
from roadlens.llm.topk import nearest_vectors
from roadlens.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, score_toxicity

DOCS = "doc_id long, text string"


def made_up(n: int, seed: int = 5) -> list[tuple]:
    """Invented texts, some null, empty, repeated or with odd characters."""
    r = random.Random(seed)
    words = ["Tide", "sea,", "BE", "a", "ñu", "1st", "İx", "café", "<|endoftext|>", "<|EndOfText|>", "don't", "x y", "漢字", "🙂!"]
    rows = [(i, r.choice([" ", "\n", "  "]).join(r.choice(words) + str(r.randrange(40)) for _ in range(r.choice([0, 1, 3, 30, 300]))))
            for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, rows[5][1]), (n + 3, rows[5][1])]


def test_contamination(spark):
    r = random.Random(1)
    words = [f"w{i}" for i in range(50)]
    items = [(f"i{k}", " ".join(r.choice(words) for _ in range(n))) for k, n in enumerate([40, 13, 5, 1, 0, 20])]
    items += [(None, "nameless item"), ("i9", None), ("i2", items[2][1])]
    docs = [(i, " ".join(r.choice(words) for _ in range(200))) for i in range(8)]
    docs += [(20, "-- " + items[0][1].upper() + "! " + docs[0][1]), (21, items[1][1]), (22, items[2][1].replace(" ", "\n, ") + docs[1][1]),
             (23, None), (24, ""), (25, "a NAMELESS, item"), (26, items[0][1][:-40] + " x" * 600)]
    df = spark.createDataFrame(docs, DOCS).withColumn("items", F.lit(7)).repartition(3)
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for options in ({}, {"part_bytes": 100}):
        got = {x.doc_id: x for x in find_test_items(df, bench, **options).collect()}
        for d, t in docs:
            w, hit, found = split(t), set(), set()
            for name, item in items:
                v = split(item)
                size = min(13, len(v))
                for i in range(len(v) - size + 1 if v else 0):
                    for j in range(len(w) - size + 1):
                        if w[j:j + size] == v[i:i + size]:
                            hit |= set(range(j, j + size))
                            found.add(name)
            assert (got[d].n_words, got[d].n_hit, got[d]["items"]) == (len(w), len(hit), sorted(found - {None}))
            assert got[d].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
            assert split(got[d].clean_text) == [x for i, x in enumerate(w) if i not in hit]
    kept = drop_contaminated(df, bench)
    assert kept.columns == df.columns and kept.count() == sum(not x.contaminated for x in got.values())
    assert find_test_items(df.where("false"), bench).count() == 0
    assert {x.n_hit for x in find_test_items(df, bench.where("false")).collect()} == {0}


def test_licenses(spark):
    rows = [(1, "Released UNDER the MIT license. Under the mit-license!"), (2, "cc by nc cc by nc"), (3, "underthe mit license"),
            (4, "so it is under the mit licence now"), (5, None), (6, ""), (7, "Apache License, Version 2.0"), (8, "nothing " * 500),
            (9, "under the"), (10, "mit license"), (11, "gnu general pubic license")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, DOCS).repartition(1)).collect()}
    assert (got[1].n_words, got[1].n_exact, got[1].first_word, got[1].last_word) == (9, 2, 1, 5)
    assert (got[2].n_exact, got[2].last_word, got[2].exact_labels) == (2, 3, ["cc-by-nc"])
    assert got[3].exact_labels == [] and got[3].labels == ["mit"]
    assert [tuple(s) for s in got[4].notices] == [("mit", 3, 7, 1)] and got[4].n_exact == 0 and 0.9 < got[4].score < 1
    assert [got[i].labels for i in (5, 6, 7, 8, 9, 10, 11)] == [[], [], ["apache-2"], [], [], [], ["gpl"]]
    assert got[5].n_words == 0 and got[5].score == 0 and got[5].first_word is None


def test_toxicity(spark):
    r = random.Random(3)
    plain = lambda n: [r.choice("abcdefgh") + r.choice("aeiou") + r.choice("klmnp") + str(r.randrange(9)) for _ in range(n)]
    rows = []
    for i in range(600):  # invented insults mark the toxic ones
        text, toxic = plain(r.randrange(20, 60)), i % 5 == 0
        if toxic:
            text[3:3] = r.sample(["blorgus", "snarfeln", "snarfig", "vexo"], 2)
        rows.append((i, " ".join(text), int(toxic)))
    df = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = fit_toxicity(df.where("doc_id < 400"), "toxic")
    held = score_toxicity(df.where("doc_id >= 400"), model).collect()
    assert all((x.score >= 0.5) == bool(x.toxic) for x in held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "BL0RGUS snаrfig"), (4, "a blorgus can"), (5, "unblorgus")], DOCS)
    model.exceptions = ("blorgus can",)
    got = {x.doc_id: x for x in score_toxicity(odd, model).collect()}
    assert got[3].score > 0.5 > max(got[i].score for i in (1, 2, 4, 5)) and got[4].matches == []
    flat = fit_toxicity(df.where("toxic = 0"), "toxic")
    assert flat.lexicon == {} and score_toxicity(odd, flat).first().score < 0.01
    assert isinstance(fit_toxicity(df.where("false"), "toxic"), ToxicityModel)


def test_harmless_uses_of_toxic_words_are_learned(spark):
    r = random.Random(8)
    rows = []
    for i in range(900):  # an invented insult, which is harmless before one noun
        text = [r.choice("bcdfg") + r.choice("aeiou") + r.choice("klmnp") + str(r.randrange(9)) for _ in range(30)]
        kind = i % 6
        if kind < 3:
            text[9:9] = [["blorgus"], ["snarfeln", "blorgus"], ["blorgus", "soup"]][kind]
        rows.append((i, " ".join(text), int(kind < 2)))
    df = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = fit_toxicity(df.where("doc_id < 600"), "toxic", exceptions=())
    assert model.exceptions == ("blorgus soup",)
    assert all((x.score >= 0.5) == bool(x.toxic) for x in score_toxicity(df.where("doc_id >= 600"), model).collect())


def test_blocks_without_results_among_others(spark):
    df = spark.createDataFrame([(1, ""), (2, "word"), (3, "")], DOCS).coalesce(1)

    def words(docs, texts):
        found = [w.decode() for t in texts for w in t.split()]
        yield {"word": found, "n": [1] * len(found)}

    assert mapped(df, words, "word string, n long", size=1).collect() == [("word", 1)]


def test_labelled_sample(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (None, "c"), (5, "d"), (2**63 - 1, "e"), (6, "f")], DOCS)
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (3, 1), (4, 0), (None, 1), (5, None), (2**63 - 1, 1), (9, 1)], "doc_id long, toxic int")
    got = sorted((x.doc_id, x.text or "", x.toxic) for x in labelled_sample(docs, labels).collect())
    assert got == [(1, "a", 1), (3, "b", 0), (3, "b", 1), (4, "", 0), (2**63 - 1, "e", 1)]
    assert labelled_sample(docs, labels, 2).count() == 2


def test_matches_equal_a_search_for_each_entry(spark):
    r = random.Random(4)
    model = ToxicityModel({"vex": 1.0, "vexo": 2.0, "vex*": 0.5, "blor*": 1.5, "a": 0.1}, (0.0, 1.0, -1.0), ("vexo tin", "old blor"))
    rows = [(i, "".join(r.choice(["vex", "vexo", "blor", "BLOR", "old", "tin", "a", " ", " ", ".", "\n", "é"]) for _ in range(r.randrange(60))))
            for i in range(300)]
    for x in score_toxicity(spark.createDataFrame(rows, DOCS), model).collect():
        text = x.text.lower()
        safe = [m.span(1) for p in model.exceptions for m in re.finditer(rf"(?<![^\W_])(?=({p})(?![^\W_]))", text)]
        found = [(entry, weight) for entry, weight in model.lexicon.items()
                 for m in re.finditer(rf"(?<![^\W_]){entry.rstrip('*')}" + ("" if entry.endswith("*") else r"(?![^\W_])"), text)
                 if not any(a <= m.start() and m.end() <= b for a, b in safe)]
        assert x.matches == sorted({e for e, _ in found})
        z = math.log1p(sum(w for _, w in found)) - math.log1p(len(text) / 100)
        assert x.score == pytest.approx(1 / (1 + math.exp(-z)))


def test_shards(spark):
    rows = made_up(300)
    for cell_rows in (500_000, 40):
        got = assign_shards(spark.createDataFrame(rows, DOCS), 7, cell_rows).collect()
        assert sorted(r.doc_id for r in got) == sorted(d for d, _ in rows)
        texts = dict(rows)
        shard_of: dict = {}
        for r in got:
            t = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(t) + 8, zlib.crc32(t))
            assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard
        loads = [sum(r.size for r in got if r.shard == s) for s in range(7)]
        assert max(loads) < 1.1 * min(loads)
        for s in range(7):
            assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert assign_shards(spark.createDataFrame([], DOCS)).collect() == []
    assert schedule([5, 4, 3, 3, 3], 2) == [0, 1, 1, 0, 1]


def test_filling_is_exact_where_it_can_be():
    r = random.Random(2)
    for _ in range(20):
        counts = {r.randrange(1, 100): r.randrange(1, 30) for _ in range(15)}
        used = dict.fromkeys(counts, 0)
        patterns = fill(counts, 100)
        for pattern, times in patterns:
            assert sum(k * n for k, n in pattern.items()) <= 100 and times > 0
            for k, n in pattern.items():
                used[k] += n * times
        assert used == counts
    assert fill({60: 2, 30: 2, 10: 2, 50: 1}, 100) == [({60: 1, 30: 1, 10: 1}, 2), ({50: 1}, 1)]


def test_packing(spark):
    rows = made_up(200) + [(7, "twice"), (7, "twice"), (None, "no id")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    whole = Tokenizer.from_file(path)
    expected = {d: whole.encode(t or "", add_special_tokens=False).ids + [1] for d, t in rows}
    expected_total = sum(len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    got = pack_documents(spark.createDataFrame(rows, DOCS).repartition(4), length=256).collect()
    assert sum(p.length for p in got) == expected_total
    sequences: dict = {}
    for p in got:
        ids = [int.from_bytes(p.ids[i:i + 4], "little") for i in range(0, len(p.ids), 4)]
        if p.doc_id != 7:
            assert ids == expected[p.doc_id][p.start:p.start + p.length] and p.doc_tokens == len(expected[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) * 256 < 1.03 * expected_total
    assert pack_documents(spark.createDataFrame([], DOCS)).collect() == []


def sketch(text: str) -> int:
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates(spark):
    r = random.Random(8)
    rows = made_up(80)
    for i in range(150):  # near copies of one long text, and chains of them
        words = [f"base{k}" for k in range(300)]
        for _ in range(r.randrange(4)):
            words[r.randrange(300)] = "new"
        rows.append((1000 + i, " ".join(words)))
    prints = {d: sketch(t) for d, t in rows}
    group = {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    df = spark.createDataFrame(rows, DOCS).repartition(4)
    got = {x.doc_id: x for x in near_duplicates(df).collect()}
    assert len(got) == len(rows)
    assert {d: x.fingerprint % (1 << 64) for d, x in got.items()} == prints
    assert {d: x.component_id for d, x in got.items()} == group
    assert sorted(x.doc_id for x in drop_near_duplicates(df).collect()) == sorted(set(group.values()))
    odd = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (4, "else")], DOCS)
    assert sorted((x.doc_id or 0) for x in drop_near_duplicates(odd).collect()) == [0, 4]
    assert near_duplicates(df.where("false")).collect() == []


def test_fingerprints_take_little_more_memory_than_the_words():
    rng = random.Random(3)
    text = " ".join(rng.choice("abcdefgh") for _ in range(300_000))  # made up for the test

    def most_memory(f) -> int:
        tracemalloc.start()
        f()
        try:
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert most_memory(lambda: text_fingerprints([text.encode()])) < 2 * most_memory(lambda: Words([text.encode()]))
    assert text_fingerprints([b"", text.encode(), b"a b"]).view("uint64").tolist() == [sketch(t) for t in ("", text, "a b")]


def test_near_duplicates_without_an_id_or_with_a_shared_one(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in ("sand", "reef", "gull", "foam", "kelp")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (5, texts[1]), (6, texts[3]), (6, texts[4]),
            (7, texts[4]), (8, None), (9, "")]
    df = spark.createDataFrame(rows, DOCS).repartition(3)
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(df).collect()]
    assert sorted(kept, key=str) == sorted([*((None, t) for t in texts[:3]), (6, texts[3]), (6, texts[4]), (8, None)], key=str)


@pytest.mark.parametrize("scale,block", [(256, 4096), (256, 3), (10**9, 4096)])
def test_nearest_vectors(spark, scale, block):
    import math

    r = random.Random(4)
    rows = [(i, [r.choice([-1.0, 0.5, 0.25, r.random()]) for _ in range(6)]) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(30)]
    odd = [(300, None), (350, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (301, [float("nan")] * 6), (400, [float("inf")] * 6), (None, [1.0] * 6), (302, []),
           (450, [1.0, 2.0]), (303, [0.3, 0.4])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows + odd[-2:]]
    expected = []
    for i, q in whole:
        if i % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i and len(v) == len(q))[:5]
            expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    got = nearest_vectors(df, "vec_id % 50 = 0", scale=scale, query_block=block)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert nearest_vectors(df.where("false"), "true").collect() == []
