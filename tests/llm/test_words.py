"""Source divergence, spelling variants and vocabulary pieces against brute force on small invented rows."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadlens.llm.divergence import source_divergence
from roadlens.llm.pieces import VOCABULARY, PieceTokenizer, encode_texts
from roadlens.llm.spelling import spelling_variants

DOCS = "doc_id long, text string, lang string, source string"


def invented(n: int, seed: int = 3) -> list[tuple]:
    """Invented documents of a few languages and sources, with nulls, repeated rows and odd characters."""
    r = random.Random(seed)
    words = ["Sea", "ñandú", "tide's", "a1b", "Été", "漢字", "x", "wave", "WAVE", "\xa0", "rock\x85", "c3po"] + [
        "".join(r.choice("abc") for _ in range(r.randrange(1, 5))) for _ in range(30)]
    rows = [(i, " ".join(r.choice(words[i % 3:]) for _ in range(r.choice([0, 1, 9, 60]))),
             r.choice(["en", "de", None]), r.choice(["s1", "s2", "s10", "ß", None])) for i in range(n)]
    return rows + rows[:5] + [(None, None, "en", "s1"), (900, "", "xx", "only"), (901, "rare", "xx", None), (902, None, "", "")]


def divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        total = sum((c for (k, _), c in counts.items() if k == lang), Counter())

        def share(c, t):
            return 1 + 1_000_000_000 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept))

        for source in [s for k, s in counts if k == lang]:
            own = counts[lang, source]
            parts = {"pair": [(-sum(abs(share(own, t) - share(counts[lang, o], t)) for t in kept), o.encode(), o)
                              for k, o in counts if k == lang and o != source],
                     "term": [(share(total, t) - share(own, t), t.encode(), t) for t in kept
                              if own[t] and share(own, t) > share(total, t)]}
            for part, items in parts.items():
                for rank, (less, _, item) in enumerate(sorted(items)[:None if part == "pair" else top], 1):
                    out.add((lang, source, part, item, -less, rank))
    return out


@pytest.mark.parametrize("block_places", [500_000, 7])
def test_divergence_equals_brute_force(spark, monkeypatch, block_places):
    monkeypatch.setattr("roadlens.llm.divergence.BLOCK_PLACES", block_places)
    rows = invented(150)
    df = spark.createDataFrame(rows, DOCS).withColumn("term", F.lit(1)).withColumn("value", F.lit("x")).repartition(3)
    got = [tuple(r) for r in source_divergence(df, min_docs=6, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == divergence(rows, 6, 4)
    assert any(r[2] == "pair" and r[0] == "xx" and r[4] == 0 for r in got)  # no kept terms


def test_divergence_of_nothing(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def variants(counts: dict[str, int], ratio: int) -> set[tuple]:
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, rows = {}, []
    for w, n in counts.items():
        close = sorted((-m, v) for v, m in counts.items() if near(v, w))
        form = close[0][1] if close and -close[0][0] >= ratio * n else None
        forms[w] = form
        rows.append((w, form, n, len(close)))
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {(w, f, root(w), n, k, counts.get(f)) for w, f, n, k in rows}


@pytest.mark.parametrize("partitions", ["1", "5", "40"])
def test_variants_equal_brute_force(spark, partitions):
    r = random.Random(int(partitions))
    words = {"".join(r.choice("abà") for _ in range(r.randrange(3, 8))) for _ in range(150)}
    counts = {w: r.choice([2, 2, 3, 5, 11, 30, 150]) for w in words} | {"é" * 3000: 2, "é" * 2999: 9, "zzz": 1}
    texts = [w if r.random() < .5 else w.upper().replace("À", "à").replace("É", "é") for w, n in counts.items() for _ in range(n)]
    r.shuffle(texts)
    docs = [(i, r.choice([" ", "1", "—", "\xa0"]).join(texts[i::40]), "en", None) for i in range(40)]
    df = spark.createDataFrame(docs + [(None, None, None, None), (41, "", "", "")], DOCS).withColumn("word", F.lit(0))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(x) for x in spelling_variants(df, min_letters=3, min_count=2, ratio=3).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = variants({w: n for w, n in counts.items() if n >= 2}, 3)
    assert len(got) == len(expected) and set(got) == expected
    assert any(x[1] != x[2] and x[1] for x in got)  # a form that is itself a variant


def test_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def test_pieces_equal_the_librarys(spark):
    r = random.Random(2)
    chars = "aaeetn  s▁.\n\t\x00'9é漢🙂̀ "
    docs = [(i, "".join(r.choice(chars) for _ in range(r.choice([1, 5, 80]))), "en", None) for i in range(200)]
    docs += [(300, None, None, None), (301, "", "", ""), (302, " ", "", ""), (303, "ab" * 20_000, "", ""),
             (303, "Hello   world,  the <s> sea</s> <0x0A>▁▁x ", "", ""), (None, "no id", "", "")]
    df = spark.createDataFrame(docs, DOCS).withColumn("ids", F.lit(5)).repartition(3)
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    got = sorted((tuple(x) for x in encode_texts(df).collect()), key=repr)
    encoded = [(d, library.encode(t or "")) for d, t, *_ in docs]
    assert got == sorted(((d, len(ids), ids, library.decode(ids)) for d, ids in encoded), key=repr)
    assert encode_texts(df.limit(0)).count() == 0


def test_pieces_of_stray_bytes(spark):
    df = spark.sql("SELECT 1L AS doc_id, CAST(X'636166E9' AS STRING) AS text")  # a Latin-1 é, made up for the test
    assert encode_texts(df).first()["decoded"] == "caf�"


def test_merging_prefers_the_best_score_then_the_leftmost():
    tokenizer = PieceTokenizer.__new__(PieceTokenizer)
    tokenizer.scores = {"ab": -2.0, "bc": -1.0, "aa": -3.0, "bca": -4.0}
    assert tokenizer.merged("abc") == ["a", "bc"]
    assert tokenizer.merged("aaa") == ["aa", "a"]
    assert tokenizer.merged("abca") == ["a", "bca"]
