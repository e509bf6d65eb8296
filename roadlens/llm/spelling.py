"""Words of a corpus that look like misspellings of a far more frequent word.

The beginnings of all words are the nodes of one trie, their ends those of a second, reversed one, and each
node has a number. What is left of a word without one of its letters is then a pair of numbers: the node before
the letter and the node after it. Two words that share such a pair differ in that letter alone; a word whose own
two nodes around a gap are the pair lacks the letter. So one join of number pairs finds all neighbours exactly.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import checkpointed, mapped

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's form is at least this many times as frequent.
RATIO = 5
#: Distinct words of a block that are passed on at once.
WORD_BATCH = 100_000
#: Latin-1 letters (U+00C0 to U+00FF with the two signs among them) with A-Z in lower case; all else is a space.
LETTERS = bytes(b if b >= 0xC0 or b < 0x80 and chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
#: Bits of a number that count within a partition; the partition's own number stands above them.
LOCAL_BITS = 40


def letter_runs(text: str) -> list[bytes]:
    """The words of a text in Latin-1, where each letter is one byte."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def common(a: str, b: str) -> int:
    """How many letters two words share at their beginning."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def crossings(edges: list[tuple[int, str, str]]) -> dict[int, tuple[str, list[int], str, int]]:
    """Which nodes each partition of sorted words shares with its neighbours.

    ``edges`` has each partition's number, first and last word. Returns by partition the first word, the number of
    each node on its path that an earlier partition has too, the last word, and how many nodes of its path go on
    in the next partition. Such a node's number names the first partition that has it, and its depth.
    """
    out: dict[int, tuple[str, list[int], str, int]] = {}
    shared: list[int] = []
    for (part, first, last), (_, after, _) in zip(edges, [*edges[1:], (0, "", "")]):
        onward = common(last, after) if after else -1
        out[part] = (first, shared, last, onward)
        through = common(first, last)
        shared = [shared[d] if d < len(shared) and d <= through else -((part + 1) << LOCAL_BITS | d)
                  for d in range(onward + 1)]
    return out


def trie_paths(words: DataFrame, name: str, backwards: bool = False) -> DataFrame:
    """(word, ``name``_at, ``name``) of distinct words: its place in sorted order, and the number of the node of each
    of its beginnings, the empty one first; of its ends instead, if ``backwards``.

    Each task numbers the nodes of its own range of sorted words. Only the first and last word of every range,
    two for each partition, pass through the driver, to give nodes that span ranges one number.
    """
    spelled = F.reverse("word") if backwards else F.col("word")
    ranges = checkpointed(words.select(spelled.alias("w")).repartitionByRange("w").sortWithinPartitions("w")
                          .withColumn("part", F.spark_partition_id()))
    edges = ranges.groupBy("part").agg(F.min("w"), F.max("w")).collect()
    spanning = crossings(sorted(tuple(r) for r in edges))

    def number(batches):
        last, path, used, row = "", [], 0, 0
        for batch in batches:
            names, places, paths = [], [], []
            for word, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, arriving, final, onward = spanning[part]
                path = path[:common(last, word) + 1]
                early, late = min(common(word, first), len(arriving) - 1), min(common(word, final), onward)
                for depth in range(len(path), len(word) + 1):
                    if depth <= early:
                        path.append(arriving[depth])
                    elif depth <= late:
                        path.append(-((part + 1) << LOCAL_BITS | depth))
                    else:
                        path.append(part << LOCAL_BITS | used)
                        used += 1
                names.append(word[::-1] if backwards else word)
                places.append(part << LOCAL_BITS | row)
                paths.append(path[::-1] if backwards else path)
                last, row = word, row + 1
                if len(names) == 10_000 or sum(map(len, paths[-1:])) > 10_000:
                    yield _numbered(names, places, paths, name)
                    names, places, paths = [], [], []
            yield _numbered(names, places, paths, name)

    return ranges.mapInArrow(number, f"word string, {name}_at long, {name} array<long>")


def _numbered(names: list, places: list, paths: list, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(names, pa.string()), f"{name}_at": pa.array(places, pa.int64()),
                                       name: pa.array(paths, pa.list_(pa.int64()))})


def count_words(df: DataFrame, min_letters: int = 1) -> DataFrame:
    """(word, n) of all texts: runs of Latin-1 letters with A-Z in lower case."""
    def count(_, texts):
        found = Counter()
        for text in texts:
            found.update(letter_runs(text.decode(errors="replace")))
        words = [w for w in found if len(w) >= min_letters]
        for k in range(0, len(words), WORD_BATCH):
            part = words[k:k + WORD_BATCH]
            yield {"word": [w.decode("latin-1") for w in part], "n": [found[w] for w in part]}

    return mapped(df, count, "word string, n long", 16 << 20).groupBy("word").agg(F.sum("n").alias("n"))


def neighbours(words: DataFrame) -> DataFrame:
    """(at, word, n, near): each of the distinct ``words`` with the words one letter away, as (n, at) each.

    ``at`` is the word's place in sorted order.
    """
    both = words.join(trie_paths(words, "head"), "word").join(trie_paths(words, "tail", backwards=True), "word")
    both = checkpointed(both.select("word", "n", F.col("head_at").alias("at"), "head", "tail"))
    # ``head[i]`` is the node of the letters before i, ``tail[i]`` that of the letters from i on.
    pairs = both.select("at", "n", F.posexplode("head").alias("i", "before"), "tail").select(
        "at", "n", F.inline(F.array(
            F.struct("before", F.get("tail", F.col("i")).alias("after"), F.lit(False).alias("skips")),
            F.struct("before", F.get("tail", F.col("i") + 1).alias("after"), F.lit(True).alias("skips"))))
    ).where("after IS NOT NULL")
    # A pair is one string: a word at most has it around a gap, and for each letter of the alphabet at most one without it.
    met = pairs.groupBy("before", "after").agg(F.collect_list(F.struct("at", "n", "skips")).alias("of")).where(
        (F.size("of") > 1) & F.exists("of", lambda x: x["skips"]))
    near = met.select(F.explode("of").alias("a"), "of").select("a", F.explode("of").alias("b")).where(
        "a.at <> b.at AND (a.skips OR b.skips)").select(
        F.col("a.at").alias("at"), F.struct("b.n", "b.at").alias("b")).groupBy("at").agg(F.collect_set("b").alias("near"))
    return both.select("at", "word", "n").join(near, "at", "left")


def spelling_variants(df: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Each frequent word of the texts with the word that it is probably a variant of.

    Words are runs of Latin-1 letters, A-Z in lower case, with at least ``min_letters`` letters and ``min_count``
    occurrences. A word's ``form`` is the most frequent word that one inserted, deleted or replaced letter makes of
    it, if it is ``ratio`` times as frequent; ties go to the first in order. Returns ``word``, ``form``, ``root``
    (where the forms lead in the end), ``n``, ``n_near`` (words one letter away) and ``form_n``. Null texts have no
    words; an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    words = checkpointed(count_words(df, min_letters).where(F.col("n") >= min_count))
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("less"), x["at"].alias("at"))))
    found = checkpointed(neighbours(words).select(
        "at", "word", "n", F.coalesce(F.array_size("near"), F.lit(0)).cast("long").alias("n_near"), best.alias("best")
    ).withColumn("form_at", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.at"))))

    # Forms get more frequent with each step, so chains are short; each turn doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form_at IS NOT NULL").select("at", F.col("form_at").alias("root_at"))
    for _ in range(math.ceil(math.log2(1 + math.log(max(most / min_count, 1), ratio)))):
        onward = roots.select(F.col("at").alias("root_at"), F.col("root_at").alias("_next"))
        roots = checkpointed(roots.join(onward, "root_at", "left").select("at", F.coalesce("_next", "root_at").alias("root_at")))
    name = lambda at, *columns: found.select(F.col("at").alias(at), *columns)
    variants = found.where("form_at IS NOT NULL").select("at", "form_at").join(roots, "at").join(
        name("form_at", F.col("word").alias("form"), F.col("n").alias("form_n")), "form_at").join(
        name("root_at", F.col("word").alias("root")), "root_at").select("at", "form", "form_n", "root")
    return found.join(variants, "at", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
