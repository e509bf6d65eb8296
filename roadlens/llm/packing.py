"""Pack tokenized documents into sequences of one length with little padding, by minimum bin slack.

A document gives as many full sequences as it can, and a rest. Only how many
rests there are of each length matters for filling the other sequences, so the
driver plans them from one small table, whatever the number of documents.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadlens.llm.blocks import NO_ID, checkpointed, mapped, with_offsets

LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
#: Follows each document.
END_ID = 1
#: Words whose ids a task keeps at most.
CACHED_WORDS = 250_000
#: Documents whose ids a task unpacks at a time.
LAID_ROWS = 200
NUMBERS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
PIECES = ", ".join(f"{c} long" for c in NUMBERS) + ", ids binary"


class WordTokenizer:
    """Ids of texts under a vocabulary that drops white space, so that each word can be looked up alone.

    Most of the time of ``Tokenizer.encode`` goes into normalizing and splitting. Where the
    vocabulary does that in the steps ``STEPS``, texts of ASCII and accented Latin letters are split
    here by its own pattern, and only its model is asked for the parts; others are encoded word by word.
    """

    STEPS = ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]
    EASY = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.ids: dict[str, bytes] = {}  # of parts
        self.word_ids: dict[str, bytes] = {}
        parts = json.loads(self.tokenizer.to_str())
        steps = [(parts[a] or {}).get(b) or [] for a, b in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.split = None
        if tuple([x["type"] for x in s] for s in steps) == self.STEPS:
            # Among these characters, in lower case, this is what letters and digits come to.
            pattern = steps[1][0]["pattern"]["Regex"].replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
            self.split = re.compile(pattern).findall
            spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            self.spelling = {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100)}
            self.special = [t["content"] for t in parts["added_tokens"]]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        if len(self.ids) + len(self.word_ids) > CACHED_WORDS:
            self.ids.clear()
            self.word_ids.clear()
        if self.split and self.EASY.fullmatch(text) and not any(s in text for s in self.special):
            words, known, ids_of = self.split(text.lower()), self.ids, self._part
        else:
            words, known, ids_of = re.split("[\t-\r ]+", text), self.word_ids, self._word
        for w in {*words}.difference(known):
            ids = ids_of(w)
            known[w] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(known.__getitem__, words))

    def _part(self, part: str) -> list[int]:
        return [t.id for t in self.model.tokenize(part if part.isascii() else part.translate(self.spelling))]

    def _word(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids


def fill(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({length: how many}, times)`` that use up ``counts``, each the closest fill then possible.

    A pattern starts with the longest rest there is. A bit set holds the sums that the others can
    reach; one is kept for each length, and going back through them tells how many of each are used.
    """
    left = {k: v for k, v in sorted(counts.items(), reverse=True) if v}
    patterns = []
    while left:
        longest = next(iter(left))
        room, reach, steps = capacity - longest, 1, []
        mask = (1 << (room + 1)) - 1
        for size, count in left.items():
            count = min(count - (size == longest), room // size)
            if count <= 0:
                continue
            steps.append((size, count, reach))
            part = 1
            while count:  # 1, 2, 4, ... copies at a time
                part = min(part, count)
                reach |= (reach << (part * size)) & mask
                count, part = count - part, part * 2
            if reach >> room:
                break
        total, used = reach.bit_length() - 1, {longest: 1}
        for size, count, before in reversed(steps):
            n = next(n for n in range(count + 1) if total >= n * size and before >> (total - n * size) & 1)
            if n:
                used[size] = used.get(size, 0) + n
                total -= n * size
        times = min(left[size] // n for size, n in used.items())
        patterns.append((used, times))
        for size, n in used.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
    return patterns


def plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Rows (length, first rank, how many in a sequence, first offset, first sequence), and the sequences."""
    rows, used, sequences = [], dict.fromkeys(counts, 0), 0
    for pattern, times in fill(counts, capacity):
        offset = 0
        for size, n in pattern.items():
            rows.append((size, used[size], n, offset, sequences))
            used[size] += n * times
            offset += n * size
        sequences += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5), sequences


def pack_documents(df: DataFrame, vocabulary: str | None = None, length: int = LENGTH, end_id: int = END_ID,
                   with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and lay these out in sequences of at most ``length`` ids.

    ``vocabulary`` is the path of a ``tokenizers`` file that drops white space, by default one in the
    folder ``TOKENIZER_DIR``. Each document is followed by ``end_id``; a null text is empty, so every row
    has an id at least. Returns for each piece ``doc_id``, ``start`` and ``length`` in its document,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and its ``ids`` (little-endian
    32-bit; null unless ``with_ids``). Repeated rows are packed as often as they occur.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    tokenizers: list[WordTokenizer] = []  # one for each task

    def encode(docs, texts):
        if not tokenizers:
            tokenizers.append(WordTokenizer(path))
        encoded = [tokenizers[0].encode(t.decode(errors="replace")) + end_id.to_bytes(4, "little") for t in texts]
        yield {"doc": docs, "tokens": [len(ids) // 4 for ids in encoded],
               "crcs": [[zlib.crc32(ids[a:a + 4 * length]) for a in range(0, len(ids), 4 * length)] for ids in encoded],
               "ids": [zlib.compress(ids, 1) if with_ids else None for ids in encoded]}

    rows = checkpointed(mapped(df, encode, "doc long, tokens long, crcs array<long>, ids binary").withColumn(
        "row", F.monotonically_increasing_id()))
    slim = rows.select("row", "tokens", (F.col("tokens") % length).alias("rest"),
                       F.floor(F.col("tokens") / length).alias("full"), F.lit(0).alias("all"))
    counts = {r["rest"]: r["count"] for r in slim.where("rest > 0").groupBy("rest").count().collect()}
    layout, sequences = plan(counts, length)
    shared = df.sparkSession.sparkContext.broadcast(layout)
    places = with_offsets(slim, "rest", ["row"], "rank").select("row", "rank").join(
        with_offsets(slim, "all", ["row"], "before", "full").select("row", "before"), "row")
    placed = rows.join(places, "row") if with_ids else rows.drop("ids").join(places, "row").withColumn(
        "ids", F.lit(None).cast("binary"))

    def lay(batches):
        layout = shared.value
        keys = layout[:, 0] << 44 | layout[:, 1]
        for part in (b.slice(k, LAID_ROWS) for b in batches for k in range(0, len(b), LAID_ROWS)):
            out = []
            for r in part.to_pylist():
                full, rest = divmod(r["tokens"], length)
                ids = zlib.decompress(r["ids"]) if r["ids"] is not None else None
                spots = [(sequences + r["before"] + k, 0) for k in range(full)]
                if rest:
                    _, first, n, offset, sequence = layout[
                        np.searchsorted(keys, rest << 44 | r["rank"], "right") - 1].tolist()
                    turn, inside = divmod(r["rank"] - first, n)
                    spots.append((sequence + turn, offset + inside * rest))
                for k, (sequence, offset) in enumerate(spots):
                    start = k * length
                    size = min(length, r["tokens"] - start)
                    out.append({"doc_id": r["doc"] if r["doc"] != NO_ID else None, "start": start, "length": size,
                                "ids_crc32": r["crcs"][k], "doc_tokens": r["tokens"], "sequence_id": sequence, "offset": offset,
                                "ids": ids and ids[4 * start:4 * (start + size)]})
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([*((c, pa.int64()) for c in NUMBERS), ("ids", pa.binary())]))

    return placed.mapInArrow(lay, PIECES)
