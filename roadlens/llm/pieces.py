"""Encoding texts into the ids of a ``sentencepiece`` vocabulary of the merge type, and back.

A text begins as single characters. An agenda holds the pairs of neighbours that form a piece of the
vocabulary; the pair of the best score is merged first, of equal ones the leftmost, and its new neighbours
join the agenda. Characters that stand together in no piece can't merge, so a text falls into stretches that
are encoded on their own, each distinct one once in a worker. What the agenda gives for the new stretches of a
batch is compared with the library's own encoding.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadlens.llm.blocks import NO_ID, mapped

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a space in the pieces of a vocabulary.
SPACE = "▁"
#: Distinct stretches that a Python worker remembers from task to task; beyond it, it starts anew.
REMEMBERED = 500_000
#: Characters of distinct stretches that it remembers.
REMEMBERED_CHARS = 16 << 20
ENCODED = "doc_id long, n_tokens long, ids array<int>, decoded string"


class PieceTokenizer:
    """Encodes as the library does, for vocabularies of the merge type without pieces set by their user."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        lib, size = self.library, self.library.vocab_size()
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        if any(lib.is_unused(i) for i in range(size)):
            raise ValueError(f"{path} has unused pieces, which the agenda doesn't know")
        self.ids = {lib.id_to_piece(i): i for i in range(size) if i not in special}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        bytes_at = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_at = bytes_at if all(lib.is_byte(i) for i in bytes_at) else None
        self.keeps_spaces = lib.normalize("  ") == 3 * SPACE
        self.stretches = self._stretches()
        self.known: dict[str, list[int]] = {}
        self.known_chars = 0

    def _stretches(self) -> re.Pattern:
        """Finds the stretches of a text: no piece crosses from one into the next."""
        groups: dict[str, set[str]] = {}  # characters that pieces bring together, each with its whole group
        for piece in self.ids:
            if SPACE in piece.lstrip(SPACE):  # a piece may go on after a space
                return re.compile(".+", re.DOTALL)
            letters = set(piece) - {SPACE}
            if len(piece.lstrip(SPACE)) > 1 and not letters <= groups.get(piece[-1], set()):
                letters = letters.union(*(groups[c] for c in letters if c in groups))
                groups.update(dict.fromkeys(letters, letters))
        classes = {min(g): "".join(map(re.escape, sorted(g))) for g in groups.values()}
        return re.compile("|".join([*(f"{SPACE}*[{c}]+" for _, c in sorted(classes.items(), key=lambda x: -len(x[1]))),
                                    f"{SPACE}*[^{SPACE}]|{SPACE}+"]), re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """The pieces of a text after all merges, best score first."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        after[-1] = -1
        score = self.scores.get
        agenda = [(-s, k, k + 1, pair) for k, pair in enumerate(map(str.__add__, text, text[1:])) if (s := score(pair)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if after[left] != right or parts[left] is None or parts[left] + parts[right] != pair:
                continue  # one of the two has merged since
            parts[left], parts[right] = pair, None
            onward = after[left] = after[right]
            if onward >= 0:
                before[onward] = left
                longer = pair + parts[onward]
                if (s := score(longer)) is not None:
                    heapq.heappush(agenda, (-s, left, onward, longer))
            first = before[left]
            if first >= 0:
                longer = parts[first] + pair
                if (s := score(longer)) is not None:
                    heapq.heappush(agenda, (-s, first, left, longer))
        return [p for p in parts if p is not None]

    def _numbered(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        if found is not None:
            return [found]
        return [self.bytes_at[b] for b in piece.encode()] if self.bytes_at else [self.library.unk_id()]

    def learn(self, stretches: set[str]) -> None:
        """Encode new stretches and compare them with the library's encoding."""
        new = sorted(stretches)
        for stretch in new:
            ids = [i for piece in self.merged(stretch) for i in self._numbered(piece)]
            if self.bytes_at is None:  # neighbouring unknown characters share an id
                ids = [i for k, i in enumerate(ids) if i != self.library.unk_id() or not k or ids[k - 1] != i]
            self.known[stretch] = ids
            self.known_chars += len(stretch)
        # The library puts a space before each text; those that begin without one can't be compared alone.
        compared = [s for s in new if len(s) > 1 and s[0] == SPACE and (self.keeps_spaces or s[1] != SPACE)]
        texts = [s[1:].replace(SPACE, " ") for s in compared]
        for stretch, ids in zip(compared, self.library.encode(texts, num_threads=1)):
            if ids != self.known[stretch]:
                raise RuntimeError(f"the vocabulary's library encodes {stretch[:80]!r} in another way")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED or self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        cut = [self.stretches.findall(self.library.normalize(t)) for t in texts]
        new = set(chain.from_iterable(cut)) - self.known.keys()
        if new:
            self.learn(new)
        known = self.known.__getitem__
        return [list(chain.from_iterable(map(known, c))) for c in cut]


@lru_cache(1)
def tokenizer(path: str) -> PieceTokenizer:
    """A worker's tokenizer, which later tasks use again with all that it has encoded."""
    return PieceTokenizer(path)


def encode_texts(df: DataFrame, vocabulary: str | None = None, decode: bool = True) -> DataFrame:
    """The ids of each document's text, without begin or end, and the text that the ids stand for.

    ``vocabulary`` is the path of a ``sentencepiece`` model of the merge type, by default one in the folder
    ``TOKENIZER_DIR``. Returns ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` (null unless ``decode``), one row
    for each row of ``df``. A null or empty text has no ids; stray bytes are read as U+FFFD.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(docs, texts):
        ids = tokenizer(path).encode([t.decode(errors="replace") for t in texts])
        yield {"doc_id": pa.array(docs), "n_tokens": pa.array(map(len, ids), pa.int64()),
               "ids": pa.array(ids, pa.list_(pa.int32())),
               "decoded": pa.array(tokenizer(path).library.decode(ids, num_threads=1) if decode else [None] * len(ids),
                                   pa.string())}

    return mapped(df, run, ENCODED, 1 << 20).withColumn("doc_id", F.expr(f"nullif(doc_id, {NO_ID}L)"))
