"""Token counts of a byte-pair vocabulary, without producing the tokens.

Every merge turns two symbols into one, so a pre-token has as many tokens as it has bytes, less the merges. The
merges come from a heap of (rank, position) over a linked list of symbols.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.byte_pairs import PATTERN, REMEMBERED
from mergelens.llm.rows import add_columns, whole_text


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1 for itself, then from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


def read_merges(path: str) -> dict:
    """Symbols of the bytes, merges as {pair of symbols: (rank, merged symbol)}, and the special strings."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model = stored["model"]
    vocab = model["vocab"]
    merges = {}
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
    return {"bytes": [vocab[letter] for _, letter in sorted(byte_letters().items())], "merges": merges,
            "special": [t["content"] for t in stored["added_tokens"]]}


class Counter(dict):
    """Maps a pre-token to its number of tokens; looks up what it has seen before.

    It is broadcast as a whole, so a worker keeps what it has seen from one task to the next.
    """

    def __init__(self, model: dict):
        super().__init__()
        self.older: dict[str, int] = {}
        self.model, self.symbols, self.merges = model, model["bytes"], model["merges"]
        self.pieces = regex.compile(PATTERN).findall
        special = sorted(model["special"], key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __reduce__(self):
        return Counter, (self.model,)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        count = self.older.get(piece)
        if count is None:
            count = self.merged(piece.encode())
        self[piece] = count
        return count

    def merged(self, data: bytes) -> int:
        size, merge_of = len(data), self.merges.get
        symbol = [self.symbols[b] for b in data]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []
        for i in range(size - 1):
            if found := merge_of(symbol[i] << 32 | symbol[i + 1]):
                heap.append((found[0], i, found[1]))
        heapify(heap)
        left = size
        while heap:
            rank, at, new = heappop(heap)
            gone = after[at]
            if symbol[at] < 0 or gone >= size or merge_of(symbol[at] << 32 | symbol[gone]) != (rank, new):
                continue
            symbol[at], symbol[gone] = new, -1
            after[at] = end = after[gone]
            left -= 1
            if end < size:
                before[end] = at
                if found := merge_of(new << 32 | symbol[end]):
                    heappush(heap, (found[0], at, found[1]))
            start = before[at]
            if start >= 0 and (found := merge_of(symbol[start] << 32 | new)):
                heappush(heap, (found[0], start, found[1]))
        return left

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(part))) for part in parts)


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text", count_col: str = "n_tokens",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    ``vocabulary_path`` is a byte-level vocabulary with merges in JSON. A special string inside a text counts as one
    token; none is added. A null or empty text has 0 tokens. Repeated rows and keys stay as they are; an input column
    called ``count_col`` is replaced. ``keep`` names the input columns to return (default: all).
    """
    sent = docs.sparkSession.sparkContext.broadcast(Counter(read_merges(vocabulary_path)))

    def make():
        counter = sent.value
        return lambda texts: [pa.array(list(map(counter.count, texts)), pa.int64())]

    return add_columns(docs, [whole_text(text_col)], [T.StructField(count_col, T.LongType())], make, keep)


def document_lengths(documents: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    sized = documents.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
                             .alias("n_bytes"))
    return count_tokens(sized, vocabulary_path, keep=["doc_id", "n_bytes"]).withColumn(
        "over_limit", F.col("n_tokens") > limit)
