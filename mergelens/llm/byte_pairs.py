"""Byte-level byte-pair encoding and decoding with a rank queue.

A text is split into pre-tokens. Inside a pre-token the adjacent pair of the lowest merge rank is merged until no
pair has a rank. The pairs wait in a queue that holds one bucket of positions per rank and a two-level bitmap of the
ranks whose buckets are not empty, so the next rank is found with two find-first-set steps whatever the length of the
pre-token. A merge leaves outdated entries behind; they are skipped when they come up.
"""

from __future__ import annotations

import base64
from array import array
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.rows import add_columns, whole_text

#: The split pattern that belongs to the vocabulary's rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose result a Python worker remembers in each of two generations.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Maps a pre-token to its token ids, as bytes of 32-bit integers; looks up what it has seen before.

    It is broadcast as a whole, so a worker keeps what it has seen from one task to the next.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ranks, self.pattern, self.split = ranks, pattern, regex.compile(pattern).findall
        self.longest = max(map(len, ranks), default=0)
        self.buckets: dict[int, list[int]] = {}
        self.leaves = [0] * ((max(ranks.values(), default=0) >> 8) + 1)  # bit r & 255 of leaf r >> 8: rank r waits

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.ranks.get(data)
            ids = array("i", self.merge(data) if whole is None else [whole]).tobytes()
        self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one pre-token; the queue is empty before and after."""
        size, rank_of, buckets, leaves, longest = len(data), self.ranks.get, self.buckets, self.leaves, self.longest
        top = 0
        after, before = [*range(1, size + 1), size], [*range(-1, size)]
        waits = [rank_of(data[i:i + 2]) for i in range(size - 1)]  # rank of the pair that starts at i
        waits.append(None)
        for start, rank in enumerate(waits):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(start)
                else:
                    buckets[rank] = [start]
                    leaves[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
        while top:
            high = (top & -top).bit_length() - 1
            leaf = leaves[high]
            rank = high << 8 | (leaf & -leaf).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                start = heappop(bucket)
            else:
                start = bucket[0]
                del buckets[rank]
                leaves[high] = leaf = leaf & (leaf - 1)
                if not leaf:
                    top &= top - 1
            if waits[start] != rank:
                continue  # outdated
            gone = after[start]
            waits[gone] = None
            after[start] = end = after[gone]
            before[end] = start
            last = after[end]
            waits[start] = rank = rank_of(data[start:last]) if end < size and last - start <= longest else None
            if rank is not None:
                if rank in buckets:
                    heappush(buckets[rank], start)
                else:
                    buckets[rank] = [start]
                    leaves[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
            start = before[start]
            if start >= 0:
                waits[start] = rank = rank_of(data[start:end]) if end - start <= longest else None
                if rank is not None:
                    if rank in buckets:
                        heappush(buckets[rank], start)
                    else:
                        buckets[rank] = [start]
                        leaves[rank >> 8] |= 1 << (rank & 255)
                        top |= 1 << (rank >> 8)
        ids, start = [], 0
        while start < size:
            end = after[start]
            ids.append(self.ranks[data[start:end]])
            start = end
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with an array of token ids per text, without special tokens.

    A null or empty text has no tokens. Rows are independent, so repeated rows and keys stay as they are; an input
    column called ``ids_col`` is replaced. ``keep`` names the input columns to return (default: all).
    """
    sent = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))

    def make():
        encoder = sent.value

        def compute(texts: list[str]) -> list[pa.Array]:
            ids = [encoder.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))]
        return compute

    return add_columns(docs, [whole_text(text_col)], [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], make, keep)


def decode(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for; null ids give no bytes, an unknown id fails the job."""
    ranks = read_ranks(ranks_path)
    tokens = np.full(max(ranks.values(), default=0) + 1, None, object)
    tokens[list(ranks.values())] = list(ranks)
    table = docs.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf(T.BinaryType())
    def joined(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([])
        parts, ends = table.value[ids.values.to_numpy()], ids.offsets.to_numpy()
        return pa.array([b"".join(parts[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())

    return docs.withColumn(bytes_col, joined(F.col(ids_col)))


def encoded_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the decoded text."""
    both = decode(encode(documents, ranks_path, keep=["doc_id"]), ranks_path)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
