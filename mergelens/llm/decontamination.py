"""Find passages of benchmark items in documents.

A window as long as an item slides over each document. The SimHash of the window's shingles is looked up among the
items' fingerprints in blocks of eight bits: if two fingerprints differ in at most 23 bits, one of the eight blocks
differs in two bits at most, so no item within the radius is missed. Found pairs are verified by the exact weighted
similarity of their shingles. Windows without any shingle of an item can't be similar and are passed over.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.rows import add_columns, whole_text

SHINGLE = 5
RADIUS = 23
#: Benchmark items that one pass over the documents looks for.
ITEMS = 20_000
LEAK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start_word", T.IntegerType()),
                     T.StructField("words", T.IntegerType()), T.StructField("similarity", T.DoubleType())])
#: ASCII letters to lower case, other ASCII characters but digits to blanks.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
FACTORS = np.random.default_rng(5).integers(0, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bits within two of each other, by the values of two blocks.
NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // 8


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, without case and punctuation."""
    return np.array([*map(xxhash.xxh64_intdigest, text.lower().encode().translate(PLAIN).split())], np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:i + count]) * FACTORS[i]
        mixed ^= mixed >> np.uint64(31)
    return mixed


def fingerprints(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of ``count`` shingles from each start, as eight blocks."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + count] - sums[starts]) > count, axis=1)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    return (a & b).total() / (a | b).total()


class Benchmark:
    """Items by their number of words, with shingles and fingerprints."""

    def __init__(self, items: list[tuple[int, str]]):
        self.groups: dict[int, list] = defaultdict(list)
        for item_id, text in items:
            words = word_hashes(text or "")
            if len(words):
                own = shingles(words, min(SHINGLE, len(words)))
                self.groups[len(words)].append((item_id, own, Counter(own.tolist())))
        self.prints = {length: np.concatenate([fingerprints(own, np.zeros(1, int), len(own)) for _, own, _ in group])
                       for length, group in self.groups.items()}
        self.known = {size: np.unique(np.concatenate(
            [own for length, group in self.groups.items() if min(SHINGLE, length) == size for _, own, _ in group]))
            for size in {min(SHINGLE, length) for length in self.groups}}

    def search(self, text: str, least: float) -> list[tuple[int, int, int, float]]:
        """The most similar window of each item found: (item, first word, words, similarity)."""
        words, best = word_hashes(text), {}
        for size, known in self.known.items():
            own = shingles(words, size)
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own)
            if not len(hits):
                continue
            for length, group in self.groups.items():
                if min(SHINGLE, length) == size:
                    count = min(length - size + 1, len(own))  # a shorter document is one window
                    self.compare(own, hits, count, size, group, self.prints[length], least, best)
        return [(item, start, words, score) for (item, _), (score, start, words) in sorted(best.items())]

    @staticmethod
    def compare(own: np.ndarray, hits: np.ndarray, count: int, size: int, group: list, prints: np.ndarray,
                least: float, best: dict) -> None:
        # windows that hold at least one hit, in stretches that don't touch
        first, last = np.maximum(hits - count + 1, 0), np.minimum(hits, len(own) - count)
        breaks = np.flatnonzero(first[1:] > last[:-1] + count) + 1
        for a, b in zip(np.split(first, breaks), np.split(last, breaks), strict=True):
            low, starts = a[0], np.arange(b[-1] - a[0] + 1)
            made = fingerprints(own[low:low + len(starts) + count - 1], starts, count)
            near = np.zeros((len(starts), len(group)), bool)
            for block in range(8):
                near |= NEAR[made[:, block]][:, prints[:, block]]
            at, item = np.nonzero(near)
            close = np.bitwise_count(made[at] ^ prints[item]).sum(axis=1) <= RADIUS
            for start, number in zip((at[close] + low).tolist(), item[close].tolist(), strict=True):
                item_id, _, bag = group[number]
                score = similarity(Counter(own[start:start + count].tolist()), bag)
                key = (item_id, number)
                if score >= least and score > best.get(key, (0,))[0]:
                    best[key] = (score, start, count + size - 1)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least: float = 0.8,
               keep: list[str] | None = None, items_at_once: int = ITEMS) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (item_id, text) that each whole text holds.

    Words are compared without case and punctuation, in shingles of five; an item of fewer words is one shingle. An
    item is held if some window of its length has a weighted shingle similarity of ``least`` or more. Null and empty
    items are never found; null texts hold none. Repeated items are found once each, and repeated rows stay. An input
    column called ``leaks`` is replaced; ``keep`` names those to return (default: all). A large benchmark is looked for
    in blocks of about ``items_at_once``.
    """
    blocks = max(1, math.ceil(benchmark.count() / items_at_once))
    found = []
    columns = [c for c in (keep or docs.columns) if c.lower() != "leaks"]
    docs = docs.select(*[F.col(f"`{c}`") for c in columns], whole_text(text_col).alias("__text"))
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast(
            Benchmark([(r[0], r[1]) for r in items.select(F.col("item_id").cast("long"), "text").collect()]))

        def make(sent=sent):
            names = LEAK.names
            return lambda texts: [pa.array([[dict(zip(names, leak, strict=True)) for leak in
                                             sent.value.search(t, least)] for t in texts],
                                           pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int32()),
                                                               ("words", pa.int32()), ("similarity", pa.float64())])))]

        found.append(f"__leaks{block}")
        docs = add_columns(docs, [F.col("__text")], [T.StructField(found[-1], T.ArrayType(LEAK))], make)
    return docs.withColumn("leaks", F.concat(*found)).drop("__text", *found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{text_col}`").alias("text"))
    return find_leaks(whole, benchmark, keep=["row"]).where(F.size("leaks") == 0).select("row.*")


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    return find_leaks(documents, benchmark, keep=["doc_id"]).select("doc_id", F.inline("leaks"))
