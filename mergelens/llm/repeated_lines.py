"""Drop lines that other documents hold too, by probing a minimal perfect hash.

The digests of all lines found in at least two documents are dealt into shards. Each shard becomes a minimal perfect
hash with two arrays beside it: a 64-bit fingerprint, which tells a listed line from any other, and the smallest id of
a document that holds the line. Documents stay where they are and probe the arrays; lines are never joined to them.
The arrays travel in broadcasts of a fixed largest size, and when one broadcast can't hold them, the documents are
probed once for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.rows import add_columns, whole_text
from mergelens.session import fresh_path

SPACE = " \t\n\x0b\x0c\r"
#: Lines in a shard, about.
SHARD_LINES = 50_000
#: Listed lines in one broadcast; a line takes about 20 bytes.
BROADCAST_LINES = 4_000_000
#: Stands for a null document id, which counts as the largest.
NO_ID = 2**63 - 1
SHARD = "shard int, sizes array<int>, levels array<binary>, fingerprints binary, owners binary, counts binary"


def line_digest(line: str, shortest: int) -> int | None:
    """128-bit digest of a line without outer white space and ASCII case; None if it is too short to count."""
    key = line.strip(SPACE)
    return xxhash.xxh3_128_intdigest(key.encode().lower()) if len(key) >= shortest else None


def slots(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest, two halves in a row, in a level of the hash. Different digests don't share all levels."""
    mixed = (digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(20)) % np.uint64(size)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over different digests: each sits in the first level where it is alone."""
    levels = []
    while len(digests):
        size = max(64, 2 * len(digests))
        at = slots(digests, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[at]]
    return levels


class PerfectHash:
    """Numbers from 0 for the digests it was built from; -1 or any number for others."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.ranks, below = levels, [], 0
        for bits in levels:
            self.ranks.append(np.cumsum(bits, dtype=np.int32) + (below - 1))
            below += int(bits.sum())

    def number(self, digests: np.ndarray) -> np.ndarray:
        out = np.full(len(digests), -1, np.int64)
        rest = np.arange(len(digests))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = slots(digests[rest], level, len(bits))
            hit = bits[at]
            out[rest[hit]] = ranks[at[hit]]
            rest = rest[~hit]
        return out


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One row with the hash and arrays of a shard's lines."""
    digests = lines[["key", "fingerprint"]].to_numpy().view(np.uint64)
    levels = build_levels(digests)
    order = np.empty(len(digests), np.int64)
    order[PerfectHash(levels).number(digests)] = np.arange(len(digests))
    column = {c: lines[c].to_numpy()[order].tobytes() for c in ("fingerprint", "owner", "holders")}
    return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "sizes": [[len(bits) for bits in levels]],
                         "levels": [[np.packbits(bits).tobytes() for bits in levels]],
                         "fingerprints": [column["fingerprint"]], "owners": [column["owner"]],
                         "counts": [column["holders"]]})


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, shortest: int) -> DataFrame:
    """Digests (key, fingerprint) of the lines that several documents hold, their first owner and how many
    rows hold them."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = {line_digest(line, shortest) for line in text.split("\n")} - {None}
                keys += own
                ids += [doc_id] * len(own)
            halves = np.frombuffer(b"".join(k.to_bytes(16, "little") for k in keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64())],
                names=["key", "fingerprint", "doc"])

    lines = docs.select(owner_id(id_col), whole_text(text_col)).mapInArrow(
        digests, "key long, fingerprint long, doc long")
    return lines.groupBy("key", "fingerprint").agg(
        F.min("doc").alias("owner"), F.max("doc").alias("last"), F.count("*").alias("holders")
    ).where("owner < last").drop("last")


def owner_id(id_col: str) -> Column:
    return F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID))


class Listed:
    """The shards of one broadcast, ready to be probed."""

    def __init__(self, rows: list, shards: int):
        self.count, self.shards = shards, {}
        for row in rows:
            levels = [np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)[:size]
                      for bits, size in zip(row["levels"], row["sizes"], strict=True)]
            self.shards[row["shard"]] = (PerfectHash(levels), np.frombuffer(row["fingerprints"], np.int64),
                                         np.frombuffer(row["owners"], np.int64), np.frombuffer(row["counts"], np.int64))

    def find(self, digests: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """How many rows hold each line, 0 if it isn't listed here, and its first owner."""
        halves = np.frombuffer(b"".join(d.to_bytes(16, "little") for d in digests), np.uint64).reshape(-1, 2)
        keys, prints = halves[:, 0], halves[:, 1].view(np.int64)
        holders, found = np.zeros((2, len(keys)), np.int64)
        at = keys % np.uint64(self.count)
        for shard in np.unique(at).tolist():
            if shard in self.shards:
                hashed, fingerprints, owners, counts = self.shards[shard]
                mine = np.flatnonzero(at == shard)
                number = hashed.number(halves[mine])
                listed = (number >= 0) & (fingerprints[number] == prints[mine])
                holders[mine[listed]] = counts[number[listed]]
                found[mine[listed]] = owners[number[listed]]
        return holders, found


def probe(docs: DataFrame, rows: list, shards: int, id_col: str, text_col: str, shortest: int,
          keep: list[str] | None) -> DataFrame:
    """``docs`` without the lines that these shards list for an earlier document."""
    sent = docs.sparkSession.sparkContext.broadcast(rows)

    def make():
        listed = Listed(sent.value, shards)

        def compute(ids: list[int], texts: list[str]) -> list[pa.Array]:
            split = [text.split("\n") for text in texts]
            places, digests = [], []
            for row, lines in enumerate(split):
                for i, line in enumerate(lines):
                    if (digest := line_digest(line, shortest)) is not None:
                        places.append((row, i))
                        digests.append(digest)
            dropped, most = [0] * len(texts), [0] * len(texts)
            for (row, i), holders, owner in zip(places, *(x.tolist() for x in listed.find(digests)), strict=True):
                most[row] = max(most[row], holders)
                if holders and owner != ids[row]:
                    split[row][i] = None
                    dropped[row] += 1
            kept = ["\n".join(line for line in lines if line is not None) for lines in split]
            return [pa.array(kept, pa.string()), pa.array(map(len, split), pa.int64()), pa.array(dropped, pa.int64()),
                    pa.array(most, pa.int64())]
        return compute

    fields = [T.StructField("kept_text", T.StringType()), T.StructField("n_lines", T.LongType()),
              T.StructField("n_dropped", T.LongType()), T.StructField("most_holders", T.LongType())]
    return add_columns(docs, [owner_id(id_col), whole_text(text_col)], fields, make, keep)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 10,
                        keep: list[str] | None = None, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before), ``n_dropped``, and ``most_holders``: how many rows hold the most
    widespread of its repeated lines, 0 without any.

    Lines are compared without outer white space and ASCII case. A line of at least ``shortest`` code points that
    several documents hold stays only in the document with the smallest id, there each time it occurs. Rows with the
    same id count as one document, and so do all rows with a null id, the largest. A null or empty text is one empty
    line. Input columns with the names of new ones are replaced; ``keep`` names those to return (default: all).
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "repeated-lines")
    repeated_lines(docs, id_col, text_col, shortest).write.parquet(path)
    listed = spark.read.parquet(path)
    total = listed.count()
    shards = max(1, math.ceil(total / SHARD_LINES))
    passes = max(1, math.ceil(total / broadcast_lines))
    # keys are unsigned to the hash and signed to Spark
    shard = F.pmod(F.pmod(F.col("key"), F.lit(shards)) + F.when(F.col("key") < 0, 2**64 % shards).otherwise(0), shards)
    path = fresh_path(spark, "line-shards")
    listed.withColumn("shard", shard.cast("int")).groupBy("shard").applyInPandas(build_shard, SHARD).write.parquet(path)
    hashed = spark.read.parquet(path)
    for number in range(passes):
        rows = hashed.where(F.col("shard") % passes == number).collect()
        rows = [row.asDict() for row in rows]
        if number == 0:
            docs = probe(docs, rows, shards, id_col, text_col, shortest, keep and [*dict.fromkeys([*keep, id_col])])
            continue
        between = fresh_path(spark, "line-pass")
        docs.withColumnsRenamed({"n_lines": "__lines", "n_dropped": "__dropped", "most_holders": "__most"}).write.parquet(between)
        docs = probe(spark.read.parquet(between), rows, shards, id_col, "kept_text", shortest, None).withColumns(
            {"n_lines": F.col("__lines"), "n_dropped": F.col("n_dropped") + F.col("__dropped"),
             "most_holders": F.greatest("most_holders", "__most")}).drop("__lines", "__dropped", "__most")
    return docs


def line_digests(documents: DataFrame) -> DataFrame:
    """Per document its lines, those dropped, the digest of the text that stays, and the spread of its lines."""
    return drop_repeated_lines(documents, keep=["doc_id"]).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"), "most_holders")
