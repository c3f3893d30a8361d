"""SimHash fingerprints of texts, and groups of texts whose fingerprints differ in few bits.

Fingerprints that differ in at most k bits agree on two of k + 2 blocks of bits, so they meet in a bucket. Inside a
bucket, a table holds the Hamming distance of each fingerprint to a set of reference fingerprints. By the triangle
inequality the distances of near fingerprints differ by k at most, which discards most pairs; survivors are compared
bit by bit. A bucket gives the links that connect its groups, not all pairs. A text's copies share one fingerprint and
are handled as one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.components import smallest_reachable
from mergelens.llm.rows import add_columns, whole_text
from mergelens.session import fresh_path

#: Reference fingerprints of the distance tables.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)
#: Fingerprints of a bucket that one task compares; a larger bucket is split into pairs of parts.
BUCKET = 20_000
#: Shingles whose bits are counted at once.
COUNTED = 65_536


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``size`` words, ASCII letters in lower case; of all words if they are fewer."""
    words = text.encode().lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = max(1, len(words) - size + 1) if words else 0
    hashed = xxhash.xxh64_intdigest
    return np.array([hashed(joined[a:b], 42) for a, b in
                     zip(starts[:runs].tolist(), ends[min(size, len(words)) - 1:].tolist(), strict=True)]
                    if words else [], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """A bit is 1 if it is set in more than half of the hashes; 0 for no hashes."""
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at:at + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text_col: str, shingle: int, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the 64-bit ``fingerprint`` of each whole text; an empty or null text has 0."""
    def make():
        return lambda texts: [pa.array([simhash(shingle_hashes(t, shingle)) for t in texts], pa.int64())]

    return add_columns(docs, [whole_text(text_col)], [T.StructField("fingerprint", T.LongType())], make, keep)


def block_masks(bits: int) -> list[int]:
    """Masks of two blocks out of ``bits`` + 2, as signed integers."""
    edges = [64 * i // (bits + 2) for i in range(bits + 3)]
    blocks = [2**b - 2**a for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def spanning_links(prints: np.ndarray, distances: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all fingerprints within ``bits`` of each other, one fewer than each group."""
    links = []
    waiting = np.argsort(distances[:, 0], kind="stable")
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            first = distances[waiting, 0]
            low, high = np.searchsorted(first, [distances[at, 0] - bits, distances[at, 0] + bits + 1])
            near = np.arange(low, high)
            near = near[(np.abs(distances[waiting[near]] - distances[at]) <= bits).all(axis=1)]
            near = near[np.bitwise_count(prints[waiting[near]] ^ prints[at]) <= bits]
            if len(near):
                found = waiting[near].tolist()
                links += [(int(at), other) for other in found]
                reached += found
                waiting = np.delete(waiting, near)
    return links


def link_near(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` differing in at most ``bits`` bits."""
    keys = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in block_masks(bits)])).alias("blocks", "value"))
    crowded = keys.groupBy("blocks", "value").count().where(F.col("count") > BUCKET)
    parts = F.coalesce(F.ceil(F.col("count") / BUCKET), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = keys.join(crowded, ["blocks", "value"], "left").withColumn("parts", parts).select(
        "blocks", "value", "fingerprint", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    buckets = dealt.groupBy("blocks", "value", F.least("own", "other").alias("x"), F.greatest("own", "other")
                            .alias("y")).agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)

    def compare(batches):
        for batch in batches:
            column = batch.column(0)
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            links = [np.empty((0, 2), np.int64)]
            for a, b in zip(ends, ends[1:]):
                own_prints = values[a:b].view(np.uint64)
                distances = np.bitwise_count(own_prints[:, None] ^ PIVOTS).astype(np.int16)
                if found := spanning_links(own_prints, distances, bits):
                    links.append(values[a:b][np.array(found)])
            pairs = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return buckets.select("prints").mapInArrow(compare, "a long, b long")


def group_near(prints: DataFrame, id_col: str, bits: int) -> DataFrame:
    """For each distinct ``fingerprint``: ``component_id``, the smallest id in reach over links of ``bits`` bits or
    fewer, and ``first_print``, the smallest fingerprint with that id."""
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("id"))
    roots = smallest_reachable(link_near(distinct, bits))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    # a null id counts as the largest
    first = F.min(F.struct(F.col("id").isNull(), "id", "fingerprint"))
    firsts = members.groupBy("root").agg(first.alias("first")).select(
        "root", F.col("first.id").alias("component_id"), F.col("first.fingerprint").alias("first_print"))
    return members.join(firsts, "root").select("fingerprint", "component_id", "first_print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    bits: int = 4) -> DataFrame:
    """Per row of ``docs`` its id, ``fingerprint`` and ``component_id``.

    The fingerprint is made of runs of ``shingle`` words. Texts are linked if their fingerprints differ in at most
    ``bits`` bits, and ``component_id`` is the smallest id in reach. Null and empty texts have fingerprint 0, which is
    linked like any other. Rows with repeated ids stay apart; a null id counts as the largest.
    """
    path = fresh_path(docs.sparkSession, "fingerprints")
    add_fingerprints(docs, text_col, shingle, keep=[id_col]).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    return prints.join(group_near(prints, id_col, bits).drop("first_print"), "fingerprint").select(
        id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with one row of each group that ``near_duplicates`` finds: that of the smallest id."""
    path = fresh_path(docs.sparkSession, "fingerprints")  # beside their rows, so that each text is read once
    add_fingerprints(docs.withColumnRenamed("fingerprint", "__fingerprint"), text_col, shingle).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).withColumns(
        {"__file": F.col("_metadata.file_name"), "__row": F.col("_metadata.row_index")})
    # a null id counts as the largest
    smallest = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), "__file", "__row")).alias("at")
    groups = group_near(rows.select(id_col, "fingerprint"), id_col, bits).where("fingerprint = first_print")
    first = rows.groupBy("fingerprint").agg(smallest).join(groups, "fingerprint").select("at.__file", "at.__row")
    kept = rows.join(first, ["__file", "__row"], "left_semi").drop("fingerprint", "__file", "__row")
    return kept.withColumnRenamed("__fingerprint", "fingerprint").select(docs.columns)


def hexadecimal(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest id of its group."""
    return near_duplicates(documents).withColumn("fingerprint", hexadecimal("fingerprint"))
