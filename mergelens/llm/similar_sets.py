"""Texts whose sets of word n-grams are similar by Jaccard, found without comparing all pairs.

Two similar sets of known size differ in few members. All possible members, as 64-bit hashes, are divided into segments. If
there are more segments than members in which the sets differ, the sets agree in a segment, so it is enough to compare
sets that share a segment's subset. Some segments are wide: sets that differ there by one member still meet, because each
set also gives the subset without each of its members. A wide segment so makes up for two narrow ones.

Segments belong to a band of set sizes, which fixes how far two sets may differ. How many are wide follows from what the keys
cost and from how often segments would be nearly empty, and so alike by chance. There are more segments than needed, and each
set leaves out those of its subsets that are the most frequent in the corpus. Frequency orders the keys of all sets in the same
way, so the rarest subset that two similar sets share is kept by both.

Sets that meet are compared exactly. In each group that shares a subset, all are first compared with one of them. Only pairs
that these links leave in different components are compared after that, so a large group of near copies costs no more than its
size.
"""

from __future__ import annotations

from functools import cache
from math import exp, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.components import smallest_reachable
from mergelens.llm.rows import add_columns, whole_text
from mergelens.session import fresh_path

#: A band's largest size is about this many times its smallest.
BAND = 1.5
EDGES = np.unique(np.ceil(BAND ** np.arange(1, 64)).astype(np.int64))
#: What it costs, in keys, if a subset is shared by chance.
CROWD = 1000
NARROW, WHOLE, WITHOUT_ONE = 0, 1, 2
PARITY = [f"odd{i}" for i in range(8)]
#: How often all sets that share a subset are compared with one of them, before pairs are.
TURNS = 2
#: Odd multipliers that set a word's hash apart by its place in the n-gram, and a subset's by its segment and band.
PLACES = np.random.default_rng(13).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def ngrams(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, ASCII letters in lower case; of all words if they are fewer."""
    hashed = xxhash.xxh64_intdigest
    words = np.array([hashed(w) for w in text.encode().lower().split()], np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    mixed = sum(words[i:i + runs] * PLACES[i % 64] for i in range(size))
    mixed = np.sort(mixed ^ (mixed >> np.uint64(29)))
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def difference(total: int | Column, least: int) -> int | Column:
    """In how many members sets of ``total`` members together may differ at a similarity of ``least`` percent."""
    share = total * (100 - least)
    return share // (100 + least) if isinstance(share, int) else F.floor(share / (100 + least))


@cache
def allocate(largest: int, least: int) -> tuple[int, int]:
    """How many narrow and wide segments sets of up to ``largest`` members get, at the least estimated cost."""
    need = difference(2 * largest, least) + 1
    step = max(1, need // 16)

    def cost(narrow: int, wide: int) -> float:
        each = 0.8 * largest / (narrow + wide)  # members of a segment
        empty, over = narrow * exp(-each), narrow + 2 * wide - need + 1
        # Chernoff's bound on the chance of more empty segments than can be left out
        crowded = 1 if empty >= over else exp(over - empty + over * log(empty / over)) if empty else 0
        return narrow + wide * (1 + each) + CROWD * (crowded + wide * exp(-each) * (1 + each))

    choices = [(max(0, need + spare - 2 * wide), wide) for spare in range(0, need // 4 + 2, step)
               for wide in range(0, (need + 1) // 2 + 1, step)]
    return min(choices, key=lambda c: cost(*c))


def bands(size: int, least: int) -> range:
    """The bands in which a set of ``size`` members may meet an equal or larger one, or is the larger one itself."""
    low, high = np.searchsorted(EDGES, [size, 100 * size // least], side="left")
    return range(low, high + 1)


def subset_keys(members: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's subsets, with the band in the last 6 bits, and what kind of subset each is."""
    keys, kinds = [], []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(members, dtype=np.uint64)])
    for band in bands(len(members), least):
        narrow, wide = allocate(int(EDGES[band]), least)
        # members are sorted and segments are ranges of hashes
        segment = ((members >> np.uint64(32)) * np.uint64(narrow + wide)) >> np.uint64(32)
        ends = np.searchsorted(segment, np.arange(narrow + wide + 1, dtype=np.uint64))
        subsets = np.diff(sums[ends])
        inside = slice(0, ends[wide])
        place = np.concatenate([np.arange(narrow + wide, dtype=np.uint64), segment[inside]])
        mixed = np.concatenate([subsets, subsets[segment[inside].astype(np.int64)] - members[inside]]) + place * PLACES[0]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * PLACES[1]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * PLACES[2]
        keys.append(mixed & ~np.uint64(63) | np.uint64(band))
        kinds.append(np.repeat(np.array([WHOLE, NARROW, WITHOUT_ONE], np.int8), [wide, narrow, ends[wide]]))
    return np.concatenate(keys).view(np.int64), np.concatenate(kinds)


def all_keys(docs: DataFrame, size: int, least: int) -> DataFrame:
    """(key, id, kind) of every subset of every text of ``docs`` (id, text)."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 500).columns)
                made = [(i, *subset_keys(members, least)) for i, t in zip(ids, texts, strict=True)
                        if len(members := ngrams(t, size))]
                if made:
                    ids, keys, kinds = zip(*made, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), pa.array(np.repeat(ids, [len(k) for k in keys])),
                         pa.array(np.concatenate(kinds))], names=["key", "id", "kind"])

    return docs.mapInArrow(run, "key long, id long, kind byte")


def parity(members: np.ndarray) -> np.ndarray:
    """512 bits, each telling whether an odd number of members belongs to it. Two sets differ in as many members at least
    as they do in bits."""
    bits = np.bincount((members & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def add_members(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` (id, text) with the hashed ``members`` of each set in place of the text, and its parities."""
    def make():
        def run(texts):
            found = [ngrams(t, size) for t in texts]
            odd = np.array([parity(m) for m in found], np.int64).reshape(-1, len(PARITY))
            return [pa.array([m.view(np.int64) for m in found], pa.list_(pa.int64())), *map(pa.array, odd.T.copy())]
        return run

    fields = [T.StructField("members", T.ArrayType(T.LongType())), *[T.StructField(c, T.LongType()) for c in PARITY]]
    return add_columns(docs, [F.col("text")], fields, make, keep=["id"])


def describe(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(id, n, a, b) per row: the size of its set and two hashes of the whole set."""
    def make():
        def run(texts):
            found = [ngrams(t, size) for t in texts]
            whole = [(m.sum(dtype=np.uint64), ((m ^ (m >> np.uint64(32))) * PLACES[3]).sum(dtype=np.uint64)) for m in found]
            a, b = np.array(whole, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            return [pa.array([len(m) for m in found], pa.int64()), pa.array(a), pa.array(b)]
        return run

    fields = [T.StructField(c, T.LongType()) for c in ("n", "a", "b")]
    return add_columns(docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text")),
                       [F.col("text")], fields, make, keep=["id"])


def shared_subsets(docs: DataFrame, sizes: DataFrame, size: int, least: int) -> DataFrame:
    """(key, id, kind, n) of subsets that sets share, without the most frequent that each can leave out.

    ``sizes``: (id, n, sets) of the documents to compare. A document of several sets leaves out none.
    """
    keys = all_keys(docs, size, least)
    # each key comes once, so a hash table of them has no hot part and spares sorting the subsets
    several = keys.groupBy("key").count().where("count > 1").hint("shuffle_hash")
    found = keys.join(several, "key").join(sizes, "id")
    limits = docs.sparkSession.createDataFrame(
        [(band, top, narrow + 2 * wide) for band, top in enumerate(EDGES.tolist()[:45])
         for narrow, wide in [allocate(top, least)]], "band int, top long, capacity int")
    farthest = difference(F.col("n") + F.least("top", F.floor(F.col("n") * 100 / least)), least)
    spare = F.when(F.col("sets") == 1, F.col("capacity") - 1 - farthest).otherwise(0)
    frequent_first = Window.partitionBy("id", "band", F.col("kind") == NARROW).orderBy(F.desc("count"), "key")
    return (found.withColumn("band", F.col("key").bitwiseAND(63).cast("int")).join(F.broadcast(limits), "band")
            .withColumn("rank", F.row_number().over(frequent_first))
            .where((F.col("kind") != NARROW) | (F.col("rank") > spare)).select("key", "id", "kind", "n"))


def one_with_all(groups: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of a member of each group with all others that aren't in its component yet."""
    whole = F.when(F.col("kind") != WITHOUT_ONE, F.struct(F.xxhash64(F.col("id"), F.lit(turn)), "id", "root"))
    centres = groups.groupBy("key").agg(F.min(whole).alias("centre"))
    return groups.join(centres, "key").where("root != centre.root").select(
        F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))


def all_apart(groups: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) of members of a group in different components that may be similar by size and parities."""
    left = groups.join(sets.drop("members"), "id")
    right = left.select("key", *[F.col(c).alias(f"{c}_") for c in left.columns if c != "key"])
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_"))) for c in PARITY)
    near = (F.col("id") < F.col("id_")) & (F.col("root") != F.col("root_")) & (F.least("kind", "kind_") != WITHOUT_ONE)
    sizes = 100 * F.least("n", "n_") >= least * F.greatest("n", "n_")
    return left.join(right, (left.key == right.key) & near & sizes & (
        apart <= difference(F.col("n") + F.col("n_"), least))).select(F.col("id").alias("a"), F.col("id_").alias("b"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar."""
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.distinct().join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b")
            .where(100 * both >= least * (F.size("x") + F.size("y") - both)).select("a", "b"))


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                 least: int = 80) -> DataFrame:
    """Per row of ``docs`` its id, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``size`` words, or all words as one run if they are fewer. Texts are linked if
    their sets share at least ``least`` percent of their members, and ``component_id`` is the smallest id in reach. A null
    text, or one without words, has an empty set and is linked with nothing. Rows that share an id count as one document,
    which is linked with whatever one of them is. A row without an id has no component.
    """
    spark = docs.sparkSession

    def kept(df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_path(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    known = kept(describe(docs, id_col, text_col, size), "set-sizes")
    groups = known.where("n > 0 AND id IS NOT NULL").groupBy("n", "a", "b").agg(F.min("id").alias("first"))
    sizes = groups.groupBy(F.col("first").alias("id")).agg(F.max("n").alias("n"), F.count("*").alias("sets"))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text")).where("id IS NOT NULL")
    shared = kept(shared_subsets(texts, sizes, size, least), "shared-subsets")
    sets = kept(add_members(texts.join(shared.select("id").distinct(), "id", "left_semi"), size), "sets")
    roots = known.join(groups, ["n", "a", "b"]).where("id != first").select(
        F.col("id").alias("node"), F.col("first").alias("root"))
    for turn in range(TURNS + 1):
        members = shared.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        several = members.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("key")
        members = kept(members.join(several, "key"), "unsettled-subsets")
        shared = members.drop("root")  # components only grow, so the others stay settled
        pairs = one_with_all(members, turn) if turn < TURNS else all_apart(members, sets, least)
        roots = smallest_reachable(similar_pairs(pairs, sets, least).union(roots))
    return known.join(roots, known.id == roots.node, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
