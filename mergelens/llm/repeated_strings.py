"""Remove every byte that a string of 200 bytes covers which also starts somewhere else in the corpus.

Sorting all suffixes would move 200 bytes for each byte of text. Instead, each 200-byte window chooses one anchor inside
it by its content alone, so equal windows choose the same one, and neighbouring windows mostly share theirs. An anchor
stands for its run of windows, the segment. Three steps follow:

1. Anchors whose next 64 bytes are unique need no more work, and segments that occur twice as a whole are repeated.
2. For the others, the suffixes at the anchors are range-partitioned by their leading bytes, with splitters that Spark
   samples. Equal heads never straddle a boundary. In a partition, the windows are sorted eight bytes at a time, and
   only windows that still tie are looked at again; those that tie to the end are repeated. A head that very many
   different segments share would fill one task, so the windows of such segments are compared by 128-bit digests that
   Spark counts.
3. The runs of repeated windows return to their documents and cover what is to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.rows import add_columns, whole_text
from mergelens.session import fresh_path

WINDOW, HEAD = 200, 64
#: Anchors with the same head that one task sorts; the windows of more are counted by digest.
CROWDED = 10_000
ANCHOR = "key long, segment long, doc long, row int, at int, first int, last int"
CONTEXT = "head binary, doc long, row int, at int, first int, bytes binary"
KEYS = ["doc", "row"]
MULTIPLIER = 0x9E3779B97F4A7C15


def head_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``HEAD`` bytes from each position, by doubling the length hashed."""
    hashes, factor, size = data.astype(np.uint64) + np.uint64(1), MULTIPLIER, 1
    while size < HEAD:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % 2**64, 2 * size
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, position, first window, last window) of each anchor: the leftmost smallest hash in a window."""
    if len(data) < WINDOW:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    hashes = head_hashes(data)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size, wanted = 1, WINDOW - HEAD + 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if wanted > size:
        least = np.minimum(least[:size - wanted], least[wanted - size:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return hashes[at[first]], at[first], first, np.concatenate([first[1:], [len(at)]]) - 1


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(7)]
        for doc, row, text in zip(*batch.columns, strict=True):
            data = text.as_py().encode()
            keys, at, first, last = anchors(np.frombuffer(data, np.uint8))
            segments = [xxhash.xxh64_intdigest(data[a:b + WINDOW], c - a)
                        for a, b, c in zip(first.tolist(), last.tolist(), at.tolist(), strict=True)]
            for part, values in zip(parts, [keys.view(np.int64), np.array(segments, np.uint64).view(np.int64),
                                            np.full(len(at), doc.as_py()), np.full(len(at), row.as_py()), at, first,
                                            last], strict=True):
                part.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p), pa.int64() if i < 3 else pa.int32())
                                          for i, p in enumerate(parts)],
                                         names=["key", "segment", "doc", "row", "at", "first", "last"])


def packed(first: Column, last: Column) -> Column:
    return F.shiftleft(first.cast("long"), 32) + last


def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The head and the segment of each anchor asked for."""
    for batch in batches:
        rows = []
        for doc, row, text, asked in zip(*batch.columns, strict=True):
            data = text.as_py().encode()
            for anchor in asked.as_py():
                at, first, last = anchor["at"], anchor["first"], anchor["last"]
                rows.append((data[at:at + HEAD], doc.as_py(), row.as_py(), at, first, data[first:last + WINDOW]))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["head", "doc", "row", "at", "first", "bytes"])


def digest_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 128-bit digest of each window of the anchors asked for."""
    for batch in batches:
        for doc, row, text, asked in zip(*batch.columns, strict=True):
            data = text.as_py().encode()
            at = [w for anchor in asked.as_py() for w in range(anchor["first"], anchor["last"] + 1)]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(data[w:w + WINDOW]) for w in at), np.int64)
            runs = np.array(at, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests[::2]), pa.array(digests[1::2]), pa.array([doc.as_py()] * len(at), pa.int64()),
                 pa.array([row.as_py()] * len(at), pa.int32()), pa.array((runs << 32) + runs)],
                names=["a", "b", "doc", "row", "run"])


def tied(data: bytes, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which windows equal another one of their group: a multikey sort on eight bytes at a time."""
    digits = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    left = np.arange(len(starts))
    # the middle is the anchor, which a group shares: the ends tell windows apart first
    for offset in sorted(range(0, WINDOW, 8), key=lambda o: -abs(o - WINDOW / 2)):
        digit = digits[starts[left] + offset].astype(np.uint64)
        together = groups[1:] == groups[:-1]
        if offset == 0 or (together & (digit[1:] != digit[:-1])).any():
            order = np.lexsort((digit, groups))
            left, digit, groups = left[order], digit[order], groups[order]
            new = np.concatenate([[True], (groups[1:] != groups[:-1]) | (digit[1:] != digit[:-1])])
            groups = np.cumsum(new)
            more = np.bincount(groups)[groups] > 1
            left, groups = left[more], groups[more]
        if not len(left):
            break
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


def compare_windows(rows: pa.Table) -> pa.RecordBatch:
    """(doc, row, run) of the repeated windows among segments that are sorted by head."""
    column = {name: rows[name].combine_chunks() for name in rows.column_names}
    segments = column["bytes"].to_pylist()
    heads = column["head"].to_pylist()
    sizes = np.array([len(s) for s in segments])
    counts = sizes - WINDOW + 1
    owner = np.repeat(np.arange(len(segments)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    head = np.cumsum([0, *(a != b for a, b in zip(heads, heads[1:]))])
    at, first = column["at"].to_numpy(), column["first"].to_numpy()
    groups = head[owner] * WINDOW + (at - first)[owner] - within  # equal windows have their anchor at the same place
    found = tied(b"".join(segments), starts, groups)
    edge = np.diff(np.concatenate([[0], found, [0]]).astype(np.int8)) != 0
    edge[1:-1] |= found[1:] & found[:-1] & (owner[1:] != owner[:-1])
    opens = np.flatnonzero(edge[:-1] & found)
    closes = np.flatnonzero(edge[1:] & found)
    mine = owner[opens]
    runs = ((first[mine] + within[opens]).astype(np.int64) << 32) + first[mine] + within[closes]
    return pa.RecordBatch.from_arrays([column["doc"].take(pa.array(mine)), column["row"].take(pa.array(mine)),
                                       pa.array(runs)], names=["doc", "row", "run"])


def compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares segments head by head; a head that goes on in the next batch waits for it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        heads = batch.column(0).to_pylist()
        if not heads:
            continue
        cut = next((i for i in range(len(heads) - 1, 0, -1) if heads[i - 1] != heads[i]), 0)
        if cut == 0 and (not waiting or waiting[-1].column(0)[-1].as_py() == heads[0]):
            waiting.append(batch)
            continue
        yield compare_windows(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
        waiting = [batch.slice(cut)]
    if waiting:
        yield compare_windows(pa.Table.from_batches(waiting))


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: list[str] | None = None, crowded: int = CROWDED) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of each whole text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A text is its UTF-8 bytes; a null text is empty. A byte is removed if a string of 200 bytes covers it that also
    starts at any other place, in the same document or another; strings are judged on the input. ``n_spans`` counts
    the maximal runs removed. Repeated rows are copies of each other, so they lose all such strings. Input columns with
    the names of new ones are replaced; ``keep`` names those to return (default: all).
    """
    spark = docs.sparkSession
    doc = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-1))
    texts = docs.select(doc.alias("doc"), F.hash(text_col).alias("row"), whole_text(text_col).alias("text"))
    found = texts.mapInArrow(find_anchors, ANCHOR).repartition("key")
    whole, head = W.partitionBy("key", "segment"), W.partitionBy("key")
    path = fresh_path(spark, "repeated-anchors")
    found.withColumn("copy", F.row_number().over(whole.orderBy("doc", "at"))).withColumn(
        "copies", F.count("*").over(whole)).withColumn("heads", F.count("*").over(head)).withColumn(
        "fewest", F.min("copies").over(head)).where("heads > 1").drop("key", "segment").write.parquet(path)
    repeated = spark.read.parquet(path)

    # of a segment with copies, one stands for all when others share its head
    single = repeated.where("fewest = 1 and copy = 1")

    def with_texts(anchors_asked: DataFrame) -> DataFrame:
        asked = anchors_asked.groupBy(KEYS).agg(F.collect_list(F.struct("at", "first", "last")).alias("asked"))
        return texts.dropDuplicates(KEYS).join(asked, KEYS).select("doc", "row", "text", "asked")

    contexts = with_texts(single.where(F.col("heads") <= crowded)).mapInArrow(cut_contexts, CONTEXT)
    sorted_heads = contexts.repartitionByRange("head").sortWithinPartitions("head")
    partly = sorted_heads.mapInArrow(compare_sorted, "doc long, row int, run long")
    many = single.where(F.col("heads") > crowded)
    if not many.isEmpty():
        digests_path = fresh_path(spark, "window-digests")
        with_texts(many).mapInArrow(digest_windows, "a long, b long, doc long, row int, run long").write.parquet(
            digests_path)
        digests = spark.read.parquet(digests_path)
        found_twice = digests.groupBy("a", "b").count().where("count > 1")
        partly = partly.union(digests.join(found_twice, ["a", "b"], "left_semi").select(*KEYS, "run"))
    wholly = repeated.where("copies > 1").select(*KEYS, packed(F.col("first"), F.col("last")).alias("run"))
    runs = wholly.union(partly).groupBy(KEYS).agg(F.collect_list("run").alias("__runs"))

    new = {"kept", "n_bytes", "n_removed", "n_spans"}
    kept = [c for c in (keep or docs.columns) if c.lower() not in new]
    joined = docs.select(*[F.col(f"`{c}`") for c in kept], doc.alias("__doc"), F.hash(text_col).alias("__row"),
                         whole_text(text_col).alias("__text")).join(
        runs.withColumnsRenamed({"doc": "__doc", "row": "__row"}), ["__doc", "__row"], "left")
    fields = [T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType())
                                                       for n in ("n_bytes", "n_removed", "n_spans"))]
    return add_columns(joined, [F.col("__text"), F.col("__runs")], fields, lambda: remove_runs, kept)


def remove_runs(texts: list[str], runs: list[list[int] | None]) -> list[pa.Array]:
    rows = []
    for text, own in zip(texts, runs, strict=True):
        data, left, end, removed, spans = text.encode(), [], 0, 0, 0
        for run in sorted(own or []):
            first, last = run >> 32, (run & 0xFFFFFFFF) + WINDOW
            if first > end or not spans:
                left.append(data[end:first])
                spans += 1
                end = first
            removed += max(0, last - end)
            end = max(end, last)
        rows.append((b"".join([*left, data[end:]]), len(data), removed, spans))
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]


def string_digests(documents: DataFrame) -> DataFrame:
    """Per document its bytes, those removed, their runs, and the digest of the rest."""
    return drop_repeated_strings(documents, keep=["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
