"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products. Anchors are compared with all rows in cells of bounded size, dealt over the cluster. Inside a
cell, each vector is summarised by the mean and the deviation of its segments. The product of two segments lies within the
product of their deviations around the product of their means, so the summaries bound a score from both sides. Coarse
segments are refined into finer ones, and rows that no anchor can use any more are dropped before the exact scores are
computed.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.llm.vectors import finite_vectors, matrix, whole_components
from mergelens.session import fresh_path

#: Most anchors, and most rows, of one cell.
CELL = 131_072
#: Anchors and rows that are scored at once.
TILE = (128, 4096)
#: Segments of a vector, from coarse to fine.
SEGMENTS = (8, 32)
LOWEST, HIGHEST = -2**62, 2**62


def summarise(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, weighted so that their products bound inner products."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    squares = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, edges[:-1], axis=1)
    return means * np.sqrt(lengths), np.sqrt(squares)


def best_in_cell(anchors: dict, rows: dict, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of anchors and rows, and their scores: for each anchor the ``count`` best rows of its own or of any
    other label whose scores lie from ``low`` to ``high``. Equal scores go by id."""
    least = anchors["low"].astype(float)
    best = np.empty((3, 0))
    coarse = [(summarise(anchors["vector"], n), summarise(rows["vector"], n)) for n in SEGMENTS]
    for top in range(0, len(least), TILE[0]):
        own = slice(top, top + TILE[0])
        low, high = least[own], anchors["high"][own].astype(float)
        found = np.empty((3, 0))
        for left in range(0, len(rows["id"]), TILE[1]):
            at = np.arange(left, min(left + TILE[1], len(rows["id"])))
            for (means, spreads), (row_means, row_spreads) in coarse:
                middle, reach = means[own] @ row_means[at].T, spreads[own] @ row_spreads[at].T + 0.5
                at = at[((middle + reach >= low[:, None]) & (middle - reach <= high[:, None])).any(axis=0)]
            scores = anchors["vector"][own] @ rows["vector"][at].T
            usable = (anchors["label"][own, None] == rows["label"][at]) == same_label
            usable &= (anchors["id"][own, None] != rows["id"][at]) & (scores <= high[:, None])
            scores[~usable] = -np.inf
            if len(at) > count:
                low = np.maximum(low, np.partition(scores, -count, axis=1)[:, -count])
            i, j = np.nonzero(scores >= low[:, None])
            found = np.hstack([found, [i + top, at[j], scores[i, j]]])
            order = np.lexsort((rows["id"][found[1].astype(int)], -found[2], found[0]))
            found = found[:, order]
            rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
            found = found[:, rank < count]
        best = np.hstack([best, found])
    return best[0].astype(int), best[1].astype(int), best[2].astype(np.int64)


def parts(rows: int, tasks: int) -> int:
    """Into how many parts rows are dealt: enough for all tasks, and for parts of at most CELL rows."""
    return max(ceil(rows / CELL), min(tasks, ceil(rows / TILE[1])), 1)


def best_rows(anchors: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """For each row of ``anchors`` (id, target, label, vector, low, high) the ``count`` best rows in reach, ranked."""
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    across, down = parts(rows.count(), tasks), parts(anchors.count(), 1)

    def dealt(df: DataFrame, own: str, into: int, other: str, copies: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(into)).cast("int"), "size": F.size("vector"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))}).groupBy("size", "a", "r")

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [{c: matrix(t[c], key[0].as_py()) if c == "vector" else t[c].to_numpy()
                  for c in t.column_names if c in ("id", "label", "vector", "low", "high")} for t in (left, right)]
        at, found, scores = best_in_cell(*sides, count, same_label)
        return pa.table({"anchor_id": left["id"].take(at), "target": left["target"].take(at),
                         "id": right["id"].take(found), "score": scores})

    cells = dealt(anchors, "a", down, "r", across).cogroup(dealt(rows, "r", across, "a", down)).applyInArrow(
        compare, "anchor_id long, target long, id long, score long")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor, a row whose id is divisible by ``every``, and each of its positives: ranked hard negatives.

    Positives are the ``positives`` other rows of the anchor's label with the highest scores. Negatives are the
    ``negatives`` best rows of other labels whose score is between ``least`` and ``most`` percent of the positive's.
    Equal scores go by id. Scores are those of components in steps of 1/256. Rows with a null id or label, and vectors that
    are null or empty or have a component that is null or not finite, take no part. Of rows with one id the smallest by
    label and vector counts. Vectors of different length are not compared.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "labelled-vectors")
    known = finite_vectors(rows, vector_col).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
        whole_components(vector_col).alias("vector")).dropna()
    known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").write.parquet(path)
    # read twice, since the cells take two independent tables
    known, anchors = spark.read.parquet(path), spark.read.parquet(path).where(F.col("id") % every == 0)
    alike = best_rows(anchors.withColumns({"target": F.lit(0).cast("long"), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)}),
                      known, positives, same_label=True)
    path = fresh_path(spark, "positives")
    alike.select(F.col("anchor_id").alias("id"), F.col("id").alias("target"), "score").write.parquet(path)
    alike = spark.read.parquet(path)
    # for a negative score, the lower limit is above the upper one
    limits = {"low": F.expr(f"({least} * score + 99) div 100"), "high": F.expr(f"{most} * score div 100")}
    found = best_rows(anchors.join(alike.where("score >= 0"), "id").withColumns(limits), known, negatives, same_label=False)
    scores = alike.select(F.col("id").alias("anchor_id"), "target", F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "target"]).select(
        "anchor_id", F.col("target").alias("positive_id"), F.col("rank").cast("int"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
