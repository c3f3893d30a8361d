"""The model matrix and the row selections built on it: the stratified
split, the explanation sample, example rows and class weights.

Every random choice is a seeded hash of the row, never ``rand()`` or row
position, so the same rows give the same split, sample and examples however
they are ordered or partitioned.  Exact ranks are computed without a
window over a whole class (which would run in one task per class): rows are
bucketed by the leading bits of their hash, ranked within each bucket, and
offset by the cumulative bucket sizes from a small count table.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.columns import is_finite_number

LABEL = "accepted_pr"
ID = "id"

# Candidate model features, in model order; those present are used, then
# every agent indicator column.  merged_hour, language and
# repo_description_length are deliberately never modelled.
FEATURE_CANDIDATES = [
    "title_length", "body_length", "commits", "changed_files", "additions", "deletions",
    "total_changes", "num_comments", "num_review_comments", "num_reviews",
    "num_reviewers_unique", "has_issue_linked", "pr_duration_days", "created_hour",
    "followers", "public_repos", "author_tenure_days", "forks", "stars",
]
INDICATOR_PREFIX = "agent_"


def model_features(columns, candidates=FEATURE_CANDIDATES, prefix: str = INDICATOR_PREFIX) -> list[str]:
    present = [c for c in candidates if c in columns]
    return present + [c for c in columns if c.startswith(prefix) and c not in present]


def model_matrix(enriched: DataFrame, candidates=FEATURE_CANDIDATES, label: str = LABEL,
                 id_col: str = ID) -> DataFrame:
    """id, the label as int, then the model features as finite doubles."""
    feats = model_features(enriched.columns, candidates)
    cols = [F.col(id_col), F.coalesce(F.col(label), F.lit(0)).cast("int").alias(label)]
    for f in feats:
        x = F.col(f).cast("double")
        cols.append(F.when(is_finite_number(x), x).otherwise(F.lit(0.0)).alias(f))
    return enriched.select(*cols)


def feature_columns(matrix: DataFrame, label: str = LABEL, id_col: str = ID) -> list[str]:
    return [c for c in matrix.columns if c not in (label, id_col, "split", "weight")]


def seeded_hash(seed: int, purpose: str, *cols) -> F.Column:
    """A 60-bit non-negative hash of the row key, independent per seed and
    purpose: the leading 15 hex digits of md5('<seed>:<purpose>:<key>...').

    md5 of the same text is the same in every engine, so the split, sample
    and examples can be reproduced outside Spark; its ordering agrees with
    the ordering of the full digest text up to 60-bit ties, which are broken
    by the id and then by the whole row.
    """
    parts = [F.lit(f"{int(seed)}:{purpose}")]
    for c in cols:
        parts += [F.lit(":"), (F.col(c) if isinstance(c, str) else c).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 15), 16, 10).cast("bigint")


def row_hash(df: DataFrame) -> F.Column:
    """A hash of every column: the final tie-breaker between rows that share
    an id (a PR repeated by a duplicated author row)."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def bucket_bits(rows: int, target: int = 200_000, lo: int = 4, hi: int = 16) -> int:
    """Hash-prefix bits so that buckets hold about ``target`` rows."""
    return max(lo, min(hi, math.ceil(math.log2(max(1, rows) / target + 1))))


def ordered_positions(df: DataFrame, key: str, ties, partition_cols=(), bits: int = 8,
                      pos_col: str = "pos") -> DataFrame:
    """0-based position of each row, ordered by the hash column ``key`` then
    ``ties``, within each ``partition_cols`` group.

    ``key`` must be a non-negative 60-bit hash (``seeded_hash``).  Rows are
    split into 2**bits buckets by its leading bits (so bucket order follows
    key order), numbered within their bucket in parallel,
    and shifted by the number of rows in earlier buckets.  The offset table
    has at most 2**bits rows per group, a bound fixed by ``bits``, so it is
    broadcast.
    """
    parts = list(partition_cols)
    bucket = F.shiftright(F.col(key), 60 - bits).alias("_bucket")
    b = df.select("*", bucket)
    w = Window.partitionBy(*parts, "_bucket").orderBy(F.col(key), *[F.col(t) for t in ties])
    ranked = b.withColumn("_in_bucket", F.row_number().over(w) - 1)
    sizes = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(c).alias(f"_o_{c}") for c in parts], F.col("_bucket").alias("_o_bucket"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # Group keys may be NULL (a NULL label is a class of its own), so they
    # are matched null-safely.
    cond = [ranked["_bucket"] == offsets["_o_bucket"]] + [ranked[c].eqNullSafe(offsets[f"_o_{c}"]) for c in parts]
    return (ranked.join(F.broadcast(offsets), cond)
            .select(*[ranked[c] for c in df.columns],
                    (F.col("_offset") + F.col("_in_bucket")).cast("long").alias(pos_col)))


def test_quotas(class_sizes: dict, test_size: float) -> dict:
    """Test rows per class: ceil(test_size * n) shared by largest remainder
    of test_size times each class size, a tie going to the smaller label."""
    share = Fraction(str(test_size))
    n = sum(class_sizes.values())
    total = math.ceil(share * n)
    exact = {k: share * v for k, v in class_sizes.items()}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    # Ties go to the smaller label; a NULL label sorts last.
    order = sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k is None, k if k is not None else 0))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(matrix: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label: str = LABEL, id_col: str = ID) -> DataFrame:
    """Every input row with a ``split`` column, 'train' or 'test'.

    Exactly ceil(test_size * n) rows are test.  With exactly two label
    values the test rows are shared between the classes by largest
    remainder; otherwise they are drawn from all rows together.  Only the
    per-class counts (at most three rows) reach the driver.
    """
    classes = matrix.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(3).collect()
    stratified = len(classes) == 2
    if stratified:
        sizes = {r[label]: r["n"] for r in classes}
    else:
        sizes = {None: matrix.count()}
    quota = test_quotas(sizes, test_size)
    n = sum(sizes.values())
    keyed = matrix.select("*", seeded_hash(seed, "split", id_col).alias("_h"),
                          row_hash(matrix).alias("_rh"))
    parts = [label] if stratified else []
    ranked = ordered_positions(keyed, "_h", [id_col, "_rh"], parts, bits=bucket_bits(n), pos_col="_pos")
    if stratified:
        limit = F.lit(0)
        for k, q in quota.items():
            limit = F.when(F.col(label).eqNullSafe(F.lit(k)), F.lit(q)).otherwise(limit)
    else:
        limit = F.lit(quota[None])
    return (ranked.withColumn("split", F.when(F.col("_pos") < limit, "test").otherwise("train"))
            .drop("_h", "_rh", "_pos"))


def explanation_sample(train: DataFrame, n: int = 2000, seed: int = 42, id_col: str = ID) -> DataFrame:
    """Exactly min(n, rows) rows without replacement: the ``n`` smallest
    seeded hashes.  Planned as ``TakeOrderedAndProject``, so each task keeps
    at most ``n`` rows and the driver never sees more than ``n`` per task."""
    keyed = train.select("*", seeded_hash(seed, "sample", id_col).alias("_h"),
                         row_hash(train).alias("_rh"))
    return keyed.orderBy("_h", id_col, "_rh").limit(n).drop("_h", "_rh")


def first_per_class(test: DataFrame, seed: int = 42, label: str = LABEL, id_col: str = ID) -> DataFrame:
    """One row per label value present: the row with the smallest seeded
    hash, the same on every run."""
    keyed = test.select(label, id_col, seeded_hash(seed, "example", id_col).alias("_h"),
                        row_hash(test).alias("_rh"))
    pick = F.min(F.struct("_h", id_col, "_rh")).alias("_pick")
    return keyed.groupBy(label).agg(pick).select(F.col(f"_pick.{id_col}").alias(id_col), label)


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (classes * rows) per label value."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()  # over the per-class counts only
    n = F.sum("rows").over(every)
    c = F.count(F.lit(1)).over(every)
    return counts.select(label, "rows", (n / (c * F.col("rows"))).cast("double").alias("weight"))


def with_class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Training rows with a ``weight`` column; the class table has one row
    per class, so it is broadcast."""
    return train.join(F.broadcast(class_weights(train, label).select(label, "weight")), label)
