"""Running sums over long ordered groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, by: list[str], block: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with columns that add up ``sums`` over the rows of the same ``by`` values, in ``order``, up to each row.

    ``block`` cuts a group into stretches and must not fall in that order. Only stretches are sorted, each for itself, and
    what lies before a stretch is added from the stretches' totals, so a group of any size is spread over many tasks.
    ``df`` is read twice; pass rows that stay the same.
    """
    rows = df.withColumns({"_block": block, **{f"_{name}": value for name, value in sums.items()}})
    inside = Window.partitionBy(*by, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*by, "_block").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in sums]).select(
        *[F.col(c).alias(f"_of_{c}") for c in [*by, "_block"]],
        *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*by, "_block"]])
    return rows.withColumns({n: F.sum(f"_{n}").over(inside) for n in sums}).join(totals, same).select(
        *df.columns, *[(F.col(n) + F.col(f"_before_{n}")).alias(n) for n in sums])
