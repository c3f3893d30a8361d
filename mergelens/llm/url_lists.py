"""Judge captured URLs by the block lists that were in force when they were fetched.

Dated list entries become validity intervals per domain. Each host gets the intervals of its domain and of the domains
above it once, however often it was captured; a capture then looks up those that hold at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Host of an absolute URL in lower case, without user, port and final dot; null if there is none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@\s]*@)?([^/?#:@\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, category, valid_from, valid_to) from dated entries (domain, category, action, listed_at).

    An ``add`` holds until the next ``remove`` of the same domain and category, or for good (null ``valid_to``). If
    both carry the same time, the ``add`` counts. Entries without a domain or time are left out.
    """
    key = ["domain", "category"]
    states = entries.where("domain is not null and listed_at is not null").groupBy(
        F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "category", "listed_at").agg(
        F.max(F.coalesce(F.col("action") == "add", F.lit(False))).alias("listed"))
    order = W.partitionBy(*key).orderBy("listed_at")
    changes = states.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return changes.withColumn("valid_to", F.lead("listed_at").over(order)).where("listed").select(
        *key, F.col("listed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``allowed`` and, where not, the ``blocked_domain``, ``category`` and ``listed_since``.

    The most specific listed domain counts, then the first category by name. Captures without a host or time match no
    entry and are allowed. Repeated captures stay; input columns with the names of new ones are replaced.
    """
    new = ["allowed", "blocked_domain", "category", "listed_since"]
    rows = captures.select(*[F.col(f"`{c}`") for c in captures.columns if c.lower() not in new],
                           host(F.col(f"`{url_col}`")).alias("__host"), F.col(f"`{time_col}`").alias("__at"))
    labels = F.split("__host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = rows.select("__host").where("__host is not null").distinct().select(
        "__host", F.explode(above).alias("domain"))
    interval = F.struct((-F.length("domain")).alias("rank"), "category", "valid_from", "valid_to", "domain")
    listed = domains.join(validity_intervals(entries), "domain").groupBy("__host").agg(
        F.sort_array(F.collect_list(interval)).alias("__intervals"))
    active = F.filter("__intervals", lambda i: (i["valid_from"] <= F.col("__at"))
                      & (i["valid_to"].isNull() | (F.col("__at") < i["valid_to"])))
    first = F.get(active, F.lit(0))
    return rows.join(listed, "__host", "left").withColumn("__first", first).withColumns({
        "allowed": F.col("__first").isNull(), "blocked_domain": F.col("__first.domain"),
        "category": F.col("__first.category"), "listed_since": F.col("__first.valid_from"),
    }).drop("__host", "__at", "__intervals", "__first")
