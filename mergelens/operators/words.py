"""Words that mark accepted or rejected pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators.features import acceptance_label

#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words_by_outcome(pr: DataFrame) -> DataFrame:
    """Per word of titles and bodies: how many accepted and rejected PRs have it, and how strongly it tells them apart.

    ``log_odds`` is the log of the ratio between the odds of the word in accepted and in rejected PRs, with half a PR added
    to every count; ``z`` is that in standard errors. Each PR counts once per word. Only closed PRs count.
    """
    closed = pr.where("state = 'closed'").withColumn("accepted", acceptance_label(F.col("state"), F.col("merged_at")))
    text = F.concat_ws(" ", "title", "body")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    counts = closed.select("accepted", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("accepted").alias("accepted_prs"), F.sum(1 - F.col("accepted")).alias("rejected_prs"))
    a, r = F.col("accepted_prs") + 0.5, F.col("rejected_prs") + 0.5
    not_a = closed.agg(F.sum("accepted")).scalar() - F.col("accepted_prs") + 0.5
    not_r = closed.agg(F.sum(1 - F.col("accepted"))).scalar() - F.col("rejected_prs") + 0.5
    return counts.withColumn("log_odds", F.log(a / not_a) - F.log(r / not_r)).withColumn(
        "z", F.col("log_odds") / F.sqrt(1 / a + 1 / not_a + 1 / r + 1 / not_r))
