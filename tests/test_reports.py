import math

import pandas as pd

from mergelens.operators import reports
from mergelens.operators.features import build_pr_features
from mergelens.sources.reader import load_tables
from mergelens.sources.schemas import FEATURE_TABLES


def test_review_latency_against_pandas(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd", FEATURE_TABLES)
    features = build_pr_features(t, keep_created_at=True)
    got = {(r["agent"], r["accepted_pr"]): r for r in
           reports.review_latency_by_agent(features, t["pr_reviews"]).collect()}

    f = features.select("id", "agent", "accepted_pr", "created_at").toPandas()
    rv = t["pr_reviews"].select("pr_id", "submitted_at").toPandas().dropna()
    first = rv.groupby("pr_id")["submitted_at"].min().rename("first")
    m = f.merge(first, left_on="id", right_index=True, how="left")
    m["hours"] = (m["first"] - m["created_at"]).dt.total_seconds() / 3600
    m["agent"] = m["agent"].astype(object).where(m["agent"].notna(), None)
    for (agent, label), g in m.groupby(["agent", "accepted_pr"], dropna=False):
        agent = None if isinstance(agent, float) and math.isnan(agent) else agent
        r = got[(agent, label)]
        assert r["prs"] == len(g) and r["reviewed_prs"] == g["hours"].notna().sum()
        waits = sorted(g["hours"].dropna())
        if waits:
            rank = waits.index(min(waits, key=lambda w: abs(w - r["p50_hours"])))
            assert abs(waits[rank] - r["p50_hours"]) < 1e-6
            assert abs(rank + 1 - 0.5 * len(waits)) <= 0.01 * len(waits) + 1


def test_calibration_deciles(spark):
    scored = spark.createDataFrame([(0.05, 0), (0.15, 1), (0.95, 1), (1.0, 1), (0.55, 0)],
                                   "probability DOUBLE, accepted_pr INT")
    out = {r["decile"]: r for r in reports.calibration_by_decile(scored).collect()}
    assert sorted(out) == [0, 1, 5, 9]
    assert out[9]["rows"] == 2 and out[9]["acceptance_rate"] == 1.0
    assert pd.isna(out.get(3))


def test_reviewer_counts_are_exact(spark):
    pr = spark.createDataFrame([(i, i % 2) for i in range(40)], "id long, repo_id long")
    reviews = spark.createDataFrame([(i, f"reviewer {(i + k) % 14}") for i in range(40) for k in range(3)] * 2,
                                    "pr_id long, user string")
    rows = reports.approx_reviewers_per_repo(pr, reviews).collect()
    assert {r.repo_id: r.reviewers for r in rows} == {0: 14.0, 1: 14.0}


def test_white_space_around_a_task_type_does_not_matter(spark):
    pr = spark.createDataFrame([(1, "closed", "2025-05-01T00:00:00Z", 1, 1, "x", None, None), (2, "open", None, 1, 1, "x", None, None)],
                               "id long, state string, merged_at string, repo_id long, user_id long, agent string, "
                               "created_at string, closed_at string")
    types = spark.createDataFrame([(1, "Fix\t"), (2, " fix\n")], "pr_id long, type string")
    assert [(r.task_type, r.prs) for r in reports.acceptance_by_task_type(pr, types).collect()] == [("fix", 2)]
