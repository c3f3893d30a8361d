import math

import pytest
from pyspark.sql import functions as F

from mergelens.operators import features as feat
from mergelens.operators import joins, rollups
from tests import fixtures


def _by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_enriched_features_match_hand_computed_values(spark):
    t = fixtures.tables(spark)
    enriched = feat.enrich_pr_features(feat.build_pr_features(t, keep_created_at=True), t["user"], t["repo"])
    rows = _by_id(enriched)
    assert sorted(rows) == [1, 2, 3, 4]
    for column, expected in fixtures.EXPECTED.items():
        got = [rows[i][column] for i in (1, 2, 3, 4)]
        for g, e in zip(got, expected):
            if e is None:
                assert g is None, (column, got)
            else:
                assert g is not None and math.isclose(g, e, abs_tol=1e-9), (column, got, expected)


def test_feature_columns_and_no_missing_numbers(spark):
    t = fixtures.tables(spark)
    out = feat.build_pr_features(t)
    assert out.columns == feat.FEATURE_COLUMNS + ["agent_p1", "agent_p2"]
    numeric = [c for c, t_ in out.dtypes if t_ in ("int", "bigint", "double") and c not in feat.KEY_COLUMNS]
    bad = out.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in numeric)).count()
    assert bad == 0


def test_agent_filter_keeps_every_indicator(spark):
    t = fixtures.tables(spark)
    out = feat.build_pr_features(t, agent_filter="p1")
    assert sorted(r["id"] for r in out.collect()) == [1, 3]
    assert "agent_p2" in out.columns


def test_missing_or_keyless_child_tables_give_zero(spark):
    t = fixtures.tables(spark)
    t["pr_comments"] = t["pr_comments"].drop("pr_id")
    t.pop("pr_reviews")
    t["related_issue"] = spark.createDataFrame([], "id BIGINT, pr_id DOUBLE")
    out = _by_id(feat.build_pr_features(t))
    assert all(out[i]["num_comments"] == 0 and out[i]["num_reviews"] == 0 and out[i]["has_issue_linked"] == 0
               for i in out)


def test_no_agent_column_adds_no_indicator(spark):
    t = fixtures.tables(spark)
    t["pr"] = t["pr"].drop("agent")
    out = feat.build_pr_features(t)
    assert not [c for c in out.columns if c.startswith("agent_")]


def test_indicator_name_clash_fails_naming_values(spark):
    df = spark.createDataFrame([(1, "Otto Dev"), (2, "otto-dev")], "id BIGINT, agent STRING")
    with pytest.raises(feat.CategoryError, match="Otto Dev"):
        feat.agent_one_hot(df)


def test_nan_and_infinity_become_zero(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("inf")), (2, float("-inf")), (3, None), (4, 2.5)],
                               "pr_id BIGINT, additions DOUBLE")
    out = sorted(tuple(r) for r in feat.sanitize(df).collect())
    assert out == [(1, 0.0), (1, 0.0), (2, 0.0), (3, 0.0), (4, 2.5)]


def test_churn_skips_nan_and_null(spark):
    df = spark.createDataFrame([(1, float("nan"), 1.0, 1.0), (1, 2.0, None, 2.0), (2, None, None, None)],
                               "pr_id BIGINT, additions DOUBLE, deletions DOUBLE, changes DOUBLE")
    rows = {r["pr_id"]: r for r in rollups.churn_totals(df).collect()}
    assert rows[1]["additions"] == 2.0 and rows[1]["deletions"] == 1.0 and rows[1]["total_changes"] == 3.0
    assert rows[2]["additions"] == 0.0


def test_duplicate_author_multiplies_rows_and_both_forks_names_prefer_forks(spark):
    t = fixtures.tables(spark)
    t["user"] = t["user"].unionByName(t["user"].where("id = 100"))
    t["repo"] = t["repo"].withColumn("forks", F.lit(1).cast("bigint"))
    enriched = feat.enrich_pr_features(feat.build_pr_features(t, keep_created_at=True), t["user"], t["repo"])
    counts = {r["id"]: r["n"] for r in enriched.groupBy("id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 2}
    assert {r["forks"] for r in enriched.where("repo_id = 10").collect()} == {1}


def test_column_clash_fails(spark):
    t = fixtures.tables(spark)
    features = feat.build_pr_features(t, keep_created_at=True).withColumn("language", F.lit("x"))
    with pytest.raises(joins.ColumnClashError, match="language"):
        feat.enrich_pr_features(features, t["user"], t["repo"])


def test_review_comments_by_repository_are_at_most_number_only(spark):
    prs = spark.createDataFrame([(1, 7, "r10"), (2, 7, "r20"), (3, 9, "r99")],
                                "id BIGINT, number BIGINT, repo_url STRING")
    rc = fixtures.tables(spark)["pr_review_comments_v2"]
    by_repo = {r["id"]: r["num_review_comments"] for r in rollups.review_comment_counts_by_repo(prs, rc).collect()}
    assert by_repo == {1: 2, 2: 0, 3: 1}


def test_preview_puts_null_ids_last(spark, data_root, monkeypatch):
    from mergelens.plans import jobs
    root = f"{data_root}/sf0.001"
    tables = jobs._tables(spark, root, jobs.FEATURE_TABLES)
    want = [r["id"] for r in tables["pr"].select("id").orderBy("id").limit(5).collect()]
    unnamed = tables["pr"].limit(3).withColumn("id", F.lit(None).cast("long"))
    tables["pr"] = tables["pr"].unionByName(unnamed)
    monkeypatch.setattr(jobs, "_tables", lambda *_: tables)
    assert [r["id"] for r in jobs.preview_features(spark, root).collect()] == want
