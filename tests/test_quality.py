from mergelens.operators import quality
from tests import fixtures


def test_repeats_treat_null_and_nan_as_equal(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), None), (1, float("nan"), None), (1, 0.0, "a"), (1, -0.0, "a"), (2, 1.0, "a|b"),
         (2, 1.0, "a"), (None, None, None), (None, None, None)],
        "k BIGINT, x DOUBLE, s STRING")
    r = quality.duplicate_rows({"t": df}).first()
    assert (r["rows"], r["distinct_rows"], r["repeated_rows"]) == (8, 5, 3)


def test_key_conflicts_count_variants(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, None), (3, None)],
                               "id BIGINT, v STRING")
    out = {r["id"]: (r["rows"], r["variants"]) for r in quality.dimension_key_conflicts({"author": df}).collect()}
    assert out == {1: (3, 2), 3: (2, 1)}


def test_quarantine_reasons(spark):
    t = fixtures.tables(spark)
    pr = t["pr"].union(spark.createDataFrame(
        [(5, 1, None, None, "p1", "merged", "t", None, "N/A", "2025-01-01T00:00:00Z", None),
         (6, 1, 10, 100, "p1", "closed", "t", None, "2025-01-02T00:00:00Z", "2025-01-01T00:00:00Z", None)],
        fixtures.PR_SCHEMA))
    got = {(r["id"], r["reason"]) for r in quality.quarantine_bad_rows(pr, t["user"], t["repo"]).collect()}
    assert got == {(3, "unknown_author"), (4, "bad_merged_at"), (4, "unknown_repository"),
                   (5, "bad_created_at"), (5, "bad_state"), (5, "unknown_author"), (5, "unknown_repository"),
                   (6, "closed_before_created")}
