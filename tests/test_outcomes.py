import datetime as dt

from pyspark.sql import functions as F

from mergelens.operators import opening, outcomes
from mergelens.operators.model import ForestParams

START = dt.datetime(2025, 3, 1)


def test_merge_latency_per_stars_bucket(spark):
    def pr(number, repo, hours):
        merged = None if hours is None else START + dt.timedelta(hours=hours)
        return number, repo, "closed", START, merged

    prs = spark.createDataFrame([*(pr(i, 1, i) for i in range(1, 11)), pr(11, 2, None), pr(12, 9, -3), pr(13, None, 5)],
                                "id long, repo_id long, state string, created_at timestamp, merged_at timestamp")
    repos = spark.createDataFrame([(1, 99), (2, 10_000), (3, 5)], "id long, stars long")
    rows = {tuple(r) for r in outcomes.merge_latency_by_repository_size(prs, repos).collect()}
    assert rows == {("10-99", 10, 10, 5.0, 9.0), ("10000+", 1, 0, None, None), ("unknown", 2, 2, -3.0, 5.0)}


def test_a_commit_at_the_time_of_the_request_does_not_answer_it(spark):
    prs = spark.createDataFrame([(1, "a", "closed", START), (2, "a", "open", None)],
                                "id long, agent string, state string, merged_at timestamp")
    hour = dt.timedelta(hours=1)
    reviews = spark.createDataFrame([(1, 1, "CHANGES_REQUESTED", START)] * 2 + [(2, 2, "CHANGES_REQUESTED", START)],
                                    "id long, pr_id long, state string, submitted_at timestamp")
    events = spark.createDataFrame([(1, "committed", START + 3 * hour), (1, "committed", START + 2 * hour),
                                    (1, "closed", START + hour), (2, "committed", START)],
                                   "pr_id long, event string, created_at timestamp")
    rows = outcomes.change_request_response_by_agent(prs, reviews, events).collect()
    assert [tuple(r) for r in rows] == [("a", 2, 1, 2.0, 1.0, 0.0)]


def test_each_month_is_forecast_from_the_months_before(spark):
    """Long titles are accepted, so the second and third month are forecast without a fault; the first has no past."""
    rows = [(i, "ab"[i // 2 % 2], i % 2, 50 * (i % 2) + i % 5, START + dt.timedelta(days=i % 85)) for i in range(600)]
    features = spark.createDataFrame(rows, "id long, agent string, accepted_pr int, title_length int, created_at timestamp") \
        .withColumn("closed_at", F.col("created_at") + F.expr("INTERVAL 1 HOUR"))
    found = opening.backtest_by_month(features, ForestParams(num_trees=10, max_depth=4)).orderBy("month").collect()
    assert [r.month for r in found] == ["2025-04", "2025-05"]
    assert all(r.accuracy == r.auc == 1 for r in found)
    assert found[1].train_rows == found[0].train_rows + found[0].test_rows


def test_a_file_is_reworked_by_a_later_merge_within_thirty_days(spark):
    days = [0, 0, 30, 61, None]  # equal times are not later; 30 days still count, 31 don't
    prs = spark.createDataFrame([(i, 1, "a", "closed", None if d is None else START + dt.timedelta(days=d))
                                 for i, d in enumerate(days)] + [(9, 2, None, "closed", START)],
                                "id long, repo_id long, agent string, state string, merged_at timestamp")
    details = spark.createDataFrame([(i, "x.py") for i in (0, 0, 1, 2, 3, 4)] + [(0, "y.py"), (0, None)],
                                    "pr_id long, filename string")
    rows = {tuple(r) for r in outcomes.rework_after_merge_by_agent(prs, details).collect()}
    assert rows == {("a", 4, 5, 2, 0.4), (None, 1, 0, 0, None)}
