import random

from pyspark.sql import functions as F

from mergelens.operators import forecasts
from mergelens.operators.model import ForestParams
from mergelens.operators.running import running_sums


def test_running_sums_of_long_groups(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "a", "b"]), rng.randrange(500), rng.randrange(9)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, name string, x long, n long")
    got = running_sums(df, ["name"], F.floor(F.col("x") / 50), [F.col("x"), F.col("id")], {"until": F.col("n")}).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.until == sum(n for i, name, x, n in rows if name == r.name and (x, i) <= (r.x, r.id))


def test_open_prs_are_ranked_by_a_forest_of_closed_ones(spark, scratch):
    """Long titles were accepted. Other states than open and closed are neither learned from nor ranked."""
    states = ["closed", "closed", "closed", "open", "draft", None]
    rows = [(i, "a", i // 6 % 2, 50 * (i // 6 % 2), states[i % 6], i % 5 or None, f"url {i}") for i in range(600)]
    features = spark.createDataFrame(rows, "id long, agent string, accepted_pr int, title_length int, state string, "
                                           "repo_id long, html_url string")
    params = ForestParams(num_trees=10, max_depth=3)
    first = forecasts.rank_open_prs(features, scratch, params)
    assert first.columns == ["id", "repo_id", "html_url", "probability", "place"]
    assert dict(first.dtypes)["place"] == "bigint"
    ranked = sorted(map(tuple, first.collect()))
    assert ranked == sorted(map(tuple, forecasts.rank_open_prs(features, scratch, params).collect()))
    assert [r[0] for r in ranked] == [r[0] for r in rows if r[4] == "open"]
    for repo in {r[1] for r in ranked}:
        own = sorted((r for r in ranked if r[1] == repo), key=lambda r: (-r[3], r[0]))
        assert [r[4] for r in own] == list(range(1, len(own) + 1))
    assert all((chance > 0.9) == (i // 6 % 2 == 1) for i, _, _, chance, _ in ranked)
