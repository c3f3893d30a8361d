import random
from collections import Counter

from mergelens.operators import recommend


def test_suggestions_are_the_best_people_however_many_parts_meet(spark, monkeypatch):
    monkeypatch.setattr(recommend, "OPEN_PRS", 7)
    monkeypatch.setattr(recommend, "REVIEW_COUNTS", 5)
    rng = random.Random(5)
    people = [f"p{i}" for i in range(12)]
    prs = [(i, rng.choice([1, 1, 1, 2]), rng.choice(people), "open" if i % 3 else "closed") for i in range(90)]
    changed = {(i, rng.choice("abcd")) for i, *_ in prs for _ in range(3)}
    reviewed = {(i, rng.choice(people)) for i, *_ in prs for _ in range(2)}
    expected = []
    for pr, repo, author, state in prs:
        scores = Counter(who for old, same, _, was in prs if was == "closed" and same == repo
                         for i, folder in changed if i == old and (pr, folder) in changed
                         for j, who in reviewed if j == old)
        able = [(-n, who) for who, n in scores.items() if who != author and (pr, who) not in reviewed]
        if state == "open":
            expected += [(pr, place, who, -n) for place, (n, who) in enumerate(sorted(able)[:3], 1)]
    found = recommend.recommend_reviewers(
        spark.createDataFrame(prs, "id LONG, repo_id LONG, user STRING, state STRING"),
        spark.createDataFrame([(i, f"{folder}/file") for i, folder in changed], "pr_id LONG, filename STRING"),
        spark.createDataFrame([(i, who, "2025-01-01") for i, who in reviewed], "pr_id LONG, user STRING, submitted_at STRING"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
