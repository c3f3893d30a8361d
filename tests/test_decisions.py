import datetime as dt
import itertools
import math
import random

import numpy as np

from mergelens.operators import conflicts, decisions


def test_periods_cost_least_of_all_divisions():
    def cost(n, k):
        return -2 * sum(x * math.log(x / n) for x in (k, n - k) if x)

    rng = random.Random(8)
    for _ in range(30):
        days = [(n, rng.randint(0, n)) for n in (rng.randint(1, 30) for _ in range(8))]
        total = sum(n for n, _ in days)

        def worth(cuts, days=days, total=total):
            edges = [0, *cuts, len(days)]
            return 2 * math.log(total) * len(cuts) + sum(
                cost(*map(sum, zip(*days[a:b], strict=True))) for a, b in itertools.pairwise(edges))

        best = min(worth(cuts) for size in range(8) for cuts in itertools.combinations(range(1, 8), size))
        periods = decisions.best_periods(*np.array(days).T)
        assert [a for a, _ in periods] == [0, *[b + 1 for _, b in periods[:-1]]] and periods[-1][1] == 7
        assert math.isclose(worth([a for a, _ in periods[1:]]), best, abs_tol=1e-9)


def test_a_new_version_of_an_agent_shows_as_a_shift(spark):
    start = dt.datetime(2025, 5, 1, 23)
    rows = [(agent, "closed", start + dt.timedelta(days=d), start if i < (3 if d < 20 or agent else 9) else None)
            for agent in ("a", None) for d in range(40) for i in range(10)]
    prs = spark.createDataFrame([*rows, ("a", "open", start, None), ("b", "closed", None, None)],
                                "agent string, state string, created_at timestamp, merged_at timestamp")
    found = sorted(map(tuple, decisions.acceptance_shifts(prs).collect()), key=str)
    day = start.date()
    assert found == [("a", day, day + dt.timedelta(39), 400, 120, 0.3),
                     (None, day, day + dt.timedelta(19), 200, 60, 0.3),
                     (None, day + dt.timedelta(20), day + dt.timedelta(39), 200, 180, 0.9)]


def test_conflicting_pairs_across_bins(spark):
    """PR 1 stays open for years; PR 4 ends when PR 5 starts."""
    prs = [(1, "2020-01-01", None), (2, "2020-01-01", "2020-01-02"), (3, "2024-06-01", "2024-06-09"),
           (4, "2024-06-02", "2024-06-05"), (5, "2024-06-05", None), (6, "2024-06-05", "2024-06-05"), (7, "soon", None)]
    frame = spark.createDataFrame([(i, 1, *[t and f"{t}T00:00:00Z" for t in times]) for i, *times in prs],
                                  "id long, repo_id long, created_at string, closed_at string")
    files = spark.createDataFrame([(i, f) for i in range(1, 8) for f in "xy" if (i, f) != (4, "y")], "id long, filename string")
    found = conflicts.conflicting_pairs(conflicts.open_spans(frame), files).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2), (1, 3, 2), (1, 4, 1), (1, 5, 2), (3, 4, 1), (3, 5, 2)]
