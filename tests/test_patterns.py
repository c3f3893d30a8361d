import datetime as dt
import itertools
import random

from mergelens.operators import patterns
from mergelens.operators.reviewer_days import ReviewerDays

START = dt.datetime(2025, 5, 1)


def plain_patterns(history):
    """All sequences with one event from each of some points in time."""
    moments = [sorted(events) for _, events in sorted(history.items())]
    return {p for size in range(1, len(moments) + 1) for chosen in itertools.combinations(moments, size)
            for p in itertools.product(*chosen)}


def test_patterns_equal_those_of_all_subsequences(spark):
    rng = random.Random(2)
    rows, known = [], {0: [], 1: []}
    prs = [(i, "closed", START if i % 3 else None) for i in range(60)]
    for i, _, merged in prs:
        history = {}
        for _ in range(rng.randint(0, 6)):
            history.setdefault(rng.randint(0, 4), set()).add(rng.choice(["opened", "reviewed", "labeled"]))
        rows += [(i, e, START + dt.timedelta(hours=h)) for h, events in history.items() for e in events]
        if i % 10:  # the others have no decision
            rows += [(i, "closed", START + dt.timedelta(hours=2)), (i, "merged", START + dt.timedelta(hours=4)),
                     (i, "labeled", START + dt.timedelta(hours=9))]
            known[int(merged is not None)].append(plain_patterns({h: e for h, e in history.items() if h < 4}))
    want = set()
    for p in set().union(*known[0], *known[1]):
        rejected, accepted = (sum(p in own for own in known[k]) for k in (0, 1))
        if 20 * accepted >= len(known[1]) or 20 * rejected >= len(known[0]):
            want.add((" > ".join(p), len(p), accepted, rejected, accepted / len(known[1]), rejected / len(known[0])))
    frame = spark.createDataFrame(prs, "id long, state string, merged_at timestamp")
    events = spark.createDataFrame(rows + rows[:50], "pr_id long, event string, created_at timestamp")
    found = patterns.timeline_patterns(frame, events)
    assert len(want) > 20 and {tuple(r) for r in found.collect()} == want
    assert patterns.timeline_patterns(frame, events.limit(0)).collect() == []


def test_reviewers_of_any_period_come_from_the_stored_days(spark, scratch):
    prs = spark.createDataFrame([(1, "a"), (2, None)], "id long, agent string")
    rng = random.Random(9)
    reviews = [(rng.choice([1, 1, 1, 2]), f"r{rng.randint(0, 900)}", START + dt.timedelta(days=rng.choice([0, 1, 2, 9, 40])))
               for _ in range(3000)]
    schema = "pr_id long, user string, submitted_at timestamp"
    days = ReviewerDays(spark, f"{scratch}/days")
    days.add(prs, spark.createDataFrame(reviews[:2000] + [(1, None, START), (2, "x", None), (7, "x", START)], schema))
    days.add(prs, spark.createDataFrame(reviews[1500:], schema))
    rows = days.count().collect()
    assert len(rows) == 2 * 41 * 3
    for r in rows:
        exact = len({u for i, u, at in reviews if (i == 1) == (r.agent == "a")
                     and dt.timedelta(0) <= r.day - at.date() < dt.timedelta(days=r.period_days)})
        assert abs(r.reviewers - exact) <= max(1, 0.05 * exact) and bool(exact) == bool(r.reviewers)
