import datetime as dt
import random

from mergelens.streaming import histories

START = dt.datetime(2025, 5, 1)


def deliver(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_alerts_are_raised_once_and_withdrawn_by_late_events(spark, scratch):
    schema = "pr_id long, event string, actor string, created_at timestamp, ingested_at timestamp"

    def run(*events):
        deliver(spark, [(pr, e, None, START + dt.timedelta(days=d), START) for pr, e, d in events], schema, f"{scratch}/in")
        found = histories.stalled_pr_alerts(spark, f"{scratch}/in", f"{scratch}/out").collect()
        changes = histories.alert_changes(spark, f"{scratch}/out").collect()

        def day(t):
            return t and (t - START).days
        return {(r.pr_id, day(r.idle_since), day(r.resumed_at)) for r in found}, {
            (r.change, r.pr_id, day(r.idle_since)) for r in changes}

    assert run((1, "opened", 0), (2, "opened", 0), (2, "closed", 3), (3, "opened", 13)) == (set(), set())
    assert run((3, "commented", 14)) == ({(1, 0, None)}, {("raised", 1, 0)})
    assert run((3, "commented", 14), (1, "opened", 0)) == ({(1, 0, None)}, set())
    assert run((1, "commented", 20)) == ({(1, 0, 20)}, {("corrected", 1, 0)})
    assert run((1, "labeled", 10), (2, "reopened", 4), (2, "labeled", 30)) == (
        {(2, 4, 30), (3, 14, None)}, {("withdrawn", 1, 0), ("raised", 2, 4), ("raised", 3, 14)})


def test_sessions_don_t_depend_on_the_order_of_arrival(spark, scratch):
    rng = random.Random(3)
    reviews = [(i, rng.randint(1, 9), rng.choice(["a", "b", None]), "APPROVED", None,
                START + dt.timedelta(minutes=20 * rng.randint(0, 400))) for i in range(150)]
    comments = [(i, None, rng.choice("ab"), None, None, START + dt.timedelta(minutes=20 * rng.randint(0, 400))) for i in range(90)]
    review_schema = "id long, pr_id long, user string, state string, body string, submitted_at timestamp"
    comment_schema = "id long, pull_request_url string, user string, path string, body string, created_at timestamp"
    for part in (slice(0, 60), slice(50, 150)):
        deliver(spark, reviews[part] + reviews[:5], review_schema, f"{scratch}/r")
        deliver(spark, comments[part], comment_schema, f"{scratch}/c")
        got = histories.review_sessions(spark, f"{scratch}/r", f"{scratch}/c", f"{scratch}/out").collect()
    want = []
    for user in "ab":
        actions = sorted([(r[5], 1, r[1]) for r in reviews if r[2] == user] + [(c[5], 0, 0) for c in comments if c[2] == user])
        session = []
        for action in [*actions, None]:
            if session and (action is None or action[0] - session[-1][0] > dt.timedelta(hours=1)):
                done = sum(a[1] for a in session)
                want.append((user, session[0][0], session[-1][0], done, len(session) - done, len({a[2] for a in session if a[1]})))
                session = []
            session.append(action)
    assert sorted(map(tuple, got)) == want
