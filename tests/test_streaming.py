import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from mergelens.plans import reference_sql as ref
from mergelens.sources.reader import read_table
from mergelens.streaming import timeline
from tests.compare import duck_rows, normalise, spark_rows


def test_activity_counts_over_two_arrivals_equal_the_batch_count(spark, data_root):
    root = f"{data_root}/sf0.001"
    events = read_table(spark, root, "pr_timeline")
    cut = events.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    src, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="counts-")
    events.where(F.unix_micros("ingested_at") <= cut).coalesce(1).write.mode("append").parquet(src)
    timeline.pr_activity_counts(spark, src, out).collect()
    events.where(F.unix_micros("ingested_at") > cut).coalesce(1).write.mode("append").parquet(src)
    s_cols, s_rows = spark_rows(timeline.pr_activity_counts(spark, src, out))
    d_cols, d_rows = duck_rows(ref.STREAM_PR_ACTIVITY_COUNTS, root, ref.RAW_TABLES)
    assert s_cols == d_cols
    assert normalise(s_rows) == normalise(d_rows)


def test_incremental_table_equals_batch_features(spark, data_root):
    from mergelens.sources.schemas import FEATURE_TABLES
    from mergelens.streaming.upsert import IncrementalFeatures

    root = f"{data_root}/odd"
    raw = {k: read_table(spark, root, k, parse=False) for k in FEATURE_TABLES}

    def part(df, i):
        return df.where(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(2)) == i)

    store = IncrementalFeatures(spark, tempfile.mkdtemp(prefix="store-"))
    for b in (0, 1):
        store.apply(b, {k: part(df, b) for k, df in raw.items()})
    s_cols, s_rows = spark_rows(store.current())
    d_cols, d_rows = duck_rows(ref.INCREMENTAL_FEATURE_UPSERT, root, ref.RAW_TABLES)
    assert s_cols == d_cols
    assert normalise(s_rows) == normalise(d_rows)


def test_rows_of_any_age_are_counted_once(spark, scratch):
    """The newest events arrive first, in separate batches, and one is delivered again at the end."""
    newest_first = [(i, "opened", "a", dt.datetime(2025, 8, 30) - dt.timedelta(days=40 * i)) for i in range(3)]
    for arrival in [*newest_first, newest_first[0]]:
        spark.createDataFrame([(*arrival, arrival[3])], "pr_id long, event string, actor string, created_at timestamp, "
                              "ingested_at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        counts = timeline.pr_activity_counts(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted(r.events for r in counts) == [1, 1, 1]


def test_a_repeated_batch_changes_a_stored_table_once(spark, scratch):
    from mergelens.streaming.parts import PartedTable

    table = PartedTable(spark, scratch, "n long")

    def add(batch, *rows):
        new = spark.createDataFrame(list(rows), "part string, n long")
        merged = table.merge(batch, new, lambda both: both.groupBy("part").agg(F.sum("n").alias("n")))
        return sorted((r.part, r.n) for r in merged.collect())

    assert table.read().collect() == [] and add(0) == []
    assert add(1, ("a", 1), ("2025-01-01", 10)) == [("2025-01-01", 10), ("a", 1)]
    for _ in range(2):
        assert add(2, ("a", 4), ("b", 7)) == [("a", 5), ("b", 7)]
        assert sorted(r.n for r in table.read().collect()) == [5, 7, 10]


def test_late_events_correct_the_stored_state(spark, scratch):
    day = dt.timedelta(days=1)
    start = dt.datetime(2025, 5, 1)
    arrivals = [[(1, "merged", start + 3 * day), (2, "opened", start)], [(1, "opened", start), (2, "closed", start)],
                [(3, "labeled", start), (2, "reopened", start + day)]]
    for batch in arrivals:
        spark.createDataFrame([(i, event, None, at, at) for i, event, at in batch], "pr_id long, event string, actor string, "
                              "created_at timestamp, ingested_at timestamp").write.mode("append").parquet(f"{scratch}/in")
        states = timeline.latest_pr_state(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted((r.pr_id, r.status) for r in states.collect()) == [(1, "merged"), (2, "open")]


def test_newest_version_of_a_pull_request_replaces_the_older_and_survives_compaction(spark, scratch):
    from mergelens.sources.schemas import TABLES
    from mergelens.streaming.upsert import IncrementalFeatures

    def prs(*rows):
        columns = TABLES["pr"].schema.fieldNames()
        known = [dict(id=i, number=i, agent=agent, state=state, created_at="2025-01-01T00:00:00Z", updated_at=updated,
                      closed_at=closed, merged_at=closed) for i, agent, state, updated, closed in rows]
        return {"pr": spark.createDataFrame([tuple(r.get(c) for c in columns) for r in known], TABLES["pr"].schema)}

    store = IncrementalFeatures(spark, scratch)
    assert not store.compact()
    store.apply(0, prs((1, "a", "open", "2025-01-01T00:00:00Z", None), (2, "a", "open", "2025-01-01T00:00:00Z", None)))
    assert store.compact()
    assert store.apply(1, prs((1, "b", "closed", "2025-01-03T00:00:00Z", "2025-01-03T00:00:00Z"),
                              (3, "b", "open", "2025-01-02T00:00:00Z", None)))
    expected = [(1, "closed", 1, 0, 1), (2, "open", 0, 1, 0), (3, "open", 0, 0, 1)]
    for _ in range(2):
        rows = store.current().select("id", "state", "accepted_pr", "agent_a", "agent_b").collect()
        assert sorted(map(tuple, rows)) == expected
        store.compact()
    with pytest.raises(ValueError, match="batch -1"):
        store.apply(-1, {})
