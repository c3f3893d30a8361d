from pyspark.sql import functions as F

from mergelens.functions.columns import agent_slug, parse_instant, pr_number_from_url, text_length, utc_hour


def test_parse_instant_accepts_iso_forms_and_nulls_everything_else(spark):
    vals = ["2025-05-01T10:00:00Z", "2025-05-01 10:00:00+00:00", "2025-05-01T12:00:00+02:00",
            "2025-05-01T10:00:00.5Z", "2025-02-30T10:00:00Z", "2025-05-01T24:00:00Z", "2025-13-01T10:00:00Z",
            "", "N/A", "2025-05-01", "2025-05-01T10:00:00", " 2025-05-01T10:00:00Z", "2025-05-01T10:00:00Z\n",
            None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i INT, s STRING")
    out = {r["i"]: r["t"] for r in df.select("i", parse_instant("s").alias("t")).collect()}
    same = out[0]
    assert same is not None and out[1] == same and out[2] == same
    assert out[3] is not None
    assert all(out[i] is None for i in range(4, len(vals)))


def test_offset_converts_to_utc_hour(spark):
    df = spark.createDataFrame([("2025-05-01T01:30:00+02:00",), ("2025-05-01T23:59:59-01:00",)], "s STRING")
    hours = [r[0] for r in df.select(utc_hour(parse_instant("s"))).collect()]
    assert hours == [23, 0]


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("é🤖",), (None,), ("a b",), ("日本語",)], "s STRING")
    assert [r[0] for r in df.select(text_length("s")).collect()] == [2, 0, 3, 3]


def test_pr_number_from_url(spark):
    urls = ["https://x/repos/a/b/pulls/12", "https://x/repos/a/b/pulls/009", "https://x/repos/a/b/pulls/12/",
            "https://x/repos/a/b/pull/12", "https://x/repos/a/b/issues/12", "https://x/repos/a/b/PULLS/12",
            "https://x/repos/a/b/pulls/12x", "https://x/repos/a/b/pulls/12\n", None]
    df = spark.createDataFrame([(u,) for u in urls], "u STRING")
    assert [r[0] for r in df.select(pr_number_from_url("u")).collect()] == [12, 9] + [None] * 7


def test_agent_slug():
    assert agent_slug("Otto Dev") == "otto_dev"
    assert agent_slug("  Quill--Mate!! ") == "quill_mate"
    assert agent_slug("!!!") == ""
