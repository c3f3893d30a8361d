import pytest

from mergelens.operators.joins import conform_repository
from mergelens.sources import reader


def test_missing_table_warns_and_gives_empty(spark, scratch):
    with pytest.warns(UserWarning, match="nothing_here"):
        df = reader.read_table_safe(spark, f"{scratch}/nothing_here.parquet")
    assert df.columns == [] and df.count() == 0


def test_corrupt_table_warns_and_gives_empty(spark, scratch):
    path = f"{scratch}/broken.parquet"
    with open(path, "wb") as fh:
        fh.write(b"this is not parquet")  # deliberately corrupt bytes made up for the test
    with pytest.warns(UserWarning, match="broken"):
        df = reader.read_table_safe(spark, path)
    assert df.columns == []


def test_required_table_missing_fails_by_name(spark, scratch):
    with pytest.raises(reader.MissingTableError, match="pull_request"):
        reader.load_tables(spark, scratch, ["pr", "pr_comments"])


def test_optional_table_missing_is_empty_with_schema(spark, data_root, scratch):
    import shutil
    root = f"{scratch}/root"
    shutil.copytree(f"{data_root}/sf0.001", root, ignore=shutil.ignore_patterns("pr_comments*"))
    with pytest.warns(UserWarning):
        t = reader.load_tables(spark, root, ["pr", "pr_comments"])
    assert t["pr_comments"].count() == 0 and "pr_id" in t["pr_comments"].columns


def test_load_dataset_reports_every_table(spark, data_root):
    out = {r["table_name"]: r for r in reader.load_pr_dataset(spark, f"{data_root}/sf0.001").collect()}
    assert len(out) == 12 and out["pull_request"]["column_count"] == 15
    assert spark.table("pr").count() == out["pull_request"]["row_count"]


def test_stored_repository_columns_keep_their_names(spark, scratch):
    spark.createDataFrame([(7, 3, 5)], "id long, forks_count long, stargazers_count long") \
        .write.parquet(f"{scratch}/repository.parquet")
    row = conform_repository(reader.read_table(spark, scratch, "repo")).first()
    assert row.asDict() == {"repo_id": 7, "forks": 3, "stars": 5}
