import math

from pyspark.sql import functions as F

from mergelens.operators import dataset


def _matrix(spark, n=1000, accepted_every=3):
    return spark.range(n).select(F.col("id"), (F.col("id") % accepted_every != 0).cast("int").alias("accepted_pr"),
                                 (F.col("id") * 1.5).alias("x"))


def _split_set(df):
    return {(r["id"], r["split"]) for r in df.select("id", "split").collect()}


def test_quotas_largest_remainder():
    assert dataset.test_quotas({0: 251, 1: 499}, 0.2) == {0: 50, 1: 100}
    assert dataset.test_quotas({0: 3, 1: 3}, 0.5) == {0: 2, 1: 1}  # tie goes to the smaller label
    assert sum(dataset.test_quotas({0: 7, 1: 11}, 0.2).values()) == math.ceil(0.2 * 18)


def test_split_sizes_are_exact_and_stratified(spark):
    m = _matrix(spark)
    out = dataset.stratified_split(m)
    counts = {(r["accepted_pr"], r["split"]): r["n"] for r in
              out.groupBy("accepted_pr", "split").agg(F.count("*").alias("n")).collect()}
    assert counts[(0, "test")] + counts[(1, "test")] == 200
    assert counts[(0, "test")] == 67 and counts[(1, "test")] == 133
    assert out.count() == 1000


def test_split_does_not_depend_on_partitioning(spark):
    m = _matrix(spark)
    a = _split_set(dataset.stratified_split(m))
    b = _split_set(dataset.stratified_split(m.repartition(7).orderBy(F.rand(3))))
    assert a == b


def test_single_class_draws_without_strata(spark):
    m = spark.range(10).select("id", F.lit(1).alias("accepted_pr"))
    out = dataset.stratified_split(m)
    assert out.where("split = 'test'").count() == 2


def test_positions_are_a_permutation(spark):
    df = spark.range(5000).select("id", dataset.seeded_hash(42, "t", "id").alias("h"))
    pos = dataset.ordered_positions(df, "h", ["id"], bits=6)
    got = sorted(r["pos"] for r in pos.collect())
    assert got == list(range(5000))
    first = pos.orderBy("pos").first()
    assert first["h"] == df.agg(F.min("h")).first()[0]


def test_sample_is_exact_and_stable(spark):
    m = _matrix(spark)
    a = {r["id"] for r in dataset.explanation_sample(m, 100).collect()}
    b = {r["id"] for r in dataset.explanation_sample(m.repartition(5), 100).collect()}
    assert len(a) == 100 and a == b
    assert dataset.explanation_sample(m, 5000).count() == 1000


def test_first_per_class_and_weights(spark):
    m = _matrix(spark)
    ex = dataset.first_per_class(m)
    assert sorted(r["accepted_pr"] for r in ex.collect()) == [0, 1]
    assert dataset.first_per_class(m.where("accepted_pr = 1")).count() == 1
    w = {r["accepted_pr"]: r for r in dataset.class_weights(m).collect()}
    for r in w.values():
        assert math.isclose(r["rows"] * r["weight"], 1000 / 2)


def test_null_label_is_a_class_of_its_own(spark):
    m = spark.range(20).select("id", F.when(F.col("id") % 2 == 0, F.lit(1)).alias("accepted_pr"))
    out = dataset.stratified_split(m)
    assert out.count() == 20
    assert out.where("split = 'test'").count() == 4
