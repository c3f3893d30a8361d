import random

import corpus_pipeline


def prose(seed, count):
    """Made-up sentences with little repetition."""
    rng = random.Random(seed)
    parts = ["the", "and", "of"] + [a + b for a in ("sto", "ri", "ne", "la", "mu") for b in ("ver", "na", "lt", "se")]
    return " ".join(rng.choices(parts, k=count))


def test_each_stage_takes_out_what_it_should(spark, scratch):
    item, shared = prose(900, 40), prose(901, 20)
    texts = {i: prose(i, 150) for i in range(40)}
    texts |= {50: texts[1], 51: texts[2].replace("sto", "xx", 1), 52: f"{prose(52, 100)}\n{item}", 53: "too short",
              54: None, 55: f"{shared}\n{prose(55, 90)}", 56: f"{prose(56, 90)}\n{shared}"}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()], schema) \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(40)) <= set(rows)
    assert not {52, 53, 54} & set(rows)
    assert rows[55].text == texts[55] and rows[56].text == prose(56, 90) and rows[56].n_chars == len(rows[56].text)
    assert 50 not in rows or rows[50].text == ""
    assert all(r.token_ids for r in rows.values() if r.text)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
        assert stage(spark, docs.limit(0), scratch).collect() == []
