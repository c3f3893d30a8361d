import re
from collections import Counter

import numpy as np

from mergelens.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def sentences(seed, count):
    rng = np.random.default_rng(seed)
    words = "the of river stone house quietly walks under bright morning and old trees keep their long shade".split()
    return " ".join(rng.choice(words, count))


def test_counts_and_verdicts(spark):
    noise = "".join(np.random.default_rng(3).choice(list("qxzjkvw#~ 0Q7 "), 900))  # made-up noise, meant to be rejected
    texts = [sentences(i, 120) for i in range(60)] + [
        noise, "a b c " * 40, "short text", "", None, "é x\né x\n\n \n\x1f\ny z\ny z é x é x é", "a a a a"]
    rows = [(i, t, "en" if i % 2 else None, "old") for i, t in enumerate(texts)] + [(1, texts[1], "en", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    got = quality.judge(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert measured == plain_counts(r.text or "")
        assert r.base_failed == (measured[0] < 50 or 100 * measured[4] > 50 * measured[0])
        assert r.kept == (r.doc_id < 60)
    assert not next(r for r in got if r.doc_id == 60).base_failed
    left = quality.drop_low_quality(docs)
    assert left.columns == docs.columns and left.count() == 61
    assert quality.document_quality(docs.limit(0)).collect() == []


def test_each_language_has_its_own_band(spark):
    rng = np.random.default_rng(5)
    rare = [" ".join("".join(rng.choice(list("bcdfghjklmnpqrstvwxz"), 6)) for _ in range(120)) for _ in range(5)]
    rows = [(sentences(i, 120), "bg") for i in range(60)] + [(t, "hy") for t in rare]  # made-up words
    kept = quality.judge(spark.createDataFrame(rows, "text string, lang string")).groupBy("lang", "kept").count()
    assert sorted(map(tuple, kept.collect())) == [("bg", True, 60), ("hy", True, 5)]


def test_limits_of_the_bands(spark):
    rng = np.random.default_rng(8)
    texts = [sentences(i, 120) for i in range(60)]
    for strange in range(1, 13):  # made-up words that no other text has
        texts.append(" ".join([sentences(strange, 120), *("".join(rng.choice(list("qxzjkv"), 5)) for _ in range(strange))]))
    got = quality.judge(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")).collect()
    off = [(r.bits - np.median([r.bits for r in got])) / quality.LEAST_SPREAD for r in got]
    assert any(5.2 < x < 7.8 for x in off)
    assert all(r.kept == (x < 5) for r, x in zip(got, off, strict=True) if abs(x - 5) > 0.2)


def test_words_of_several_documents_are_all_known(spark, scratch):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefgh"), 9)) for _ in range(5000)]
    rows = [(" ".join(words[i:i + 200]),) for i in range(0, 5000, 100)] + [("once",), (None,), ("",)]
    quality.write_words(spark.createDataFrame(rows, "text string"), "text", f"{scratch}/words")
    asked = np.unique(quality.word_hashes([w.encode() for w in [*words, "once", "never"]]))
    counts = dict(zip(asked.tolist(), quality.look_up(f"{scratch}/words", asked).tolist(), strict=True))
    want = Counter(w for text, in rows for w in (text or "").split())
    for word in [*words, "once", "never"]:
        count = counts[int(quality.word_hashes([word.encode()])[0])]
        assert count == (want[word] if want[word] > 1 else 0)


def test_probabilities_of_a_context_sum_to_one():
    codes, counts = np.unique(quality.runs(sentences(1, 3000)), return_counts=True)
    model = quality.Model(codes, counts)
    for context in (int(codes[0]) >> 6, int(codes[len(codes) // 2]) >> 6, 2**18 - 1):
        total = (2.0 ** model.score((context << 6) + np.arange(64))).sum()
        assert abs(total - 1) < 1e-9
