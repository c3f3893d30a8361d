import random
from collections import Counter

import pytest

from mergelens.llm import repeated_strings


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


@pytest.mark.parametrize("crowded", [2, repeated_strings.CROWDED])
def test_equals_comparing_all_strings(spark, crowded):
    rng = random.Random(3)

    def noise(size):
        return "".join(rng.choices("abcdefgh é\n", k=size))

    passages = [noise(n) for n in (180, 199, 200, 201, 260, 700)]
    texts = [None, "", "a" * 150, "a" * 201, "ab" * 300, "a" * 199, noise(3000)]
    for _ in range(60):
        parts = [noise(rng.randint(0, 300)) for _ in range(4)]
        for passage in rng.sample(passages, 3):
            cut = rng.choice([0, 0, rng.randint(0, 60)])
            parts.insert(rng.randint(0, 4), passage[cut:])
        texts.append("".join(parts))
    texts += [texts[10], texts[11][:1000], texts[12] + "x", texts[6][:2500] + "y" + texts[6][2500:]]
    ids = [*range(len(texts) - 3), None, 5, 5]
    docs = spark.createDataFrame([(i, t, "old", n) for n, (i, t) in enumerate(zip(ids, texts))] +
                                 [(10, texts[10], "old", 999)], "doc_id long, text string, kept string, n int")
    got = {r.n: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in repeated_strings.drop_repeated_strings(docs, crowded=crowded).collect()}
    want = plain([*texts, texts[10]])
    assert got == dict(zip([*range(len(texts)), 999], want))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.string_digests(docs).collect() == []
