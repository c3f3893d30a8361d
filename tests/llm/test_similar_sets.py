import random
import re

import numpy as np
import pytest

from mergelens.llm import similar_sets


def plain_set(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    """rows: (id, set) of each document; every pair is compared."""
    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def texts(seed, lengths, copies):
    """Random texts with copies in which some words are changed, and a passage that many of them hold."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(5000)] + ["Élan", "ÉLAN", "A", "a"]
    passage = rng.choices(words, k=30)
    found = []
    for _ in range(60):
        first = rng.choices(words, k=rng.choice(lengths))
        if rng.random() < 0.5:
            first += passage
        for _ in range(rng.randint(1, copies)):
            other = list(first)
            for _ in range(rng.randint(0, 1 + len(first) // 60)):
                other[rng.randrange(len(other))] = rng.choice(words)
            found.append((" " if rng.random() < 0.9 else "\n\t").join(other[:rng.choice([None, None, None, -1])]))
    return found


@pytest.mark.parametrize("turns", [0, 2])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, turns):
    monkeypatch.setattr(similar_sets, "TURNS", turns)
    found = texts(1, [3, 5, 9, 12, 17, 25, 40, 70], 6) + texts(2, [100, 150, 400], 4) + [None, "", " \n", "a A a a a a a a"]
    rows = [(i - 9, t, "x", 1) for i, t in enumerate(found)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, n int")
    sets = [(i, plain_set(t)) for i, t, *_ in rows]
    want = plain_components(sets)
    assert len(set(want.values())) < 0.7 * len(want)  # many are linked
    got = similar_sets.similar_sets(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), want[i]) for i, s in sets)


def test_similar_sets_share_a_subset_in_every_band():
    """The largest allowed difference, spread over the segments, for sets of all sizes."""
    rng = np.random.default_rng(5)
    for size in [*range(1, 60), 100, 195, 196, 300, 1000]:
        for _ in range(5):
            large = np.sort(rng.integers(0, 2**63, size, np.uint64) * np.uint64(2))
            for extra in {0, size // 10, size // 5}:
                low, added = large[np.sort(rng.permutation(size)[:size - extra])], 0
                while (size - extra) * 100 >= 80 * (size + added + 1):
                    low, added = np.append(low, rng.integers(0, 2**63, 1, np.uint64) * np.uint64(2)), added + 1
                low = np.sort(low)
                (a, kind_a), (b, kind_b) = (similar_sets.subset_keys(x, 80) for x in (large, low))
                both, at_a, at_b = np.intersect1d(a, b, return_indices=True)
                whole = np.minimum(kind_a[at_a], kind_b[at_b]) != similar_sets.WITHOUT_ONE
                assert 100 * len(np.intersect1d(large, low)) >= 80 * len(np.union1d(large, low))
                assert whole.any()
                odd = (similar_sets.parity(large) ^ similar_sets.parity(low)).view(np.uint64)
                assert np.bitwise_count(odd).sum() <= len(np.setxor1d(large, low))


def test_repeated_and_missing_ids(spark):
    long, other = (" ".join(f"{w}{i}" for i in range(20)) for w in "ab")
    rows = [(5, long), (5, other), (3, long + " end"), (9, "new " + other), (None, long), (None, None), (7, long), (8, "")]
    got = similar_sets.similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [
        (0, 0), (0, 0), (3, 3), (5, 3), (5, 3), (7, 3), (8, 8), (9, 3)]


def test_empty_table(spark):
    assert similar_sets.similar_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
