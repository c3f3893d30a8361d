import math
import random

import numpy as np

from mergelens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score int"


def plain_negatives(rows, every):
    """Every anchor with every row; rows are (id, whole components, label)."""
    found = []
    for a, x, label in rows:
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, y, other in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(found)


def vectors(count, size, seed):
    rng = random.Random(seed)
    middles = [[rng.uniform(-0.5, 0.5) for _ in range(size)] for _ in range(5)]
    found = [[x + rng.gauss(0, 0.1) for x in rng.choice(middles)] for _ in range(count)]
    return found + found[:count // 4]  # ties


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL", 60)
    monkeypatch.setattr(hard_negatives, "TILE", (7, 25))
    rng = random.Random(1)
    rows = [(i - 20, v, rng.choice([0, 0, 0, 1, 2]), "x", 1) for i, v in enumerate(vectors(240, 10, 2))]
    odd = [(None, [0.1] * 10, 1), (1000, None, 1), (1001, [0.1] * 10, None), (1002, [], 1), (1003, [None] * 10, 1),
           (1004, [math.nan] + [0.1] * 9, 1), (1005, [math.inf] + [0.1] * 9, 1)]
    table = spark.createDataFrame(rows + rows[:9] + [(*r, None, None) for r in odd], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, every=5)
    want = plain_negatives([(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows], 5)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_segments_bound_every_score():
    x, y = (np.array(vectors(80, 11, seed)) * 256 for seed in (3, 4))
    for segments in (1, 4, 11, 32):
        (means, spreads), (others, widths) = (hard_negatives.summarise(v, segments) for v in (x, y))
        assert (np.abs(x @ y.T - means @ others.T) <= spreads @ widths.T + 1e-6).all()


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
