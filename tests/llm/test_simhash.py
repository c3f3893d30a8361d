import random
import re

import xxhash

from mergelens.llm import simhash
from mergelens.llm.components import smallest_reachable


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """prints: (id, fingerprint) of each row."""
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j][1]).bit_count() <= bits and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    return [min((prints[j][0] for j in range(len(prints)) if group[j] == g and prints[j][0] is not None),
                default=None) for g in group]


def texts():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)] + ["Élan", "ÉLAN", "A", " x", "\x1fy"]
    rows = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 60, 200]))) for _ in range(60)]
    for text in rows[:40]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        rows += [" ".join(parts), text.upper().replace(" ", "\n ")]
    return [*rows, "", None, " \t", ""]


def test_groups_equal_all_pairs(spark):
    rows = [(None if i == 7 else i // 2 * 2 if i > 150 else i + 3, t, "x") for i, t in enumerate(texts())]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    want = sorted((i or -1, f"{p:016x}", c or -1) for (i, p), c in zip(prints, plain_components(prints, 4)))
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id or -1) for r in got) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert len(kept.collect()) == len({c for _, _, c in want})


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 7)
    rng = random.Random(2)
    centre = [rng.getrandbits(63) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for c in centre
                     for _ in range(60)})
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in simhash.group_near(frame, "id", 4).collect()}
    assert [got[p] for p in prints] == plain_components(list(enumerate(prints)), 4)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []


def test_long_chain_reaches_its_smallest_node(spark):
    chain = [(i, i + 1) for i in range(0, 200)] + [(500, 400), (400, 500), (3, 3)]
    got = smallest_reachable(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(1, 201)} | {500: 400}
