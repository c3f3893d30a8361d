import random
from collections import Counter

import numpy as np
import pytest

from mergelens.llm import repeated_lines

LONG = "A line that many share"
ROWS = [(3, f"{LONG}\nown line three\n{LONG.lower()}"), (1, f"  {LONG}\t\nshort\n\x0b{LONG.upper()}"),
        (2, f"{LONG}"), (2, f"{LONG}\nshort"), (5, None), (6, ""), (None, f"{LONG}\nheld by no id"),
        (None, "held by no id"), (7, "x \nélan vital é\n"), (8, "Élan vital é\nélan vital É\nélan vital é")]


@pytest.mark.parametrize("at_once", [4_000_000, 1])
def test_a_line_stays_in_its_first_document(spark, at_once):
    docs = spark.createDataFrame([(i, t, "old") for i, t in ROWS], "doc_id long, text string, kept_text string")
    rows = repeated_lines.drop_repeated_lines(docs, broadcast_lines=at_once).collect()
    got = sorted((r.doc_id or 99, r.text or "", r.kept_text, r.n_lines, r.n_dropped) for r in rows)
    want = {3: ("own line three", 3, 2), 5: ("", 1, 0), 6: ("", 1, 0), 7: (ROWS[8][1], 3, 0),
            1: (ROWS[1][1], 3, 0), 8: ("Élan vital é\nélan vital É", 3, 1)}
    assert [r for r in got if r[0] in want] == sorted(
        (i, next(t for j, t in ROWS if j == i) or "", *w) for i, w in want.items())
    assert [r[2:] for r in got if r[0] == 2] == [("", 1, 1), ("short", 2, 1)]
    assert [r[2:] for r in got if r[0] == 99] == [("held by no id", 2, 1), ("held by no id", 1, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.line_digests(docs).collect() == []


def test_perfect_hash_numbers_every_digest_once():
    digests = np.unique(np.random.default_rng(1).integers(0, 2**64, (20_000, 2), np.uint64), axis=0)
    digests = np.vstack([digests, [[7, 1], [7, 2], [7, 2**63 + 1], [8, 1]]]).astype(np.uint64)  # equal first halves
    numbers = repeated_lines.PerfectHash(repeated_lines.build_levels(digests)).number(digests)
    assert sorted(numbers.tolist()) == list(range(len(digests)))


@pytest.mark.parametrize("at_once", [4_000_000, 9])
def test_random_texts_lose_what_a_plain_search_drops(spark, at_once):
    rng = random.Random(at_once)
    lines = [f"line of {w} words" for w in "abcdefghijklmnopqrstuvwxyz"] + ["short", "", " \t", "LINE of a WORDS ", "\x1fline of b words"]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 5)))) for i in range(-20, 20)]
    owner = {}
    for i, text in docs:
        for line in text.split("\n"):
            owner.setdefault(line.strip(repeated_lines.SPACE).lower(), i)  # ids rise
    want = {i: "\n".join(line for line in text.split("\n") if len(key := line.strip(repeated_lines.SPACE).lower()) < 10
                         or owner[key] == i) for i, text in docs}
    rng.shuffle(docs)
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), broadcast_lines=at_once)
    rows = {r.doc_id: r for r in got.collect()}
    assert {i: r.kept_text for i, r in rows.items()} == want
    held = Counter(key for _, text in docs for key in {line.strip(repeated_lines.SPACE).lower() for line in text.split("\n")})
    for i, text in docs:
        spread = [held[key] for line in text.split("\n") if len(key := line.strip(repeated_lines.SPACE).lower()) >= 10]
        assert rows[i].most_holders == max([n for n in spread if n > 1], default=0)
