import random

from mergelens.llm import decontamination

RNG = random.Random(4)
WORDS = [f"w{i}é" for i in range(2000)]


def prose(count):
    return " ".join(RNG.choices(WORDS, k=count))


ITEMS = [(1, prose(40)), (2, prose(17)), (3, "Three short words"), (4, None), (5, " . "), (2, prose(17))]


def changed(text, every):
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_items_are_found_whole_edited_and_in_other_case(spark):
    one, two = ITEMS[0][1], ITEMS[1][1]
    texts = {1: (f"{prose(300)} {one} {prose(70)}", [1]), 2: (one.upper().replace(" ", ",\n"), [1]),
             3: (f"{prose(9)} {two}! {prose(9)} {one} {ITEMS[5][1]}", [1, 2, 2]), 4: (changed(one, 39), [1]),
             5: (changed(one, 9), []), 6: (prose(900), []), 7: (None, []), 8: ("", []),
             9: (f"{prose(3)} three SHORT words.", [3]), 10: (" ".join(one.split()[:38]), [1]),
             11: (" ".join(one.split()[:20]), [])}
    docs = spark.createDataFrame([(i, t, "old") for i, (t, _) in texts.items()] + [(None, one, "old")],
                                 "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for at_once in (20_000, 2):
        got = decontamination.find_leaks(docs, benchmark, items_at_once=at_once).collect()
        assert {r.doc_id: sorted(x.item_id for x in r.leaks) for r in got} == {
            None: [1], **{i: items for i, (_, items) in texts.items()}}
    first = next(r for r in got if r.doc_id == 1).leaks[0]
    assert (first.start_word, first.words, first.similarity) == (300, 40, 1.0)
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {5, 6, 7, 8, 11}
    assert decontamination.leaked_items(docs, benchmark.limit(0)).collect() == []
    assert decontamination.leaked_items(docs.limit(0), benchmark).collect() == []
