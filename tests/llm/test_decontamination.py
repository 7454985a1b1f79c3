"""Passages within the error budget are found, and distances equal a plain table's."""

import random
import re

from shelfcast.llm import decontamination as d


def _plain_distance(item, text):
    """Least edit distance of item to any substring of text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def _edited(rng, text, errors):
    """A copy of an invented text with so many random edits."""
    chars = list(text)
    for _ in range(errors):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice(([], ["#"], [chars[at], "#"]))
    return "".join(chars)


def test_distance():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 80)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 120)))
        assert d.best_end(item, text)[0] == _plain_distance(item, text)


def test_every_passage_in_the_budget_is_found(spark):
    rng = random.Random(2)
    items = [(i, "".join(rng.choices("abcdefgh ", k=rng.randint(60, 300)))) for i in range(20)]
    noise = "".join(rng.choices("abcdefgh ", k=2000))
    docs, want = [], set()
    for i, text in items:
        for share in (0, 0.5, 1, 3):
            passage = _edited(rng, text, int(len(text) * d.ERROR_SHARE * share))
            document = noise[:700] + passage + noise[700:]
            if _plain_distance(text, document) <= int(len(text) * d.ERROR_SHARE):
                want.add((len(docs), i))
            docs.append((len(docs), document))
    docs += [(len(docs), None), (len(docs) + 1, ""), (len(docs) + 2, items[3][1].upper())]
    want.add((docs[-1][0], 3))
    bench = spark.createDataFrame([*items, (90, None), (91, ""), (92, "a"), (0, items[0][1])],
                                  "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = d.contaminated_places(frame, bench).collect()
    letter = {(i, 92) for i, text in docs if re.search(r"\ba\b", (text or "").lower())}
    assert {(r.doc_id, r.item_id) for r in found} == want | letter and len(want) > 55
    exact = next(r for r in found if (r.doc_id, r.item_id) == (0, 0))
    assert (exact.start, exact.end, exact.distance) == (700, 700 + len(items[0][1]), 0)
    clean = d.without_contaminated(frame, bench.where("item_id <> 92"))
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in want}
    assert d.contaminated_places(frame, bench.limit(0)).count() == 0


def test_places_close_together_are_all_found():
    rng = random.Random(7)
    item = "".join(rng.choices("abcdefgh ", k=90))
    copies = [item, item, _edited(rng, item, 3), item]
    text = "#" * 50 + "#".join(copies) + "#" * 50
    found = d.Finder([(1, item)]).places(text)
    assert len(found) == 4 and [p[3] == 0 for p in found] == [True, True, False, True]
    assert [p[1:3] for p in found[:2]] == [(50, 140), (141, 231)]
    assert d.Finder([(1, item)]).places(item * 3) == [(1, i, i + 90, 0) for i in (0, 90, 180)]


def test_short_items_and_items_without_an_id(spark):
    """Invented items; short ones count as whole words, with one error from 17 characters on."""
    bench = spark.createDataFrame([(1, "Blue whale"), (2, "how tall is the oak"), (None, "x" * 40), (None, "red fox"),
                                   (3, " \n"), (4, None)], "item_id long, text string")
    texts = ["a blue\nwhale, blue whales, blue whale", "How tall is the oaks?", "how tall is the oaken door",
             "so " + "x" * 40, "red fox", "infrared fox", "show tall is the oak", "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r) for r in d.contaminated_places(docs, bench).collect()}
    assert found == {(0, 1, 2, 12, 0), (0, 1, 27, 37, 0), (1, 2, 0, 20, 1), (3, None, 3, 43, 0),
                     (4, None, 0, 7, 0), (6, 2, 0, 20, 1)}
    assert {r.doc_id for r in d.without_contaminated(docs, bench).collect()} == {2, 5, 7}


def test_more_items_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(d, "ITEM_CHARS", 100)
    items = [(i, f"number {i} of the invented test items, long enough") for i in range(9)]
    frame = spark.createDataFrame(items, "doc_id long, text string")
    bench = frame.withColumnRenamed("doc_id", "item_id")
    exact = d.contaminated_places(frame, bench).where("distance = 0").collect()
    assert {(r.doc_id, r.item_id) for r in exact} == {(i, i) for i in range(9)}
