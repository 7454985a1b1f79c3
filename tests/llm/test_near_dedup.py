"""Near-duplicates against classes from every pair's exact similarity."""

import random

import numpy as np

from shelfcast.llm import near_dedup, words


def _shingles(text):
    found = ["".join(c if c.isalnum() else " " for c in text.lower()).split()]
    size = min(5, len(found[0]))
    return {tuple(found[0][i:i + size]) for i in range(len(found[0]) - size + 1)} if size else set()


def _classes(docs):
    """Smallest id reachable over pairs of similarity 0.8 or equal texts."""
    label = {d: d for d, _ in docs}
    sets = {d: _shingles(t or "") for d, t in docs}
    text = {d: t or "" for d, t in docs}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if a < b and label[a] != label[b] and (text[a] == text[b] or sets[a] and len(
                        sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def _made_up_docs():
    """Invented texts: copies, near copies of one text, short, empty and null ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 200))) for _ in range(25)]
    for base in texts[:5]:
        for _ in range(6):
            near = base.split()
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    crowd = rng.choices(vocabulary, k=260)
    for _ in range(30):
        near = list(crowd)
        for _ in range(3):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [texts[0], texts[0], "", None, "Two words", "two, WORDS!", "...", "a " * 3000]
    return list(enumerate(texts))


def test_classes_match_all_pairs(spark):
    docs = _made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = near_dedup.near_duplicates(frame).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.class_id for r in rows} == _classes(docs)


def test_complete_comparison_in_blocks_finds_all_classes(spark, monkeypatch):
    """Without the earlier rounds, and with bands cut into several parts."""
    monkeypatch.setattr(near_dedup, "ROUNDS", 0)
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 30_000)
    docs = _made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(frame).collect()} == _classes(docs)


def test_copies_that_repeat_a_line_differently_often(spark):
    rng = random.Random(5)
    docs = []
    for pair in range(20):
        body = [f"w{rng.randrange(10**6)}" for _ in range(110)]
        line = [f"v{rng.randrange(10**6)}" for _ in range(10)]
        for times in (2, 60):
            docs.append((len(docs), " ".join([*body[:100], f"x{times}", *body[101:], *line * times])))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(frame).collect()}
    assert found == {i: i - i % 2 for i, _ in docs}


def test_registers_estimate_the_similarity():
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    near = base[:360] + [f"v{i}" for i in range(40)]
    one, two = near_dedup.signatures([" ".join(base), " ".join(near)], 4096)
    exact = 356 / (396 * 2 - 356)
    assert abs(np.mean(one == two) - exact) < 0.04


def test_word_hashes_depend_on_the_word_alone():
    found = words.find_words(["One two", "", "two ONE été", "été"])
    hashes = words.word_hashes(found)
    assert list(found.first) == [0, 2, 2, 5, 6]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and hashes[4] == hashes[5]
    assert len(set(hashes)) == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, band int")
    assert near_dedup.near_duplicates(docs).count() == 0


def test_unique_texts_without_an_id_stay(spark):
    docs = [(None, "a text of its own"), (None, "another one, also alone"), (None, "twice here"),
            (None, "twice here"), (None, "with and without id"), (8, "with and without id"), (9, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = near_dedup.without_near_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [docs[0], docs[1], docs[2], docs[5], docs[6]], key=str)


def test_rows_that_share_an_id(spark):
    """A table delivered twice, in which one id also has a second text with a near copy."""
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(100)) for _ in range(6)]
    docs = [*enumerate(texts[:5]), (2, texts[5]), (7, texts[5] + " more")] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_dedup.near_duplicates(frame).collect()
    assert sorted((r.doc_id, r.class_id) for r in found) == sorted(
        [(i, i) for i in range(5)] * 2 + [(2, 2), (7, 2)] * 2)
    assert sorted(map(tuple, near_dedup.without_near_copies(frame).collect())) == sorted(docs[:6])


def test_only_needed_texts_pass_the_filter(spark):
    ids = spark.range(0, 1 << 40, 1 << 28).withColumnRenamed("id", "doc")  # 4096 ids, far apart
    wanted = ids.where("doc % 3 = 0")
    kept = {row.doc for row in ids.where(near_dedup.may_be_among(wanted)).collect()}
    needed = {row.doc for row in wanted.collect()}
    assert needed <= kept
    assert len(kept) < len(needed) + 20
    assert ids.where(near_dedup.may_be_among(wanted.limit(0))).isEmpty()
