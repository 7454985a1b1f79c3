"""Merkle proofs against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _climb(nodes):
    """The top over ``nodes`` and the siblings of each, level by level."""
    levels, paths, at = [nodes], [[] for _ in nodes], list(range(len(nodes)))
    while len(levels[-1]) > 1:
        below = levels[-1]
        for i, slot in enumerate(at):
            run = range(slot - slot % 8, min(slot - slot % 8 + 8, len(below)))
            paths[i].append(([below[j] for j in run if j < slot], [below[j] for j in run if j > slot]))
            at[i] = slot // 8
        levels.append([_hash("".join(below[i:i + 8])) for i in range(0, len(below), 8)])
    return levels[-1][0], paths


def _expected(rows):
    """(id, leaf, subroot, root, proof, root folded from the lower-cased text) of every row."""
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    found = []
    for lang in langs:
        ids = [row[0] for row in trees[lang]]
        other = {i for i in ids if i is None or ids.count(i) > 1}
        trees[lang].sort(key=lambda row: (row[0] in other, _leaf(row) if row[0] in other else row[0]))
        found.append(_climb([_leaf(row) for row in trees[lang]]))
    root, above = _climb([top for top, _ in found])
    out = []
    for lang, (top, paths), more in zip(langs, found, above):
        for row, path in zip(trees[lang], paths):
            steps = path + more
            folded = _leaf((*row[:4], row[4] and "".join(c.lower() if c.isascii() else c for c in row[4])))
            for before, after in steps:
                folded = _hash("".join([*before, folded, *after]))
            proof = _hash("".join(x for before, after in steps for x in before + after))
            out.append((row[0], _leaf(row), top, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def _found(spark, rows, span=4):
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("tree", F.lit("clash")).repartition(3)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return sorted(map(tuple, manifest.merkle_proofs(docs, lower, span).collect()), key=repr)


@pytest.mark.parametrize("span", [1, 2, 4])
def test_every_proof_matches_a_plain_tree(spark, span):
    """Arrays of few levels make the trees take several steps."""
    rows = [(i * 2999 - 40_000, f"s{i % 4}", ("en", "en", "de", "é")[i % 4] if i % 9 else None, i,
             None if i % 17 == 0 else f"Text {i} É" if i % 2 else f"text {i}") for i in range(170)]
    rows.append((7, "s", "one", 3, "Alone"))
    assert _found(spark, rows, span) == _expected(rows)


def test_rows_without_an_id_or_sharing_one_come_last(spark):
    rows = [(None, None, None, None, None), (None, "a", "en", 1, "x"), (None, "a", "en", 1, "y"), (5, "a", "en", 1, "B"),
            (5, "a", "en", 1, "c"), (5, "a", "en", 1, "c"), (9, "a", "en", 1, "d"), (2, "a", "en", 1, ""), (5, "a", "de", 0, "e")]
    assert _found(spark, rows) == _expected(rows)


def test_empty_table(spark):
    assert manifest.merkle_proofs(spark.createDataFrame([], COLUMNS)).count() == 0
