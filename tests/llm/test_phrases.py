"""Collocations against plain counts of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import phrases


def _expected(docs, support, best):
    counts, total = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        rows = []
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= found[p[i:j]]}
        for p, a in often.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(rows)[:best])]
    return sorted(out)


def _made_up_docs():
    """Invented texts of few words in several languages, with repeated phrases and odd signs."""
    rng = random.Random(2)
    vocabulary = ["New", "york", "É", "new", "the", "of", "a b", "x-y", "<b>", "ß", "\x00", "city"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]
    docs = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        text = "".join(word + rng.choice(ends) for word in words)
        docs.append((("en", "en", "de", None)[i % 4], text + "all of the new york city " * (i % 3)))
    return docs + [("fr", None), ("fr", ""), (None, "..."), docs[0], docs[0]]


@pytest.mark.parametrize("shard_bytes", [1, 2000, 10**7])
def test_matches_plain_counts(spark, shard_bytes):
    """From a shard for every batch to one for all texts."""
    docs = _made_up_docs()
    frame = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 as phrase", "2 as n").repartition(5)
    found = phrases.collocations(frame, support=12, best=25, shard_bytes=shard_bytes).collect()
    assert sorted(map(tuple, found)) == _expected(docs, 12, 25)


def test_local_support_adds_up(spark):
    """A phrase that reaches the support only over all shards is found."""
    docs = [("en", f"word{i} red fox word{i + 1}") for i in range(10)]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(10)
    found = phrases.collocations(frame, support=10).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n) for r in found] == [("red fox", 10, 10, 10, 40)]


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counts_leave_python_in_small_batches():
    keys = np.arange(2 * phrases.WRITTEN + 7)
    found = list(phrases.in_batches(key=keys, n=keys * 2))
    assert [batch.num_rows for batch in found] == [phrases.WRITTEN, phrases.WRITTEN, 7]
    assert pa.Table.from_batches(found)["n"].to_pylist() == (keys * 2).tolist()
    assert not list(phrases.in_batches(key=keys[:0]))
