"""Licence notices: templates accept what they allow; phrase counts equal a plain search."""

import random
import re

from shelfcast.llm import license_scan as s


def _plain(text):
    """Word count and places of the phrases by a loop over words."""
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = sorted((i, label) for i in range(len(found)) for phrase, label in s.PHRASES.items()
                    if found[i:i + len(phrase.split())] == phrase.split())
    return len(found), places


def test_automaton():
    automaton = s.TokenAutomaton("copyright [[c]] {2} all rights [[are]] reserved")
    accepts = lambda text: automaton.match(iter(text.encode().split()))
    assert accepts("copyright all rights reserved more") == 4
    assert accepts("copyright c 2020 me all rights are reserved") == 8
    assert accepts("copyright c a b c all rights reserved") == 0
    assert accepts("copyright all rights") == 0


def test_documents(spark):
    rng = random.Random(1)
    parts = ["cc", "by", "CC-BY", "general", "Public", "license", "all", "rights", "reserved",
             "é", "\n", "...", "K", "x1"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)]
    texts += ["cc", "by", None, "", "cc\x00by", "ends with cc", "by starts",
              "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
              "This work is licensed under the GNU General Public License, version 3.",
              "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in s.license_notices(docs).collect()}
    for key, text in enumerate(texts):
        row, (count, places) = rows[key], _plain(text)
        at = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (count, len(places)), text
        assert (row.first_word, row.last_word) == (min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert [rows[key].labels for key in range(len(texts) - 4, len(texts))] == [
        "apache-2.0", "mit", "gpl,gpl-3.0", "cc-by,cc-by-nc"]
    assert s.license_notices(docs.limit(0)).count() == 0
