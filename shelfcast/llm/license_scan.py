"""Licence notices in documents, matched against templates with optional and free parts.

In a template, ``[[...]]`` holds words that may be missing and ``{n}`` stands for up to n
words of any kind (years, names, versions). All other wording must stand exactly so, word
for word; case, punctuation and line breaks don't count. Each template becomes an
automaton over words that runs from every place where it can start.

Besides the templates, short phrases are counted at every place where their words follow
each other. Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words as w

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence notices and their labels.
TEMPLATES = [
    ("mit", "released under [[the terms of]] the MIT license"),
    ("mit", "licensed under [[the terms of]] the MIT license"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of
     this software and associated documentation files [[(the "Software")]], to deal in the
     Software without restriction"""),
    ("apache-2.0", """licensed under the Apache License, version 2.0 [[(the "License")]]"""),
    ("gpl-3.0", """licensed under the [[terms of the]] GNU General Public License
     [[as published by the Free Software Foundation]], [[either]] version 3"""),
    ("gpl-2.0", """licensed under the [[terms of the]] GNU General Public License
     [[as published by the Free Software Foundation]], [[either]] version 2"""),
    ("cc-by-nc", "licensed under [[a]] [[the]] [[Creative Commons]] CC BY-NC {2}"),
    ("cc-by-sa", "licensed under [[a]] [[the]] [[Creative Commons]] CC BY-SA {2}"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification,
     are permitted provided that the following conditions are met"""),
    ("copyright", "copyright [[(c)]] {8} all rights reserved"),
]

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


class TokenAutomaton:
    """Accepts the word sequences that a template allows.

    State i waits for ``words[i]`` (None: any word); ``skips[i]`` are states it may jump to
    without a word. The last state accepts.
    """

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, set[int]] = {}
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\W_]+", template.lower()):
            if part == "[[":
                opened.append(len(self.words))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), set()).add(len(self.words))
            elif part[0] == "{":
                start, end = len(self.words), len(self.words) + int(part[1:-1])
                for state in range(start, end):
                    self.words.append(None)
                    self.skips.setdefault(state, set()).add(end)
            else:
                self.words.append(part.encode())
        self.starts = {self.words[state] for state in self.reach({0}) if state < len(self.words)}

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that they can jump to."""
        todo, found = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def match(self, words: Iterator[bytes]) -> int:
        """Number of words in the longest accepted run at the start of ``words``; 0 if none."""
        states, longest = self.reach({0}), 0
        for length, word in enumerate(words, 1):
            states = self.reach({s + 1 for s in states if s < len(self.words)
                                 and self.words[s] in (None, word)})
            if not states:
                break
            if len(self.words) in states:
                longest = length
        return longest


AUTOMATA = [(label, TokenAutomaton(template)) for label, template in TEMPLATES]


def _where(words: w.Words, word: bytes) -> np.ndarray:
    """Numbers of the words equal to ``word``."""
    at = np.flatnonzero(words.ends - words.starts == len(word))
    for i, byte in enumerate(word):
        at = at[words.data[words.starts[at] + i] == byte]
    return at


def _phrase_places(words: w.Words, phrase: str, text_of) -> np.ndarray:
    """First words of the places where the phrase's words follow each other in one text."""
    first, *rest = (part.encode() for part in phrase.split())
    at = _where(words, first)
    for i, part in enumerate(rest, 1):
        at = at[np.isin(at + i, _where(words, part))]
    return at[text_of(at) == text_of(at + len(rest))]


def scan_texts(texts: list[str]) -> list[tuple]:
    """The columns of RESULT for each text."""
    words = w.find_words(texts)
    text_of = lambda at: np.searchsorted(words.first, at, "right") - 1
    base = [[] for _ in texts]
    runs = [[] for _ in texts]
    for phrase, label in PHRASES.items():
        for at in _phrase_places(words, phrase, text_of):
            text = text_of(at)
            base[text].append((at - words.first[text], label))
            runs[text].append((at, at + len(phrase.split()), label))
    data = words.data.tobytes()
    places: dict[bytes, np.ndarray] = {}
    for label, automaton in AUTOMATA:
        for start in automaton.starts:
            if start not in places:
                places[start] = _where(words, start)
            for at in places[start]:
                text = text_of(at)
                length = automaton.match(data[words.starts[i]:words.ends[i]]
                                         for i in range(at, words.first[text + 1]))
                if length:
                    runs[text].append((at, at + length, label))
    rows = []
    for text, (found, spans) in enumerate(zip(base, runs)):
        count, starts = int(words.first[text + 1] - words.first[text]), [at for at, _ in found]
        covered, reached = 0, 0
        for start, end, _ in sorted(spans):
            covered += max(0, end - max(start, reached))
            reached = max(reached, end)
        rows.append((count, len(found), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in found})),
                     ",".join(sorted({label for _, _, label in spans})), covered / max(count, 1)))
    return rows


def notices_column(text: Column) -> Column:
    """Counts and labels of the licence wording in ``text``; see :func:`license_notices`."""
    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [row for start, end in w.blocks(texts) for row in scan_texts(list(texts[start:end]))]
        names = [part.split()[0] for part in RESULT.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(F.coalesce(text, F.lit("")))


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document.

    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (where the
    first and last such place starts; null if none), ``base_labels`` of the phrases,
    ``labels`` of phrases and templates, and ``score``, the share of words in such wording.
    """
    return docs.select("doc_id", notices_column(F.col("text")).alias("found")).select(
        "doc_id", "found.*")
