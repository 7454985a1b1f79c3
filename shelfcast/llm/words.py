"""Words of many texts at once, as NumPy arrays over their joined UTF-8 bytes.

A word is a run of digits, letters a-z (A-Z are lower-cased) and characters beyond ASCII.
Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Texts are taken together up to so many bytes, to bound a task's memory.
BLOCK_BYTES = 1_000_000

#: 1 for the bytes that words are made of, after A-Z are lower-cased.
WORD_BYTE = np.zeros(256, np.int8)
WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1

BASE = np.uint64(0x100000001B3)


@dataclass
class Words:
    """Word i spans bytes ``starts[i]`` to ``ends[i]`` of ``data``; text t has words
    ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def blocks(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about BLOCK_BYTES each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def find_words(texts: Sequence[str]) -> Words:
    encoded = [text.encode("utf-8", "replace").lower() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    inside = np.empty(len(data) + 1, np.int8)
    inside[0] = 0
    np.take(WORD_BYTE, data, out=inside[1:], mode="clip")
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    return Words(data, starts, ends, np.searchsorted(starts, begins))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))  # a new array, changed in place from here on
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + BLOCK_BYTES // 2)
        both = []
        for base in (BASE, np.uint64(pow(int(BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = both[0], both[1]
    return _powers


def word_hashes(words: Words) -> np.ndarray:
    """A hash of each word's bytes: differences of a running polynomial over the data."""
    up, down = _powers_to(len(words.data) + 1)
    total = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum((words.data + np.uint64(1)) * up[:len(words.data)], out=total[1:])
    return mix((total[words.ends] - total[words.starts]) * down[words.starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    hashes = word_hashes(words)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(hashes)) - words.first[text]
    length = np.minimum(counts, size)[text]
    keep = np.flatnonzero(at + length <= counts[text])
    length, total = length[keep], np.zeros(len(keep), np.uint64)
    for i in range(size):
        inside = np.flatnonzero(length > i)
        total[inside] = mix(total[inside] + hashes[keep[inside] + i] + np.uint64(i + 1))
    return total, text[keep]
