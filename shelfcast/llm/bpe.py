"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding. Keeping
that token per prefix gives the encoding by walking back from the end, lets bytes be
appended without touching what is stored, and lets an edit keep every prefix before it.

A token may follow another exactly when no merge would have crossed the seam between
them; ``PrefixEncoder.joins`` decides that from the halves each token was merged from.

On tables, :func:`encode_column` packs ids as little-endian unsigned 32-bit integers
(the layout of memory-mapped training shards) and :func:`decode_column` gives the bytes
back. Null text counts as empty; an empty text has no ids.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the ranks' vocabulary splits a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: The same split in the faster standard engine, right for texts without the characters
#: that the two engines class differently.
QUICK_PATTERN = r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"
NEEDS_FULL_PATTERN = "[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]"

#: Pieces, and prefixes, remembered per worker before the oldest are let go.
REMEMBERED = 60_000

#: Longer pieces fill a table of their own instead of the shared prefixes.
SHARED_PREFIX_BYTES = 64


class PrefixEncoder:
    """Encodes byte strings with the merge ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        #: Lengths of the tokens that end in the same two bytes, longest first.
        self._lengths: dict[bytes, list[int]] = {}
        for token in sorted(ranks, key=len, reverse=True):
            known = self._lengths.setdefault(token[-2:], [])
            if known[-1:] != [len(token)]:
                known.append(len(token))
        self._last: dict[bytes, bytes] = {}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: tuple[dict, dict] = {}, {}
        self._joins: dict[tuple[bytes, bytes], bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge made ``token``; None for single bytes."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                merged = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                at = int(np.argmin(merged))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Tokens that once stood at one edge of ``token``, with the rank that absorbed each."""
        found = self._edges[side].get(token)
        if found is None:
            pair = self.halves(token)
            inner = self._edge(pair[side], side) if pair else []
            found = [(token, np.inf)] + [(part, min(until, self.ranks[token]))
                                         for part, until in inner]
            self._edges[side][token] = found
        return found

    def joins(self, left: bytes, right: bytes) -> bool:
        """True when ``left`` and ``right`` stay apart, so one can follow the other."""
        known = self._joins.get((left, right))
        if known is None:
            known = not any(
                merged < left_until and merged <= right_until
                for a, left_until in self._edge(left, 1)
                for b, right_until in self._edge(right, 0)
                if (merged := self.ranks.get(a + b)) is not None)
            if len(self._joins) > 2 * REMEMBERED:
                self._joins.clear()
            self._joins[left, right] = known
        return known

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Add the last token of each prefix of ``data`` that ``last`` doesn't cover yet."""
        ranks, joins = self.ranks, self.joins
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in ranks and (not start or joins(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def last_of(self, prefix: bytes) -> bytes:
        """The one token that can end the encoding of ``prefix``; prefixes are shared by pieces."""
        token = self._last.get(prefix)
        if token is None:
            for length in self._lengths.get(prefix[-2:], ()):
                token, rest = prefix[-length:], prefix[:-length]
                if length <= len(prefix) and token in self.ranks and (
                        not rest or self.joins(self.last_of(rest), token)):
                    break
            else:
                token = prefix[-1:]
            self._last[prefix] = token
        return token

    def tokens(self, data: bytes) -> list[int]:
        """Token ids of one piece of text."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) > SHARED_PREFIX_BYTES:
            return PrefixTable(self, data).ids()
        if len(self._last) > REMEMBERED:
            self._last.clear()
        found = []
        while data:
            token = self.last_of(data)
            found.append(self.ranks[token])
            data = data[:-len(token)]
        return found[::-1]


class PrefixTable:
    """One encoded byte string that can grow and be edited in place."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, data
        self.last = encoder.extend(data, [])

    def append(self, more: bytes) -> PrefixTable:
        """Add bytes at the end; no stored prefix changes."""
        return self.replace(len(self.data), len(self.data), more)

    def replace(self, start: int, end: int, new: bytes) -> PrefixTable:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; earlier prefixes stay."""
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start:]
        self.encoder.extend(self.data, self.last)
        return self

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            token = self.last[end - 1]
            found.append(self.encoder.ranks[token])
            end -= len(token)
        return found[::-1]


class _Pieces(dict):
    """Packed ids by piece of text, filled on demand."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder, self.older = encoder, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = array("I", self.encoder.tokens(piece.encode())).tobytes()
        if len(self) >= REMEMBERED:  # pieces still in use come back from the older half
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines.splitlines() if line.strip())}


def splitter():
    """A function that cuts a text into the pieces that are encoded one by one."""
    full, quick = regex.compile(SPLIT_PATTERN).findall, re.compile(QUICK_PATTERN).findall
    needs_full = re.compile(NEEDS_FULL_PATTERN).search
    return lambda text: full(text) if needs_full(text) else quick(text)


def _vocabulary(ranks: dict[bytes, int]) -> list[bytes]:
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    return vocabulary


def read_ranks(path: str) -> bytes:
    """The rank file's lines, read where the job is planned and sent to the tasks (under 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(texts: pd.Series, pieces: _Pieces, split) -> list[bytes]:
    return [b"".join(map(pieces.__getitem__, split(text))) for text in texts]


def _decoded(packed: Iterable[bytes], vocabulary: list[bytes]) -> list[bytes]:
    return [b"".join(map(vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in packed]


def encode_column(docs: DataFrame, text: Column, ranks_path: str) -> Column:
    """Token ids of ``text``, packed as little-endian unsigned 32-bit integers."""
    return round_trip_column(docs, text, ranks_path)["token_ids"]


def decode_column(docs: DataFrame, ids: Column, ranks_path: str) -> Column:
    """The bytes that packed token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(parse_ranks(shared.value))
        for packed in batches:
            yield pd.Series(_decoded(packed, vocabulary), dtype=object)

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip_column(docs: DataFrame, text: Column, ranks_path: str) -> Column:
    """``token_ids`` of ``text`` and the bytes they decode to in ``decoded``, from one pass.

    What a task remembers of pieces is let go at its end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("token_ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = parse_ranks(shared.value)
        pieces, vocabulary, split = _Pieces(PrefixEncoder(ranks)), _vocabulary(ranks), splitter()
        for texts in batches:
            ids = _encoded(texts, pieces, split)
            yield pd.DataFrame({"token_ids": ids, "decoded": _decoded(ids, vocabulary)})

    # Else the optimiser would encode once for each of the two columns.
    return encode.asNondeterministic()(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with its ids in ``token_ids`` and the text they decode to in ``decoded``.

    Columns of these names that ``docs`` already has are replaced.
    """
    kept = [F.col(c) for c in docs.columns if c not in ("token_ids", "decoded")]
    both = docs.select(F.struct(*kept).alias("row"), round_trip_column(docs, F.col(text), ranks_path).alias("both"))
    return both.select("row.*", "both.*")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    encoded = encode_documents(docs.select("doc_id", "text"), ranks_path)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
