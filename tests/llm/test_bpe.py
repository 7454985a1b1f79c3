"""Byte-level BPE against a public encoder with the same ranks, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from shelfcast.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

#: Made-up texts with the odd cases: runs, mixed scripts, marks, blanks, contractions.
TEXTS = ["", " ", "it's we'll DON'T", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "ééê ßüö ñandú 東京都 🙂🙂",
         "a  b   c \n\n  d\t\t", "12345678901234567890", "-" * 300, "=-=-=-" * 50, "\x00\x01 x",
         "thererererederer" * 40, "x" * 5000, "x² ½ Ⅷ 一二 \x1c\x1d a\x85b _a_ __", None]


@pytest.fixture(scope="module")
def encoder():
    return bpe.PrefixEncoder(bpe.parse_ranks(bpe.read_ranks(RANKS)))


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks,
                             special_tokens={})


def test_pieces_match(encoder, reference):
    rng = random.Random(5)
    for alphabet in ("ab", "aeinrst", "théère", "-=*", "0123"):
        for _ in range(400):
            piece = "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
            want = reference._encode_single_piece(piece)
            assert encoder.tokens(piece.encode()) == want, piece


def test_append_and_edit_equal_a_fresh_encoding(encoder):
    rng = random.Random(6)
    table = bpe.PrefixTable(encoder, b"there")
    for _ in range(200):
        start = rng.randint(0, len(table.data))
        end = min(len(table.data), start + rng.randint(0, 3))
        new = "".join(rng.choices("there ing", k=rng.randint(0, 4))).encode()
        table = table.append(new) if rng.random() < 0.5 else table.replace(start, end, new)
        assert table.ids() == bpe.PrefixTable(encoder, table.data).ids()


def test_documents(spark, reference):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.token_digests(docs, RANKS).collect()}
    assert len(rows) == len(TEXTS)
    for key, text in enumerate(TEXTS):
        ids = reference.encode_ordinary(text or "")
        assert rows[key].n_tokens == len(ids)
        assert rows[key].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.token_digests(docs.limit(0), RANKS).count() == 0


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, token_ids int")
    assert bytes(bpe.encode_documents(docs, RANKS).first().decoded) == b"a b"
