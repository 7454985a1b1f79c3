"""Personal data: patterns against plain regular expressions, the field against its table."""

import hashlib
import itertools
import random
import re

import numpy as np
from shelfcast.llm.crf import ChainField

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_decoding_equals_trying_all_tags():
    rng = np.random.default_rng(1)
    field = ChainField([6], 3)
    field.tables[0], field.moves = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    sequences = [rng.integers(0, 6, (n, 1)) for n in (5, 1, 0, 3, 6)]
    for x, tags in zip(sequences, field.decode(sequences, cells=12)):
        value = lambda t: (sum(field.tables[0][f, k] for (f,), k in zip(x, t))
                           + sum(field.moves[a, b] for a, b in zip(t, t[1:])))
        assert tuple(tags) == max(itertools.product(range(3), repeat=len(x)), key=value)
