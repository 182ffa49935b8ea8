"""Key normalization and tokenization."""

from __future__ import annotations

import unicodedata

from hypothesis import given
from hypothesis import strategies as st

from keyspace.functions.text import norm, norm_tokens, normalize

CASES = [
    ("Jo\u00e3o", "joao"),                  # accent and case
    ("\tAna Clara\u00a0", "ana clara"),     # outer whitespace goes, inner stays
    ("\ufb01\u00b2\uff21", "fi2a"),          # compatibility forms
    ("\u0130", "i"),                        # marks dropped before lower-casing
    ("\u0141\u00df\u00f8", "\u0142\u00df\u00f8"),  # letters without decomposition stay
    ("\u0941", "\u0941"),                   # combining class 0 stays
    ("Joa\u0303o", "joao"),                 # decomposed accent
    ("\u3000ana_lima.x\u2003", "ana_lima.x"),
    ("", ""),
    ("  \n ", ""),
]


def test_cases():
    for raw, want in CASES:
        assert norm(raw) == want, repr(raw)
    assert norm(None) is None


def test_column_matches_scalar(spark):
    df = spark.createDataFrame([(r,) for r, _ in CASES] + [(None,)], "t string")
    got = [r[0] for r in df.select(normalize("t")).collect()]
    assert got == [w for _, w in CASES] + [None]


@given(st.text(max_size=30))
def test_definition(value):
    d = unicodedata.normalize("NFKD", value)
    want = "".join(c for c in d if not unicodedata.combining(c)).lower().strip()
    assert norm(value) == want


def test_tokens():
    assert norm_tokens("Word, word Été\tab ETE", 3) == ["ete", "word", "word,"]
    assert norm_tokens(None) is None
