"""Text column expressions, all built from JVM-side Spark functions.

Matching "ignoring letter case and accents" uses :func:`fold`: a plain binary
string, so joins on it stay hash joins (broadcast when the other side is small)
and groupings stay hash aggregates.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix tokens stripped from census place names, in the order they are removed.
CITY_SUFFIX_TOKENS = (" city", " town", " CDP")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed Latin, Greek and Cyrillic letters and their unaccented base letters.

    Built by rule: every code point in the Latin, Greek and Cyrillic blocks whose canonical
    decomposition is a letter followed only by combining accents.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x0370, 0x0530), (0x1E00, 0x2000)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base, marks = decomposed[0], decomposed[1:]
            if marks and base.isalpha() and all("\u0300" <= m <= "\u036f" for m in marks):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Remove diacritics: map precomposed letters to their base and drop combining accents.

    Other marks, such as the vowel signs of Devanagari, are letters in their own right and stay.
    """
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col, src, dst), r"[\x{300}-\x{36F}]+", "")


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive comparison key; NULL stays NULL.

    White space and every other character are kept, so ``'Alder '`` and
    ``'Alder'`` stay different.  Pure ASCII text (byte length equal to character
    length, the common case) skips the accent pass.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(F.lower(strip_accents(c)))


def trim_token(col: Column | str, token: str) -> Column:
    """Remove the whole substring ``token`` repeatedly from both ends, case-sensitively.

    Unlike ``trim`` (which removes a set of characters), ``'Quincy city'`` with
    token ``' city'`` gives ``'Quincy'``, never ``'Quin'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    quoted = r"\Q" + token + r"\E"
    return F.regexp_replace(c, rf"\A(?:{quoted})+|(?:{quoted})+\z", "")


def strip_suffixes(col: Column | str, tokens: tuple[str, ...] = CITY_SUFFIX_TOKENS) -> Column:
    """Apply :func:`trim_token` once per token, in order."""
    c = F.col(col) if isinstance(col, str) else col
    for token in tokens:
        c = trim_token(c, token)
    return c


def is_ascii_digits(col: Column | str, min_len: int = 1, max_len: int = 3) -> Column:
    """True when the text is ``min_len`` to ``max_len`` ASCII digits (NULL for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(rf"^[0-9]{{{min_len},{max_len}}}\z")


def race_group(col: Column | str = "race") -> Column:
    """Race code grouped ignoring case and reported upper-case; ``''`` and NULL stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def starts_with_either_case(col: Column | str, letter: str) -> Column:
    """Prefix test for one letter in either case; both branches reach the Parquet scan."""
    c = F.col(col) if isinstance(col, str) else col
    return c.startswith(letter.upper()) | c.startswith(letter.lower())
