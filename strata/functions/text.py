"""Text expressions: Unicode-aware stripping, tokenising and normalisation."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (spaces, tabs, newlines, no-break
# spaces); (?U) makes \s follow the Unicode White_Space property.
OUTER_WHITESPACE = r"(?U)^\s+|\s+$"

# A token is a maximal run of characters that are not Unicode white space.
TOKEN = r"(?U)\S+"

# Leading or trailing characters that are neither letters nor digits.
OUTER_NON_ALNUM = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"

# Everything that is not a letter, a combining mark, a decimal digit or white space.
NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{M}\p{Nd}\s]"

# Code points that travel with emoji: skin-tone modifiers, variation selector 16,
# the zero-width joiner and the combining keycap.
EMOJI_COMPANIONS = [(0x1F3FB, 0x1F3FF), (0xFE0F, 0xFE0F), (0x200D, 0x200D), (0x20E3, 0x20E3)]


@functools.lru_cache(maxsize=1)
def emoji_pattern() -> str:
    """A Java character class of the Unicode Extended_Pictographic code points and
    their companions. The JVM regex engine of Java 17 lacks that property, so the
    class is derived once from the Unicode database of the ``regex`` package."""
    import regex

    prop = regex.compile(r"\p{Extended_Pictographic}")
    ranges: list[tuple[int, int]] = []
    # Unicode assigns the property only in the basic and supplementary
    # multilingual planes (including reserved pictographic blocks).
    for cp in range(0x20000):
        if prop.match(chr(cp)):
            if ranges and ranges[-1][1] == cp - 1:
                ranges[-1] = (ranges[-1][0], cp)
            else:
                ranges.append((cp, cp))
    parts = [f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges + EMOJI_COMPANIONS]
    return "[" + "".join(parts) + "]"


def strip_unicode(col: Column) -> Column:
    """Remove outer Unicode white space; inner spaces stay (``trim`` only removes
    ASCII spaces)."""
    return F.regexp_replace(col, OUTER_WHITESPACE, "")


def tokens(col: Column) -> Column:
    """Whitespace tokens in text order; case, punctuation and emoji stay inside
    tokens. NULL text gives NULL, blank text an empty array."""
    return F.regexp_extract_all(col, F.lit(TOKEN), 0)


def token_key(col: Column) -> Column:
    """Lowercase a token and trim characters that are neither letters nor digits
    from both ends: the form used for dictionary lookups ('Good!' -> 'good')."""
    return F.regexp_replace(F.lower(col), OUTER_NON_ALNUM, "")


def clean_special_chars(col: Column) -> Column:
    """Keep only letters, combining marks, decimal digits and white space."""
    return F.regexp_replace(col, NOT_WORD_OR_SPACE, "")


def remove_emoji(col: Column) -> Column:
    """Remove emoji code points and their joiners and modifiers."""
    return F.regexp_replace(col, emoji_pattern(), "")


def whole_word(word: str) -> str:
    """Case-insensitive pattern for ``word`` not preceded or followed by a letter,
    digit or underscore."""
    import re

    return r"(?iU)(?<![\p{L}\p{N}_])" + re.escape(word) + r"(?![\p{L}\p{N}_])"
