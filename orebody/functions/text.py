"""Column functions for cleaning and tokenising text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the letters-only cleaners: ASCII letters, space and plus.
NON_LETTER = "[^A-Za-z +]"

# White space as Python's str.split() sees it: Unicode white space (which
# includes U+0085 and no-break spaces) plus the separators U+001C-U+001F.
UNICODE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
UNICODE_SPACE_ENDS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Runs of ASCII white space, the separator of cleaned news text.
ASCII_SPACE_RUN = r"\s+"

# Runs of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = r"\W+"

END_OF_TEXT = "\u0003"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_letters(c, repl: str = "") -> Column:
    """Replace each character other than an ASCII letter, space or ``+`` by ``repl``."""
    return F.regexp_replace(_col(c), NON_LETTER, repl)


def tokenize_nonword(c) -> Column:
    """Lower-case and split at runs of non-word characters, keeping empty pieces."""
    return F.split(F.lower(_col(c)), NON_WORD_RUN, -1)


def tokenize_whitespace(c, unicode: bool = False) -> Column:
    """Split at runs of white space and drop empty pieces; case is kept.

    With ``unicode=True`` the separator set matches Python's ``str.split()``.
    """
    sep = UNICODE_SPACE_RUN if unicode else ASCII_SPACE_RUN
    return F.array_remove(F.split(_col(c), sep, -1), "")


def collapse_whitespace(c) -> Column:
    """Turn each white-space run into one space and trim both ends."""
    return F.array_join(tokenize_whitespace(c, unicode=True), " ")


def strip_unicode_space(c) -> Column:
    """Strip white space (Python's definition) from both ends."""
    return F.regexp_replace(_col(c), UNICODE_SPACE_ENDS, "")


def clean_text(c) -> Column:
    """Null to empty text, remove every U+0003, strip white space at both ends."""
    return strip_unicode_space(F.replace(F.coalesce(_col(c), F.lit("")), F.lit(END_OF_TEXT), F.lit("")))


def is_blank(c) -> Column:
    """True when the text is empty or white space only (Python's definition)."""
    return strip_unicode_space(_col(c)) == F.lit("")


def word_shingles(tokens, k: int = 3) -> Column:
    """Ordered, space-joined word k-grams with repeats; empty when fewer than k words."""
    t = _col(tokens)
    n = F.size(t)
    grams = F.transform(
        F.sequence(F.lit(1), n - F.lit(k - 1)),
        lambda i: F.array_join(F.slice(t, i, k), " "),
    )
    return F.when(n >= k, grams).otherwise(F.array().cast("array<string>"))


def sorted_shingles(tokens, k: int = 3) -> Column:
    """Each run of k consecutive tokens with its words sorted in code-point order."""
    t = _col(tokens)
    n = F.size(t)
    grams = F.transform(
        F.sequence(F.lit(1), n - F.lit(k - 1)),
        lambda i: F.array_sort(F.slice(t, i, k)),
    )
    return F.when(n >= k, grams).otherwise(F.array().cast("array<array<string>>"))
