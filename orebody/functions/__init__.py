"""Column functions: text cleaning and tokenising, dates, numbers and hashing."""

from orebody.functions.dates import (
    date_repair_reason,
    day_key,
    has_article_date_shape,
    parse_date_or_default,
)
from orebody.functions.numbers import (
    double_text,
    format_fixed,
    format_percent,
    try_float,
    try_long,
)
from orebody.functions.text import (
    clean_text,
    collapse_whitespace,
    is_blank,
    sorted_shingles,
    strip_non_letters,
    strip_unicode_space,
    tokenize_nonword,
    tokenize_whitespace,
    word_shingles,
)

__all__ = [
    "clean_text",
    "collapse_whitespace",
    "date_repair_reason",
    "day_key",
    "double_text",
    "format_fixed",
    "format_percent",
    "has_article_date_shape",
    "is_blank",
    "parse_date_or_default",
    "sorted_shingles",
    "strip_non_letters",
    "strip_unicode_space",
    "tokenize_nonword",
    "tokenize_whitespace",
    "try_float",
    "try_long",
    "word_shingles",
]
