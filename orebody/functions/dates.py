"""Date and timestamp column functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an article date: ASCII letters, one space, one or two digits, a
# comma, one space, four digits, and nothing else (\z is the true end).
ARTICLE_DATE_SHAPE = r"^[A-Za-z]+ \d{1,2}, \d{4}\z"
ARTICLE_DATE_FORMAT = "MMMM d, yyyy"
FALLBACK_DAY = _dt.date(1970, 1, 1)

TIMESTAMP_SHAPE = r"\d-\d{1,2}[ T]\d"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_article_date_shape(c) -> Column:
    c = _col(c)
    return c.isNotNull() & c.rlike(ARTICLE_DATE_SHAPE)


def parse_date_or_default(c) -> Column:
    """Missing or malformed text gives 1970-01-01; well-shaped but impossible gives null."""
    c = _col(c)
    return F.when(has_article_date_shape(c), F.try_to_date(c, ARTICLE_DATE_FORMAT)).otherwise(
        F.lit(FALLBACK_DAY)
    )


def date_repair_reason(c) -> Column:
    """``fallback`` for missing or malformed text, ``invalid`` for impossible dates, else null."""
    c = _col(c)
    return F.when(~has_article_date_shape(c), F.lit("fallback")).when(
        F.try_to_date(c, ARTICLE_DATE_FORMAT).isNull(), F.lit("invalid")
    )


def day_key(c) -> Column:
    """The ``yyyy-MM-dd`` day of a timestamp string, null when it is not a timestamp.

    Date and time may be parted by a space or ``T``, and seconds may have a
    fraction. A date without a time is no timestamp.
    """
    c = _col(c)
    day = c.try_cast("timestamp_ntz").cast("date").cast("string")
    return F.when(c.rlike(TIMESTAMP_SHAPE), day)
