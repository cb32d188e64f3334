"""Parsing of text fields from the dumps: ids, posting years, release years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posting dates look like "Posted November 5, 2011."; a date of the crawl's
# own year omits the year ("Posted March 23.").  The year is the digit run
# after "<word> <digits>, ".
REVIEW_YEAR_PATTERN = r"\w* \d*, (\d*)"
# Release dates are mostly "YYYY-MM-DD"; the year is the first digit run of
# "<digits>-<digits>-<digits>".  Other shapes ("Oct 2014", "TBA") give no match.
RELEASE_YEAR_PATTERN = r"(\d*)-\d*-\d*"
DEFAULT_REVIEW_YEAR = 2016
UNKNOWN_RELEASE_YEAR = 0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_id(c) -> Column:
    """Text of decimal digits -> bigint; anything else (or overflow) -> null."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))


def _first_group_int(c: Column, pattern: str, default: int) -> Column:
    # regexp_extract returns '' both for "no match" and for an empty group;
    # try_cast turns '' (and overflowing digit runs) into null.
    year = F.regexp_extract(c, pattern, 1).try_cast("int")
    return F.coalesce(year, F.lit(default)).cast("int")


def review_year(c, default: int = DEFAULT_REVIEW_YEAR) -> Column:
    """Year of a review's ``posted`` text; missing or unparsable -> ``default``."""
    return _first_group_int(_col(c), REVIEW_YEAR_PATTERN, default)


def release_year(c, default: int = UNKNOWN_RELEASE_YEAR) -> Column:
    """First digit run of a ``d-d-d`` release date; anything else -> ``default``.

    The value is deliberately not validated as a calendar year:
    ``05-10-2014`` gives 5.
    """
    return _first_group_int(_col(c), RELEASE_YEAR_PATTERN, default)


def truncate_text(c, n: int = 140) -> Column:
    """The first ``n`` Unicode code points of a text."""
    return F.substring(_col(c), 1, n)
