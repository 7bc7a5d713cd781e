"""Keys and normalised forms: release keys, list keys, CVE, feed and month spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator the report uses to turn a product list into one text key.
LIST_SEPARATOR = "; "
# Format of a release key such as 2022-Apr: four-digit year, '-', English month abbreviation.
RELEASE_KEY_FORMAT = "yyyy-MMM"
DEFAULT_LAG_DAYS = 30


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def release_key(when: str | Column, lag_days: int | str | Column = DEFAULT_LAG_DAYS) -> Column:
    """The calendar date of ``when`` minus ``lag_days`` days, as ``yyyy-MMM`` (e.g. ``2022-Apr``).

    Thirty days back is not always the previous month: 2022-05-31 gives ``2022-May``.
    """
    lag = F.lit(lag_days) if isinstance(lag_days, int) else _c(lag_days)
    return F.date_format(F.date_sub(F.to_date(_c(when)), lag.cast("int")), RELEASE_KEY_FORMAT)


def fill_empty_list(column: str | Column) -> Column:
    """A missing list becomes an empty list of strings."""
    return F.coalesce(_c(column), F.array().cast("array<string>"))


def list_to_key(column: str | Column, sep: str = LIST_SEPARATOR) -> Column:
    """Join a list into one text key in its own order; an empty or missing list gives ''."""
    return F.array_join(fill_empty_list(column), sep)


def cve_id(column: str | Column = "CVE") -> Column:
    """A CVE's identity for cross-document analytics: trimmed and upper-cased."""
    return F.upper(F.trim(_c(column)))


def feed_id(column: str | Column = "feed") -> Column:
    """A feed's identity: trimmed and lower-cased."""
    return F.lower(F.trim(_c(column)))


def month_start(doc_key: str | Column = "doc_key") -> Column:
    """First day of the release month named by a doc_key, read case-insensitively, spaces trimmed."""
    key = F.trim(_c(doc_key))
    year = F.substring_index(key, "-", 1)
    mon = F.initcap(F.lower(F.substring_index(key, "-", -1)))
    return F.try_to_timestamp(F.concat(year, F.lit("-"), mon), F.lit(RELEASE_KEY_FORMAT)).cast("date")


def month_label(doc_key: str | Column = "doc_key") -> Column:
    """A doc_key in its canonical spelling, e.g. ``2023-JUL `` -> ``2023-Jul``."""
    return F.date_format(month_start(doc_key), RELEASE_KEY_FORMAT)
