"""Text rules: phone normalisation, digit checks, access-log pages, words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_phone(tel: Column | str) -> Column:
    """A phone number with spaces and dashes removed."""
    return F.regexp_replace(_c(tel), "[ -]", "")


def digits_value(text: Column | str) -> Column:
    """The integer value of text made only of digits once surrounding spaces go; else null."""
    t = F.trim(_c(text))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def _last_pos(s: Column, ch: str) -> Column:
    """1-based position of the last `ch` in `s`, 0 when absent."""
    found = F.locate(ch, F.reverse(s))
    return F.when(found > 0, F.length(s) - found + 1).otherwise(F.lit(0))


def _between_outer(s: Column, ch: str) -> tuple[Column, Column]:
    """Text between the first and last `ch`, and whether there are two of them."""
    first = F.locate(ch, s)
    last = _last_pos(s, ch)
    ok = (first > 0) & (last > first)
    return F.substring(s, first + 1, last - first - 1), ok


def access_page(line: Column | str) -> tuple[Column, Column]:
    """(page, accepted) of a Common Log Format line.

    The request is the text between the first and last double quote; the path
    is the text between the request's first and last space; the page is what
    follows the path's last '/'.  A line without two quotes, or a request
    without two spaces, is not accepted.
    """
    s = _c(line)
    request, ok1 = _between_outer(s, '"')
    path, ok2 = _between_outer(request, " ")
    accepted = F.coalesce(ok1 & ok2, F.lit(False))
    return F.substring_index(path, "/", -1), accepted


def words(value: Column | str) -> Column:
    """Words of a line split on single spaces, empty pieces dropped; null gives none."""
    return F.filter(F.split(_c(value), " "), lambda w: w != "")
