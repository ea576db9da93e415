"""Dates and quarter periods.

A quarter is carried three ways: the label ``2019Q2``, the pair (year, quarter)
and an integer index ``year * 4 + quarter - 1`` that makes consecutive quarters
differ by one across year ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day_first(col: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; anything else becomes null."""
    c = F.trim(_c(col))
    iso = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), iso.try_cast("date"))


def parse_year_month(col: Column | str) -> Column:
    """``yyyyMM`` text to the first day of that month; invalid text (an empty
    string, month 13) becomes null."""
    c = _c(col)
    ok = c.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    return F.when(ok, F.make_date(F.substring(c, 1, 4).cast("int"),
                                  F.substring(c, 5, 2).cast("int"), F.lit(1)))


def quarter_label(date_col: Column | str) -> Column:
    """Date to its quarter label such as ``2019Q2``."""
    d = _c(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def quarter_index(label_col: Column | str) -> Column:
    """Quarter label to ``year * 4 + quarter - 1``."""
    return year_of_label(label_col) * 4 + quarter_of_label(label_col) - 1


def year_of_label(label_col: Column | str) -> Column:
    return F.substring(_c(label_col), 1, 4).cast("int")


def quarter_of_label(label_col: Column | str) -> Column:
    return F.substring(_c(label_col), 6, 1).cast("int")


def label_of_index(index_col: Column | str) -> Column:
    """Inverse of :func:`quarter_index`."""
    i = _c(index_col)
    y = F.floor(i / 4).cast("int")
    q = (i - y * 4 + 1).cast("int")
    return F.concat(y.cast("string"), F.lit("Q"), q.cast("string"))


def quarter_end_month_start(label_col: Column | str) -> Column:
    """First day of the last month of the labelled quarter."""
    return F.make_date(year_of_label(label_col), quarter_of_label(label_col) * 3, F.lit(1))
