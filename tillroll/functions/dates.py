"""Reporting periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The reporting date: the given one, else today's date on the cluster."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def in_trailing_year(date_col: Column, as_of: dt.date | str | None) -> Column:
    """True for dates from twelve calendar months before ``as_of`` up to ``as_of``, both included.

    Twelve calendar months, not 365 days: from 2024-02-29 the period starts on
    2023-02-28. NULL dates are outside. With a literal date both bounds fold to
    constants, so the range reaches the Parquet scan as pushed filters.
    """
    end = as_of_column(as_of)
    return date_col.between(F.add_months(end, -12), end)
