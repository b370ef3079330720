"""Date parsing for the two date spellings in the raw data.

Review dates read ``Posted November 5, 2011.``; recent reviews omit the year
(``Posted May 20.``). Catalog release dates are mostly ``YYYY-MM-DD`` text.
All parsing is done with regular expressions and ``try_to_date`` so bad input
yields null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, mapped to month numbers.
MONTH_NUMBERS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

POSTED_WITH_YEAR = r"^\s*(?i:posted)\s+([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\.?\s*$"
POSTED_WITHOUT_YEAR = r"^\s*(?i:posted)\s+([A-Za-z]+)\s+(\d{1,2})\.?\s*$"
ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"

# Status of a posted text: a full date, a day without a year, or unreadable.
POSTED_FULL = "full"
POSTED_NO_YEAR = "no_year"
POSTED_BAD = "bad"


def _month_map() -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def _ymd_date(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%s-%s-%s", year, month, day)
    return F.try_to_date(text, "yyyy-M-d")


def posted_date(col: Column) -> Column:
    """Date of a ``Posted <Month> <d>, <yyyy>.`` text; null for anything else."""
    month = F.try_element_at(_month_map(), F.lower(F.regexp_extract(col, POSTED_WITH_YEAR, 1)))
    day = F.regexp_extract(col, POSTED_WITH_YEAR, 2)
    year = F.regexp_extract(col, POSTED_WITH_YEAR, 3)
    return F.when(col.rlike(POSTED_WITH_YEAR) & month.isNotNull(), _ymd_date(year, month, day)).cast("date")


def posted_status(col: Column) -> Column:
    """Classify a posted text as full date, day without year, or unreadable.

    A day without a year is accepted when the month is known and the day can
    exist in that month in some year.
    """
    month_ny = F.try_element_at(_month_map(), F.lower(F.regexp_extract(col, POSTED_WITHOUT_YEAR, 1)))
    day_ny = F.regexp_extract(col, POSTED_WITHOUT_YEAR, 2)
    no_year_ok = col.rlike(POSTED_WITHOUT_YEAR) & month_ny.isNotNull() & _ymd_date(F.lit("2000"), month_ny, day_ny).isNotNull()
    return (
        F.when(posted_date(col).isNotNull(), F.lit(POSTED_FULL))
        .when(col.isNotNull() & no_year_ok, F.lit(POSTED_NO_YEAR))
        .otherwise(F.lit(POSTED_BAD))
    )


def iso_date(col: Column) -> Column:
    """Date of ``YYYY-M-D`` text naming a real day; null for anything else."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-M-d")).cast("date")


def year_range(col: Column, year: int) -> Column:
    """``col`` falls in calendar ``year``; written as a range so it can reach the scan."""
    return (col >= F.lit(f"{year:04d}-01-01").cast("date")) & (col < F.lit(f"{year + 1:04d}-01-01").cast("date"))
