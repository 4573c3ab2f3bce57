"""Birth-date parsing and whole-year ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import stripped

# Birth dates are written month/day/four-digit year, with one- or two-digit month and day.
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Length of the year used to turn a day count into whole years of age.
DAYS_PER_YEAR = 365.25


def parse_month_day_year(text: Column) -> Column:
    """``1/2/1990`` and ``01/02/1990`` become 2 January 1990; other forms and impossible dates are null."""
    trimmed = stripped(text)
    return F.when(trimmed.rlike(MONTH_DAY_YEAR), F.try_to_date(trimmed, "M/d/yyyy"))


def age_in_years(birth_date: Column, as_of: dt.date | str) -> Column:
    """floor(days from birth to ``as_of`` / 365.25) as INT; null for a null birth date."""
    days = F.datediff(F.lit(str(as_of)).cast("date"), birth_date)
    return F.floor(days / F.lit(DAYS_PER_YEAR)).cast("int")
