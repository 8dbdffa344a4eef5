"""Date parsing for the arrival and temperature sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = "1960-01-01"

# Season of each month number: 3-5 Spring, 6-8 Summer, 9-11 Fall, 12-2 Winter.
SEASONS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}


def from_sas_days(days: Column) -> Column:
    """Days since 1960-01-01 (SAS day numbers) to a date; the fraction is dropped."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), days.try_cast("int"))


def parse_date(text: Column, fmt: str, strict: bool = False) -> Column:
    """Parse ``text`` with pattern ``fmt``; bad text gives NULL, or an error when strict."""
    return F.to_date(text, fmt) if strict else F.try_to_date(text, fmt)


def season_of(date_or_month: Column, is_month: bool = False) -> Column:
    month = date_or_month if is_month else F.month(date_or_month)
    expr = None
    for name, months in SEASONS.items():
        expr = (F.when if expr is None else expr.when)(month.isin(*months), F.lit(name))
    return expr
