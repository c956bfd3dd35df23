"""Date expressions: strict parsing of sale dates, moving dates to a year, month keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerline.schemas import SALE_DATE_FORMATS


# Text shape each sale-date pattern accepts: four-digit year, two-digit month and
# day for the ISO form; one- or two-digit month and day for the US form.
SALE_DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def parse_sale_date(col: str | Column, formats=SALE_DATE_FORMATS) -> Column:
    """Parse text to a date under a list of patterns; anything else is null.

    A pattern is tried only on text of its shape, and strictly
    (``try_to_date`` resolves fields strictly, so 2/30/2023 is null); the
    first that parses wins, so a row's result never depends on other rows.
    The shape test keeps the parser from failing, which is costly, on every
    line written in the other form.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = None
    for fmt in formats:
        attempt = F.try_to_date(c, fmt)
        shape = SALE_DATE_SHAPES.get(fmt)
        if shape is not None:
            attempt = F.when(c.rlike(shape), attempt)
        parsed = attempt if parsed is None else F.coalesce(parsed, attempt)
    return parsed


def shift_to_year(col: str | Column, year: int) -> Column:
    """Same month and day in ``year``; 29 February becomes the 28th, null stays null.

    ``add_months`` clamps to the last day of the month, which is exactly
    the leap-day rule, and a date already in ``year`` moves by zero months.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.add_months(c, (F.lit(year) - F.year(c)) * 12)


def month_start(col: str | Column) -> Column:
    """First day of the date's calendar month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def to_order_date(col: str | Column, data_type: str = "string") -> Column:
    """An ISO date string or a timestamp as a date; malformed text is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c) if data_type == "string" else c.cast("date")


def month_label(col: str | Column) -> Column:
    """``yyyy-MM`` text of a date's month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")
