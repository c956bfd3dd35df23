"""Row rules for raw landing lines, giving the first reason a line is rejected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

from ledgerline.functions.dates import parse_sale_date
from ledgerline.schemas import FULFILMENT_RULES, SOURCE_COLUMNS

KNOWN_SEGMENTS = tuple(FULFILMENT_RULES)


def reject_reason(columns=SOURCE_COLUMNS) -> Column:
    """``missing_value``, ``bad_date`` or ``unknown_segment``, checked in that order; null if clean."""
    any_missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return (F.when(any_missing, F.lit("missing_value"))
            .when(parse_sale_date("Date").isNull(), F.lit("bad_date"))
            .when(~F.col("Customer_Segment").isin(*KNOWN_SEGMENTS), F.lit("unknown_segment")))
