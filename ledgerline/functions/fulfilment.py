"""Ship and delivery dates from a sale date and the customer segment's lags."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerline.schemas import FULFILMENT_RULES


def fulfilment_dates(date_col: str | Column, segment_col: str | Column, pick: Column,
                     rules: dict = FULFILMENT_RULES) -> tuple[Column, Column]:
    """Return ``(ship_date, delivery_date)`` expressions.

    ``pick`` is a 0/1 column choosing between the segment's two delivery
    lags.  Segments compare as exact text; any other segment, a null
    segment or a null date gives two nulls.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    seg = F.col(segment_col) if isinstance(segment_col, str) else segment_col
    ship_lag = None
    deliver_lag = None
    for segment, (ship, (short, long_)) in rules.items():
        hit = seg == F.lit(segment)
        lag = F.when(pick == 0, F.lit(short)).otherwise(F.lit(long_))
        ship_lag = F.when(hit, F.lit(ship)) if ship_lag is None else ship_lag.when(hit, F.lit(ship))
        deliver_lag = F.when(hit, lag) if deliver_lag is None else deliver_lag.when(hit, lag)
    ship_date = F.date_add(d, ship_lag)
    return ship_date, F.date_add(ship_date, deliver_lag)
