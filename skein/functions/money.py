"""Money expressions for order reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact amounts: a decimal(12,2) price times a 64-bit count fits decimal(38,2).
AMOUNT_TYPE = "decimal(38,2)"


def amount_value(unit_price, count) -> Column:
    """``unit_price * count`` exact to the cent; NULL if either side is NULL."""
    price = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    cnt = F.col(count) if isinstance(count, str) else count
    return (price.cast("decimal(12,2)") * cnt.cast("decimal(20,0)")).cast(AMOUNT_TYPE)


def format_amount(col) -> Column:
    """Two decimals with comma thousands separators, e.g. ``-1,234.50``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 2)
