"""Money columns: line totals and their sums.

Money is carried as DOUBLE, as in the retailer's exports. A line total is
``quantity * unit price``; it is null when either factor is null, so a sum over lines
skips such lines and is null only when every line is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """``quantity * price``; null when either is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p
