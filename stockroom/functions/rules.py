"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values that make a purchase order open. Matched exactly: case and
# blanks count, so 'pending', 'DELAYED', 'Open', 'Cancelled' and NULL are not open.
OPEN_STATUSES = ("Pending", "In Transit", "Delayed")

# Quantities and prices are carried as decimals wherever a result is rounded or
# compared, so sums are exact and independent of partitioning. Inputs keep four
# decimal places; sums get room for 16 integer digits.
EXACT = "decimal(20,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(status: str | Column = "status") -> Column:
    """Predicate for an open PO status (NULL for a NULL status, which filters
    and conditional counts treat as not open). Kept a plain ``IN`` so that it
    reaches the Parquet scan as a pushed filter."""
    return col(status).isin(*OPEN_STATUSES)


def open_flag(status: str | Column = "status") -> Column:
    """Boolean output column: true for an open status, false otherwise, NULL included."""
    return F.coalesce(is_open(status), F.lit(False))


def exact(c: str | Column) -> Column:
    """Exact decimal form of a double quantity or price."""
    return col(c).cast(EXACT)


def to_double(c: Column) -> Column:
    return c.cast("double")


def outstanding_qty(ordered: str | Column = "qty_ordered", received: str | Column = "qty_received") -> Column:
    """Ordered minus received, NULL received counting as 0, as an exact decimal.

    NULL when the ordered quantity is NULL; negative on over-receipt.
    """
    return exact(ordered) - F.coalesce(exact(received), F.lit(0).cast(EXACT))


def money(c: Column) -> Column:
    """Round an exact amount to 2 decimals, half away from zero, as a double."""
    return F.round(c, 2).cast("double")


def value_of(qty: str | Column, price: str | Column) -> Column:
    """Exact product of a quantity and a unit price (NULL if either is NULL).

    With 18 digits a side, the product keeps all 8 decimals.
    """
    return exact(qty).cast("decimal(18,4)") * exact(price).cast("decimal(18,4)")


def exact_sum(c: str | Column) -> Column:
    """Sum of quantities without rounding errors, as a double."""
    return to_double(F.sum(exact(c)))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end`` as a long."""
    return F.datediff(col(end), col(start)).cast("long")


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or ISO text; reject anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    raise TypeError(f"expected a date or ISO date text, got {value!r}")


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def rupees(value: str | Column) -> Column:
    """Display text for an amount in rupees: '₹1,234,567.13', '₹-5.50'.

    The amount is rounded half away from zero first, because
    ``format_number`` itself rounds half to even.
    """
    rounded = F.round(exact(value), 2)
    return F.when(col(value).isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("₹"), F.format_number(rounded, 2))
    )


def check_non_negative_int(name: str, value) -> int:
    """Validate an integer parameter such as a limit or a rank cut-off."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {value!r}")
    return value


def check_text(name: str, value) -> str:
    if not isinstance(value, str):
        raise TypeError(f"{name} must be text, got {value!r}")
    return value
