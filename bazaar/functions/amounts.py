"""Exact decimal order amounts.

Money is ``decimal(12,2)``.  Spark widens ``int * decimal(12,2)`` to
``decimal(23,2)`` and the sums further, so every amount is computed wide and
then narrowed to the stored ``decimal(14,2)`` with ``try_cast``: a value that
does not fit becomes null instead of failing the whole job under ANSI mode.
Any null part gives a null amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.sources.schemas import AMOUNT


def raw_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price, exact and unbounded (decimal(23,2))."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)


def raw_final(
    quantity: str = "quantity",
    unit_price: str = "unit_price",
    shipping: str = "shipping_cost",
    taxes: str = "taxes",
    discount: str = "discount",
) -> Column:
    """total + shipping + taxes - discount, exact and unbounded."""
    return raw_total(quantity, unit_price) + F.col(shipping) + F.col(taxes) - F.col(discount)


def fit_amount(value: Column) -> Column:
    """Narrow to decimal(14,2); null when the value does not fit."""
    return value.try_cast(AMOUNT)


def revenue(final: Column | None = None) -> Column:
    """Sum of final prices or of such sums as decimal(24,2): exact, orders of any size included."""
    return F.sum(raw_final() if final is None else final).cast("decimal(24,2)")


def overflows(value: Column) -> Column:
    """True when a non-null value does not fit decimal(14,2)."""
    return value.isNotNull() & fit_amount(value).isNull()


def total_amount(**cols: str) -> Column:
    """Stored order total, decimal(14,2)."""
    return fit_amount(raw_total(**cols))


def final_price(**cols: str) -> Column:
    """Stored final price, decimal(14,2)."""
    return fit_amount(raw_final(**cols))
