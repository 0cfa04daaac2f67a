"""Casts and aggregations for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def cast_measure(amount: Column) -> Column:
    """Truncate an amount toward zero to whole currency units, as stored in fact tables."""
    return amount.cast("bigint")


def coalesce_amount(amount: Column) -> Column:
    """Replace a null amount with zero and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts exactly, returning zero for empty or all-null input."""
    return coalesce_amount(F.sum(amount))


def total_deposits(balance: Column) -> Column:
    """Sum the positive balances."""
    return sum_amounts(F.when(balance > 0, balance))


def total_debts(balance: Column) -> Column:
    """Sum the absolute values of the negative balances."""
    return sum_amounts(F.when(balance < 0, -balance))
