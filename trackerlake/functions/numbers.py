"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide positive integers, rounding up."""
    return trunc_div(dividend + divisor - 1, divisor)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
