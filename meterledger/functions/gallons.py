"""Deterministic sums of gallons, independent of row order.

The last digits of a plain sum of doubles vary with partitioning, so a rerun would publish a
slightly different bill. A decimal sum is deterministic, but one extreme reading overflows it and
fails the job. Instead, each amount is split into whole gallons and billionths. Both parts are
integers, which doubles add exactly up to 2**53 and round, rather than overflow, beyond that.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from meterledger.functions.columns import ColumnOrName, as_column, built_once

_BILLION = 1e9


@built_once
def total(amount: ColumnOrName, excluded_amount: Column | None = None) -> Column:
    """Aggregate: sum to nine decimals, minus ``excluded_amount`` if given; null for no rows."""
    whole, billionths = (F.sum(part) for part in _split_amount(amount))
    if excluded_amount is not None:
        excluded_whole, excluded_billionths = _split_amount(excluded_amount)
        whole = whole - excluded_whole
        billionths = billionths - excluded_billionths
    return _combine_amount_parts(whole, billionths)


def total_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate: like :func:`total`, but 0 for no rows."""
    return F.coalesce(total(amount), F.lit(0.0))


def total_over(amount: ColumnOrName, window: WindowSpec) -> Column:
    """Window function: like :func:`total`, over the rows of a window frame."""
    whole, billionths = (F.sum(part).over(window) for part in _split_amount(amount))
    return _combine_amount_parts(whole, billionths)


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two amounts using the same arithmetic as :func:`total`."""
    (left_whole, left_billionths), (right_whole, right_billionths) = _split_amount(
        left
    ), _split_amount(right)
    return _combine_amount_parts(
        left_whole + right_whole, left_billionths + right_billionths
    )


def round_amount(amount: ColumnOrName) -> Column:
    """Round an amount to six decimals, the precision used for comparisons."""
    return F.round(amount, 6)


def is_finite(amount: ColumnOrName) -> Column:
    """Return whether an amount is finite: not null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return as_column(amount).isNotNull() & (F.abs(amount) < float("inf"))


def _split_amount(amount: ColumnOrName) -> tuple[Column, Column]:
    whole = F.rint(amount)
    return whole, F.rint((as_column(amount) - whole) * _BILLION)


def _combine_amount_parts(whole: Column, billionths: Column) -> Column:
    # A single division rounds only once, giving the double nearest to the decimal sum.
    nearest_double = (whole * _BILLION + billionths) / _BILLION
    return F.when(F.abs(whole) < 2**53 / _BILLION, nearest_double).otherwise(
        whole + billionths / _BILLION
    )
