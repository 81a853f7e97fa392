"""Parsing and comparison of monetary amounts stored as signed decimal strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT = r"\A[+-]?(\d+)(?:\.(\d+))?\z"
_NEGATIVE_AMOUNT = r"\A-.*[1-9]"


def parse_amount(text: Column) -> Column:
    """Parse an amount as decimal(38,6); null if it is not a plain decimal string or overflows."""
    return F.when(text.rlike(_AMOUNT), text.try_cast("decimal(38,6)"))


def amount_exceeds(left: Column, right: Column) -> Column:
    """Return whether `left` is greater than `right`; null unless both are plain decimal strings.

    Digits are zero-padded and compared lexicographically to support arbitrary magnitude and precision.
    """
    width = F.greatest(F.length(left), F.length(right))

    def pad_digits(text: Column) -> Column:
        integer_part, fractional_part = (
            F.regexp_extract(text, _AMOUNT, group) for group in (1, 2)
        )
        return F.concat(
            F.lpad(integer_part, width, "0"), F.rpad(fractional_part, width, "0")
        )

    left_digits = pad_digits(left)
    right_digits = pad_digits(right)
    left_negative = left.rlike(_NEGATIVE_AMOUNT)
    right_negative = right.rlike(_NEGATIVE_AMOUNT)
    is_greater = (
        F.when(left_negative != right_negative, right_negative)
        .when(left_negative, left_digits < right_digits)
        .otherwise(left_digits > right_digits)
    )
    return F.when(left.rlike(_AMOUNT) & right.rlike(_AMOUNT), is_greater)
