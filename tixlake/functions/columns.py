"""Column expressions shared by the marts and reports.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation; none of them needs Python at execution time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text forms accepted as a time and as a calendar day. Hours, minutes and
# seconds are range-checked here; day-of-month validity is checked by the date maker.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col, precision: int = 8, strict: bool = True) -> Column:
    """A FLOAT amount as an exact ``DECIMAL(precision, 2)``, rounded half-up to cents.

    An amount too large for the type raises an error (under ANSI mode) when
    ``strict``, and becomes NULL otherwise.
    """
    target = f"decimal({precision},2)"
    return _c(col).cast(target) if strict else _c(col).try_cast(target)


def money_total(col) -> Column:
    """The sum of a FLOAT amount in exact cents, as ``DECIMAL(18,2)``, however large single amounts are."""
    return F.sum(money(col, precision=18)).cast("decimal(18,2)")


def sale_amount(price, qty, strict: bool = True) -> Column:
    """Price rounded to cents, times quantity: ``DECIMAL(20,2)`` for an INT quantity."""
    return F.round(money(price, strict=strict) * _c(qty).cast("int"), 2)


def commission_percent(commission, price, qty, strict: bool = True) -> Column:
    """100 x commission / sale amount, rounded half-up to 2 places (``DECIMAL(15,2)``).

    The divisor is the sale amount in exact cents; a zero divisor gives NULL instead
    of a division error, and any NULL operand gives NULL.
    """
    amount = money(price, strict=strict) * _c(qty).cast("int")
    return F.when(amount != 0, F.round(money(commission, strict=strict) / amount * 100, 2))


def full_name(first, last) -> Column:
    """First name, a space, last name; NULL when either part is NULL (not ``concat_ws``)."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def valid_timestamp(col) -> Column:
    """Text of the exact form ``YYYY-MM-DD HH:MM:SS`` naming a real instant, as TIMESTAMP_NTZ.

    Anything else, including surrounding spaces or other layouts, gives NULL.
    """
    c = _c(col)
    return F.when(
        c.rlike(TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(
            c.substr(1, 4).cast("int"), c.substr(6, 2).cast("int"), c.substr(9, 2).cast("int"),
            c.substr(12, 2).cast("int"), c.substr(15, 2).cast("int"), c.substr(18, 2).cast("int"),
        ),
    )


def valid_date(col) -> Column:
    """Text of the exact form ``YYYY-MM-DD`` naming a real day, as DATE; otherwise NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def calendar_date(col) -> Column:
    """The calendar table's ``caldate`` text as a DATE, NULL if it is not a real day."""
    return valid_date(col)


def truncate_commission(col) -> Column:
    """Drop the fraction toward zero, as a BIGINT; NULL stays NULL."""
    return _c(col).cast("bigint")


def bucket_key(col: str) -> Column:
    """A plain copy of a column under the name ``bucket_<col>``."""
    return F.col(col).alias(f"bucket_{col}")
