"""Strict number parsing from text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of a text; ``$`` would also match before a last line break.
DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
SMALL_INTEGER = r"^[0-9]{1,18}\z"


def digits_to_long(col: Column) -> Column:
    """BIGINT of a text made only of digits; null otherwise (also on overflow)."""
    return F.when(col.rlike(DIGITS), col.try_cast("decimal(38,0)")).try_cast("bigint")


def is_digit_id(col: Column) -> Column:
    """True when ``col`` is digits that fit a BIGINT."""
    return F.coalesce(digits_to_long(col).isNotNull(), F.lit(False))


def price_number(col: Column) -> Column:
    """Number of a plain decimal numeral (after trimming), else 0.

    Free, bundled or unreadable prices (``Free To Play``, ``Starting at $449.00``,
    ``1d``, null) count as 0.
    """
    text = F.trim(col)
    return F.coalesce(F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double")), F.lit(0.0))
