"""Parsing expressions for the text values of the bank exports.

Every parser is a pure column expression, so parsing stays inside whole-stage
code generation.  Unreadable text becomes a documented fallback (NULL for
dates, zero for amounts and product ids); a value that is a number but does
not fit its column fails the job instead of being silently replaced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_text

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  No grouping commas, no currency.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# How nearly all values are written.  Such text has no white space around it and surely fits
# its column, so it is cast at once; only other text is stripped and looked at more closely.
USUAL_AMOUNT_PATTERN = r"^-?[0-9]{1,13}[.][0-9]{1,2}\z"
USUAL_ID_PATTERN = r"^[0-9]{1,18}\z"
# Date text layouts accepted by the cleaners.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_TIMESTAMP_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
DAY_FIRST_DATE_FORMAT = "d/M/yyyy"
DAY_FIRST_TIMESTAMP_FORMAT = "d/M/yyyy[ H:mm[:ss]]"

# Money columns are DECIMAL(15,2): values of size 10^13 or more do not fit.
MONEY_TYPE = "decimal(15,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col: Column | str) -> Column:
    """True when the text (white space around it ignored) is a plain number."""
    return strip_text(_c(col)).rlike(NUMBER_PATTERN)


def whole_number(col: Column | str) -> Column:
    """An id as a long, from an integer or from text: a fraction is truncated
    toward zero (``7.0`` gives 7); text that is not a number fails the job."""
    return _c(col).cast("decimal(38,6)").cast("long")


def required_key(col: Column | str, name: str) -> Column:
    """A whole-number id that must be present: NULL fails the job.

    A fraction is truncated toward zero, as an integer cast of a float would.
    """
    c = _c(col)
    as_long = F.when(c.isNull(), F.raise_error(F.lit(f"NULL value in required id column {name}")))
    return as_long.otherwise(whole_number(c))


def amount(col: Column | str, name: str = "amount") -> Column:
    """Money text to DECIMAL(15,2), rounded half away from zero.

    Text that is not a number, and NULL, give NULL.  A number too large for
    the column fails the job.
    """
    c = _c(col).cast("string")
    s = strip_text(c)
    numeric = s.rlike(NUMBER_PATTERN)
    parsed = s.try_cast(MONEY_TYPE)
    return (
        F.when(c.rlike(USUAL_AMOUNT_PATTERN), c.try_cast(MONEY_TYPE))
        .when(numeric & parsed.isNull(),
               F.raise_error(F.concat(F.lit(f"{name} out of range: "), s)).cast(MONEY_TYPE))
        .when(numeric, parsed)
    )


def amount_or_zero(col: Column | str, name: str = "amount") -> Column:
    """``amount``, with 0.00 where it gives NULL."""
    return F.coalesce(amount(col, name), F.lit(0).cast(MONEY_TYPE))


def product_id_or_zero(col: Column | str) -> Column:
    """Product reference text to a long, truncated toward zero; junk and NULL give 0.

    A number too large for an id fails the job.
    """
    c = _c(col).cast("string")
    s = strip_text(c)
    # Digits beyond the 18th place are cut off first, because a cast to decimal would round them.
    number = F.regexp_replace(s, r"([.][0-9]{18})[0-9]+", "$1").try_cast("decimal(38,18)")
    whole = number.try_cast("long")
    return (
        F.when(c.rlike(USUAL_ID_PATTERN), c.try_cast("long"))
        .when(s.rlike(NUMBER_PATTERN) & whole.isNull(),
               F.raise_error(F.concat(F.lit("product id out of range: "), s)).cast("long"))
        .when(s.rlike(NUMBER_PATTERN), whole)
        .otherwise(F.lit(0).cast("long"))
    )


def parse_day_first_date(col: Column | str) -> Column:
    """A date given as yyyy-MM-dd or day first d/M/yyyy; anything else is NULL.

    Impossible calendar dates (31/02/1985, 2024-02-30) are NULL too.
    """
    s = strip_text(_c(col))
    return (
        F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(s, DAY_FIRST_DATE_FORMAT))
    )


def parse_event_timestamp(col: Column | str) -> Column:
    """A transaction time in UTC.

    Text starting yyyy-MM-dd is ISO 8601 (optional ``T``, fraction and zone
    offset; no offset means UTC).  Otherwise it is day first, d/M/yyyy with
    optional H:mm and :ss.  Impossible or junk values are NULL.  The session
    time zone must be UTC.
    """
    s = strip_text(_c(col))
    return (
        F.when(s.rlike(ISO_PREFIX_PATTERN), s.try_cast("timestamp"))
        .when(s.rlike(DAY_FIRST_TIMESTAMP_PATTERN),
              F.try_to_timestamp(s, F.lit(DAY_FIRST_TIMESTAMP_FORMAT)))
    )
