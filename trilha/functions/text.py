"""Scalar column functions that turn delivered text into typed values.

Every function here builds a Spark Column from built-in expressions, so it runs inside
whole-stage code generation. Parsers return NULL for text that does not have the expected
shape; pair them with :func:`parse_failed` to tell a blank value from an unparsable one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every delivered value: space, tab, CR and LF.
# Other whitespace, such as the non-breaking space, is part of the value.
STRIP_CHARS = " \t\r\n"

# Amount text: optional minus, digits (optionally dot-grouped by three), optional comma fraction.
AMOUNT_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?$"
# Date text: two-digit day and month, four-digit year.
DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DATE_FORMAT = "dd/MM/yyyy"
# Integer text: optional sign and digits.
INT_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Strip spaces, tabs, CR and LF at both ends; blank becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(STRIP_CHARS)), F.lit(""))


def is_blank(c) -> Column:
    """True for a non-NULL value that is empty or only spaces, tabs, CR or LF."""
    c = _col(c)
    return c.isNotNull() & (F.btrim(c, F.lit(STRIP_CHARS)) == F.lit(""))


def parse_decimal(c, precision: int = 10, scale: int = 2) -> Column:
    """Locale-formatted amount ('1.234,56', '-12,5') to decimal(precision, scale).

    Rounds half away from zero; NULL when the shape is wrong or the value overflows.
    """
    c = _col(c)
    plain = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(c.rlike(AMOUNT_PATTERN), plain.try_cast(f"decimal({precision},{scale})"))


def parse_date(c, fmt: str = DATE_FORMAT, pattern: str = DATE_PATTERN) -> Column:
    """'dd/MM/yyyy' text to a date; NULL for any other shape or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def parse_int(c) -> Column:
    """Signed digits to a 32-bit integer ('01' is 1); NULL when out of range or not digits."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_failed(text, parsed) -> Column:
    """A value was given but could not be parsed."""
    return _col(text).isNotNull() & _col(parsed).isNull()


def derive_total(add_cols, subtract_cols, precision: int = 12, scale: int = 2) -> Column:
    """Sum of add_cols minus subtract_cols, NULL parts as 0; NULL when every part is NULL."""
    terms = [F.coalesce(_col(c), F.lit(0)) for c in add_cols]
    terms += [-F.coalesce(_col(c), F.lit(0)) for c in subtract_cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    any_given = F.lit(False)
    for c in list(add_cols) + list(subtract_cols):
        any_given = any_given | _col(c).isNotNull()
    return F.when(any_given, total.cast(f"decimal({precision},{scale})"))


def derive_duration(start, end, inclusive: bool = True) -> Column:
    """Days from start to end, counting both ends when inclusive; NULL if either is NULL."""
    days = F.datediff(_col(end), _col(start))
    return (days + F.lit(1) if inclusive else days).cast("int")


def equals_ignore_case(c, value: str) -> Column:
    """Case-insensitive equality with a literal (NULL stays NULL)."""
    return F.lower(_col(c)) == F.lit(value.lower())
