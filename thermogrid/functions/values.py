"""Scalar Column expressions: parsing delivered text, three-valued flags and code helpers.

Missing values follow one rule throughout: an unknown input gives an unknown (NULL) result, never a silent 0.
Comparisons and AND/OR in Spark SQL are already three-valued (TRUE OR NULL = TRUE, FALSE AND NULL = FALSE), so a
flag is simply the boolean cast to INT; `when(c, 1).otherwise(0)` would turn unknown into 0 and is never used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EIGHT_DIGITS = r"^[0-9]{8}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove surrounding blanks (spaces and tabs)."""
    return F.btrim(col_of(c), F.lit(" \t"))


def _plain_number(s: Column) -> Column:
    """DOUBLE of a plain dotted decimal with an optional sign, else NULL.

    The text is first checked to hold only digits, dot and sign characters (a character translation, far
    cheaper than a regular expression); the cast then rejects every malformed arrangement of them ('1.2.3',
    '+-1', '.'), and the check has already rejected what a cast alone would accept ('1e3', 'NaN', '1d').
    """
    only_number_chars = (F.length(s) > 0) & (F.length(F.translate(s, "0123456789.+-", "")) == 0)
    return F.when(only_number_chars, s.try_cast("double"))


def parse_number(c: str | Column) -> Column:
    """Text to DOUBLE: surrounding blanks removed, a plain dotted decimal kept, anything else NULL."""
    return _plain_number(strip_blanks(c))


def parse_decimal_comma(c: str | Column) -> Column:
    """Text with a decimal comma (or dot) to DOUBLE; blanks around ignored; unparseable text is NULL."""
    return _plain_number(F.translate(strip_blanks(c), ",", "."))


def parse_yyyymmdd(c: str | Column) -> Column:
    """Exactly eight digits forming a real calendar date, else NULL (no trimming, no other layout)."""
    s = col_of(c)
    return F.when(s.rlike(EIGHT_DIGITS), F.try_to_date(s, "yyyyMMdd"))


def flag(condition: Column) -> Column:
    """1 when true, 0 when false, NULL when unknown."""
    return condition.cast("int")


def any_flag(*flags: Column) -> Column:
    """1 when any flag is 1; 0 when all are 0; otherwise NULL."""
    cond = None
    for f in flags:
        term = f == 1
        cond = term if cond is None else (cond | term)
    return cond.cast("int")


def all_flags(*flags: Column) -> Column:
    """1 when every flag is 1; 0 when any is 0; otherwise NULL."""
    cond = None
    for f in flags:
        term = f == 1
        cond = term if cond is None else (cond & term)
    return cond.cast("int")


def pad_dept(c: str | Column) -> Column:
    """Department code padded to two characters by one leading '0' when it is one character long.

    Longer codes are kept whole (an `lpad` would truncate them).
    """
    s = col_of(c)
    return F.when(F.length(s) == 1, F.concat(F.lit("0"), s)).otherwise(s)


def dept_of(code: str | Column) -> Column:
    """Department of a municipality or area code: its first two characters."""
    return F.substring(col_of(code), 1, 2)


def is_overseas_code(code: str | Column) -> Column:
    """True when the code starts with 96, 97 or 98; false otherwise (also for NULL)."""
    return F.coalesce(col_of(code).rlike("^9[678]"), F.lit(False))


def is_metropolitan_code(code: str | Column) -> Column:
    """Two-character prefix holding a non-digit (2A, 2B...), or a two-digit number of at most 95."""
    prefix = F.substring(col_of(code), 1, 2)
    return F.coalesce(
        prefix.rlike("[^0-9]") | (prefix.rlike("^[0-9]{2}$") & (prefix.try_cast("int") <= 95)),
        F.lit(False),
    )
