"""Column expressions for reporting periods and calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid period is "M.YYYY" or "MM.YYYY" with month 1 to 12, after trimming.

# Unicode White_Space characters, removed from both ends of period text.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
DIGITS = "0123456789"

# English three-letter month names, January to December.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def trimmed(text: Column) -> Column:
    """Text with surrounding white space (Unicode) removed.

    Text that starts and ends with an ASCII digit, nearly every period, skips
    the character-set trim.
    """
    first = F.substring(text, 1, 1)
    last = F.substring(text, -1, 1)
    clean = first.between("0", "9") & last.between("0", "9")
    return F.when(clean, text).otherwise(F.trim(text, F.lit(WHITE_SPACE)))


def _all_digits(part: Column) -> Column:
    return F.translate(part, DIGITS, "") == ""


def _shape_ok(t: Column) -> Column:
    """One or two characters, a dot, four characters (the digits are checked by
    the date parser, which also rejects signs and month 0 or 13)."""
    return F.length(t).between(6, 7) & (F.substring(t, -5, 1) == ".")


def parse_period(text: Column) -> Column:
    """First day of the month named by period text, or NULL when invalid.

    Kept to a few cheap functions on purpose: a filter on this expression is
    evaluated without common-subexpression elimination, once per use.
    """
    t = trimmed(text)
    return F.when(_shape_ok(t), F.try_to_date(t, "M.yyyy"))


def period_problem(text: Column) -> Column:
    """Why period text is invalid (NULL when it is valid)."""
    t = trimmed(text)
    month = F.substring_index(t, ".", 1)
    year = F.substring_index(t, ".", -1)
    numeric = _shape_ok(t) & _all_digits(month) & _all_digits(year)
    return (
        F.when(text.isNull() | (t == ""), F.lit("missing period"))
        .when(parse_period(text).isNotNull(), F.lit(None).cast("string"))
        .when(numeric, F.lit("month out of range"))
        .otherwise(F.lit("not a MM.YYYY period"))
    )


def overlay_date(period: Column, anchor_year: int = 2021) -> Column:
    """The same month and day 1 moved into ``anchor_year``."""
    return F.make_date(F.lit(anchor_year), F.month(period), F.lit(1))


def month_name(period: Column) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(period))


def period_label(month: Column, year: Column) -> Column:
    """'3m 2024' style label: months elapsed in the year, then the year."""
    return F.concat(month.cast("string"), F.lit("m "), year.cast("string"))
