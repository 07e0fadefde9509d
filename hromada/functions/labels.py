"""Text labels for reports: signed percent, grouped integer, short SI form.

All three are plain column expressions (no Python per row). A NULL value gives
a NULL label and the minus sign is the ASCII '-'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SI prefixes by power of ten, from 10^-24 to 10^24 in steps of three.
SI_PREFIXES = {
    -24: "y", -21: "z", -18: "a", -15: "f", -12: "p", -9: "n", -6: "µ", -3: "m",
    0: "", 3: "k", 6: "M", 9: "G", 12: "T", 15: "P", 18: "E", 21: "Z", 24: "Y",
}


def signed_percent(fraction: Column) -> Column:
    """0.271429 -> '+27.1%': percent rounded half away from zero, always signed."""
    pct = F.round(fraction * F.lit(100.0), 1)
    return F.when(fraction.isNotNull(), F.format_string("%+.1f%%", pct))


def grouped_integer(value: Column) -> Column:
    """-1234.5 -> '-1,235': rounded half away from zero, thousands grouped."""
    whole = F.round(value, 0)
    return F.when(value.isNotNull(), F.format_number(whole, 0))


def si_short(value: Column, digits: int = 2) -> Column:
    """1234 -> '1.2k', 52 -> '52', 0.5 -> '500m', 0 -> '0.0'.

    The value is first rounded to ``digits`` significant digits; the prefix is
    chosen from the rounded value's power of ten, so 999 gives '1.0k'.
    """
    if digits != 2:
        raise ValueError("only two significant digits are supported")
    ax = F.abs(value.cast("double"))
    e0 = F.floor(F.log10(ax)).cast("int")
    mant0 = F.round(ax / F.pow(F.lit(10.0), e0 - 1), 0).cast("int")
    overflow = mant0 >= 100
    mant = F.when(overflow, F.lit(10)).otherwise(mant0)
    e = F.when(overflow, e0 + 1).otherwise(e0)
    i = F.least(F.greatest(F.floor(e / 3).cast("int") * 3, F.lit(-24)), F.lit(24))
    shift = e - i  # 0, 1 or 2 digits before the decimal point
    m = mant.cast("string")
    body = (
        F.when(shift == 0, F.concat(F.substring(m, 1, 1), F.lit("."), F.substring(m, 2, 1)))
        .when(shift == 1, m)
        .otherwise(F.concat(m, F.lit("0")))
    )
    prefix = F.element_at(
        F.create_map(*[x for k, v in SI_PREFIXES.items() for x in (F.lit(k), F.lit(v))]), i
    )
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value == 0, F.lit("0.0"))
        .otherwise(F.concat(sign, body, prefix))
    )


def step_note(key: Column, value: Column, accu: Column) -> Column:
    """What a waterfall step does, on three lines: its key, its own amount and the
    surplus after it. NULL when any of them is NULL."""
    return F.concat(
        key, F.lit("\nAmount: "), grouped_integer(value), F.lit("\nSurplus after it: "), grouped_integer(accu))
