"""Strict number parsing and fixed text formats for numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: an optional minus sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def strict_int(text: Column, kind: str = "bigint") -> Column:
    """``text`` read as a decimal integer of type ``kind``, else null.

    Blanks, a plus sign, separators and out-of-range values give null.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def fixed_decimals(x: Column, places: int) -> Column:
    """``x`` rounded half-to-even to ``places`` digits, written in plain decimal.

    Always ``places`` digits after the point, a leading ``0`` before it,
    no exponent and no thousands separators, e.g. ``0.037500``.
    """
    return F.bround(x, places).cast(f"decimal(38,{places})").cast("string")


def short_double(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double.

    At least one digit follows the point and there is no exponent:
    ``5.0``, ``2.5``, ``0.1``, ``12345678.0``.
    """
    s = x.cast("string")
    # Spark writes large and tiny values as <digits>E<exponent>; move the point to its place.
    sign = F.when(s.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(~s.contains("E"), s).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))
