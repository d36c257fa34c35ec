"""Lenient text-to-number conversion used for every message field.

Surrounding white space is ignored and a decimal number is read; integers keep
the whole part (truncated toward zero); null, blank or non-numeric text gives 0.
Everything stays a JVM expression, so the conversion runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with white space around it; casts alone would also take "NaN", "1d" and the like.
_NUMBER = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c) -> Column:
    """True when the text, trimmed, is a decimal number."""
    return _col(c).rlike(_NUMBER)


def whole_part(c: Column, kind: T.DataType) -> Column:
    """The whole part of a number's text, cut and never rounded; an exponent is worked out first."""
    number = F.when(F.lower(c).contains("e"), c.try_cast(T.DoubleType()).try_cast(kind))
    return F.when(is_number_text(c), number.otherwise(F.substring_index(c, ".", 1).try_cast(kind)))


def lenient_int(c) -> Column:
    c = _col(c)
    return F.coalesce(c.try_cast(T.IntegerType()), whole_part(c, T.IntegerType()), F.lit(0))


def lenient_long(c) -> Column:
    """Whole numbers are read at full 64-bit precision before any fraction rule."""
    c = _col(c)
    return F.coalesce(c.try_cast(T.LongType()), whole_part(c, T.LongType()), F.lit(0).cast(T.LongType()))


def lenient_double(c) -> Column:
    c = _col(c)
    return F.coalesce(F.when(is_number_text(c), c.try_cast(T.DoubleType())), F.lit(0.0))
