"""Text column functions: tokens, character counts and significant-digit rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (combining marks, digits, spaces and
# punctuation separate tokens).
TOKEN_PATTERN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_for_tokens(text: Column | str) -> Column:
    """Lower-case, then write the sharp s as 'ss'."""
    return F.replace(F.lower(_col(text)), F.lit("ß"), F.lit("ss"))


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order (empty for no letters)."""
    return F.regexp_extract_all(normalise_for_tokens(text), F.lit(TOKEN_PATTERN), 0)


def number_char(word: Column | str) -> Column:
    """Number of Unicode code points, nothing trimmed or normalised."""
    return F.length(_col(word)).cast("int")


def is_filled(c: Column | str) -> Column:
    """Neither NULL nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def round_significant(x: Column | str, digits: int = 3) -> Column:
    """Round a positive double to ``digits`` significant digits.

    The mantissa is rounded and divided (or multiplied) by an exact power of ten,
    which gives the double nearest to the decimal result.
    """
    c = _col(x)
    exponent = F.floor(F.log10(c)).cast("int")
    shift = F.lit(digits - 1) - exponent
    scaled = F.when(shift >= 0, c * F.pow(F.lit(10.0), shift)).otherwise(c / F.pow(F.lit(10.0), -shift))
    mantissa = F.round(scaled, 0)
    return F.when(c.isNull() | (c <= 0), c).otherwise(
        F.when(shift >= 0, mantissa / F.pow(F.lit(10.0), shift))
        .otherwise(mantissa * F.pow(F.lit(10.0), -shift)))
