"""Number parsing as built-in column expressions, and over Arrow arrays for code that already runs in a worker."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import WHITE_SPACE, pystrip

# A plain decimal: optional sign, digits, optional fraction ('12', '-0.5', '.5', '5.').
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def br_number(col: Column) -> Column:
    """Brazilian-notation number to double.

    '1.234,56' -> 1234.56 and '8,50%' -> 0.085. Every dot is a thousands mark,
    so '1.5' is 15; every '%' is removed but only a trailing one divides by 100.
    Placeholders ('', '-', 'N/A') and text that is not a plain decimal ('nan',
    'inf', '1d', 'abc') give null.
    """
    s = pystrip(col)
    body = pystrip(F.replace(s, F.lit("%"), F.lit("")))
    body = F.replace(F.replace(body, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    value = F.when(body.rlike(DECIMAL_RE), body.try_cast("double"))
    return value / F.when(s.endswith("%"), 100.0).otherwise(1.0)


def arrow_br_number(texts: pa.Array) -> pa.Array:
    """`br_number` of an Arrow array of texts."""
    s = pc.utf8_trim(texts, WHITE_SPACE)
    body = pc.utf8_trim(pc.replace_substring(s, "%", ""), WHITE_SPACE)
    body = pc.replace_substring(pc.replace_substring(body, ".", ""), ",", ".")
    body = pc.ascii_ltrim(pc.if_else(pc.match_substring_regex(body, DECIMAL_RE), body, None), "+")
    try:
        value = body.cast(pa.float64())
    except pa.ArrowInvalid:
        # Arrow refuses numbers that a double cannot hold.
        value = pa.array([None if text is None else float(text) for text in body.to_pylist()], pa.float64())
    return pc.divide(value, pc.if_else(pc.ends_with(s, "%"), 100.0, 1.0))


def dot_decimal(col: Column) -> Column:
    """Filing amount with a dot decimal ('1234.5'); anything else is null."""
    s = pystrip(col)
    return F.when(s.rlike(DECIMAL_RE), s.try_cast("double"))
