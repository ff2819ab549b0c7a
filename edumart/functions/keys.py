"""Hashed surrogate keys.

A surrogate key is the lowercase hex MD5 of the key columns rendered as text
and joined by ``-``.  The text form is fixed so keys are stable across engines:
integers in decimal, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS`` (fraction
truncated to milliseconds), and a null as a sentinel token, so that
``(a, null)`` and ``(null, a)`` hash differently and no key is ever null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

# Text that stands for a null value inside a surrogate key.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

# Text form of timestamps inside keys (milliseconds, truncated).
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def key_text(col: Column | str, data_type=None) -> Column:
    """The text a value contributes to a key, with the null token for null."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        text = F.date_format(c, KEY_TIMESTAMP_FORMAT)
    elif isinstance(data_type, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def surrogate_key(*cols: Column | str, types=None) -> Column:
    """MD5 surrogate key over ``cols``.

    ``types`` lists the Spark data type of each column where it matters
    (timestamps); without it every value is cast to text.
    """
    types = list(types) if types is not None else [None] * len(cols)
    parts = [key_text(c, t) for c, t in zip(cols, types)]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)
