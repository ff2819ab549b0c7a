"""Column expressions shared by the jobs: keys, rates and calendar parts.

All are compositions of built-in Spark functions, so they stay inside
whole-stage code generation and need no Python at run time.
"""

from edumart.functions.calendar import calendar_days, date_parts, month_start, ts_literal
from edumart.functions.keys import NULL_TOKEN, key_text, surrogate_key

__all__ = [
    "NULL_TOKEN",
    "calendar_days",
    "date_parts",
    "key_text",
    "month_start",
    "surrogate_key",
    "ts_literal",
]
