"""Column expressions shared by the screening operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from logscreen.functions.clock import (
    hour_start,
    log_time,
    time_of_day,
    utc_date,
    window_start,
)
from logscreen.functions.octets import (
    DEFAULT_BLOCKED_OCTETS,
    first_octet,
    in_default_blocklist,
)
from logscreen.functions.text import (
    client_token,
    first_token,
    has_visible_char,
    is_blank,
    utf8_text,
)
from logscreen.functions.rates import percentage, two_decimals

__all__ = [
    "DEFAULT_BLOCKED_OCTETS",
    "client_token",
    "first_octet",
    "first_token",
    "has_visible_char",
    "hour_start",
    "in_default_blocklist",
    "is_blank",
    "log_time",
    "percentage",
    "time_of_day",
    "two_decimals",
    "utc_date",
    "utf8_text",
    "window_start",
]
