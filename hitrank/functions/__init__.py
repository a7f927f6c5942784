"""Column expressions used throughout the library.

All of them are built from Spark SQL functions, so they compile into
whole-stage code and never leave the JVM.
"""

from hitrank.functions.columns import (
    ALLOWED_STATUSES,
    HIT_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    TOKEN_OPTIONS,
    is_blank_line,
    is_rejected,
    log_date,
    log_timestamp,
    request_url,
    status_allowed,
    strip_carriage_return,
    tokenize,
)

__all__ = [
    "ALLOWED_STATUSES",
    "HIT_COLUMNS",
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "TOKEN_OPTIONS",
    "is_blank_line",
    "is_rejected",
    "log_date",
    "log_timestamp",
    "request_url",
    "status_allowed",
    "strip_carriage_return",
    "tokenize",
]
