"""Scalar column expressions built from Spark functions."""

from policyflow.functions.parsing import (
    first_digit_run,
    has_digit,
    is_us_date,
    normalized_key,
    null_safe_differs,
    parse_amount,
    parse_integer,
    parse_us_date,
)

__all__ = [
    "first_digit_run",
    "has_digit",
    "is_us_date",
    "normalized_key",
    "null_safe_differs",
    "parse_amount",
    "parse_integer",
    "parse_us_date",
]
