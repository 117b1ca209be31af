"""Scalar column functions: cleaning and parsing delivered text."""

from trilha.functions.text import (
    clean_text,
    derive_duration,
    derive_total,
    equals_ignore_case,
    is_blank,
    parse_date,
    parse_decimal,
    parse_failed,
    parse_int,
)

__all__ = [
    "clean_text",
    "derive_duration",
    "derive_total",
    "equals_ignore_case",
    "is_blank",
    "parse_date",
    "parse_decimal",
    "parse_failed",
    "parse_int",
]
