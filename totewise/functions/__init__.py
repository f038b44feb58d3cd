"""Column expressions shared by the operators (all built-in Spark functions)."""

from totewise.functions.columns import (
    buddhist_work_date,
    format_grouped,
    integer_text,
    key_text,
    lenient_decimal,
    parse_dmy_date,
    right_chars,
    rtrim_blanks,
)

__all__ = [
    "buddhist_work_date",
    "format_grouped",
    "integer_text",
    "key_text",
    "lenient_decimal",
    "parse_dmy_date",
    "right_chars",
    "rtrim_blanks",
]
