"""Column expressions shared by the operators: text, parsing and money."""

from orderlake.functions.money import (
    is_cancelled,
    line_revenue_expr,
    percent_change,
    round_money,
    safe_percent,
)
from orderlake.functions.parsing import (
    is_above,
    is_negative,
    is_number,
    is_zero,
    parse_date,
    parse_decimal,
    parse_order_timestamp,
    truncate_to_int,
)
from orderlake.functions.text import (
    is_blank,
    is_valid_email,
    strip_white_space,
    title_case_letter_runs,
)

__all__ = [
    "is_above",
    "is_blank",
    "is_cancelled",
    "is_negative",
    "is_number",
    "is_valid_email",
    "is_zero",
    "line_revenue_expr",
    "parse_date",
    "parse_decimal",
    "parse_order_timestamp",
    "percent_change",
    "round_money",
    "safe_percent",
    "strip_white_space",
    "title_case_letter_runs",
    "truncate_to_int",
]
