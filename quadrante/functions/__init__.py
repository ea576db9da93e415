"""Column expressions shared by the operators: number and date parsing,
quarter periods, text folding and rounding. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from quadrante.functions.numbers import (
    parse_decimal_comma,
    round_half_even,
    safe_div,
)
from quadrante.functions.periods import (
    parse_day_first,
    parse_year_month,
    quarter_label,
    quarter_index,
    quarter_of_label,
    year_of_label,
    label_of_index,
    quarter_end_month_start,
)
from quadrante.functions.text import fold_accents

__all__ = [
    "parse_decimal_comma",
    "round_half_even",
    "safe_div",
    "parse_day_first",
    "parse_year_month",
    "quarter_label",
    "quarter_index",
    "quarter_of_label",
    "year_of_label",
    "label_of_index",
    "quarter_end_month_start",
    "fold_accents",
]
