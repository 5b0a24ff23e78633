"""Column expressions shared by the operators."""

from prepframe.functions.columns import (
    WHITESPACE,
    blank_to_null,
    finite,
    finite_double,
    parse_decimal_comma,
    parse_number,
    trim_ws,
)
from prepframe.functions.distributions import (
    chi2_sf,
    normal_cdf,
    normal_cdf_value,
    normal_pdf,
    normal_quantile,
    normal_quantile_value,
    t_quantile_value,
)

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "finite",
    "finite_double",
    "parse_decimal_comma",
    "parse_number",
    "trim_ws",
    "chi2_sf",
    "normal_cdf",
    "normal_cdf_value",
    "normal_pdf",
    "normal_quantile",
    "normal_quantile_value",
    "t_quantile_value",
]
