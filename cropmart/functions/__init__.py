"""Column expressions shared by every operator."""

from cropmart.functions.text import clean_name
from cropmart.functions.numeric import (
    exact_mean,
    exact_avg,
    round_half_away,
    to_exact,
    round_half_even_int,
    round_half_even,
    mean_double,
)
from cropmart.functions.calendar import (
    parse_iso_date,
    month_start,
    date_id,
    month_index,
    ntz_literal,
)
from cropmart.functions.keys import surrogate_key

__all__ = [
    "clean_name", "exact_mean", "exact_avg", "round_half_away", "to_exact",
    "round_half_even_int", "round_half_even", "mean_double", "parse_iso_date", "month_start", "date_id",
    "month_index", "ntz_literal", "surrogate_key",
]
