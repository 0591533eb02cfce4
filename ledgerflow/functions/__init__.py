"""Column expressions shared by the cleaners, marts and analyses."""

from ledgerflow.functions.arithmetic import growth_pct, round_ratio
from ledgerflow.functions.calendar import (
    day_of_week,
    month_index,
    month_start,
    utc_date,
    whole_years,
)
from ledgerflow.functions.parse import (
    amount_or_zero,
    is_number,
    parse_day_first_date,
    parse_event_timestamp,
    product_id_or_zero,
    required_key,
)
from ledgerflow.functions.text import normalize_email, strip_text

__all__ = [
    "amount_or_zero",
    "day_of_week",
    "growth_pct",
    "is_number",
    "month_index",
    "month_start",
    "normalize_email",
    "parse_day_first_date",
    "parse_event_timestamp",
    "product_id_or_zero",
    "required_key",
    "round_ratio",
    "strip_text",
    "utc_date",
    "whole_years",
]
