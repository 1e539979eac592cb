"""Column expressions shared by the jobs: text normalisation, parsing, money, rounding."""

from retail_engine.functions.columns import (
    blank_to_null,
    flag,
    lower_trim,
    parse_iso_timestamp,
    parse_order_date,
    parse_ymd_date,
    title_case,
    upper_trim,
)
from retail_engine.functions.money import (
    cents_to_amount,
    convert_cents,
    pct,
    round_div,
    unscaled,
)
from retail_engine.functions.keys import add_surrogate_key
