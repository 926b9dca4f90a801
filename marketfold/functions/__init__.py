"""Column expressions and calendar helpers shared by the operators."""

from marketfold.functions.calendar import add_months, lookback_bounds, month_starts, parse_date
from marketfold.functions.columns import (
    attributes_text,
    bar_date,
    decimal_text,
    month_key,
    nan_to_null,
    null_safe_differs,
    ny_trade_day,
    round_cents,
    run_seq,
)

__all__ = [
    "add_months", "lookback_bounds", "month_starts", "parse_date",
    "attributes_text", "bar_date", "decimal_text", "month_key", "nan_to_null",
    "null_safe_differs", "ny_trade_day", "round_cents", "run_seq",
]
