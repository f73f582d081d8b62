"""Column expressions shared by the operators."""

from eventide.functions.text import space_tokens, strip_control, trimmed_space_tokens, utf8_text
from eventide.functions.timeutil import epoch_day, floor_to, utc_hour_bucket, utc_text
from eventide.functions.calls import CALL_COLUMNS, is_success, parse_call_line

__all__ = [
    "space_tokens", "strip_control", "trimmed_space_tokens", "utf8_text",
    "epoch_day", "floor_to", "utc_hour_bucket", "utc_text",
    "CALL_COLUMNS", "is_success", "parse_call_line",
]
