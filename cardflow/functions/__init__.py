"""Column expressions: each maps Columns to a Column and runs inside generated code."""

from cardflow.functions.dates import (date_from_parts, day_key, in_month, month_name, month_range,
                                      month_start, parse_day_key, parse_instant, to_date_param,
                                      utc_date, utc_midnight_micros)
from cardflow.functions.formats import (digits_between, digits_to_int, format_phone_ten,
                                        format_phone_with_area, is_card_number, is_email_shaped,
                                        is_formatted_phone)
from cardflow.functions.money import exact_sum, format_amount, format_percent, round_total, share_text, to_cents
from cardflow.functions.text import (capitalize_first, full_name, lower_case, street_address,
                                     strip_space, title_case)

__all__ = [
    "capitalize_first", "date_from_parts", "day_key", "digits_between", "digits_to_int",
    "exact_sum", "format_amount", "format_percent", "format_phone_ten", "format_phone_with_area",
    "full_name", "in_month", "is_card_number", "is_email_shaped", "is_formatted_phone",
    "lower_case", "month_name", "month_range", "month_start", "parse_day_key", "parse_instant",
    "round_total", "share_text", "street_address", "strip_space", "title_case", "to_cents", "to_date_param",
    "utc_date", "utc_midnight_micros",
]
