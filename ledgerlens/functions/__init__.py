"""Column expressions shared by the operators."""

from ledgerlens.functions.payload import (count_with_default, is_json_null, member,
                                          parse_object, response_reason, text_or_null)
from ledgerlens.functions.periods import period_columns, period_names, sunday_week
from ledgerlens.functions.text import (collation_key, is_blank, last_chars_counter,
                                       strip_whitespace)

__all__ = [
    "collation_key", "count_with_default", "is_blank", "is_json_null", "last_chars_counter",
    "member", "parse_object", "period_columns", "period_names", "response_reason",
    "strip_whitespace", "sunday_week", "text_or_null",
]
