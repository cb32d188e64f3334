"""Column expressions used across the library; all run inside the JVM."""

from ludica.functions.parse import parse_int_id, release_year, review_year, truncate_text
from ludica.functions.numeric import cap_value, minutes_to_hours, safe_ratio
from ludica.functions.vectors import argmax_label, set_cosine, softmax

__all__ = [
    "parse_int_id", "release_year", "review_year", "truncate_text",
    "cap_value", "minutes_to_hours", "safe_ratio",
    "argmax_label", "set_cosine", "softmax",
]
