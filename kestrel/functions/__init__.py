"""Column expressions shared by the readers and operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing evaluates row by row in Python.
"""

from kestrel.functions.keys import date_key, month_key
from kestrel.functions.text import (
    after_first, before_first, field_count, fields, file_stem, first_dot_stem,
    normalize_token, split_tokens, strip_cr,
)
from kestrel.functions.values import (
    counter_value, decimal_or_null, decimal_text, integer_or_null, post_timestamp,
    simple_return, strict_ymd_date,
)

__all__ = [
    "date_key", "month_key",
    "after_first", "before_first", "field_count", "fields", "file_stem", "first_dot_stem",
    "normalize_token", "split_tokens", "strip_cr",
    "counter_value", "decimal_or_null", "decimal_text", "integer_or_null", "post_timestamp",
    "simple_return", "strict_ymd_date",
]
