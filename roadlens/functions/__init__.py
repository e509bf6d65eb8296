"""Column expressions: cleaning, lenient casts, surrogate keys, map geometry.

Every function here returns a JVM-side ``Column`` so that it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from roadlens.functions.keys import surrogate_key
from roadlens.functions.text import (
    clean_text,
    decimal_comma_number,
    lenient_int,
    lenient_real,
    normalize_header_name,
    strict_date,
    strict_long,
    strip_ws,
    yes_no_flag,
)

__all__ = [
    "clean_text", "decimal_comma_number", "lenient_int", "lenient_real",
    "normalize_header_name", "strict_date", "strict_long", "strip_ws",
    "surrogate_key", "yes_no_flag",
]
