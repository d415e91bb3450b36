"""Column expressions shared by the operators (all JVM-side built-ins)."""

from indicalake.functions.text import (
    digits_only, finite_double, is_finite, normalize_state, pad_code,
    parse_int_text, space_trim, strict_number,
)

__all__ = [
    "digits_only", "finite_double", "is_finite", "normalize_state", "pad_code",
    "parse_int_text", "space_trim", "strict_number",
]
