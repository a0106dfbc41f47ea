"""Column-expression builders. Every function takes and returns a ``Column`` and uses only
built-in Spark expressions, so cleaning stays inside whole-stage code generation."""

from veredas.functions.text import (
    blank_to_null,
    canonicalize,
    canonicalize_list,
    collapse_whitespace,
    match_key,
    normalize_acronyms,
    normalize_tax_ids,
    title_case,
    trim_whitespace,
)
from veredas.functions.dates import repair_dates, repair_timestamps
from veredas.functions.numbers import (
    coerce_integers,
    coerce_numbers,
    inside_range,
    round_half_away,
    round_half_even,
)

__all__ = [
    "blank_to_null",
    "canonicalize",
    "canonicalize_list",
    "coerce_integers",
    "coerce_numbers",
    "collapse_whitespace",
    "inside_range",
    "match_key",
    "normalize_acronyms",
    "normalize_tax_ids",
    "repair_dates",
    "repair_timestamps",
    "round_half_away",
    "round_half_even",
    "title_case",
    "trim_whitespace",
]
