"""Column expressions and argument checks used across the library."""

from wordbond.functions.arguments import ArgumentError, parse_threshold
from wordbond.functions.columns import (
    decade_of,
    joint_probability,
    npmi,
    numeric_argument,
    order_score,
    pmi,
    sample_keep,
    share,
    strict_int,
    strict_long,
)

__all__ = [
    "ArgumentError",
    "decade_of",
    "joint_probability",
    "npmi",
    "numeric_argument",
    "order_score",
    "parse_threshold",
    "pmi",
    "sample_keep",
    "share",
    "strict_int",
    "strict_long",
]
