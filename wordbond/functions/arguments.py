"""Validation of user-supplied job arguments, done on the driver before planning."""

from __future__ import annotations

import math
import re

_NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


class ArgumentError(ValueError):
    """A job argument that cannot be used; raised before any data is read."""


def parse_threshold(value: object, name: str) -> float:
    """Return a threshold as a finite float.

    Accepts numbers and numeric text such as ``"0.5"``, ``".5"``, ``"+0.4"`` or
    ``"4e-5"`` (spaces and tabs around the text are ignored). Anything else,
    including ``NaN``, comma decimals and empty text, raises ``ArgumentError``.
    """
    if isinstance(value, bool) or value is None:
        raise ArgumentError(f"{name} must be a number, got {value!r}")
    if isinstance(value, (int, float)):
        number = float(value)
    else:
        text = str(value).strip(" \t")
        if not _NUMBER.fullmatch(text):
            raise ArgumentError(f"{name} must be a number, got {value!r}")
        number = float(text)
    if not math.isfinite(number):
        raise ArgumentError(f"{name} must be finite, got {value!r}")
    return number
