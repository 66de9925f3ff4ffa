"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal integer: optional sign, ASCII digits only, nothing else.
# ``\A`` and ``\z`` anchor at the true ends of the text; Java's ``$`` would also
# match before a trailing carriage return.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Tokens of raw text: maximal runs of characters other than space, tab and CR.
TOKEN_PATTERN = r"[^ \t\r]+"


def strict_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, NULL unless it is a plain integer in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, NULL unless it is a plain integer in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def rstrip_spaces(text: Column) -> Column:
    """Remove trailing U+0020 spaces only (tabs and other blanks are kept)."""
    return F.rtrim(text)


def decade_of(year: Column) -> Column:
    """Year to decade with truncating remainder: 1999 -> 1990, -15 -> -10."""
    return (year - year % F.lit(10)).cast("int")


def pmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Pointwise mutual information as a sum of natural logs.

    The logs are added one by one so no integer product such as ``c12 * n`` is
    ever formed; those products can exceed 64 bits.
    """
    return F.log(c12.cast("double")) + F.log(n.cast("double")) - F.log(c1.cast("double")) - F.log(
        c2.cast("double")
    )


def joint_probability(c12: Column, n: Column) -> Column:
    """``c12 / n`` with exactly 1 replaced by 0.99 and exactly 0 by 0.01 (not a clamp)."""
    p = c12.cast("double") / n.cast("double")
    return F.when(p == 1.0, F.lit(0.99)).when(p == 0.0, F.lit(0.01)).otherwise(p)


def npmi(pmi_value: Column, p12: Column) -> Column:
    """Normalized PMI: ``-pmi / ln p12``; lies in [-1, 1] up to rounding."""
    return -pmi_value / F.log(p12)


def share(value: Column, total: Column) -> Column:
    """``value / total``, NULL when the total is exactly zero."""
    return F.when(total != 0, value / total)


def order_score(score: Column) -> Column:
    """The score as used for report order: rounded to 9 decimals."""
    return F.round(score, 9)


def sample_keep(seed: int, fraction: float, w1: Column, w2: Column, year: Column) -> Column:
    """Repeatable record sample.

    Keeps a record when the first 8 hex digits of ``md5("seed w1 w2 year")``,
    read as an unsigned number, are below ``fraction * 2**32``. The choice is a
    function of the record's words and year alone, so it is the same on every
    run and every cluster.
    """
    digest = F.md5(F.concat_ws(" ", F.lit(str(int(seed))), w1, w2, year.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(float(fraction) * 4294967296.0)


# A threshold argument as typed: optional sign, digits with an optional point or
# a point with digits, optional exponent. Spaces and tabs around it are ignored.
NUMBER_TEXT = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_argument(text: Column) -> Column:
    """Parse a threshold typed by a user; NULL when it is not a finite number."""
    stripped = F.regexp_replace(text, r"\A[ \t]+|[ \t]+\z", "")
    value = F.when(stripped.rlike(NUMBER_TEXT), stripped.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
