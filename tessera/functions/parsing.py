"""Strict parsing of raw text fields into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space removed around a numeric text line: space, tab, CR and LF.
LINE_WHITESPACE = " \t\r\n"

# An optional sign followed by ASCII digits, and nothing else.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strip_line(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CRs and LFs."""
    return F.btrim(c, F.lit(LINE_WHITESPACE))


def strict_bigint(c: Column) -> Column:
    """The 64-bit integer spelled by ``c`` exactly, else NULL.

    Accepts an optional sign and digits (leading zeros allowed); anything else,
    including surrounding spaces and values beyond 64 bits, gives NULL.
    """
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def integer_line(c: Column) -> Column:
    """Parse a text line holding one integer, ignoring surrounding white space."""
    return strict_bigint(strip_line(c))


def strict_boolean(c: Column) -> Column:
    """``true``/``false`` in any letter case, else NULL."""
    lowered = F.lower(c)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def null_marker(c: Column, marker: str = "\\N") -> Column:
    """NULL where the field is exactly ``marker`` (the usual text NULL marker), else the field."""
    return F.when(c != F.lit(marker), c)


def int_label(c: Column) -> Column:
    """Cast a text label such as ``'1'`` or ``'-1'`` to int; other text gives NULL."""
    return c.try_cast("int")
