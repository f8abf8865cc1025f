"""Text and list expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def split_list(c: Column, separator: str = ";") -> Column:
    """Split at every separator, untrimmed; ``''`` gives ``['']``, NULL stays NULL."""
    return F.split(c, _regex_literal(separator), -1)


def trimmed_elements(arr: Column) -> Column:
    """Remove surrounding white space from each element of a string array."""
    return F.transform(arr, lambda e: F.regexp_replace(e, r"\A\s+|\s+\z", ""))


def code_points(c: Column) -> Column:
    """Number of Unicode code points in a string."""
    return F.length(c)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)
