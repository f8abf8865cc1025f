"""Delimited text lines with a declared schema and no quoting.

Every separator splits, quotes mean nothing, ``\\N`` is NULL, an empty field
stays ``''``, fields past the schema are dropped and missing ones are NULL.
Splitting whole lines here, instead of using the CSV reader, keeps ``''``
distinct from NULL, which the CSV reader would merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tessera.functions.parsing import null_marker, strict_bigint, strict_boolean
from tessera.functions.text import split_list

_CASTS = {
    "string": lambda c: c,
    "bigint": strict_bigint,
    "boolean": strict_boolean,
}


def split_fields(lines: DataFrame, schema: Sequence[tuple[str, str]], line_col: str = "line",
                 keep: Sequence[str] = (), separator: str = ",") -> DataFrame:
    """Type each line's fields by position: ``schema`` is ``[(name, type), ...]``.

    Types are ``string``, ``bigint`` (an optional sign and digits within 64
    bits, else NULL) and ``boolean`` (``true``/``false`` in any case, else NULL).
    """
    parts = split_list(F.col(line_col), separator)
    cols = [F.col(k) for k in keep]
    for i, (name, kind) in enumerate(schema):
        field = null_marker(F.get(parts, i))
        cols.append(_CASTS[kind](field).alias(name))
    return lines.select(*cols)


def skip_header(lines: DataFrame, line_no_col: str = "line_no") -> DataFrame:
    """Drop each file's first line."""
    return lines.where(F.col(line_no_col) != 1)
