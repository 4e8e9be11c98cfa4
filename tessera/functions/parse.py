"""Column expressions that split raw text lines into fields.

The line formats come from plain text files written by hand or by other
jobs: directed edges ``src, dst``, undirected edges ``low<TAB>high`` and
points or centroids ``id:x1,x2,...`` (a tab may replace the colon).  Trailing
separators are removed before splitting, so a line ending in a separator
parses like the line without it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECTED_SEPARATOR = ", "
UNDIRECTED_SEPARATOR = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, separator: str) -> Column:
    """Fields of ``line`` split on the literal ``separator`` after dropping a trailing run of it.

    An empty line gives one empty field.
    """
    sep = re.escape(separator)
    trimmed = F.regexp_replace(_col(line), f"(?:{sep})+\\z", "")
    return F.split(trimmed, sep, -1)


def edge_ends(line: Column | str, separator: str = DIRECTED_SEPARATOR) -> tuple[Column, Column, Column]:
    """(field count, src, dst) of an edge line; the ends are not trimmed."""
    fields = split_fields(line, separator)
    return F.size(fields), F.get(fields, 0), F.get(fields, 1)


def point_fields(line: Column | str) -> Column:
    """Fields of a point line split on ':' or tab, after dropping a trailing run of both."""
    trimmed = F.regexp_replace(_col(line), r"[:\t]+\z", "")
    return F.split(trimmed, r"[:\t]", -1)


def vector_text(field: Column) -> Column:
    """The coordinate list of a point line: blanks around it and trailing commas dropped."""
    stripped = F.regexp_replace(field, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.regexp_replace(stripped, r",+\z", "")


def parse_vector(text: Column, strict: bool = True) -> Column:
    """Comma-separated doubles as ``array<double>``.

    Blanks around each number are allowed, as are NaN and Infinity.  With
    ``strict`` a malformed number fails the query; otherwise it becomes null.
    """
    pieces = F.split(text, ",", -1)
    if strict:
        return pieces.cast("array<double>")
    return F.transform(pieces, lambda p: p.try_cast("double"))
