"""Parsing of text-packed report cells such as ``"6.3 ; 31.43"``.

Published pivot documents store two numbers per cell as text.  The rules, all expressed with
built-in string functions so they run inside generated code:

* the cell is trimmed and split at the separator together with the blanks around it;
  fewer than two parts make the cell unreadable, parts beyond the second are ignored;
* in each part the first ``,`` becomes ``.`` (decimal comma), the part is trimmed and the
  longest leading decimal number (optional sign, digits, optional fraction) is read;
  a part without one makes the cell unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEADING_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?"


def strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def leading_number(part: Column) -> Column:
    """Longest leading decimal number of a part after the decimal-comma fix, else NULL."""
    fixed = strip_blanks(F.regexp_replace(part, r"^([^,]*),", "$1."))
    text = F.regexp_extract(fixed, LEADING_NUMBER, 0)
    return F.when(text == F.lit(""), F.lit(None)).otherwise(text).cast("double")


def packed_pair(cell: Column, sep: str = ";") -> Column:
    """Struct(first, second) of a packed cell, NULL when the cell is unreadable."""
    parts = F.split(strip_blanks(cell), r"\s*" + sep + r"\s*")
    a = leading_number(F.get(parts, 0))
    b = leading_number(F.get(parts, 1))
    ok = cell.isNotNull() & (F.size(parts) >= 2) & a.isNotNull() & b.isNotNull()
    return F.when(ok, F.struct(a.alias("first"), b.alias("second")))
