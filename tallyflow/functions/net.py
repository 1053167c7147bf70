"""IPv4 address checks and address numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import as_column

# Four dot-separated groups of one to three ASCII digits and nothing else.
DOTTED_QUAD = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_number(col: str | Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d as a long, or NULL unless ``col`` is a valid dotted quad."""
    c = as_column(col)
    pieces = F.split(c, r"\.")
    parts = [F.get(pieces, i).try_cast("long") for i in range(4)]
    valid = c.rlike(DOTTED_QUAD)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, number)
