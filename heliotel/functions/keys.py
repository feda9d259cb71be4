"""Source keys: which car a row belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of rows written without one; also the state table's default key.
DEFAULT_KEY = "latest"


def source_key(col: Column | str = "source_id") -> Column:
    """Key as stored, with a null key read as the default key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(DEFAULT_KEY))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normal_key(col: Column) -> Column:
    """Normal form used to spot key variants: stripped of white space, lower-cased."""
    return F.lower(strip_ws(col))
