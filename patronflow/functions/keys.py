"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL part of a surrogate key.
NULL_PLACEHOLDER = "_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by '-'; dates are written yyyy-MM-dd."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(NULL_PLACEHOLDER)))
    return F.md5(F.concat_ws("-", *parts))
