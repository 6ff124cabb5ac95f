"""Columns over arrays of spans: ``(kind, start, end)``, places in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: int, end: int>"


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def but_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] != kind)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(spans: Column, kinds: list[str], added: str) -> list[Column]:
    """Counts of ``kinds``, a digest of all spans but the ``added`` kind, and the list of all."""
    return [
        *[F.size(of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(but_kind(spans, added)).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
