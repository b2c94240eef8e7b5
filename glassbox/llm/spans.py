"""Text forms of found spans, shared by the scanning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    each = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(each, ",")


def spans_of(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(spans_of(spans, kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
