"""Mapping model outputs to the stored label texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POPULAR, NOT_POPULAR = "Popular", "Not Popular"
POSITIVE, NEGATIVE = "Positive", "Negative"


def binary_label(col: str | Column, positive: str, negative: str) -> Column:
    """1 maps to ``positive``, any other value to ``negative``; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == 1, F.lit(positive)).otherwise(F.lit(negative))
