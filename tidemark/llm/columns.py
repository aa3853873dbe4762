"""Columns of a caller's table next to helper columns of an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, without: str = "") -> Column:
    """All columns of ``df`` but ``without`` as one struct, so that columns beside it can have any name."""
    return F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() != without))
