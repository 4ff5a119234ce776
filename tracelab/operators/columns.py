"""Treatment of missing values before clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace nulls in ``cols`` by ``value`` (undefined trends read as no trend)."""
    return df.na.fill(value, list(cols))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every one of ``cols`` defined."""
    return df.na.drop("any", subset=list(cols))


