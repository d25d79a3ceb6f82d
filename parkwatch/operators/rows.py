"""Selecting rows by a condition computed in an expensive projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, *cols: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``cols`` (each with a name).

    A plain ``where`` on a column produced by an expensive projection (JSON
    decoding, attribute parsing) is pushed below that projection with the
    expression copied into the filter, so every row is decoded twice, and
    decoded again in each branch of a CASE.  Building a zero- or one-element
    array and inlining it keeps the test and the output in one projection.
    """
    return df.select(F.inline(F.filter(F.array(F.struct(*cols)), lambda _: condition)))
