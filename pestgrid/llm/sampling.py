"""Bounded training samples that do not depend on file order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, by: Column, n: int) -> DataFrame:
    """About ``n`` of the rows, or all if there are fewer: those with the lowest hash of ``by``.

    One count of the rows sets the share; rows equal in ``by`` are kept or left together."""
    total = rows.count()
    if total <= n:
        return rows
    return rows.where(F.xxhash64(by) < -(2**63) + int(n / total * 2**64))
