"""Data-quality checks.  Each returns the offending rows; no rows means a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts.

    A grouped count: partial aggregation keeps a hot value from landing whole
    in one task."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def ratio_condition(df: DataFrame, condition, max_ratio: float = 0.01, where=None) -> DataFrame:
    """One row ``(bad_count, total_count, bad_ratio)`` when the share of rows
    meeting ``condition`` is strictly above ``max_ratio``.  A NULL condition is
    not bad, and an empty input passes.  Counts are doubles."""
    base = df.where(where) if where is not None else df
    cond = F.expr(condition) if isinstance(condition, str) else condition
    stats = base.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("double").alias("bad_count"),
                     F.count(F.lit(1)).cast("double").alias("total_count"))
    ratio = F.try_divide(F.col("bad_count"), F.when(F.col("total_count") != 0, F.col("total_count")))
    return stats.withColumn("bad_ratio", ratio).where(F.col("bad_ratio") > max_ratio)
