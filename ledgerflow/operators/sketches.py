"""Approximate aggregates over the transaction fact.

* distinct customers per month with HyperLogLog++ (``approx_count_distinct``),
* amount quantiles per category with Spark's mergeable quantile summaries
  (``percentile_approx``; every returned value is one of the amounts),
* heavy-hitter products from per-product counts, which partial aggregation
  computes map-side, so the shuffle carries one row per product and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_per_group(df: DataFrame, group: str, col: str, out: str,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias(out))


def approx_quantiles_per_group(df: DataFrame, group: str, value: str,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and the 50th, 90th and 99th percentile of ``value`` per group."""
    qs = F.percentile_approx(value, list(QUANTILES), accuracy)
    value_type = df.schema[value].dataType.simpleString()
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), qs.alias("qs"))
    return agg.select(group, "rows",
                      *[F.col("qs")[i].cast(value_type).alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)])


def heavy_hitters(df: DataFrame, col: str, min_share_pct: int) -> DataFrame:
    """Values holding at least ``min_share_pct`` percent of the rows, with their counts.

    The comparison is exact integer arithmetic (count * 100 >= pct * total).
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
    total = df.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    joined = counts.join(total, "_k")
    return joined.where(F.col("n") * 100 >= F.col("total") * min_share_pct).select(col, "n")
