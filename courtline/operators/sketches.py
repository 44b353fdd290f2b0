"""Approximate aggregates with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of the sketch, as a power of two: nearly exact for small groups, within 5% for all.
DISTINCT_BITS = 14
# Percentile sketch accuracy: rank error at most n / accuracy (0.1% of the rows).
QUANTILE_ACCURACY = 1000


def approx_distinct_by(df: DataFrame, group: str, col: str, out: str, bits: int = DISTINCT_BITS) -> DataFrame:
    """HyperLogLog sketch estimate of distinct ``col`` per ``group`` (a double)."""
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, bits)).cast("double").alias(out))


def approx_quantiles_by(df: DataFrame, group: str, col: str, quantiles=(0.1, 0.5, 0.9),
                        names=("p10", "p50", "p90"), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and sketch quantiles of ``col`` per ``group``."""
    q = F.percentile_approx(col, list(quantiles), accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select(group, "n_rows", *[F.get("_q", i).alias(n) for i, n in enumerate(names)])
