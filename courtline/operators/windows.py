"""Per-player ordered operators that stay balanced when one name is very common.

A name pair can cover a large share of all rows (namesakes merge), so nothing
here puts all rows of one player into a single window partition:

* ``last_n`` filters ``row_number() <= n``; Spark plans it as a window group
  limit that keeps at most ``n`` rows per player in every input partition
  before the shuffle.
* ``lagged_means`` computes running means with a two-level prefix sum: one
  window per (player, tip-off time) chunk, a small per-player table of chunk
  totals, and a join on (player, row index) for the trailing ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import materialize, work_root


def _order_desc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc() for c in order]


def last_n(df: DataFrame, key: Sequence[str], order: Sequence[str], n: int,
           index_col: str = "_recency") -> DataFrame:
    """The latest ``n`` rows of each key; ``index_col`` is 1 for the latest."""
    w = Window.partitionBy(*key).orderBy(*_order_desc(order))
    return df.withColumn(index_col, F.row_number().over(w)).where(F.col(index_col) <= n)


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest row of each key (ties resolved by the full ``order``)."""
    return last_n(df, key, order, 1).drop("_recency")


def with_row_index(df: DataFrame, order: Sequence[str | Column], col: str = "_row") -> DataFrame:
    """0-based position of each row in ``order`` (which must be a total order).

    The sort is range-partitioned and each row is tagged with its partition
    and an increasing id; the tags are checkpointed so they stay fixed even
    if a stage is recomputed.  Per-partition counts become offsets over the
    partition table (one row per partition), and the position is the offset
    plus the rank inside the partition.
    """
    work_root(df.sparkSession)
    tagged = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True))
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_first", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    # One row per partition: a bounded broadcast.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(col, F.col("_off") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_first", "_off"))


def rank_in_groups(df: DataFrame, group: str, order: Sequence[Column], col: str = "rank") -> DataFrame:
    """Rank rows 1, 2, ... within each group by a total ``order``, with few groups of any size.

    The rows are sorted once by group and order over all tasks; a rank is a row's position less
    that of its group's first row.
    """
    indexed = with_row_index(df, [F.col(group), *order], "_at")
    first = indexed.groupBy(group).agg(F.min("_at").alias("_first"))
    return indexed.join(first, group).withColumn(col, (F.col("_at") - F.col("_first") + 1).cast("int")).drop("_at", "_first")


def lagged_means(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    rolling: dict[str, tuple[str, int]] | None = None,
    expanding: dict[str, str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Means over each row's earlier rows of the same key.

    ``rolling`` maps an output name to (value column, n): the mean of the
    non-NULL values among the up to ``n`` previous rows.  ``expanding`` maps an
    output name to a value column: the mean over all previous rows.
    ``count_col`` receives the number of previous rows.  A mean with no
    value is NULL.  ``order[0]`` must be the timestamp; the remaining columns
    break ties.  Key columns must be non-NULL.
    """
    rolling = rolling or {}
    expanding = expanding or {}
    values = sorted({v for v, _ in rolling.values()} | set(expanding.values()))
    key = list(key)
    time_col, ties = order[0], list(order[1:])
    chunk = key + [time_col]

    # Level 1: position and exclusive running sums inside a (key, time) chunk.
    w_in = Window.partitionBy(*chunk).orderBy(*ties)
    w_in_before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_pos", F.row_number().over(w_in) - 1)
    for v in values:
        rows = rows.withColumn(f"_s_{v}", F.coalesce(F.sum(v).over(w_in_before), F.lit(0.0)))
        rows = rows.withColumn(f"_c_{v}", F.count(v).over(w_in_before))
    # Three branches read these rows; the checkpoint computes the input once
    # and keeps its (key, time) partitioning for the chunk aggregate below.
    rows = materialize(rows)

    # Level 2: totals of all earlier chunks of the key (one row per chunk).
    # Aggregating the windowed rows reuses their (key, time) partitioning.
    chunk_aggs = [F.count(F.lit(1)).alias("_n")]
    for v in values:
        chunk_aggs += [F.sum(v).alias(f"_cs_{v}"), F.count(v).alias(f"_cc_{v}")]
    w_ch = Window.partitionBy(*key).orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    bases = [F.coalesce(F.sum("_n").over(w_ch), F.lit(0)).alias("_base_n")]
    for v in values:
        bases += [
            F.coalesce(F.sum(f"_cs_{v}").over(w_ch), F.lit(0.0)).alias(f"_bs_{v}"),
            F.coalesce(F.sum(f"_cc_{v}").over(w_ch), F.lit(0)).alias(f"_bc_{v}"),
        ]
    chunks = rows.groupBy(*chunk).agg(*chunk_aggs).select(*chunk, *bases)

    rows = rows.join(chunks, chunk)
    prefix = [(F.col("_base_n") + F.col("_pos")).alias("_idx")]
    for v in values:
        prefix += [
            (F.col(f"_bs_{v}") + F.col(f"_s_{v}")).alias(f"_S_{v}"),
            (F.col(f"_bc_{v}") + F.col(f"_c_{v}")).alias(f"_C_{v}"),
        ]
    helper = {"_pos", "_base_n"} | {f"_{p}_{v}" for v in values for p in ("s", "c", "bs", "bc")}
    keep = [c for c in rows.columns if c not in helper]
    rows = rows.select(*keep, *prefix)

    # Trailing windows: prefix(i) - prefix(i - n), the latter looked up on
    # (key, index); the index spreads even the most common key evenly.
    out = rows
    for name, (v, n) in rolling.items():
        back = rows.select(*key, (F.col("_idx") + n).alias("_idx"),
                           F.col(f"_S_{v}").alias("_S_back"), F.col(f"_C_{v}").alias("_C_back"))
        out = out.join(back, key + ["_idx"], "left")
        s = F.col(f"_S_{v}") - F.coalesce(F.col("_S_back"), F.lit(0.0))
        c = F.col(f"_C_{v}") - F.coalesce(F.col("_C_back"), F.lit(0))
        out = out.withColumn(name, F.when(c > 0, s / c)).drop("_S_back", "_C_back")
    for name, v in expanding.items():
        out = out.withColumn(name, F.when(F.col(f"_C_{v}") > 0, F.col(f"_S_{v}") / F.col(f"_C_{v}")))
    if count_col:
        out = out.withColumn(count_col, F.col("_idx").cast("bigint"))
    return out.drop("_idx", *[f"_S_{v}" for v in values], *[f"_C_{v}" for v in values])
