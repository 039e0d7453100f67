"""Skew-safe running offsets.

Numbering the elements of a long ordered sequence (all pages of one fetch)
with a single window would move the whole sequence into one task. Here the
sequence is cut into fixed blocks of its order key: block totals get a
window over very few rows per group, and rows inside a block get a window
bounded by the block size. The two parts add up to the exclusive running
sum, whatever the size of the hottest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_offsets(df: DataFrame, group_cols: list[str], order_col: str, size_col: str,
                      out_col: str = "offset", block: int = 4096) -> DataFrame:
    """Add ``out_col``: the sum of ``size_col`` over earlier rows of the group.

    ``order_col`` must be an integer key, unique within the group.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).alias("_blk")
    keyed = df.withColumn("_blk", blk)
    totals = keyed.groupBy(*group_cols, "_blk").agg(F.sum(size_col).alias("_blk_total"))
    before_blocks = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = totals.select(
        *group_cols, "_blk", F.coalesce(F.sum("_blk_total").over(before_blocks), F.lit(0)).alias("_blk_offset")
    )
    before_rows = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = keyed.withColumn("_in_offset", F.coalesce(F.sum(size_col).over(before_rows), F.lit(0)))
    return (
        within.join(block_offsets, [*group_cols, "_blk"])
        .withColumn(out_col, (F.col("_blk_offset") + F.col("_in_offset")).cast("long"))
        .drop("_blk", "_blk_offset", "_in_offset")
    )
