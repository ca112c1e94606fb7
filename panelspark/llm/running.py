"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices a group is cut into. A slice is sorted in one task, so tables with
#: billions of rows a group want more of them.
SLICES = 1024


def running_start(df: DataFrame, group: list[str], order: str, amount: Column, into: str,
                  slices: int = SLICES) -> DataFrame:
    """Add `into`: the total `amount` of the rows before this one in its group.

    Rows go by `order`, a 64-bit hash column (so slices of its range are even);
    rows equal in it follow in any sequence. A group is cut into slices: one
    aggregate gives each slice's total, and a window over these few rows gives
    where each slice begins; the rows themselves are only sorted within a
    slice. `df` is read twice, so give it narrow or stored. Nulls form a group
    like any other.
    """
    # a hash above the smallest is 0 .. 2^64-1; its share of that range names the slice
    cut = F.floor((F.col(order) / F.lit(2.0**64) + 0.5) * slices).cast("int")
    rows = df.withColumn("_slice", F.least(cut, F.lit(slices - 1))).withColumn("_amount", amount.cast("long"))
    totals = rows.groupBy(*group, "_slice").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select(*[F.col(c).alias(f"_of_{c}") for c in group], F.col("_slice").alias("_at"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_begin"))
    same = F.col("_slice") == F.col("_at")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    inside = Window.partitionBy(*group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(begins, same)
            .withColumn(into, F.col("_begin") + F.col("_within"))
            .drop("_slice", "_amount", "_within", "_at", "_begin", *[f"_of_{c}" for c in group]))
