"""Consecutive numbering and prefix sums without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead, rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row counts of the partitions before them; those
counts form a table with one row per partition, which is small by
construction and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import checkpoint_root

# Rows per block of a prefix sum; each block is summed inside one task.
PREFIX_BLOCK = 200_000


def number_rows(df: DataFrame, order: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Attach ``name`` = 1..n following ``order``, which must be unique per row.

    The numbering is checkpointed to the shared checkpoint folder, so a lost
    executor cannot renumber rows when stages are recomputed. Without an
    explicit ``partitions`` the range shuffle may be coalesced by AQE; that
    keeps ranges adjacent and in order, and each partition is sorted after
    the shuffle, so the numbering is the same.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [F.col(c) for c in order]
    ranged = (
        df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ).sortWithinPartitions(*cols)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    ).checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def prefix_sum(
    df: DataFrame,
    seq: str,
    value: Column | str,
    name: str = "cum",
    block: int = PREFIX_BLOCK,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Inclusive running total of ``value`` over the integer column ``seq``, per group ``by``.

    Blocks of ``block`` consecutive seq values are summed in their own tasks;
    block totals (one row per group and block) are accumulated and broadcast
    back.
    """
    v = F.col(value) if isinstance(value, str) else value
    keys = list(by)
    keyed = df.withColumn("_v", v.cast("bigint")).withColumn(
        "_blk", F.floor((F.col(seq) - 1) / F.lit(block)).cast("bigint")
    )
    totals = keyed.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_t"))
    order = Window.partitionBy(*keys) if keys else Window
    before = order.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        keyed.join(F.broadcast(offsets), [*keys, "_blk"])
        .withColumn(name, (F.col("_off") + F.sum("_v").over(inside)).cast("bigint"))
        .drop("_v", "_blk", "_off")
    )
