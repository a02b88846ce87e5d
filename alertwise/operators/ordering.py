"""Global positions in a total order without funnelling rows through one task.

A window with an ORDER BY but no PARTITION BY runs in a single task. Here the
rows are instead range-partitioned and sorted by Spark (sampling picks
balanced ranges), each partition's row count or weight is summed into a table
with one row per partition, and a running total over that small table gives
every partition its starting offset. The sorted rows are checkpointed to the
session's checkpoint folder first so that both passes see the same order and
a lost executor recomputes from the checkpoint rather than re-sorting.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.session import checkpoint_root


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "rank",
    weight: Optional[str] = None,
) -> DataFrame:
    """Add ``position``: the 1-based place of each row in ``order``.

    With ``weight``, ``position`` is instead the running total of that column up
    to and including the row (so a row of weight w covers positions
    ``position - w + 1 .. position``).
    """
    checkpoint_root(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    w = F.col(weight) if weight else F.lit(1)
    sizes = ranked.groupBy("_pid").agg(F.sum(w).alias("_size"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    if weight:
        # Running weight inside each range partition (rows of one partition stay together).
        running = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
        with_inside = ranked.withColumn("_inside", F.sum(w).over(running))
    else:
        # monotonically_increasing_id counts up by one inside a partition.
        with_inside = ranked
    # One row per range partition: its size is bounded by the shuffle partition count.
    joined = with_inside.join(F.broadcast(offsets), "_pid")
    inside = F.col("_inside") if weight else F.col("_mid") - F.col("_first") + 1
    return joined.withColumn(position, (F.col("_offset") + inside).cast("bigint")).drop(
        "_pid", "_mid", "_first", "_inside", "_offset"
    )
