"""Distributed global ranking.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned by the sort keys instead, and the sorted
rows are stored once. Their places, and the per-partition counts that turn
places into ranks, are then read from the same stored rows, so both always
agree. The ranking keys must be a total order (ties broken down to a unique key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _stored_in_order(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` over all partitions and store it with each row's partition and place.

    The rows go to the shared checkpoint folder: a lost executor can't lead to a second, different partitioning.
    """
    ids = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
           .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    return ids.withColumns({"_part": F.shiftrightunsigned("_id", 33),
                            "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_id")


def ordered_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                 within: Sequence[str] = (), rank_type: str = "int") -> DataFrame:
    """Add ``rank_col`` (1, 2, ...) following ``order``, restarting for each ``within`` group.

    ``within`` columns must not be null. Groups of over two billion rows need a ``rank_type`` of bigint.
    """
    rows = _stored_in_order(df, [*(F.col(c) for c in within), *order])
    stats = rows.groupBy("_part", *within).agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_part", *within, "_offset", "_first")
    # Without groups there is one offset per partition, however many rows there are, so the rows needn't move again.
    ranked = rows.join(offsets if within else F.broadcast(offsets), ["_part", *within])
    rank = F.col("_offset") + F.col("_local") - F.col("_first") + 1
    return ranked.withColumn(rank_col, rank.cast(rank_type)).drop("_part", "_local", "_offset", "_first")


def top_rows(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank; a bounded top-k, not a full sort."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_max_before_or_at(df: DataFrame, order_col: str, value: Column, out_col: str) -> DataFrame:
    """``out_col`` = max of ``value`` over rows whose ``order_col`` is not above this row's.

    A two-level prefix maximum: each stored partition runs its own maximum, and
    the maxima of earlier partitions (one value per partition) are carried in.
    """
    rows = _stored_in_order(df.withColumn("_value", value), [order_col])
    upto = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy("_part").agg(F.max("_value").alias("_most")) \
        .select("_part", F.max("_most").over(earlier).alias("_carry"))
    out = rows.withColumn("_run", F.max("_value").over(upto)).join(carry, "_part")
    return out.withColumn(out_col, F.greatest("_run", "_carry")).drop("_part", "_local", "_value", "_run", "_carry")
