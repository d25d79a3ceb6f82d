"""Per-key ordering helpers that stay balanced when one key is very hot.

``last_per_key`` keeps the newest row of each key.  Written as a
``row_number() = 1`` filter, Spark plans a partial ``WindowGroupLimit`` before
the shuffle, so every map task sends at most one row per key and a key holding
a third of the data costs no more than any other.

``with_previous`` attaches each row's predecessor within its key.  A plain
``lag`` over ``partitionBy(key)`` would put a hot key in one task, so the order
axis is cut into spans: ``lag`` runs per (key, span) and only the last row of
each span is carried to the next span of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.operators.positions import span as span_of
from parkwatch.session import ensure_checkpoint_dir

# Width of one span of the order axis in ``with_previous``.  Sequence numbers
# are dense, so a span holds at most this many rows of any key.
DEFAULT_ORDER_SPAN = 1 << 20


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def last_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_desc`` (all descending, NULLs last)."""
    order = [c.desc_nulls_last() for c in _as_cols(order_desc)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_previous(df: DataFrame, key: str, order: str, value: str, out: str,
                  span: int = DEFAULT_ORDER_SPAN) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``key`` by ``order`` (NULL for the first).

    ``order`` must be a non-null integer or stream position, unique within a key.
    """
    d = df.withColumn("_span", span_of(df, order, span))
    w = Window.partitionBy(key, "_span").orderBy(order)
    d = (d.withColumn("_prev_in_span", F.lag(value).over(w))
          .withColumn("_first_in_span", F.row_number().over(w) == 1)
          .withColumn("_last_in_span", F.lead(order).over(w).isNull()))
    # The last row of each (key, span), taken from the same shuffle; only keys with several spans carry a value.
    ends = d.where(F.col("_last_in_span")).select(key, "_span", F.col(value).alias("_span_last"))
    carry = (ends.withColumn("_carry", F.lag("_span_last").over(Window.partitionBy(key).orderBy("_span")))
                 .where(F.col("_carry").isNotNull()).select(key, "_span", "_carry"))
    d = d.join(carry, [key, "_span"], "left")
    return (d.withColumn(out, F.when(F.col("_first_in_span"), F.col("_carry"))
                               .otherwise(F.col("_prev_in_span")))
             .drop("_span", "_prev_in_span", "_first_in_span", "_last_in_span", "_carry"))


def with_global_position(df: DataFrame, order: Sequence[str], out: str = "pos") -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order`` (ascending).

    Rows are range-partitioned by ``order`` and checkpointed, so every row's
    partition is fixed; rows are numbered within their partition, and each
    partition's offset is the number of rows in the partitions before it.  The
    offsets table has one row per partition, so broadcasting it is bounded by
    the partition count, not the data.  ``order`` must be unique per row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                 .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
                 .drop("_part", "_local", "_offset"))
