"""Dense surrogate ids for new rows, numbered in a given order.

New rows get ids ``start + 1, start + 2, ...`` in order of ``order_cols``
(which must be unique per row).  A global ``row_number()`` window would pull
every row into one task, so instead the rows are range-partitioned on the
order, numbered within each partition, and shifted by the number of rows in
all earlier partitions.  Only one count per partition travels to the join,
which is broadcast: its size is bounded by the partition count.

The numbered partitions are written to the shared checkpoint folder, so
the counts and the numbering read the same rows even if an executor is lost
and a task re-runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import materialize, shuffle_partitions


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest id of a table, 0 when it is empty (a single scalar)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def max_ids(tables: dict, col: str = "id") -> dict:
    """The largest id of several tables in one job: {name: max id or 0}."""
    parts = None
    for name, df in tables.items():
        part = df.agg(F.max(col).alias("m")).select(F.lit(name).alias("t"), "m")
        parts = part if parts is None else parts.unionByName(part)
    return {r["t"]: int(r["m"] or 0) for r in parts.collect()}


def assign_ids(new: DataFrame, order_cols, start: int, id_col: str = "id") -> DataFrame:
    spark = new.sparkSession
    order_cols = list(order_cols)
    ranged = (
        new.repartitionByRange(shuffle_partitions(spark), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "numbered")
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_base"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = ranged.join(F.broadcast(offsets), "_part")
    new_id = F.lit(start) + F.col("_before") + (F.col("_pos") - F.col("_base")) + F.lit(1)
    return numbered.select(*[c for c in new.columns if c != id_col], new_id.cast("bigint").alias(id_col))
