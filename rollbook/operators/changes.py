"""What uploads change in stored profiles, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.cleaning import UPLOAD, prepare_feed
from rollbook.schema import FEED_ORDER, PERSON_FIELDS
from rollbook.session import materialize, shuffle_partitions


def profile_changes(people: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per feed row and profile field that it overwrites, with the value before and after.

    The row that creates a person changes nothing; a row delivered twice changes
    something only once.  Rows are ranged by address and feed order, so an address
    that many rows share spreads over several partitions.  Each partition starts
    from the last values that the earlier ones leave for an address.
    """
    rows = prepare_feed(feed, UPLOAD).filter("valid").select(
        "email", *FEED_ORDER, *[F.col(f"p_{f}").alias(f) for f in PERSON_FIELDS]
    )
    ranged = rows.repartitionByRange(shuffle_partitions(feed.sparkSession), "email", *FEED_ORDER)
    ranged = materialize(ranged.withColumn("part", F.spark_partition_id()), "profile-rows")

    seq = F.struct(*FEED_ORDER)
    left = ranged.groupBy("email", "part").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), seq)).alias(f) for f in PERSON_FIELDS]
    )
    earlier = Window.partitionBy("email").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stored = people.filter(F.col("primary_email").isNotNull()).groupBy(F.col("primary_email").alias("email")).agg(
        F.min_by(F.struct(*PERSON_FIELDS), "id").alias("stored")
    )
    at_start = (
        left.select(
            "email", "part", (F.count("*").over(earlier) > 0).alias("seen"),
            *[F.last(f, ignorenulls=True).over(earlier).alias(f) for f in PERSON_FIELDS],
        )
        .join(stored, "email", "left")
        .select(
            "email", "part", (F.col("seen") | F.col("stored").isNotNull()).alias("exists"),
            *[F.coalesce(F.col(f), F.col(f"stored.{f}")).alias(f"start_{f}") for f in PERSON_FIELDS],
        )
    )
    before = Window.partitionBy("email", "part").orderBy(*FEED_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    traced = ranged.select(
        "*", (F.count("*").over(before) > 0).alias("follows"),
        *[F.last(f, ignorenulls=True).over(before).alias(f"last_{f}") for f in PERSON_FIELDS],
    ).join(at_start, ["email", "part"])
    changes = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.coalesce(f"last_{f}", f"start_{f}").alias("old_value"),
                F.col(f).alias("new_value"),
            )
            for f in PERSON_FIELDS
        ]
    )
    return (
        traced.filter("exists OR follows")
        .select("upload_id", "line_no", F.col("email").alias("primary_email"), F.inline(changes))
        .filter(F.col("new_value").isNotNull() & ~F.col("new_value").eqNullSafe(F.col("old_value")))
        .select("upload_id", "line_no", "field", "primary_email", "old_value", "new_value")
    )
