"""Per-day upload activity, kept current as feed files stream in.

Late files count in the day they were received.  Each micro-batch writes its
own compact contribution (row and reject counts per day, and the distinct
(day, upload) and (day, email) pairs it saw) under its batch id, so a replayed
batch overwrites itself.  Day totals are re-derived from the contributions of
the days a batch touched, so distinct counts stay exact without keeping any
day's full email set in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import clean, usable

TOTALS_SCHEMA = "day date, files long, feed_rows long, rejected long, distinct_emails long"


class ActivityUpdater:
    def __init__(self, state: str):
        self.state = state.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        zone = spark.conf.get("spark.sql.session.timeZone")
        rows = batch.select(
            # The UTC calendar date of receipt, whatever the session's time zone.
            F.to_date(F.to_utc_timestamp("received_at", zone)).alias("day"),
            "upload_id",
            clean("primary_email").alias("email"),
            (~(usable("course") & usable("primary_email"))).alias("bad"),
        )
        base = f"{self.state}/parts"
        rows.groupBy("day").agg(
            F.count("*").alias("feed_rows"), F.count_if("bad").alias("rejected")
        ).write.mode("overwrite").parquet(f"{base}/counts/batch_id={batch_id}")
        rows.select("day", "upload_id").distinct().write.mode("overwrite").parquet(f"{base}/files/batch_id={batch_id}")
        rows.filter(F.col("email").isNotNull()).select("day", "email").distinct().write.mode("overwrite").parquet(
            f"{base}/emails/batch_id={batch_id}"
        )
        days = spark.read.parquet(f"{base}/counts/batch_id={batch_id}").select("day")
        fresh = self.totals_for(spark, days)
        current = self.totals(spark)
        updated = current.join(days, "day", "left_anti").unionByName(fresh)
        path = f"{self.state}/totals/v={batch_id}-{uuid.uuid4().hex[:8]}"
        updated.write.parquet(path)
        spark.createDataFrame([(batch_id, path)], "batch_id long, path string").write.mode("append").parquet(
            f"{self.state}/log"
        )

    def totals_for(self, spark: SparkSession, days: DataFrame) -> DataFrame:
        base = f"{self.state}/parts"
        counts = spark.read.parquet(f"{base}/counts").join(days, "day", "left_semi").groupBy("day").agg(
            F.sum("feed_rows").alias("feed_rows"), F.sum("rejected").alias("rejected")
        )
        files = spark.read.parquet(f"{base}/files").join(days, "day", "left_semi").groupBy("day").agg(
            F.count_distinct("upload_id").alias("files")
        )
        emails = spark.read.parquet(f"{base}/emails").join(days, "day", "left_semi").groupBy("day").agg(
            F.count_distinct("email").alias("distinct_emails")
        )
        return (
            counts.join(files, "day", "left")
            .join(emails, "day", "left")
            .select(
                "day",
                F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                F.col("feed_rows").cast("long"),
                F.col("rejected").cast("long"),
                F.coalesce("distinct_emails", F.lit(0)).cast("long").alias("distinct_emails"),
            )
        )

    def totals(self, spark: SparkSession) -> DataFrame:
        from rollbook.streaming.ingest_stream import _exists

        if not _exists(spark, f"{self.state}/log"):
            return spark.createDataFrame([], TOTALS_SCHEMA)
        last = spark.read.parquet(f"{self.state}/log").orderBy(F.desc("batch_id")).limit(1).collect()[0]
        return spark.read.schema(TOTALS_SCHEMA).parquet(last["path"])


def stream_activity(spark: SparkSession, files: str, state: str, files_per_batch: int = 1) -> DataFrame:
    schema = spark.read.parquet(files).schema
    updater = ActivityUpdater(state)
    query = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(files)
        .writeStream.foreachBatch(updater)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return updater.totals(spark)
