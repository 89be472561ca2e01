"""Current profiles, kept up to date by uploads and edit forms streaming in side by side.

Every profile value carries the moment it was posted, and the latest one wins.
So it does not matter in which order rows arrive, how the streams are cut into
micro-batches or whether a restart sends one again: each micro-batch only appends
the latest values it saw, and ``current`` combines them with the stored people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.cleaning import UPLOAD, prepare_feed
from rollbook.operators.edits import PROFILE_FIELDS
from rollbook.operators.ids import assign_ids, max_id
from rollbook.schema import FEED_ORDER
from rollbook.session import materialize
from rollbook.store import conform
from rollbook.streaming.ingest_stream import _exists

# When a value was posted; uploads (kind 0) come before edits (kind 1) of the same moment.
MOMENT = "struct<at: timestamp, kind: int, number: bigint, line: int>"
FIRST = "struct<received_at: timestamp, upload_id: bigint, line_no: int>"
UPLOADED = f"email string, first {FIRST}, " + ", ".join(f"{f} struct<moment: {MOMENT}, value: string>" for f in PROFILE_FIELDS)
EDITED = f"id bigint, moment {MOMENT}, posted struct<{', '.join(f'{f}: string' for f in PROFILE_FIELDS)}>"


class ProfileUpdater:
    """Collects both streams under ``state``; ``people`` are those stored when they started."""

    def __init__(self, people: DataFrame, state: str):
        self.people = people
        self.state = state.rstrip("/")

    def add_uploads(self, batch: DataFrame, batch_id: int) -> None:
        moment = F.struct("received_at", F.lit(0), "upload_id", "line_no").cast(MOMENT)
        rows = prepare_feed(batch, UPLOAD).filter("valid").withColumn("moment", moment)
        # A value and its moment are one struct, moment first: the largest is the latest, and shuffles hold each moment once.
        latest = [
            F.max(F.when(F.col(f"p_{f}").isNotNull(), F.struct("moment", F.col(f"p_{f}").alias("value")))).alias(f)
            for f in PROFILE_FIELDS
        ]
        rows.groupBy("email").agg(F.min(F.struct(*FEED_ORDER)).alias("first"), *latest).write.mode("append").parquet(
            f"{self.state}/uploaded"
        )

    def add_edits(self, batch: DataFrame, batch_id: int) -> None:
        moment = F.struct("edited_at", F.lit(1), "edit_seq", F.lit(0)).cast(MOMENT)
        posted = F.struct(
            *[(F.nullif(f, F.lit("")) if f == "organization" else F.col(f)).alias(f) for f in PROFILE_FIELDS]
        )
        rows = batch.select("id", moment.alias("moment"), posted.alias("posted"))
        rows.groupBy("id").agg(
            F.max("moment").alias("moment"), F.max_by("posted", "moment").alias("posted")
        ).write.mode("append").parquet(f"{self.state}/edited")

    def _collected(self, name: str, schema: str) -> DataFrame:
        spark = self.people.sparkSession
        path = f"{self.state}/{name}"
        return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """Everyone's profile after all micro-batches committed so far."""
        uploaded = self._collected("uploaded", UPLOADED).groupBy("email").agg(
            F.min("first").alias("first"), *[F.max(f).alias(f"u_{f}") for f in PROFILE_FIELDS]
        )
        edited = self._collected("edited", EDITED).groupBy("id").agg(
            F.max("moment").alias("moment"), F.max_by("posted", "moment").alias("posted")
        )
        owner = self.people.filter("primary_email IS NOT NULL").groupBy(F.col("primary_email").alias("email")).agg(
            F.min("id").alias("id")
        )
        # Written, as stored and new people both read it; each would combine all micro-batches on its own.
        uploaded = materialize(uploaded.join(owner, "email", "left"), "uploaded-profiles")
        known = uploaded.filter("id IS NOT NULL").drop("email", "first")

        def latest(f):
            from_upload = F.col(f"u_{f}.moment").isNotNull() & (
                F.col("moment").isNull() | (F.col(f"u_{f}.moment") > F.col("moment"))
            )
            return (
                F.when(from_upload, F.col(f"u_{f}.value"))
                .when(F.col("moment").isNotNull(), F.col(f"posted.{f}"))
                .otherwise(F.col(f))
                .alias(f)
            )

        stored = self.people.join(known, "id", "left").join(edited, "id", "left").select(
            "id", "primary_email", *[latest(f) for f in PROFILE_FIELDS]
        )
        new = uploaded.filter("id IS NULL").select(
            F.col("email").alias("primary_email"), "first.*", *[F.col(f"u_{f}.value").alias(f) for f in PROFILE_FIELDS]
        )
        added = assign_ids(new, FEED_ORDER, max_id(self.people)).drop(*FEED_ORDER)
        return conform("people", stored.unionByName(added))


def stream_profiles(people: DataFrame, uploads: str, edits: str, state: str, files_per_batch: int = 1) -> ProfileUpdater:
    """Run both streams over what has arrived in their folders; a later call with the same state goes on from there."""
    spark = people.sparkSession
    updater = ProfileUpdater(people, state)
    running = [
        spark.readStream.schema(spark.read.parquet(folder).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{state}/checkpoint-{name}")
        .trigger(availableNow=True)
        .start()
        for name, folder, add in (("uploads", uploads, updater.add_uploads), ("edits", edits, updater.add_edits))
    ]
    for query in running:
        query.awaitTermination()
    return updater
