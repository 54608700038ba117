"""How late feed responses land, per hour and feed, kept up to date as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from backlogkit.session import existing_table
from backlogkit.streaming.refresh import start_triggered

#: Seconds after which a response misses the next refresh.
REFRESH_SECONDS = 60
LATENESS_SCHEMA = "source string, hour timestamp_ntz, responses bigint, late bigint, max_delay_s double, epoch bigint"
LATENESS_COLUMNS = ["source", "hour", "responses", "late", "max_delay_s"]


def hourly_lateness(payloads: DataFrame, late_after: int = REFRESH_SECONDS) -> DataFrame:
    """Responses, late ones and the longest delay per feed and hour of fetching, over a table or a stream.

    Attempts without an answer don't count, copies of an attempt count once. A group holds the keys of its hour's
    responses, so that copies are known whenever they come. No response is ever too late to count, so there is no
    watermark; the state grows by one small row per feed and hour.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at")) / 1e6
    response = F.struct("batch_id", "attempt", delay.alias("delay"))
    groups = payloads.where(F.col("http_status").isNotNull()).groupBy(
        "source", F.date_trunc("hour", F.col("fetched_at").cast("timestamp")).cast("timestamp_ntz").alias("hour")) \
        .agg(F.collect_set(response).alias("seen"))
    late = F.size(F.filter("seen", lambda r: r["delay"] > late_after))
    return groups.select("source", "hour", F.size("seen").cast("bigint").alias("responses"), late.cast("bigint").alias("late"),
                         F.array_max("seen.delay").alias("max_delay_s"))


def watch_lateness(stream: DataFrame, folder: str, late_after: int = REFRESH_SECONDS, available_now: bool = False,
                   every: str = "60 seconds") -> StreamingQuery:
    """Append the figures of every hour that changed to a table in ``folder``; a restart goes on from its checkpoint."""

    def append(changed: DataFrame, epoch: int) -> None:
        changed.select(*LATENESS_COLUMNS, F.lit(epoch).cast("bigint").alias("epoch")).write.mode("append").parquet(f"{folder}/hours")

    writer = hourly_lateness(stream, late_after).writeStream.outputMode("update").foreachBatch(append) \
        .option("checkpointLocation", f"{folder}/checkpoint")
    return start_triggered(writer, available_now, every)


def lateness(spark: SparkSession, folder: str) -> DataFrame:
    """The latest figures of every feed and hour."""
    latest = Window.partitionBy("source", "hour").orderBy(F.col("epoch").desc())
    rows = existing_table(spark, f"{folder}/hours", LATENESS_SCHEMA)
    return rows.withColumn("place", F.row_number().over(latest)).where("place = 1").select(*LATENESS_COLUMNS)
