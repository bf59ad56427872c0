"""Demand alerts on the live pickup feed.

Pickups arrive up to half an hour out of order.  An hour is final once the latest pickup seen
is that much past its end; its counts are written once, compared with the same hour of the four
weeks before, and a sudden surge is reported once.  From batch to batch only the counts of the last 29 days are
carried, however long the feed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripworks.schema import PICKUP_SCHEMA
from tripworks.sources.tables import read_folder
from tripworks.streaming.sinks import write_batch

HOUR = 3_600
WEEK = 7 * 24 * HOUR
#: How far past an hour's end the feed must be before the hour is final.
DELAY = HOUR // 2
WEEKS = 4

COUNT_SCHEMA = T.StructType([
    T.StructField("pu_location_id", T.ShortType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("pickups", T.LongType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("pu_location_id", T.ShortType()),
    T.StructField("surge_start", T.TimestampType()),
    T.StructField("pickups", T.LongType()),
    T.StructField("usual", T.DoubleType()),
])
#: Carried from batch to batch: pickups of a zone and hour, and the feed's first hour and latest second.
_CARRIED = T.StructType([T.StructField("zone", T.ShortType()), T.StructField("hour", T.LongType()), T.StructField("pickups", T.LongType())])
_FEED = T.StructType([T.StructField("first", T.LongType()), T.StructField("latest", T.LongType())])


def first_open_hour(latest: int) -> int:
    """The first hour that is not final yet when ``latest`` is the latest pickup seen; both in seconds."""
    return (latest - DELAY) // HOUR * HOUR


def surge_starts(counts: DataFrame, first: int, since: int, until: int) -> DataFrame:
    """Surges that start in the hours from ``since`` to before ``until``: ``zone, hour, pickups, usual``.

    ``counts`` has ``zone, hour, pickups`` (hours as seconds) from 28 days
    and an hour before ``since`` on; an hour that is missing had no pickups.  No surge
    starts within 28 days of ``first``, the feed's first hour.
    """
    past = F.array(*[F.struct((F.col("hour") + k * WEEK).alias("hour"), F.when(F.lit(k == 0), F.col("pickups")).otherwise(0).alias("pickups"),
                              F.when(F.lit(k > 0), F.col("pickups")).otherwise(0).alias("before")) for k in range(WEEKS + 1)])
    hours = counts.select("zone", F.explode(past).alias("p")).where((F.col("p.hour") >= since - HOUR) & (F.col("p.hour") < until)).groupBy("zone", "p.hour").agg(
        F.sum("p.pickups").alias("pickups"), (F.sum("p.before") / WEEKS).alias("usual"))
    above = F.col("pickups") - F.col("usual")
    surge = (F.col("hour") >= first + WEEKS * WEEK) & (F.col("pickups") >= 2 * F.col("usual")) & (above >= 6 * F.greatest(F.lit(1.0), F.sqrt("usual")))
    surges = hours.where(surge).withColumn("last", F.lag("hour").over(Window.partitionBy("zone").orderBy("hour")))
    return surges.where((F.col("hour") >= since) & ~F.coalesce(F.col("last") == F.col("hour") - HOUR, F.lit(False))).drop("last")


def demand_alerts(pickups: DataFrame, folder: str, once: bool = True) -> StreamingQuery:
    """Runs the alerts on a stream of ``pickup_id, pickup_time, pu_location_id``.

    Below ``folder`` each batch writes ``counts`` (final pickups per zone and
    hour), ``late`` (pickups of hours that were final before they came), and
    ``alerts``; read them with :func:`tripworks.streaming.sinks.read_batches`.
    Rows without a time or zone don't count.  A batch that is repeated
    after a failure starts from the same carried counts and replaces its own output.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two folders take turns, so what was carried into this batch stays until the next one.
        old, new = (f"{folder}/carried/turn={(batch_id + k) % 2}" for k in (1, 0))
        feed = read_folder(spark, f"{old}/feed", _FEED).first()
        rows = batch.where("pickup_time IS NOT NULL AND pu_location_id IS NOT NULL").withColumn("second", F.unix_seconds("pickup_time"))
        rows = rows.withColumn("hour", F.col("second") - F.pmod(F.col("second"), F.lit(HOUR)))
        in_time = F.col("hour") >= first_open_hour(feed["latest"]) if feed else F.lit(True)
        write_batch(rows.where(~in_time).select(*PICKUP_SCHEMA.names), f"{folder}/late", batch_id)

        added = rows.where(in_time).groupBy(F.col("pu_location_id").alias("zone"), "hour").agg(F.count(F.lit(1)).alias("pickups"), F.max("second").alias("latest")).persist()
        first, latest = added.agg(F.min("hour"), F.max("latest")).first()
        if feed:
            first, latest = min(feed["first"], first or feed["first"]), max(feed["latest"], latest or 0)
        since, until = (first_open_hour(feed["latest"]) if feed else first or 0), (first_open_hour(latest) if latest else 0)
        counts = read_folder(spark, f"{old}/counts", _CARRIED).union(added.drop("latest")).groupBy("zone", "hour").agg(F.sum("pickups").alias("pickups"))
        final = counts.where(F.col("hour") < until)
        write_batch(final.where(F.col("hour") >= since).select(F.col("zone").alias("pu_location_id"), F.timestamp_seconds("hour").alias("hour_start"), "pickups"), f"{folder}/counts", batch_id)
        write_batch(surge_starts(final, first or 0, since, until).select(
            F.col("zone").alias("pu_location_id"), F.timestamp_seconds("hour").alias("surge_start"), "pickups", "usual"), f"{folder}/alerts", batch_id)
        counts.where(F.col("hour") >= until - WEEKS * WEEK - HOUR).write.mode("overwrite").parquet(f"{new}/counts")
        spark.createDataFrame([(first, latest)] if latest else [], _FEED).write.mode("overwrite").parquet(f"{new}/feed")
        added.unpersist()

    writer = pickups.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
