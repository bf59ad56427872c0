"""Fleet planning: how many trips run at once, and how soon the next pickup follows a drop-off.

Both jobs first count events per second, so repeated times shrink, and then work on slices of time
(an hour, or a zone's day).  Only one row per slice carries over to the next, so neither a long
history nor a busy zone ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.operators.validation import DROPOFF, PICKUP

HOUR = 3_600
DAY = 86_400


def _slice(second: str, length: int) -> Column:
    """Start of the slice of time that holds a second."""
    return F.col(second) - F.pmod(F.col(second), F.lit(length))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Trips, peak and average number under way in each clock hour that has any.

    A trip is under way from its pickup up to, but not including, its
    drop-off.  Every pickup adds one and every drop-off takes one away; the
    running sum starts anew in each hour and the sums of the hours before it
    are added afterwards.  Hours without an event inside a long trip are
    filled in from the number carried into them.
    """
    events = trips.select(F.explode(F.array(
        F.struct(F.unix_seconds(PICKUP).alias("second"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(F.unix_seconds(DROPOFF).alias("second"), F.lit(0).alias("begins"), F.lit(1).alias("ends")),
    )).alias("e")).select("e.*")
    moments = events.groupBy("second").agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends"))
    moments = moments.withColumns({"hour": _slice("second", HOUR), "change": F.col("begins") - F.col("ends")})
    inside = Window.partitionBy("hour").orderBy("second")
    at_start = F.col("second") == F.col("hour")
    hours = moments.withColumn("running", F.sum("change").over(inside)).groupBy("hour").agg(
        F.sum("begins").alias("begins"),
        F.sum("change").alias("change"),
        F.max("running").alias("highest"),
        F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("second"))).alias("seconds"),
        F.coalesce(F.sum(F.when(at_start, F.col("ends"))), F.lit(0)).alias("ended_at_start"),
        F.max(at_start).alias("changed_at_start"),
    )
    # One row per hour with an event: few enough to order in one task, however many trips there are.
    order = Window.orderBy("hour")
    carried = hours.withColumns({
        "open": F.sum("change").over(order) - F.col("change"),
        "next": F.lead("hour").over(order),
    })
    busy = carried.select(
        "hour",
        (F.col("open") - F.col("ended_at_start") + F.col("begins")).alias("trips"),
        # Without an event at its first second, the hour also sees the number carried into it.
        (F.col("open") + F.greatest("highest", F.when(~F.col("changed_at_start"), F.lit(0)))).alias("peak"),
        ((F.col("open") * HOUR + F.col("seconds")) / HOUR).alias("avg_trips"),
    )
    left = (F.col("open") + F.col("change")).alias("trips")
    quiet = carried.where((F.col("next") > F.col("hour") + HOUR) & (left > 0)).select(
        F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR).cast("long"))).alias("hour"), left)
    quiet = quiet.select("hour", "trips", F.col("trips").alias("peak"), F.col("trips").cast("double").alias("avg_trips"))
    return busy.where("trips > 0").union(quiet).select(
        F.timestamp_seconds("hour").alias("hour_start"), "trips", "peak", "avg_trips")


def next_pickup_wait(trips: DataFrame) -> DataFrame:
    """Per drop-off zone and clock hour: how long until the next pickup in that zone.

    An as-of join without a join: pickups and drop-offs of a zone are merged
    by second, and each drop-off looks ahead to the first pickup of its
    day.  Where the day has none left, the first pickup of the zone's next
    day with one counts, from a table with one row per zone and day.
    """
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("pu_location_id").alias("zone"), F.unix_seconds(PICKUP).alias("second"), F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("do_location_id").alias("zone"), F.unix_seconds(DROPOFF).alias("second"), F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")),
    )).alias("e")).select("e.*").where("zone IS NOT NULL")
    moments = ends.groupBy("zone", "second").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    moments = moments.withColumns({"day": _slice("second", DAY), "pickup": F.when(F.col("pickups") > 0, F.col("second"))})
    ahead = Window.partitionBy("zone", "day").orderBy(F.desc("second"))
    later_days = Window.partitionBy("zone").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = moments.groupBy("zone", "day").agg(F.min("pickup").alias("first"))
    days = days.select("zone", "day", F.min("first").over(later_days).alias("next_day"))
    waiting = moments.withColumn("same_day", F.min("pickup").over(ahead)).where("dropoffs > 0").join(days, ["zone", "day"])
    wait = F.coalesce("same_day", "next_day") - F.col("second")
    keys = ["zone", "hour"]
    # Equal waits are counted together; the median is then found among the distinct ones.
    counted = waiting.select("zone", F.hour(F.timestamp_seconds("second")).alias("hour"), wait.alias("wait"), "dropoffs").groupBy(
        *keys, "wait").agg(F.sum("dropoffs").alias("n"))
    known = F.when(F.col("wait").isNotNull(), F.col("n"))
    ranked = counted.withColumns({
        "upto": F.sum(known).over(Window.partitionBy(*keys).orderBy("wait")),
        "followed": F.sum(known).over(Window.partitionBy(*keys)),
    })
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("dropoffs"),
        F.coalesce(F.max("followed"), F.lit(0)).alias("followed"),
        (F.sum(F.col("wait") * F.col("n")) / F.max("followed")).alias("avg_wait"),
        F.min(F.when(2 * F.col("upto") >= F.col("followed"), F.col("wait"))).alias("median_wait"),
    ).withColumnRenamed("zone", "do_location_id")
