"""Streaming jobs: running aggregates, validation routing and per-file publishing."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.operators.validation import reject_reason, valid_trips, with_source_year
from tripworks.plans.cleaning import clean_trips
from tripworks.schema import TRIP_RECORD_COLUMNS, TRIP_RECORD_SCHEMA
from tripworks.sources.published import publish_trips
from tripworks.sources.tables import read_folder
from tripworks.streaming.sinks import batch_log_writer, write_batch

# Files that a task of the publishing stream keeps open at once; rows of further ones are sorted before they are written.
OPEN_FILES = 16


def daily_revenue(stream: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid trips and gross charge per pickup date, as a running aggregate.

    Validity needs no whole-year statistic, so it is applied row by row; the
    state holds one row per pickup date.
    """
    valid = valid_trips(stream, config)
    return valid.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("double")).alias("gross"))


def zone_hourly_pickups(stream: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid pickups per zone and wall-clock hour, as a running aggregate.

    No watermark: a late row still updates its hour, at the price of keeping
    one state row per zone and hour.
    """
    valid = valid_trips(stream, config)
    return valid.groupBy("pu_location_id", F.date_trunc("hour", "tpep_pickup_datetime").alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips"))


def run_to_batch_log(aggregate: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Runs a streaming aggregate in update mode, logging each batch's changed rows."""
    writer = (aggregate.writeStream.outputMode("update").foreachBatch(batch_log_writer(sink))
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def route_trips(stream: DataFrame, valid_sink: str, quarantine_sink: str, checkpoint: str,
                once: bool = True, config: CleaningConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Sends each arriving raw row to the valid sink or, with its reason, to the quarantine sink."""

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = with_source_year(batch).withColumn("reason", reject_reason(config)).select(
            *TRIP_RECORD_COLUMNS, "reason")
        # Each write reads the batch again: that takes less than keeping a copy of it in memory.
        write_batch(flagged.where(F.col("reason").isNull()).drop("reason"), valid_sink, batch_id)
        write_batch(flagged.where(F.col("reason").isNotNull()), quarantine_sink, batch_id)

    writer = stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_trip_files(stream: DataFrame, zones: DataFrame, root: str, checkpoint: str,
                       exact: bool = True, once: bool = True,
                       config: CleaningConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Cleans each arriving trip file whole and replaces its year in the published table.

    The rows of one trip file (``source_file``) may arrive in several parts and
    batches.  Raw rows are therefore kept beside the checkpoint, and every file
    that a batch adds to is cleaned anew from all its rows so far.  Of several
    files that declare one year, the last to arrive replaces the others; within
    a batch that is the last by name.  A replayed batch writes the same rows again.
    """
    arrived = f"{checkpoint}/arrived"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Open files let a task write rows as they come.  It would otherwise sort all of them in memory first.
        # The setting stays within the stream, whose batches have a session of their own.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
        write_batch(batch, arrived, batch_id, "source_file")
        rows = read_folder(batch.sparkSession, arrived, StructType([*TRIP_RECORD_SCHEMA.fields]).add("batch_id", "long"))
        # The batch's folders name its trip files, so no row is read for that.  Spark escapes a name once as a folder and once in the path.
        parts = read_folder(batch.sparkSession, f"{arrived}/batch_id={batch_id}", TRIP_RECORD_SCHEMA).inputFiles()
        folders = {found[1] for part in parts if (found := re.search(r"/source_file=([^/]*)/[^/]*$", part))}
        names = F.lit([unquote(unquote(folder)) for folder in sorted(folders)]).cast("array<string>")
        added = with_source_year(batch.sparkSession.range(1, numPartitions=1).select(F.explode(names).alias("source_file")))
        latest = {r["year"]: r["source_file"] for r in sorted(added.collect())}  # one row per trip file
        if latest:
            whole = rows.select(*TRIP_RECORD_COLUMNS).where(F.col("source_file").isin(list(latest.values())))
            publish_trips(clean_trips(whole, zones, exact, config), root, latest)

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
