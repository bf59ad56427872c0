"""Streaming jobs: files arriving over several runs give the batch result exactly once."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from tripworks.plans.cleaning import clean_trips
from tripworks.plans.audits import accepted_trips, quarantined_trips
from tripworks.sources.published import read_published
from tripworks.sources.tables import table_path, taxi_zones, trip_records
from tripworks.sources.zones import zone_lookup
from tripworks.streaming import jobs
from tripworks.streaming.sinks import latest_per_key, read_batches
from tripworks.streaming.sources import trip_record_stream
from tripworks.runs import streams
from tripworks.runs.streams import ZONE_HOURLY_SCHEMA
from tripworks.schema import QUARANTINE_SCHEMA, TRIP_RECORD_SCHEMA
from rows import trip, trips_frame, zones_frame


def _land(small, landing, names):
    """Copies the rows of some trip files into the landing folder, one Parquet file each."""
    table = pq.read_table(table_path(small, "trip_records"))
    for name in names:
        pq.write_table(table.filter(pc.equal(table["source_file"], name)), f"{landing}/{name}.parquet")


def _files(spark, small):
    return sorted(r["source_file"] for r in trip_records(spark, small).select("source_file").distinct().collect())


def test_published_stream_equals_batch_after_restarts(spark, small, tmp_path, bag):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = _files(spark, small)
    zones = taxi_zones(spark, small)
    root, ck = str(tmp_path / "trips"), str(tmp_path / "ck")
    for batch in (names[:2], names[2:], []):
        _land(small, landing, batch)
        stream = trip_record_stream(spark, str(landing), files_per_trigger=1)
        jobs.publish_trip_files(stream, zones, root, ck).awaitTermination()
    expected = clean_trips(trip_records(spark, small), zones, exact=True)
    assert bag(read_published(spark, root).collect()) == bag(expected.collect())


def test_trip_files_arriving_in_parts_are_cleaned_as_a_whole(spark, small, tmp_path, bag):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(table_path(small, "trip_records"))
    zones = taxi_zones(spark, small)
    root, ck = str(tmp_path / "trips"), str(tmp_path / "ck")
    for part in range(3):  # every part holds rows of all years; the stream restarts between them
        pq.write_table(table.take(pa.array(range(part, len(table), 3))), f"{landing}/{part}.parquet")
        jobs.publish_trip_files(trip_record_stream(spark, str(landing)), zones, root, ck).awaitTermination()
    expected = clean_trips(trip_records(spark, small), zones, exact=True)
    assert bag(read_published(spark, root).collect()) == bag(expected.collect())


def test_arriving_rows_are_written_without_a_sort(spark, small, tmp_path):
    ck = str(tmp_path / "ck")
    jobs.publish_trip_files(trip_record_stream(spark, table_path(small, "trip_record[s]")), taxi_zones(spark, small), str(tmp_path / "trips"), ck).awaitTermination()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [plan for plan in plans if f"Arguments: file:{ck}/arrived/" in plan]
    assert len(writes) == 1 and "Sort" not in writes[0]
    # The kept rows are only read to be cleaned, not to find the names of their files.
    reads = [plan for plan in plans if f"[file:{ck}/arrived" in plan]
    assert reads and all("tpep_pickup_datetime" in plan for plan in reads)


@pytest.mark.parametrize("name", [None, "", "notes.csv"])
def test_arriving_rows_without_a_year_stop_the_stream(spark, tmp_path, name):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "trips")
    trips_frame(spark, [trip(), trip(source_file=name)]).write.parquet(landing)
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    with pytest.raises(StreamingQueryException, match="no year prefix"):
        jobs.publish_trip_files(trip_record_stream(spark, landing), zones, root, str(tmp_path / "ck")).awaitTermination()
    assert read_published(spark, root).count() == 0


def test_arriving_trip_files_may_have_any_name(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "trips")
    names = ["2022_a b%20c:d=e.csv", "2021_é+#?.csv", "2020_%25.csv"]
    rows = [trip(source_file=name, tpep_pickup_datetime=f"03/15/{name[:4]} 02:05:00 PM", tpep_dropoff_datetime=f"03/15/{name[:4]} 02:50:30 PM") for name in names]
    trips_frame(spark, rows).write.parquet(landing)
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    jobs.publish_trip_files(trip_record_stream(spark, landing), zones, root, str(tmp_path / "ck")).awaitTermination()
    assert sorted(r.year for r in read_published(spark, root).collect()) == [2020, 2021, 2022]


def test_an_arriving_file_without_rows_changes_nothing(spark, tmp_path):
    landing, root, ck = str(tmp_path / "landing"), str(tmp_path / "trips"), str(tmp_path / "ck")
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    for rows, published in (([], 0), ([trip()] * 3, 3), ([], 3)):
        trips_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.publish_trip_files(trip_record_stream(spark, landing), zones, root, ck).awaitTermination()
        assert read_published(spark, root).count() == published


def test_a_later_file_of_a_year_replaces_the_earlier_one(spark, small, tmp_path, bag):
    landing = tmp_path / "landing"
    landing.mkdir()
    name = _files(spark, small)[0]
    year = name.split("_")[0]
    _land(small, landing, [name])
    table = pq.read_table(f"{landing}/{name}.parquet")
    # A made-up correction of the file with two thirds of its rows.
    second = table.slice(0, 2 * len(table) // 3)
    second = second.set_column(0, "source_file", pa.array([f"{year}_zz.csv"] * len(second)))
    pq.write_table(second, f"{landing}/second.parquet")
    zones = taxi_zones(spark, small)
    root = str(tmp_path / "trips")
    jobs.publish_trip_files(trip_record_stream(spark, str(landing)), zones, root, str(tmp_path / "ck")).awaitTermination()
    expected = clean_trips(spark.read.parquet(f"{landing}/second.parquet"), zones, exact=True)
    assert bag(read_published(spark, root).collect()) == bag(expected.collect())


def test_streams_read_a_table_in_several_files(spark, small, tmp_path, bag):
    (tmp_path / "trip_records.parquet").mkdir()
    table = pq.read_table(table_path(small, "trip_records"))
    for part in range(2):
        pq.write_table(table.take(pa.array(range(part, len(table), 2))), tmp_path / "trip_records.parquet" / f"{part}.parquet")
    shutil.copy(table_path(small, "taxi_zones"), tmp_path / "taxi_zones.parquet")
    for job in (streams.stream_daily_revenue, streams.stream_zone_hourly_pickups, streams.stream_trip_quarantine, streams.stream_ingest_trip_files):
        assert bag(job(spark, str(tmp_path)).collect()) == bag(job(spark, small).collect()), job.__name__


def test_sinks_without_data_are_empty(spark, tmp_path):
    path = str(tmp_path / "nothing")
    assert read_batches(spark, path, QUARANTINE_SCHEMA).count() == 0
    assert latest_per_key(spark, path, ZONE_HOURLY_SCHEMA, ["pu_location_id", "window_start"]).count() == 0
    assert read_published(spark, path).count() == 0


def test_quarantine_stream_routes_each_row_once(spark, small, tmp_path, bag):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = _files(spark, small)
    valid, quarantine, ck = str(tmp_path / "valid"), str(tmp_path / "q"), str(tmp_path / "ck")
    for batch in (names[:1], names[1:], []):
        _land(small, landing, batch)
        jobs.route_trips(trip_record_stream(spark, str(landing)), valid, quarantine, ck).awaitTermination()
    raw = trip_records(spark, small)
    got_q = read_batches(spark, quarantine, QUARANTINE_SCHEMA)
    got_v = read_batches(spark, valid, TRIP_RECORD_SCHEMA)
    assert bag(got_q.collect()) == bag(quarantined_trips(raw).collect())
    assert bag(got_v.collect()) == bag(accepted_trips(raw).collect())
    assert got_q.count() + got_v.count() == raw.count()


def test_zone_hour_counts_survive_restarts(spark, small, tmp_path, bag):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = _files(spark, small)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for batch in (names[:3], names[3:]):
        _land(small, landing, batch)
        stream = trip_record_stream(spark, str(landing), files_per_trigger=1)
        jobs.run_to_batch_log(jobs.zone_hourly_pickups(stream), sink, ck).awaitTermination()
    got = latest_per_key(spark, sink, ZONE_HOURLY_SCHEMA, ["pu_location_id", "window_start"])
    from tripworks.operators.validation import valid_trips

    expected = valid_trips(trip_records(spark, small)).groupBy(
        "pu_location_id", F.date_trunc("hour", "tpep_pickup_datetime").alias("window_start")).count()
    assert bag(got.collect()) == bag(expected.collect())


def test_daily_revenue_survives_restarts(spark, small, tmp_path, bag):
    from tripworks.operators.validation import valid_trips
    from tripworks.runs.streams import DAILY_REVENUE_SCHEMA

    landing = tmp_path / "landing"
    landing.mkdir()
    names = _files(spark, small)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for batch in (names[:2], names[2:], []):
        _land(small, landing, batch)
        stream = trip_record_stream(spark, str(landing), files_per_trigger=1)
        jobs.run_to_batch_log(jobs.daily_revenue(stream), sink, ck).awaitTermination()
    got = latest_per_key(spark, sink, DAILY_REVENUE_SCHEMA, ["pickup_date"])
    expected = valid_trips(trip_records(spark, small)).groupBy(
        F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("double")).alias("gross"))
    assert bag(got.collect()) == bag(expected.collect())


def test_quarantine_stream_keeps_no_copy_of_a_batch(spark, small, tmp_path, monkeypatch):
    kept = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    stream = trip_record_stream(spark, table_path(small, "trip_record[s]"))
    jobs.route_trips(stream, str(tmp_path / "valid"), str(tmp_path / "q"), str(tmp_path / "ck")).awaitTermination()
    assert not kept
