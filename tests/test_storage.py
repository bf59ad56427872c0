"""Files in and out: landing CSV, the published table, the catalog and the ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripworks.plans import ingest
from tripworks.plans.cleaning import clean_trips
from tripworks.sources.ledger import FileLedger
from tripworks.sources.published import publish_trips, read_published, register_table, scan_period
from tripworks.sources.trips import read_trip_csv
from tripworks.sources.zones import zone_lookup
from rows import trip, trips_frame, zones_frame

HEADER = ("VendorID,pickup,dropoff,passengers,distance,rate,flag,pu,do,payment,fare,extra,mta,tip,tolls,"
          "improvement,total,congestion")


def test_csv_binds_by_position(spark, tmp_path):
    # Invented file content: a 19th field, a short row and passenger counts that do not fit a byte.
    lines = [
        HEADER,
        "2,03/15/2022 02:05:00 PM,03/15/2022 02:50:30 PM,1,15.7,1,N,132,48,1,45.0,0.5,0.5,9.0,6.55,0.3,64.35,2.5,extra",
        "1,03/16/2022 02:05:00 PM,03/16/2022 02:50:30 PM,1.0,2.5,1,N,10,20",
        "1,03/17/2022 02:05:00 PM,03/17/2022 02:50:30 PM,200,2.5,1,N,10,20,2,1,234.5,0,0,0,0,0,0,0",
    ]
    path = tmp_path / "2022_taxi_data.csv"
    path.write_text("\n".join(lines) + "\n")
    rows = read_trip_csv(spark, str(path)).orderBy("tpep_pickup_datetime").collect()
    assert len(rows) == 3
    assert rows[0]["source_file"] == "2022_taxi_data.csv"
    assert rows[0]["congestion_surcharge"] == pytest.approx(2.5)
    assert rows[1]["passenger_count"] is None and rows[1]["payment_type"] is None
    assert rows[2]["passenger_count"] is None and rows[2]["vendor_id"] == 1


def _clean(spark, rows):
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    return clean_trips(trips_frame(spark, rows), zones, exact=True)


def _months(year, months):
    return [trip(source_file=f"{year}_taxi_data.csv",
                 tpep_pickup_datetime=f"{m:02d}/10/{year} 10:00:00 AM",
                 tpep_dropoff_datetime=f"{m:02d}/10/{year} 10:30:00 AM") for m in months]


def test_publish_replaces_the_whole_year(spark, tmp_path):
    root = str(tmp_path / "trips")
    publish_trips(_clean(spark, _months(2022, [1, 2, 3]) + _months(2023, [5])), root, [2022, 2023])
    before = {(r["year"], r["month"]) for r in read_published(spark, root).collect()}
    assert before == {(2022, 1), (2022, 2), (2022, 3), (2023, 5)}
    publish_trips(_clean(spark, _months(2022, [1])), root, [2022])
    after = {(r["year"], r["month"]) for r in read_published(spark, root).collect()}
    assert after == {(2022, 1), (2023, 5)}


def test_publishing_several_years_replaces_each_whole(spark, tmp_path):
    root = str(tmp_path / "trips")
    publish_trips(_clean(spark, _months(2022, [1, 2, 3]) + _months(2023, [5]) + _months(2024, [7])), root,
                  [2022, 2023, 2024])
    publish_trips(_clean(spark, _months(2022, [1]) + _months(2023, [6])), root, [2022, 2023])
    after = sorted((r["year"], r["month"]) for r in read_published(spark, root).collect())
    assert after == [(2022, 1), (2023, 6), (2024, 7)]


@pytest.mark.parametrize("stage", ["cleaning", "writing"])
def test_a_failed_load_keeps_the_old_rows(spark, tmp_path, stage):
    root = str(tmp_path / "trips")
    publish_trips(_clean(spark, _months(2022, [1, 2]) + _months(2023, [5])), root, [2022, 2023])
    new = _clean(spark, _months(2022, [1]) + _months(2023, [6]))
    setting = "spark.sql.parquet.int96RebaseModeInWrite"
    if stage == "cleaning":
        new = new.withColumn("Zone", F.when(F.col("month") == 6, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("Zone")))
    else:  # with this setting, only the Parquet writer refuses so early a time
        new = new.withColumn("tpep_pickup_datetime", F.lit("1500-01-01 00:00:00").cast("timestamp"))
        spark.conf.set(setting, "EXCEPTION")
    try:
        with pytest.raises(Exception):
            publish_trips(new, root, [2022, 2023])
    finally:
        spark.conf.unset(setting)
    assert sorted((r["year"], r["month"]) for r in read_published(spark, root).collect()) == [(2022, 1), (2022, 2), (2023, 5)]


def test_a_year_without_rows_is_emptied(spark, tmp_path):
    root = str(tmp_path / "trips")
    none = _clean(spark, [])
    publish_trips(none, root, [2022])
    assert read_published(spark, root).count() == 0
    publish_trips(_clean(spark, _months(2022, [1]) + _months(2023, [5])), root, [2022, 2023])
    publish_trips(none, root, [2022])
    assert [(r["year"], r["month"]) for r in read_published(spark, root).collect()] == [(2023, 5)]


def test_scan_period_prunes_partitions(spark, tmp_path):
    root = str(tmp_path / "trips")
    publish_trips(_clean(spark, _months(2023, [1, 2, 3, 4])), root, [2023])
    df = scan_period(spark, root, 2023, [1, 2, 3])
    scanned = {r["file"] for r in df.select(F.input_file_name().alias("file")).distinct().collect()}
    assert {f.split("month=")[1][0] for f in scanned} == {"1", "2", "3"}
    assert "month" in df._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r["month"] for r in df.collect()) == [1, 2, 3]


def test_register_table_refreshes_partitions(spark, tmp_path):
    root = str(tmp_path / "trips")
    publish_trips(_clean(spark, _months(2022, [1, 2])), root, [2022])
    t = register_table(spark, "trips_under_test", root)
    assert {r["month"] for r in t.collect()} == {1, 2}
    publish_trips(_clean(spark, _months(2022, [2])), root, [2022])
    t = register_table(spark, "trips_under_test", root)
    assert {r["month"] for r in spark.sql("SELECT month FROM trips_under_test").collect()} == {2}


def _listing(spark, names):
    rows = [(f"landing/{n}", 10, dt.datetime(2025, 1, 1)) for n in names] + [("landing/", 0, dt.datetime(2025, 1, 1))]
    return spark.createDataFrame(rows, "key string, size_bytes long, last_modified timestamp")


def _ledger(spark, tmp_path, rows):
    ledger = FileLedger(spark, str(tmp_path / "ledger"))
    ledger.seed(spark.createDataFrame(rows, "file_name string, status string, created_at timestamp, "
                                            "transformed_at timestamp"))
    return ledger


@pytest.fixture()
def staged(spark):
    raw = trips_frame(spark, _months(2022, [1, 2]) + _months(2023, [3]) + _months(2024, [4]))
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    return raw, zones


def _state(ledger):
    return {r["file_name"]: r["status"] for r in ledger.state().collect()}


NOW = dt.datetime(2026, 1, 1, 12, 0, 0)


def test_ingest_loads_one_unseen_file_once(spark, tmp_path, staged):
    raw, zones = staged
    ledger = _ledger(spark, tmp_path, [("2022_taxi_data.csv", "done", None, dt.datetime(2023, 1, 1))])
    listing = _listing(spark, ["2022_taxi_data.csv", "2023_taxi_data.csv"])
    root = str(tmp_path / "trips")

    def rows_of(name):
        return raw.where(F.col("source_file") == name)

    report = ingest.ingest_new_files(listing, rows_of, zones, ledger, root, now=NOW)
    assert report.loaded == ["2023_taxi_data.csv"]
    state = {r["file_name"]: r for r in ledger.state().collect()}
    assert state["2023_taxi_data.csv"]["status"] == "done"
    assert state["2023_taxi_data.csv"]["transformed_at"] == NOW
    assert {r["year"] for r in read_published(spark, root).collect()} == {2023}
    events = ledger.events().count()
    again = ingest.ingest_new_files(listing, rows_of, zones, ledger, root, now=NOW)
    assert again.unseen == [] and ledger.events().count() == events


def test_ingest_refuses_several_unseen_files(spark, tmp_path, staged):
    raw, zones = staged
    ledger = _ledger(spark, tmp_path, [("2021_taxi_data.csv", "done", None, None)])
    listing = _listing(spark, ["2023_taxi_data.csv", "2024_taxi_data.csv"])
    report = ingest.ingest_new_files(listing, lambda n: raw.where(F.col("source_file") == n), zones, ledger,
                                     str(tmp_path / "trips"), now=NOW)
    assert report.refused and report.loaded == []
    assert _state(ledger) == {"2021_taxi_data.csv": "done"}


def test_ingest_without_unseen_files_is_a_no_op(spark, tmp_path, staged):
    raw, zones = staged
    ledger = _ledger(spark, tmp_path, [("2023_taxi_data.csv", "new", None, None)])
    report = ingest.ingest_new_files(_listing(spark, ["2023_taxi_data.csv"]), lambda n: raw, zones, ledger,
                                     str(tmp_path / "trips"), now=NOW)
    assert report.unseen == [] and _state(ledger) == {"2023_taxi_data.csv": "new"}


def test_failed_write_stays_new_and_resume_loads_it(spark, tmp_path, staged):
    raw, zones = staged
    ledger = _ledger(spark, tmp_path, [("2022_taxi_data.csv", "done", None, None)])
    listing = _listing(spark, ["2022_taxi_data.csv", "2024_taxi_data.csv"])
    root = str(tmp_path / "trips")

    def broken(name):
        return raw.where(F.col("source_file") == name).withColumn(
            "vendor_id", F.raise_error(F.lit("simulated write failure")).cast("tinyint"))

    with pytest.raises(Exception, match="simulated write failure"):
        ingest.ingest_new_files(listing, broken, zones, ledger, root, now=NOW)
    assert _state(ledger)["2024_taxi_data.csv"] == "new"
    done = ingest.resume_stalled_files(listing, lambda n: raw.where(F.col("source_file") == n), zones, ledger,
                                       root, now=NOW)
    assert done == ["2024_taxi_data.csv"] and _state(ledger)["2024_taxi_data.csv"] == "done"
    assert {r["year"] for r in read_published(spark, root).collect()} == {2024}
    assert ingest.resume_stalled_files(listing, lambda n: raw, zones, ledger, root) == []


def test_ingest_without_a_limit_loads_every_unseen_file(spark, tmp_path, staged):
    raw, zones = staged
    ledger = _ledger(spark, tmp_path, [("2022_taxi_data.csv", "done", None, None)])
    listing = _listing(spark, ["2022_taxi_data.csv", "2023_taxi_data.csv", "2024_taxi_data.csv"])
    root = str(tmp_path / "trips")
    report = ingest.ingest_new_files(listing, lambda n: raw.where(F.col("source_file") == n), zones, ledger, root,
                                     max_files=None, now=NOW)
    assert report.loaded == ["2023_taxi_data.csv", "2024_taxi_data.csv"]
    assert {r["year"] for r in read_published(spark, root).collect()} == {2023, 2024}


def test_ingest_refuses_two_files_of_one_year(spark, tmp_path, staged):
    raw, zones = staged
    ledger = _ledger(spark, tmp_path, [("2022_taxi_data.csv", "done", None, None)])
    listing = _listing(spark, ["2023_taxi_data.csv", "2023_taxi_data_fix.csv"])
    report = ingest.ingest_new_files(listing, lambda n: raw, zones, ledger, str(tmp_path / "trips"),
                                     max_files=None, now=NOW)
    assert report.refused and report.loaded == []
    assert _state(ledger) == {"2022_taxi_data.csv": "done"}
