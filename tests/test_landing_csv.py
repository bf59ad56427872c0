"""From landing CSV files to clean trips: the same rows as cleaning the staged table."""

from __future__ import annotations

import pyarrow.parquet as pq

from tripworks.plans.cleaning import clean_trips
from tripworks.plans.ingest import unseen_files
from tripworks.schema import RAW_COLUMNS
from tripworks.sources.landing import landing_names, read_landing_dir
from tripworks.sources.tables import table_path, taxi_zones, trip_records
from tripworks.sources.trips import read_trip_csv


def _write_landing(small, folder):
    """Writes each staged trip file as a headed CSV named after it."""
    frame = pq.read_table(table_path(small, "trip_records")).to_pandas()
    names = sorted(frame.source_file.unique())
    for name in names:
        rows = frame[frame.source_file == name][RAW_COLUMNS]
        rows.to_csv(folder / name, index=False, float_format="%.9g")
    return names


def test_landing_csv_cleans_like_the_staged_table(spark, small, tmp_path, bag):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = _write_landing(small, landing)
    listing = read_landing_dir(spark, str(landing), glob="*.csv")
    assert sorted(r["base_name"] for r in landing_names(listing).collect()) == names
    raw_csv = read_trip_csv(spark, [str(landing / n) for n in names])
    zones = taxi_zones(spark, small)
    from_csv = clean_trips(raw_csv, zones, exact=True).collect()
    from_table = clean_trips(trip_records(spark, small), zones, exact=True).collect()
    assert bag(from_csv) == bag(from_table)


def test_unseen_files_in_a_real_landing_folder(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = _write_landing(small, landing)
    ledger = spark.createDataFrame([(names[0], "done")], "file_name string, status string")
    unseen = unseen_files(read_landing_dir(spark, str(landing)), ledger)
    assert sorted(r["file_name"] for r in unseen.collect()) == names[1:]


def test_command_line_clean(spark, small, tmp_path, bag):
    from tripworks.__main__ import main
    from tripworks.sources.published import read_published

    landing = tmp_path / "landing"
    landing.mkdir()
    names = _write_landing(small, landing)
    zones_csv = tmp_path / "taxi_zones.csv"
    pq.read_table(table_path(small, "taxi_zones")).to_pandas().to_csv(zones_csv, index=False)
    out = tmp_path / "trips"
    assert main(["clean", "--zones", str(zones_csv), "--out", str(out), "--exact",
                 *[str(landing / n) for n in names]]) == 0
    expected = clean_trips(trip_records(spark, small), taxi_zones(spark, small), exact=True)
    assert bag(read_published(spark, str(out)).collect()) == bag(expected.collect())


def test_input_file_years_come_from_the_listing(spark, small, tmp_path):
    from tripworks.sources.trips import input_file_years

    landing = tmp_path / "landing"
    landing.mkdir()
    names = _write_landing(small, landing)
    raw = read_trip_csv(spark, [str(landing / n) for n in names])
    assert input_file_years(raw) == sorted(int(n.split("_")[0]) for n in names)


def test_csv_stream_publishes_like_the_batch_job(spark, small, tmp_path, bag):
    from tripworks.sources.published import read_published
    from tripworks.streaming import jobs
    from tripworks.streaming.sources import trip_csv_stream

    staged = tmp_path / "staged"
    staged.mkdir()
    names = _write_landing(small, staged)
    landing = tmp_path / "landing"
    landing.mkdir()
    zones = taxi_zones(spark, small)
    root, ck = str(tmp_path / "trips"), str(tmp_path / "ck")
    for batch in (names[:1], names[1:]):
        for n in batch:
            (landing / n).write_bytes((staged / n).read_bytes())
        stream = trip_csv_stream(spark, str(landing), files_per_trigger=1)
        jobs.publish_trip_files(stream, zones, root, ck).awaitTermination()
    expected = clean_trips(trip_records(spark, small), zones, exact=True)
    assert bag(read_published(spark, root).collect()) == bag(expected.collect())


def test_csv_quarantine_stream_routes_each_row_once(spark, small, tmp_path, bag):
    from tripworks.plans.audits import accepted_trips, quarantined_trips
    from tripworks.schema import QUARANTINE_SCHEMA, TRIP_RECORD_SCHEMA
    from tripworks.streaming import jobs
    from tripworks.streaming.sinks import read_batches
    from tripworks.streaming.sources import trip_csv_stream

    landing = tmp_path / "landing"
    landing.mkdir()
    names = _write_landing(small, landing)
    valid, quarantine = str(tmp_path / "valid"), str(tmp_path / "q")
    jobs.route_trips(trip_csv_stream(spark, str(landing)), valid, quarantine, str(tmp_path / "ck")).awaitTermination()
    raw = read_trip_csv(spark, [str(landing / n) for n in names])
    assert bag(read_batches(spark, quarantine, QUARANTINE_SCHEMA).collect()) == bag(quarantined_trips(raw).collect())
    assert bag(read_batches(spark, valid, TRIP_RECORD_SCHEMA).collect()) == bag(accepted_trips(raw).collect())
