"""Syncs and checked loads: failures stay apart and published years survive.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, STRICT_CONFIG
from tripworks.operators import outliers
from tripworks.operators.validation import valid_trips, with_source_year
from tripworks.plans import cleaning, guarded
from tripworks.plans.guarded import checked_publish, read_load_log
from tripworks.plans.ingest import sync_landing_area
from tripworks.schema import LEDGER_SCHEMA
from tripworks.sources.ledger import FileLedger
from tripworks.sources.published import read_published
from tripworks.sources.tables import trip_records
from tripworks.sources.zones import zone_lookup
from rows import trip, trips_frame, zones_frame


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def year_rows(name, n):
    year = name[:4]
    return [trip(source_file=name, tpep_pickup_datetime=f"03/15/{year} 02:05:00 PM", tpep_dropoff_datetime=f"03/15/{year} 02:50:30 PM")] * n


def years(spark, root):
    return {r["year"]: r["count"] for r in read_published(spark, root).groupBy("year").count().collect()}


def test_sync_loads_what_changed_and_repeats_only_failures(spark, tmp_path):
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    names = {"2021_a.csv": 9, "2022_a.csv": 3, "2022_b.csv": 4, "2023_a.csv": 5, "2024_a.csv": 9, "notes.csv": 6, "2020_a.csv": 2}
    listing = spark.createDataFrame([(f"in/{name}", 1, day(n)) for name, n in names.items()] + [("in/", 0, day(1))], "key string, size_bytes long, last_modified timestamp")
    ledger = FileLedger(spark, f"{tmp_path}/ledger")
    ledger.seed(spark.createDataFrame([("2021_a.csv", "done", None, day(5)), ("2023_a.csv", "new", None, None), ("2024_a.csv", "done", None, day(4)), ("2020_a.csv", "done", None, day(3)),
                                       ("2019_a.csv", "done", None, None)], LEDGER_SCHEMA))
    stored = {"2022_a.csv": 3, "2022_b.csv": 2, "2023_a.csv": 1, "2024_a.csv": 4, "notes.csv": 1}
    rows_of = lambda name: trips_frame(spark, year_rows(name, stored.get(name, 0)))
    root = f"{tmp_path}/trips"
    report = sync_landing_area(listing, rows_of, zones, ledger, root, now=day(20))
    assert report.actions == {"2021_a.csv": "changed", "2022_a.csv": "new", "2022_b.csv": "new", "2023_a.csv": "stalled", "2024_a.csv": "changed", "notes.csv": "new", "2020_a.csv": "kept", "2019_a.csv": "absent"}
    # Of two files of a year the later upload stays; one changed file is empty and one name has no year.
    assert report.trips == {"2022_a.csv": 3, "2022_b.csv": 2, "2023_a.csv": 1, "2024_a.csv": 4} and set(report.failed) == {"2021_a.csv", "notes.csv"}
    assert years(spark, root) == {2022: 2, 2023: 1, 2024: 4}
    status = {r["file_name"]: r["status"] for r in ledger.state().collect()}
    assert {name for name, s in status.items() if s == "new"} == {"2021_a.csv", "notes.csv"}

    stored["2021_a.csv"] = 7
    again = sync_landing_area(listing, rows_of, zones, ledger, root, now=day(21))
    assert again.trips == {"2021_a.csv": 7} and set(again.failed) == {"notes.csv"}
    assert {name for name, action in again.actions.items() if action == "stalled"} == {"2021_a.csv", "notes.csv"}
    assert years(spark, root) == {2021: 7, 2022: 2, 2023: 1, 2024: 4}


def test_refused_load_leaves_the_year(spark, tmp_path):
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    root, log = f"{tmp_path}/trips", f"{tmp_path}/log"
    raw = trips_frame(spark, year_rows("2022_a.csv", 10) + year_rows("2023_a.csv", 10) + [trip(source_file="2021_a.csv")])
    checked_publish(raw, zones, root, log)
    assert years(spark, root) == {2022: 10, 2023: 10}
    # A fifth of one year loses its passengers, a tenth of the other.
    lost = lambda name, n: [row[:4] + (None,) + row[5:] for row in year_rows(name, n)]
    checked_publish(trips_frame(spark, year_rows("2022_a.csv", 8) + lost("2022_a.csv", 2) + year_rows("2023_a.csv", 9) + lost("2023_a.csv", 1)), zones, root, log)
    assert years(spark, root) == {2022: 10, 2023: 9}
    # The next load is compared with the last accepted one.
    checked_publish(trips_frame(spark, year_rows("2023_a.csv", 8) + lost("2023_a.csv", 2)), zones, root, log)
    found = read_load_log(spark, log).orderBy("year", "attempt").collect()
    assert [(r.year, r.attempt, r.kept_pct, r.accepted, r.published) for r in found] == [
        (2021, 1, 0.0, False, 0), (2022, 1, 100.0, True, 10), (2022, 2, 80.0, False, 10), (2023, 1, 100.0, True, 10), (2023, 2, 90.0, True, 9), (2023, 3, 80.0, True, 8)]
    assert [r.reason is None for r in found] == [r.accepted for r in found]
    checked_publish(raw.where(F.lit(False)), zones, root, log)
    assert read_load_log(spark, log).count() == 6


def test_a_load_computes_its_bounds_once(spark, tmp_path, monkeypatch):
    found = []
    for module in (cleaning, guarded):
        monkeypatch.setattr(module, "trim_bounds", lambda *rows: found.append(1) or outliers.trim_bounds(*rows), raising=False)
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    checked_publish(trips_frame(spark, year_rows("2022_a.csv", 3)), zones, f"{tmp_path}/trips", f"{tmp_path}/log")
    assert years(spark, f"{tmp_path}/trips") == {2022: 3}
    assert len(found) == 1


def test_kept_rows_are_counted_in_one_read_of_the_load(spark, small, odd):
    for folder in (small, odd):
        raw = trip_records(spark, folder)
        for config in (DEFAULT_CONFIG, STRICT_CONFIG):
            bounds = outliers.trim_bounds(valid_trips(raw, config), True, config).localCheckpoint()
            counts = cleaning.count_trimmed_trips(raw, bounds, config)
            assert counts._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
            rows = dict(with_source_year(raw).groupBy("year").count().collect())
            kept = dict(cleaning.trimmed_trips(raw, True, config, bounds).groupBy("year").count().collect())
            assert {r.year: (r.raw_rows, r.kept) for r in counts.collect()} == {year: (n, kept.get(year, 0)) for year, n in rows.items()}


def test_a_load_reads_back_only_its_own_years(spark, tmp_path):
    zones = zone_lookup(zones_frame(spark, [("132", "Port", "Airport", "Airports")]))
    root, log = f"{tmp_path}/trips", f"{tmp_path}/log"
    checked_publish(trips_frame(spark, year_rows("2022_a.csv", 3) + year_rows("2023_a.csv", 4)), zones, root, log)
    # Rows of another year that cannot be read do not matter to the next load.
    folder = next((tmp_path / "trips" / "year=2022").iterdir())
    for part in folder.glob("part-*"):
        part.write_bytes(b"not a Parquet file")
    checked_publish(trips_frame(spark, year_rows("2023_a.csv", 5)), zones, root, log)
    assert [r.published for r in read_load_log(spark, log).where("year = 2023").orderBy("attempt").collect()] == [4, 5]
