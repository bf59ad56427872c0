"""Builders of small raw trip rows for tests; every value is made up for the tests."""

from __future__ import annotations

from tripworks.schema import TRIP_RECORD_COLUMNS, TRIP_RECORD_SCHEMA

# A plausible trip of 2022 (invented); tests change single fields of it.
BASE = {
    "source_file": "2022_taxi_data.csv",
    "vendor_id": 2,
    "tpep_pickup_datetime": "03/15/2022 02:05:00 PM",
    "tpep_dropoff_datetime": "03/15/2022 02:50:30 PM",
    "passenger_count": 1,
    "trip_distance": 15.7,
    "rate_code_id": 1,
    "store_and_fwd_flag": "N",
    "pu_location_id": 132,
    "do_location_id": 48,
    "payment_type": 1,
    "fare_amount": 45.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 9.0,
    "tolls_amount": 6.55,
    "improvement_surcharge": 0.3,
    "total_amount": 64.35,
    "congestion_surcharge": 2.5,
}


def trip(**changes) -> tuple:
    row = {**BASE, **changes}
    return tuple(row[c] for c in TRIP_RECORD_COLUMNS)


def trips_frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_RECORD_SCHEMA)


def zones_frame(spark, rows):
    """Lookup rows (LocationID, Borough, Zone, service_zone), all text."""
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")
