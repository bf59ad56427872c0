"""Column expressions shared by the cleaning job, the audits and the reports."""

from tripworks.functions.columns import (
    base_name,
    effective_fare,
    file_year,
    nan_to_null,
    parse_trip_time,
    payment_type_name,
    store_flag,
    trip_seconds,
    zone_id,
)

__all__ = [
    "base_name",
    "effective_fare",
    "file_year",
    "nan_to_null",
    "parse_trip_time",
    "payment_type_name",
    "store_flag",
    "trip_seconds",
    "zone_id",
]
