"""Schemas and fixed values of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 positional columns of a yearly trip file, in file order.
RAW_TRIP_FIELDS = [
    T.StructField("vendor_id", T.ByteType(), True),
    T.StructField("tpep_pickup_datetime", T.StringType(), True),
    T.StructField("tpep_dropoff_datetime", T.StringType(), True),
    T.StructField("passenger_count", T.ByteType(), True),
    T.StructField("trip_distance", T.FloatType(), True),
    T.StructField("rate_code_id", T.ByteType(), True),
    T.StructField("store_and_fwd_flag", T.StringType(), True),
    T.StructField("pu_location_id", T.ShortType(), True),
    T.StructField("do_location_id", T.ShortType(), True),
    T.StructField("payment_type", T.ByteType(), True),
    T.StructField("fare_amount", T.FloatType(), True),
    T.StructField("extra", T.FloatType(), True),
    T.StructField("mta_tax", T.FloatType(), True),
    T.StructField("tip_amount", T.FloatType(), True),
    T.StructField("tolls_amount", T.FloatType(), True),
    T.StructField("improvement_surcharge", T.FloatType(), True),
    T.StructField("total_amount", T.FloatType(), True),
    T.StructField("congestion_surcharge", T.FloatType(), True),
]
RAW_TRIP_SCHEMA = T.StructType(RAW_TRIP_FIELDS)
RAW_COLUMNS = [f.name for f in RAW_TRIP_FIELDS]

# Raw rows as staged in one table: the landing file's base name, then the 18 columns.
TRIP_RECORD_SCHEMA = T.StructType([T.StructField("source_file", T.StringType(), True), *RAW_TRIP_FIELDS])
TRIP_RECORD_COLUMNS = [f.name for f in TRIP_RECORD_SCHEMA.fields]

# Quarantined raw rows: the staged row unchanged plus the first check it fails.
QUARANTINE_SCHEMA = T.StructType([*TRIP_RECORD_SCHEMA.fields, T.StructField("reason", T.StringType(), True)])

# Money columns in file order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Components of the effective fare, summed in this order (tips and tolls excluded).
EFFECTIVE_FARE_PARTS = ["fare_amount", "extra", "mta_tax", "improvement_surcharge", "congestion_surcharge"]

# Columns that get per-year 0.5th/99.5th percentile bounds; only the first two are filtered on.
BOUNDED_COLUMNS = [
    "trip_distance", "total_amount", "fare_amount", "tip_amount",
    "extra", "tolls_amount", "improvement_surcharge",
]

# Payment type codes and their labels; any other code has no label.
PAYMENT_TYPE_NAMES = {
    0: "Unknown",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Voided Trip",
}

ZONE_COLUMNS = ["Borough", "Zone", "service_zone"]

# Published clean trips: the join key first, the other raw columns in file order,
# then labels, zone columns and the two partition columns.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("pu_location_id", T.ShortType(), True),
        T.StructField("vendor_id", T.ByteType(), True),
        T.StructField("tpep_pickup_datetime", T.TimestampType(), True),
        T.StructField("tpep_dropoff_datetime", T.TimestampType(), True),
        T.StructField("passenger_count", T.ByteType(), True),
        T.StructField("trip_distance", T.FloatType(), True),
        T.StructField("rate_code_id", T.ByteType(), True),
        T.StructField("store_and_fwd_flag", T.BooleanType(), True),
        T.StructField("do_location_id", T.ShortType(), True),
        T.StructField("payment_type", T.ByteType(), True),
        T.StructField("fare_amount", T.FloatType(), True),
        T.StructField("extra", T.FloatType(), True),
        T.StructField("mta_tax", T.FloatType(), True),
        T.StructField("tip_amount", T.FloatType(), True),
        T.StructField("tolls_amount", T.FloatType(), True),
        T.StructField("improvement_surcharge", T.FloatType(), True),
        T.StructField("total_amount", T.FloatType(), True),
        T.StructField("congestion_surcharge", T.FloatType(), True),
        T.StructField("payment_type_name", T.StringType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# File-tracking ledger: one event row per registration or completion.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("transformed_at", T.TimestampType(), True),
    ]
)

# One row per pickup of the live feed.
PICKUP_SCHEMA = T.StructType(
    [
        T.StructField("pickup_id", T.LongType(), True),
        T.StructField("pickup_time", T.TimestampType(), True),
        T.StructField("pu_location_id", T.ShortType(), True),
    ]
)
