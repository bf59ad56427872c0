"""Built-in Spark expressions for every scalar rule of the trip data.

All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.schema import EFFECTIVE_FARE_PARTS, PAYMENT_TYPE_NAMES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_year(source_file: str | Column = "source_file", strict: bool = True) -> Column:
    """Integer before the first '_' of a file's base name.

    With ``strict`` a name without such a prefix fails the job, because rows of
    an unknown year cannot be placed; otherwise it gives NULL.
    """
    name = _col(source_file)
    text = F.substring_index(name, "_", 1)
    year = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))
    if not strict:
        return year
    return F.when(year.isNotNull(), year).otherwise(
        F.raise_error(F.concat(F.lit("trip file name has no year prefix: "), F.coalesce(name, F.lit("NULL"))))
    ).cast("int")


def parse_trip_time(text: str | Column, config: CleaningConfig = DEFAULT_CONFIG) -> Column:
    """Timestamp of a trip time, or NULL unless the whole text is in the fixed form."""
    t = _col(text)
    return F.when(t.rlike(config.time_regex), F.try_to_timestamp(t, F.lit(config.time_pattern)))


def trip_seconds(pickup: str | Column = "tpep_pickup_datetime",
                 dropoff: str | Column = "tpep_dropoff_datetime") -> Column:
    """Whole seconds from pickup to drop-off by the clock on the wall, whatever the session's time zone."""
    clock = [F.unix_seconds(F.from_utc_timestamp(_col(time), F.current_timezone())) for time in (pickup, dropoff)]
    return clock[1] - clock[0]


def nan_to_null(c: str | Column) -> Column:
    """The value as double, NaN turned into NULL so percentiles skip it."""
    v = _col(c).cast("double")
    return F.when(~F.isnan(v), v)


def effective_fare() -> Column:
    """Fare plus extras, MTA tax, improvement and congestion surcharges, NULL as 0.

    Each float is widened to double before the left-to-right sum; tips and tolls
    are excluded.
    """
    total = None
    for name in EFFECTIVE_FARE_PARTS:
        part = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        total = part if total is None else total + part
    return total


def payment_type_name(code: str | Column = "payment_type") -> Column:
    """Label of a payment code; NULL for a code without a label."""
    pairs = []
    for key, label in PAYMENT_TYPE_NAMES.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("int"))


def store_flag(flag: str | Column = "store_and_fwd_flag") -> Column:
    """True only for the exact text 'Y'; 'y', ' N' and NULL are false."""
    return _col(flag).eqNullSafe(F.lit("Y"))


def zone_id(text: str | Column = "LocationID") -> Column:
    """A zone id text read as a whole number, blanks ignored; NULL when it is not one."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("smallint"))


def base_name(key: str | Column = "key") -> Column:
    """Part of an object key after its last '/', surrounding blanks removed."""
    return F.trim(F.substring_index(_col(key), "/", -1))


def declared_year(name: str) -> int:
    """The year a file name declares, by the same rule as :func:`file_year`; no year is an error."""
    text = name.split("_", 1)[0]
    if not re.fullmatch(r"[+-]?\d+", text):
        raise ValueError(f"trip file name has no year prefix: {name}")
    return int(text)


def declared_years(names: Iterable[str]) -> list[int]:
    return sorted({declared_year(n) for n in names})
