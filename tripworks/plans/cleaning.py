"""The cleaning job: parse, validate, trim outliers per file year, label, add zones.

One lazy plan covers any number of yearly files.  Spark reads the input twice:
once for the per-year percentiles (partial aggregates per task, then one small
group per year) and once for the rows themselves, which meet the broadcast
bounds and the broadcast zone lookup without a shuffle of the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.operators.enrich import (
    ends_elsewhere,
    filter_positive_fare,
    filter_same_zone,
    has_positive_fare,
    join_pickup_zone,
    normalize_store_flag,
    select_clean_columns,
    with_payment_name,
)
from tripworks.operators.outliers import filter_outliers, inside_bounds, trim_bounds
from tripworks.operators.validation import has_valid_measures, in_file_year, prepare_trips, valid_trips


def trimmed_trips(
    raw: DataFrame, exact: bool = False, config: CleaningConfig = DEFAULT_CONFIG, bounds: DataFrame | None = None
) -> DataFrame:
    """Valid rows inside their year's bounds, before labels and the zone lookup.

    ``bounds`` are the rows' :func:`trim_bounds`, if they are known already.
    """
    valid = valid_trips(raw, config)
    kept = filter_outliers(valid, trim_bounds(valid, exact, config) if bounds is None else bounds)
    if config.drop_same_zone:
        kept = filter_same_zone(kept)
    if config.require_positive_fare:
        kept = filter_positive_fare(kept)
    return kept


def count_trimmed_trips(raw: DataFrame, bounds: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """``year, raw_rows, kept`` of each file year: all its rows and those of :func:`trimmed_trips`, from one read."""
    keep = in_file_year() & has_valid_measures() & inside_bounds()
    if config.drop_same_zone:
        keep &= ends_elsewhere()
    if config.require_positive_fare:
        keep &= has_positive_fare()
    rows = prepare_trips(raw, config).join(F.broadcast(bounds), "year", "left")  # one row per file year
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(keep, 1)).alias("kept"))


def clean_trips(
    raw: DataFrame, zones: DataFrame, exact: bool = False, config: CleaningConfig = DEFAULT_CONFIG,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """The whole cleaning job over raw trip rows with a ``source_file`` column.

    ``zones`` is a zone lookup as :func:`tripworks.sources.zones.zone_lookup`
    returns it.  ``exact`` selects exact percentiles; by default they are
    approximate with a bounded rank error.  ``bounds`` are as in
    :func:`trimmed_trips`.
    """
    kept = trimmed_trips(raw, exact, config, bounds)
    labelled = normalize_store_flag(with_payment_name(kept))
    return select_clean_columns(join_pickup_zone(labelled, zones, config))
