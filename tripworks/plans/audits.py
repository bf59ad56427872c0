"""Data-quality audits of the raw trip rows and of the cleaning steps.

Audits group by landing file or file year.  Counts of several steps come from
one pass: each row gets its outcome flags, and one grouped aggregate counts
them, instead of one job per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.functions.columns import file_year, parse_trip_time, trip_seconds
from tripworks.operators.enrich import broadcast_if_small
from tripworks.operators.outliers import inside_bounds, trim_bounds
from tripworks.operators.validation import (
    DROPOFF,
    PICKUP,
    has_valid_measures,
    in_file_year,
    prepare_trips,
    reject_reason,
    valid_trips,
    with_effective_fare,
    with_source_year,
)
from tripworks.schema import MONEY_COLUMNS, RAW_COLUMNS, TRIP_RECORD_COLUMNS
from tripworks.session import checkpoint_root

# Where the two digits of the seconds begin in a trip time, and the mark of values without them.
SECOND_AT = 18
NO_SECOND = 63


def _trips() -> F.Column:
    return F.count(F.lit(1))


def file_source_years(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per file: the year its name declares (NULL if none), rows and the parsed pickup range."""
    pu = parse_trip_time(PICKUP, config)
    return raw.groupBy("source_file").agg(
        F.first(file_year("source_file", strict=False)).alias("year"),
        _trips().alias("rows"),
        F.min(pu).alias("min_pickup"),
        F.max(pu).alias("max_pickup"),
    )


def quarantined_trips(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows failing parsing or basic validity, unchanged, with the first failed check."""
    flagged = with_source_year(raw).withColumn("reason", reject_reason(config))
    return flagged.where(F.col("reason").isNotNull()).select(*TRIP_RECORD_COLUMNS, "reason")


def accepted_trips(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """The complement of :func:`quarantined_trips`: raw rows passing every check."""
    flagged = with_source_year(raw).withColumn("reason", reject_reason(config))
    return flagged.where(F.col("reason").isNull()).select(*TRIP_RECORD_COLUMNS)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per file and raw column: rows, NULLs and distinct non-NULL values (NaN is one value).

    Times that differ only in their seconds share a row while they are counted,
    so they take at most one row per minute, however many trips there are.
    """
    types = dict(raw.dtypes)

    def value(place: int, c: str) -> F.Column:
        # A narrow row for each value: its column's place, the value as text or number, and a time's second apart.
        # The trip columns' numbers are short enough for a double to hold each of them exactly.
        def row(text: F.Column, number: F.Column, second: F.Column) -> F.Column:
            return F.struct(F.lit(place).alias("place"), text.cast("string").alias("text"), number.cast("double").alias("number"), second.alias("second"))

        if types[c] != "string":
            return row(F.lit(None), F.col(c), F.lit(NO_SECOND))
        second = F.substring(c, SECOND_AT, 2)
        timed = second.between("00", "59") & F.substring(c, SECOND_AT + 1, 1).between("0", "9")
        return F.when(timed, row(F.overlay(c, F.lit("--"), SECOND_AT), F.lit(None), second.cast("int"))).otherwise(
            row(F.col(c), F.lit(None), F.lit(NO_SECOND)))

    values = raw.select("source_file", F.explode(F.array(*[value(i, c) for i, c in enumerate(RAW_COLUMNS)])).alias("v"))
    # A whole number holds the seconds that occur, one bit each.
    seconds = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("second")))
    counts = values.select("source_file", "v.*").groupBy("source_file", "place", "text", "number").agg(
        _trips().alias("n"), seconds.alias("seconds"))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    return counts.groupBy("source_file", "place").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(known, F.bit_count("seconds"))), F.lit(0)).alias("distinct_values"),
    ).select("source_file", F.array(*map(F.lit, RAW_COLUMNS))[F.col("place")].alias("column_name"), "rows", "nulls", "distinct_values")


def late_trip_records(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per file with a parsed pickup: rows before and after the declared year, and their extremes."""
    pu = parse_trip_time(PICKUP, config)
    rows = with_source_year(raw).select("source_file", "year", pu.alias("pu")).where(F.col("pu").isNotNull())
    before = F.year("pu") < F.col("year")
    after = F.year("pu") > F.col("year")
    outside = before | after
    return rows.groupBy("source_file").agg(
        F.count(F.when(before, 1)).alias("before_year"),
        F.count(F.when(after, 1)).alias("after_year"),
        F.min(F.when(outside, F.col("pu"))).alias("earliest"),
        F.max(F.when(outside, F.col("pu"))).alias("latest"),
    )


def duplicate_trip_records(raw: DataFrame) -> DataFrame:
    """Per file: groups of exactly repeated rows, rows beyond the first of each, and their total.

    Grouping on all columns treats NULL as equal to NULL and NaN as equal to NaN.
    Only rows whose hash occurs again are grouped, so the others take no more
    memory than their hashes.
    """
    checkpoint_root(raw.sparkSession)
    hashed = raw.withColumn("hash", F.xxhash64(*TRIP_RECORD_COLUMNS))
    again = hashed.groupBy("hash").agg(_trips().alias("n")).where("n > 1").select("hash").checkpoint()
    alike = hashed.join(broadcast_if_small(again, DEFAULT_CONFIG.broadcast_row_limit), "hash", "left_semi")
    groups = alike.groupBy(*TRIP_RECORD_COLUMNS).agg(_trips().alias("copies"))
    repeated = F.col("copies") > 1
    per_file = groups.where(repeated).groupBy("source_file").agg(
        _trips().alias("groups"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
        F.sum((F.col("copies") - 1) * F.col("total_amount").cast("double")).alias("extra_total"),
    )
    files = raw.select("source_file").distinct().alias("f")
    return files.join(per_file.alias("p"), F.col("f.source_file").eqNullSafe(F.col("p.source_file")), "left").select(
        "f.source_file", F.coalesce("groups", F.lit(0)).alias("groups"), F.coalesce("extra_rows", F.lit(0)).alias("extra_rows"), "extra_total")


def total_amount_mismatch(raw: DataFrame, tolerance: float = 0.011) -> DataFrame:
    """Rows whose total differs from the sum of its parts by more than ``tolerance``."""
    parts = None
    for c in MONEY_COLUMNS:
        if c == "total_amount":
            continue
        p = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        parts = p if parts is None else parts + p
    checked = F.col("total_amount").isNotNull() & F.col("fare_amount").isNotNull()
    gap = F.abs(F.col("total_amount").cast("double") - parts)
    bad = checked & (gap > tolerance)
    return raw.groupBy("source_file").agg(
        F.count(F.when(checked, 1)).alias("checked"),
        F.count(F.when(bad, 1)).alias("mismatched"),
        F.sum(F.when(bad, gap)).alias("gap"),
    )


def trip_time_anomalies(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Among rows whose two times parse: zero, negative and over-a-day durations per file."""
    secs = trip_seconds(parse_trip_time(PICKUP, config), parse_trip_time(DROPOFF, config))
    rows = raw.select("source_file", secs.alias("secs")).where(F.col("secs").isNotNull())
    return rows.groupBy("source_file").agg(
        _trips().alias("parsed"),
        F.count(F.when(F.col("secs") == 0, 1)).alias("zero_duration"),
        F.count(F.when(F.col("secs") < 0, 1)).alias("negative_duration"),
        F.count(F.when(F.col("secs") > 86_400, 1)).alias("over_one_day"),
    )


def refund_trips(raw: DataFrame) -> DataFrame:
    refund = F.col("total_amount") < 0
    agg = raw.groupBy("source_file").agg(
        _trips().alias("rows"),
        F.count(F.when(refund, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(refund, F.col("total_amount").cast("double"))), F.lit(0.0)).alias("refund_total"),
    )
    return agg.withColumn("pct_refunds", F.try_divide(F.col("refunds") * F.lit(100.0), F.col("rows")))


def row_outcomes(
    raw: DataFrame, zones: DataFrame, exact: bool = True, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every raw row with its file year, vendor and how far it gets through the cleaning job.

    ``in_year``, ``valid`` and ``kept`` are the year filter, the basic filters
    and the outlier filter; ``copies`` is how many rows a kept trip becomes
    after the zone lookup.  The per-year bounds and the per-id copy counts are
    small (one row per file year, one per zone id) and broadcast, so no trip
    is shuffled.
    """
    prepared = with_effective_fare(prepare_trips(raw, config))
    bounds = trim_bounds(valid_trips(raw, config), exact, config)
    copies = zones.where(F.col("pu_location_id").isNotNull()).groupBy("pu_location_id").agg(
        _trips().alias("copies"))
    in_year = in_file_year()
    valid = in_year & has_valid_measures()
    t = prepared.select(
        "year", "vendor_id", "pu_location_id",
        in_year.alias("in_year"), valid.alias("valid"),
        F.col("trip_distance").cast("double").alias("d"), F.col("total_amount").cast("double").alias("t"),
    )
    b = F.broadcast(bounds)  # one row per file year
    joined = t.join(b, "year", "left").join(broadcast_if_small(copies, config.broadcast_row_limit),
                                            "pu_location_id", "left")
    kept = F.col("valid") & inside_bounds("d", "t")
    return joined.select(
        "year", "vendor_id", "in_year", "valid", kept.alias("kept"),
        F.coalesce(F.col("copies"), F.lit(1)).alias("copies"),
        F.coalesce(F.col("min_fare"), F.lit(0.0)).alias("min_fare"),
    )


def vendor_scorecard(outcomes: DataFrame) -> DataFrame:
    agg = outcomes.groupBy("vendor_id", "year").agg(
        _trips().alias("raw_rows"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_rows"),
        F.count(F.when(F.col("kept"), 1)).alias("clean_rows"),
    )
    return agg.withColumn("pct_clean", F.try_divide(F.col("clean_rows") * F.lit(100.0), F.col("raw_rows")))


FUNNEL_STEPS = ["raw", "year_filter", "basic_filters", "outlier_filter", "zone_join"]


def cleaning_funnel(outcomes: DataFrame) -> DataFrame:
    """Rows per file year after each cleaning step, with rows and percent removed."""
    agg = outcomes.groupBy("year").agg(
        _trips().alias("s1"),
        F.count(F.when(F.col("in_year"), 1)).alias("s2"),
        F.count(F.when(F.col("valid"), 1)).alias("s3"),
        F.count(F.when(F.col("kept"), 1)).alias("s4"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("copies"))), F.lit(0)).cast("long").alias("s5"),
        F.max(F.when(F.col("valid"), F.col("min_fare"))).alias("floor"),
    )
    steps = F.explode(F.array(*[
        F.struct(F.lit(name).alias("step"), F.lit(i + 1).alias("step_order"), F.col(f"s{i + 1}").alias("rows"))
        for i, name in enumerate(FUNNEL_STEPS)
    ])).alias("s")
    long = agg.select("year", "floor", steps).select("year", "floor", "s.*")
    prev = F.lag("rows").over(Window.partitionBy("year").orderBy("step_order"))
    removed = prev - F.col("rows")
    return long.select(
        "year", "step", "step_order", "rows",
        removed.alias("removed"),
        F.when(prev != 0, F.try_divide(removed * F.lit(100.0), prev)).alias("pct_removed"),
        F.when(F.col("step") == "outlier_filter", F.coalesce(F.col("floor"), F.lit(0.0))).alias("min_fare"),
    )
