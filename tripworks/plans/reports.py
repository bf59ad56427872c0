"""Revenue and demand reports over clean trips.

Every report is a grouped aggregate over the clean rows: Spark combines
partial aggregates inside each task before the shuffle, so a hot pickup zone
costs one row per task, not one per trip.  Windows (ranks, running totals,
rolling sums) only ever see the aggregated rows, never raw trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG
from tripworks.functions.columns import trip_seconds
from tripworks.operators.enrich import broadcast_if_small
from tripworks.operators.percentiles import exact_percentiles, quantile_label

MAIN_AIRPORT_ZONE = 132


def _dbl(name: str) -> Column:
    return F.col(name).cast("double")


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part * F.lit(100.0), whole)


def revenue_metrics(clean: DataFrame, by: Sequence[str], revenue: str = "total_amount") -> DataFrame:
    """Revenue, trips, average trip cost and average distance per group of ``by``."""
    agg = clean.groupBy(*by).agg(
        F.sum(_dbl(revenue)).alias("revenue"),
        _trips(),
        F.avg(_dbl("trip_distance")).alias("avg_distance"),
    )
    return agg.select(*by, "revenue", "trips",
                      F.try_divide(F.col("revenue"), F.col("trips")).alias("avg_trip_cost"), "avg_distance")


def annual_metrics(clean: DataFrame, by: Sequence[str] = (), revenue: str = "total_amount") -> DataFrame:
    """Revenue metrics per year, optionally also by borough, zone or service zone.

    ``revenue`` names the money column summed as revenue.
    """
    return revenue_metrics(clean, ["year", *by], revenue)


def _period(clean: DataFrame, zone: int, year: int, months: Sequence[int]) -> DataFrame:
    return clean.where(
        (F.col("pu_location_id") == zone) & (F.col("year") == year) & F.col("month").isin(list(months))
    )


def zone_period_metrics(clean: DataFrame, zone: int, year: int, months: Sequence[int],
                        revenue: str = "total_amount") -> DataFrame:
    """One row for a pickup zone over some months of a year; no trips gives 0 and NULL averages."""
    agg = _period(clean, zone, year, months).agg(
        F.coalesce(F.sum(_dbl(revenue)), F.lit(0.0)).alias("revenue"),
        _trips(),
        F.avg(_dbl("trip_distance")).alias("avg_distance"),
    )
    return agg.select("revenue", "trips", F.try_divide(F.col("revenue"), F.col("trips")).alias("avg_trip_cost"),
                      "avg_distance")


def compare_periods(clean: DataFrame, zone: int, base_year: int, year: int, months: Sequence[int],
                    revenue: str = "total_amount") -> DataFrame:
    """The same months of two years side by side: one row per metric with change and % change."""
    period = clean.where(
        (F.col("pu_location_id") == zone) & F.col("month").isin(list(months)) & F.col("year").isin(base_year, year)
    )

    def of(y: int, c: Column) -> Column:
        return F.when(F.col("year") == y, c)

    agg = period.agg(
        *[F.coalesce(F.sum(of(y, _dbl(revenue))), F.lit(0.0)).alias(f"revenue_{i}") for i, y in
          enumerate((base_year, year))],
        *[F.count(of(y, F.lit(1))).cast("double").alias(f"trips_{i}") for i, y in enumerate((base_year, year))],
        *[F.avg(of(y, _dbl("trip_distance"))).alias(f"distance_{i}") for i, y in enumerate((base_year, year))],
    )
    metrics = {
        "revenue": [F.col("revenue_0"), F.col("revenue_1")],
        "trips": [F.col("trips_0"), F.col("trips_1")],
        "avg_trip_cost": [F.try_divide(F.col("revenue_0"), F.col("trips_0")),
                          F.try_divide(F.col("revenue_1"), F.col("trips_1"))],
        "avg_distance": [F.col("distance_0"), F.col("distance_1")],
    }
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("metric"), b.alias("base"), c.alias("current"))
        for i, (name, (b, c)) in enumerate(metrics.items())
    ])).alias("r")
    out = agg.select(rows).select("r.*")
    change = F.col("current") - F.col("base")
    return out.orderBy("pos").select(
        "metric", "base", "current", change.alias("change"),
        F.when(F.col("base") != 0, _pct(change, F.col("base"))).alias("pct_change"),
    )


def _rank_by(value: str, *partition: str) -> Column:
    """1 + number of rows of the partition with a strictly greater value (ties share a rank)."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(value).desc()))


def top_zones_by_revenue(clean: DataFrame, k: int = 10, revenue: str = "total_amount") -> DataFrame:
    """Top ``k`` pickup zones by revenue within each year, ties at the boundary kept."""
    agg = clean.where(F.col("Zone").isNotNull()).groupBy("year", "Zone").agg(
        F.sum(_dbl(revenue)).alias("revenue"), _trips())
    return agg.withColumn("rank", _rank_by("revenue", "year")).where(F.col("rank") <= k)


def zone_revenue_rank_change(clean: DataFrame) -> DataFrame:
    """Each zone's revenue rank per year and its move from the previous year."""
    agg = clean.where(F.col("Zone").isNotNull()).groupBy("year", "Zone").agg(
        F.sum(_dbl("total_amount")).alias("revenue"))
    ranked = agg.withColumn("rank", _rank_by("revenue", "year"))
    prev_rank = _previous(ranked, "rank", "year", "Zone")
    return ranked.select("year", "Zone", "revenue", "rank", prev_rank.alias("prev_rank")).withColumn(
        "rank_change", F.col("prev_rank") - F.col("rank"))


def _previous(rows: DataFrame, value: str, period: str, *key: str) -> Column:
    """``value`` of the same key in the period just before, NULL if that period has no row.

    A lag over the key's aggregated rows reads the input once, where a
    self-join would plan it twice.
    """
    w = Window.partitionBy(*key).orderBy(period)
    return F.when(F.lag(period).over(w) == F.col(period) - 1, F.lag(value).over(w))


def zone_monthly_metrics(clean: DataFrame, zone: int = MAIN_AIRPORT_ZONE, revenue: str = "total_amount") -> DataFrame:
    return revenue_metrics(clean.where(F.col("pu_location_id") == zone), ["year", "month"], revenue)


def airport_trip_share(clean: DataFrame) -> DataFrame:
    airport = F.col("service_zone") == "Airports"
    agg = clean.groupBy("year", "month").agg(
        _trips(),
        F.count(F.when(airport, 1)).alias("airport_trips"),
        F.sum(F.when(airport, _dbl("total_amount"))).alias("airport_revenue"),
    )
    return agg.withColumn("share_pct", _pct(F.col("airport_trips"), F.col("trips")))


def payment_mix(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("year", "payment_type_name").agg(_trips(), F.sum(_dbl("total_amount")).alias("revenue"))
    year_trips = F.sum("trips").over(Window.partitionBy("year"))
    return agg.withColumn("share_pct", _pct(F.col("trips"), year_trips))


def tip_rate_by_zone(clean: DataFrame) -> DataFrame:
    agg = clean.where(F.col("payment_type") == 1).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.sum(_dbl("tip_amount")).alias("tips"),
        F.sum(_dbl("fare_amount")).alias("fares"),
    )
    return agg.withColumn("tip_pct", F.when(F.col("fares") > 0, _pct(F.col("tips"), F.col("fares"))))


def fare_per_mile_trend(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("year", "month").agg(
        _trips(), F.sum(_dbl("fare_amount")).alias("fares"), F.sum(_dbl("trip_distance")).alias("miles"))
    return agg.withColumn("fare_per_mile", F.try_divide(F.col("fares"), F.col("miles")))


def congestion_surcharge_coverage(clean: DataFrame) -> DataFrame:
    c = F.col("congestion_surcharge")
    return clean.groupBy("year", "month").agg(
        _trips(),
        F.count(F.when(c > 0, 1)).alias("charged"),
        F.count(F.when(c == 0, 1)).alias("zero"),
        F.count(F.when(c.isNull(), 1)).alias("missing"),
        F.coalesce(F.sum(c.cast("double")), F.lit(0.0)).alias("charge_total"),
    )


def rate_code_mix(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year", "rate_code_id").agg(
        _trips(), F.avg(_dbl("total_amount")).alias("avg_total"), F.avg(_dbl("fare_amount")).alias("avg_fare"))


def median_fare_by_zone(clean: DataFrame) -> DataFrame:
    """Exact median total per year and pickup zone, with the group's trips, in one pass."""
    keys = ["year", "pu_location_id"]
    med = exact_percentiles(clean, keys, {"total_amount": F.col("total_amount")}, [0.5])
    return med.select(*keys, F.col("rows").alias("trips"), F.col(quantile_label(0.5)).alias("median_total"))


def approx_median_fare_by_zone(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median total per year and pickup zone from one sketch aggregation."""
    return clean.groupBy("year", "pu_location_id").agg(
        _trips(),
        F.percentile_approx(F.when(~F.isnan(_dbl("total_amount")), _dbl("total_amount")), F.lit(0.5),
                            accuracy).alias("median_total"),
    )


def fare_deciles_by_year(clean: DataFrame) -> DataFrame:
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    wide = exact_percentiles(clean, ["year"], {"fare_amount": F.col("fare_amount")}, qs)
    return wide.select("year", F.explode(F.array(*[
        F.struct(F.lit(q).alias("q"), F.col(quantile_label(q)).alias("value")) for q in qs
    ])).alias("d")).select("year", "d.q", "d.value")


def distance_fare_fit(clean: DataFrame) -> DataFrame:
    """Least-squares line of fare on distance per year, with R²."""
    rows = clean.where(F.col("fare_amount").isNotNull())
    x, y = _dbl("trip_distance"), _dbl("fare_amount")
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.corr(x, y).alias("r"),
    )
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("r") * F.col("r"))
    return agg.select("year", "trips", F.when(F.col("vx") > 0, F.col("slope")).alias("slope"),
                      F.when(F.col("vx") > 0, F.col("intercept")).alias("intercept"), r2.alias("r2"))


def pickup_date(clean: DataFrame) -> Column:
    return F.to_date(F.col("tpep_pickup_datetime"))


def rolling_7day_trips(clean: DataFrame) -> DataFrame:
    daily = clean.groupBy("Borough", pickup_date(clean).alias("pickup_date")).agg(_trips())
    day = F.unix_date(F.col("pickup_date"))
    w = Window.partitionBy("Borough").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def cumulative_monthly_revenue(clean: DataFrame) -> DataFrame:
    monthly = clean.groupBy("year", "month").agg(F.sum(_dbl("total_amount")).alias("revenue"))
    w = Window.partitionBy("year").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(w))


def month_over_month_change(clean: DataFrame) -> DataFrame:
    """Monthly revenue per service zone against the previous calendar month."""
    monthly = clean.groupBy("service_zone", "year", "month").agg(F.sum(_dbl("total_amount")).alias("revenue"))
    indexed = monthly.withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    with_prev = indexed.withColumn("prev_revenue", _previous(indexed, "revenue", "idx", "service_zone"))
    change = F.when(F.col("prev_revenue") != 0,
                    _pct(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")))
    return with_prev.select("service_zone", "year", "month", "revenue", "prev_revenue", change.alias("change_pct"))


def approx_distinct_routes(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and an estimate of distinct pickup-to-drop-off pairs per month."""
    pair = F.when(
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull(),
        F.col("pu_location_id").cast("long") * 65536 + F.col("do_location_id").cast("long"),
    )
    return clean.groupBy("year", "month").agg(_trips(), F.approx_count_distinct(pair, rsd).alias("routes"))


def daily_trip_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(pickup_date(clean).alias("pickup_date")).agg(
        _trips(), F.sum(_dbl("total_amount")).alias("revenue"))


def hourly_pickup_profile(clean: DataFrame) -> DataFrame:
    pu = F.col("tpep_pickup_datetime")
    return clean.groupBy("Borough", F.dayofweek(pu).alias("weekday"), F.hour(pu).alias("hour")).agg(
        _trips(), F.avg(_dbl("total_amount")).alias("avg_total"))


def origin_destination_matrix(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year", "pu_location_id", "do_location_id").agg(
        _trips(), F.avg(_dbl("trip_distance")).alias("avg_distance"), F.avg(_dbl("total_amount")).alias("avg_total"))


def top_routes(clean: DataFrame, k: int = 10) -> DataFrame:
    pairs = clean.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    agg = pairs.groupBy("year", "pu_location_id", "do_location_id").agg(_trips())
    return agg.withColumn("rank", _rank_by("trips", "year")).where(F.col("rank") <= k)


def dropoff_borough_flows(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off boroughs; a drop-off id listed twice counts twice."""
    do_zones = zones.select(F.col("pu_location_id").alias("do_location_id"), F.col("Borough").alias("do_borough"))
    joined = clean.join(broadcast_if_small(do_zones, DEFAULT_CONFIG.broadcast_row_limit), "do_location_id", "left")
    return joined.groupBy("year", F.col("Borough").alias("pu_borough"), "do_borough").agg(_trips())


def busiest_hours_by_zone(clean: DataFrame, k: int = 3) -> DataFrame:
    agg = clean.where(F.col("pu_location_id").isNotNull()).groupBy(
        "pu_location_id", F.hour("tpep_pickup_datetime").alias("hour")).agg(_trips())
    return agg.withColumn("rank", _rank_by("trips", "pu_location_id")).where(F.col("rank") <= k)


def average_speed_by_hour(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy(F.hour("tpep_pickup_datetime").alias("hour")).agg(
        _trips(),
        F.sum(_dbl("trip_distance")).alias("miles"),
        (F.sum(trip_seconds().cast("double")) / 3600.0).alias("hours"),
    )
    return agg.withColumn("mph", F.try_divide(F.col("miles"), F.col("hours")))


def trip_duration_histogram(clean: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    secs = trip_seconds()
    bucket = (F.floor(secs / (bucket_minutes * 60)) * bucket_minutes).cast("int")
    return clean.groupBy("year", bucket.alias("bucket_start_minute")).agg(_trips())


def passenger_count_distribution(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("year", "passenger_count").agg(_trips())
    return agg.withColumn("share_pct", _pct(F.col("trips"), F.sum("trips").over(Window.partitionBy("year"))))


def monthly_zone_revenue(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year", "month", "pu_location_id").agg(
        _trips(), F.sum(_dbl("total_amount")).alias("revenue"), F.sum(_dbl("tip_amount")).alias("tips"))


def borough_revenue_share(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("year", "Borough").agg(F.sum(_dbl("total_amount")).alias("revenue"))
    return agg.withColumn("share_pct", _pct(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("year"))))


def yoy_zone_revenue_growth(clean: DataFrame, months: Sequence[int] = range(1, 7)) -> DataFrame:
    half = clean.where(F.col("pu_location_id").isNotNull() & F.col("month").isin(list(months)))
    agg = half.groupBy("pu_location_id", "year").agg(F.sum(_dbl("total_amount")).alias("h1_revenue"))
    out = agg.withColumn("prev_h1_revenue", _previous(agg, "h1_revenue", "year", "pu_location_id"))
    change = F.when(F.col("prev_h1_revenue") != 0,
                    _pct(F.col("h1_revenue") - F.col("prev_h1_revenue"), F.col("prev_h1_revenue")))
    return out.select("pu_location_id", "year", "h1_revenue", "prev_h1_revenue", change.alias("change_pct"))


def same_zone_trips(clean: DataFrame) -> DataFrame:
    same = F.coalesce(F.col("pu_location_id") == F.col("do_location_id"), F.lit(False))
    agg = clean.groupBy("year").agg(
        _trips(), F.count(F.when(same, 1)).alias("same_zone"),
        F.sum(F.when(same, _dbl("total_amount"))).alias("same_zone_revenue"))
    return agg.withColumn("pct_same_zone", _pct(F.col("same_zone"), F.col("trips")))


def store_forward_rate(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("vendor_id", "year").agg(
        _trips(), F.count(F.when(F.col("store_and_fwd_flag"), 1)).alias("stored"))
    return agg.withColumn("pct_stored", _pct(F.col("stored"), F.col("trips")))


def unmatched_pickup_zones(trimmed: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup ids of trimmed trips (before the lookup) that match no zone row."""
    ids = zones.select("pu_location_id").where(F.col("pu_location_id").isNotNull()).distinct()
    missing = trimmed.join(broadcast_if_small(ids, DEFAULT_CONFIG.broadcast_row_limit), "pu_location_id", "left_anti")
    return missing.groupBy("pu_location_id").agg(_trips(), F.sum(_dbl("total_amount")).alias("revenue"))


def zone_join_audit(trimmed: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows before and after the zone lookup, unmatched trips and duplicated lookup ids."""
    per_id = zones.where(F.col("pu_location_id").isNotNull()).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("copies"))
    joined = trimmed.select("pu_location_id").join(broadcast_if_small(per_id, DEFAULT_CONFIG.broadcast_row_limit),
                                                   "pu_location_id", "left")
    trips = joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.coalesce(F.sum(F.coalesce(F.col("copies"), F.lit(1))), F.lit(0)).alias("rows_after"),
        F.count(F.when(F.col("copies").isNull(), 1)).alias("unmatched"),
    )
    dups = per_id.agg(F.count(F.when(F.col("copies") > 1, 1)).alias("duplicate_keys"))
    # Both one-row aggregates become one row: stacked, then folded with max.
    none = F.lit(None).cast("long")
    stacked = trips.select("rows_before", F.col("rows_after").cast("long").alias("rows_after"), "unmatched",
                           none.alias("duplicate_keys")).unionByName(
        dups.select(none.alias("rows_before"), none.alias("rows_after"), none.alias("unmatched"),
                    "duplicate_keys"))
    one = stacked.agg(*[F.max(c).alias(c) for c in ("rows_before", "rows_after", "unmatched", "duplicate_keys")])
    return one.select("rows_before", "rows_after", "unmatched", "duplicate_keys",
                      (F.col("rows_after") - F.col("rows_before")).alias("multiplied"))


def tip_rate_by_hour(clean: DataFrame) -> DataFrame:
    """Tipping level of card-paid trips per pickup hour: trips, tips, fares and tips as % of fares."""
    agg = clean.where(F.col("payment_type") == 1).groupBy(F.hour("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.sum(_dbl("tip_amount")).alias("tips"),
        F.sum(_dbl("fare_amount")).alias("fares"),
    )
    return agg.withColumn("tip_pct", F.when(F.col("fares") > 0, _pct(F.col("tips"), F.col("fares"))))


FLAT_AIRPORT_RATE = 2


def flat_fare_consistency(clean: DataFrame, rate_code: int = FLAT_AIRPORT_RATE) -> DataFrame:
    """How uniform flat-rate fares are per year: trips, distinct fares, the most common fare and its share.

    Ties for the most common fare go to the lower fare.  Fares are counted per
    distinct value first, so only one row per year and fare reaches the window.
    """
    flat = clean.where((F.col("rate_code_id") == rate_code) & F.col("fare_amount").isNotNull())
    per_fare = flat.groupBy("year", _dbl("fare_amount").alias("fare")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("fare"))
    ranked = per_fare.withColumn("pos", F.row_number().over(w))
    agg = ranked.groupBy("year").agg(
        F.sum("n").alias("trips"),
        F.count(F.lit(1)).alias("distinct_fares"),
        F.max(F.when(F.col("pos") == 1, F.col("fare"))).alias("common_fare"),
        F.max(F.when(F.col("pos") == 1, F.col("n"))).alias("common_trips"),
    )
    return agg.select("year", "trips", "distinct_fares", "common_fare",
                      _pct(F.col("common_trips"), F.col("trips")).alias("common_share_pct"))
