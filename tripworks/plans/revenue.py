"""What lies behind revenue: refunds, and why it changed from one year to the next.

Every job aggregates trips once.  Years are compared by giving each aggregated row
to its own year and to the next one, not by joining the trips with themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.functions.columns import nan_to_null
from tripworks.operators.validation import DROPOFF, PICKUP, prepare_trips

# The parts of a charge; what is left of the total is reported as 'other'.
CHARGE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]

# Equal in all of these and opposite in the amount, a refund cancels a trip.
REFUND_KEY = ["source_file", "vendor_id", PICKUP, DROPOFF, "trip_distance", "pu_location_id", "do_location_id"]


def refunded_trip_revenue(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Yearly revenue of ``trips`` with and without the trips that a refund row in ``raw`` cancels.

    Trips and refunds of one key are counted together, so k refunds and m
    trips cancel min(k, m) without any pairing.
    """
    refunds = prepare_trips(raw).where((F.col("total_amount") < 0) & F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
    both = trips.select("year", *REFUND_KEY, F.col("total_amount").alias("amount"), F.lit(1).alias("trip"), F.lit(0).alias("refund")).union(
        refunds.select("year", *REFUND_KEY, (-F.col("total_amount")).alias("amount"), F.lit(0), F.lit(1)))
    matched = both.groupBy("year", *REFUND_KEY, "amount").agg(F.sum("trip").alias("trips"), F.sum("refund").alias("refunds"))
    cancelled = F.least("trips", "refunds")
    amount = F.col("amount").cast("double")
    years = matched.groupBy("year").agg(
        F.sum("trips").alias("trips"),
        F.sum(F.when(F.col("trips") > 0, amount * F.col("trips"))).alias("revenue"),
        F.sum("refunds").alias("refunds"),
        F.sum(cancelled).alias("cancelled"),
        F.coalesce(F.sum(F.when(cancelled > 0, amount * cancelled)), F.lit(0.0)).alias("cancelled_revenue"),
    )
    return years.where("trips > 0").withColumn("net_revenue", F.col("revenue") - F.col("cancelled_revenue"))


def _with_year_before(sums: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key and year with its own values and, named ``<value>_then``, those of the year before (0 if none)."""
    own = F.struct("year", *values, *[F.lit(0).cast(sums.schema[v].dataType).alias(f"{v}_then") for v in values])
    next_year = F.struct((F.col("year") + 1).alias("year"), *[F.lit(0).cast(sums.schema[v].dataType).alias(v) for v in values],
                         *[F.col(v).alias(f"{v}_then") for v in values])
    dealt = sums.select(*keys, F.explode(F.array(own, next_year)).alias("r")).select(*keys, "r.*")
    return dealt.groupBy(*keys, "year").agg(*[F.sum(v).alias(v) for w in values for v in (w, f"{w}_then")])


def _cents(column: str) -> Column:
    return F.coalesce(F.round(nan_to_null(column) * 100).cast("long"), F.lit(0).cast("long"))


def _exact(column: str) -> Column:
    # Products of sums and counts stay exact in 38 digits.
    return F.col(column).cast("decimal(19,0)")


def revenue_change_drivers(clean: DataFrame) -> DataFrame:
    """Splits each zone's first-half revenue change from the year before into nine drivers.

    More or fewer trips count at last year's average charge; each part of the
    charge counts with the change per trip.  All sums are whole cents, so the
    nine amounts add up to the change.
    """
    half = clean.where(F.col("month").between(1, 6) & F.col("pu_location_id").isNotNull())
    names = ["total_amount", *CHARGE_PARTS]
    sums = half.groupBy("pu_location_id", "year").agg(F.count(F.lit(1)).alias("n"), *[F.sum(_cents(c)).alias(c) for c in names])
    pairs = _with_year_before(sums, ["pu_location_id"], ["n", *names]).where("n > 0 AND n_then > 0")

    def minus_parts(suffix: str) -> Column:
        return F.col(f"total_amount{suffix}") - sum((F.col(f"{c}{suffix}") for c in CHARGE_PARTS), F.lit(0))

    pairs = pairs.withColumns({"other": minus_parts(""), "other_then": minus_parts("_then")})
    volume = (_exact("n") - _exact("n_then")) * _exact("total_amount_then")
    per_trip = {c: _exact(c) * _exact("n_then") - _exact("n") * _exact(f"{c}_then") for c in [*CHARGE_PARTS, "other"]}
    drivers = F.explode(F.array(*[F.struct(F.lit(name).alias("driver"), value.cast("double").alias("value"))
                                  for name, value in {"trips": volume, **per_trip}.items()])).alias("d")
    amount = F.col("d.value") / (100.0 * F.col("n_then"))
    rows = pairs.select("pu_location_id", "year", "total_amount_then", "n_then", drivers).select(
        "pu_location_id", "year", F.col("d.driver").alias("driver"), F.when(F.abs(amount) >= 0.00001, amount).otherwise(0.0).alias("amount"), "total_amount_then")
    before = F.when(F.col("total_amount_then") != 0, F.col("total_amount_then") / 100)
    return rows.select("pu_location_id", "year", "driver", "amount", (100 * F.col("amount") / before).alias("pct"))


def like_for_like_trip_cost(trips: DataFrame) -> DataFrame:
    """How much dearer the same kind of trip became, per pickup zone, first half against the year before's.

    A kind is a rate code and a whole number of miles.  The price ratio is the
    geometric mean of two price indices over the kinds found in both years,
    one weighted by last year's trips and one by this year's, so a changed mix
    of trips alone leaves it at 1.
    """
    half = trips.where(F.col("month").between(1, 6) & F.col("pu_location_id").isNotNull())
    kinds = half.groupBy("pu_location_id", "year", "rate_code_id", F.floor(F.col("trip_distance").cast("double")).alias("miles")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("total_amount").cast("double")).alias("cost"))
    pairs = _with_year_before(kinds, ["pu_location_id", "rate_code_id", "miles"], ["n", "cost"])
    shared = (F.col("n") > 0) & (F.col("n_then") > 0)
    now, then = F.try_divide("cost", "n"), F.try_divide("cost_then", "n_then")

    def total(value: Column) -> Column:
        return F.sum(F.when(shared, value))

    zones = pairs.groupBy("pu_location_id", "year").agg(
        F.sum("n").alias("trips"), F.sum("n_then").alias("trips_then"), F.sum("cost").alias("cost"), F.sum("cost_then").alias("cost_then"),
        total(F.col("n_then") * now).alias("then_at_new"), total(F.col("cost")).alias("now_at_new"),
        total(F.col("cost_then")).alias("then_at_old"), total(F.col("n") * then).alias("now_at_old"),
        F.coalesce(total(F.col("n")), F.lit(0)).alias("matched"),
    ).where("trips > 0 AND trips_then > 0")
    index = F.try_divide(F.col("then_at_new") * F.col("now_at_new"), F.col("then_at_old") * F.col("now_at_old"))
    return zones.select(
        "pu_location_id", "year", "trips",
        F.try_divide(F.col("cost") / F.col("trips"), F.col("cost_then") / F.col("trips_then")).alias("cost_ratio"),
        F.sqrt(index).alias("price_ratio"),
        (100.0 * F.col("matched") / F.col("trips")).alias("matched_pct"),
    )
