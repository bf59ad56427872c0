"""Changes between yearly files that could make the cleaning job drop rows without notice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripworks.functions.columns import nan_to_null, parse_trip_time
from tripworks.operators.validation import DROPOFF, PICKUP, with_source_year
from tripworks.schema import RAW_TRIP_FIELDS


def _usable(name: str, is_text: bool) -> Column:
    """A number for each usable value, NULL otherwise; usable texts all count as 0."""
    if not is_text:
        return nan_to_null(name)
    value = parse_trip_time(name) if name in (PICKUP, DROPOFF) else F.col(name)
    return F.when(value.isNotNull(), F.lit(0.0))


def yearly_file_drift(raw: DataFrame) -> DataFrame:
    """Per year and raw column: missing values and shift of the distribution against the year before.

    The shift is the largest gap between the two years' cumulative shares.
    Distinct values are counted first, so the work after the scan grows with
    them and not with the rows.
    """
    texts = {f.name for f in RAW_TRIP_FIELDS if isinstance(f.dataType, StringType)}
    values = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _usable(f.name, f.name in texts).alias("value")) for f in RAW_TRIP_FIELDS]))
    counts = with_source_year(raw).select("year", values.alias("v")).groupBy("year", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    # Each count belongs to its own year and, as the year before, to the next.
    sides = F.explode(F.array(F.struct("year", F.col("n").alias("now"), F.lit(0).cast("long").alias("then")),
                              F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("now"), F.col("n").alias("then"))))
    merged = counts.select("column_name", "value", sides.alias("s")).groupBy("s.year", "column_name", "value").agg(F.sum("s.now").alias("now"), F.sum("s.then").alias("then"))
    keys = ["year", "column_name"]
    whole, upto = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("value")

    def known(side: str) -> Column:
        return F.when(F.col("value").isNotNull(), F.col(side))

    ranked = merged.withColumns({
        "known_now": F.coalesce(F.sum(known("now")).over(whole), F.lit(0)),
        "known_then": F.coalesce(F.sum(known("then")).over(whole), F.lit(0)),
        "upto_now": F.sum(known("now")).over(upto),
        "upto_then": F.sum(known("then")).over(upto),
    })
    gap = F.abs(F.try_divide("upto_now", "known_now") - F.try_divide("upto_then", "known_then"))
    found = ranked.groupBy(*keys).agg(
        F.sum("now").alias("rows"), F.sum("then").alias("rows_then"), F.max("known_now").alias("known_now"), F.max("known_then").alias("known_then"),
        F.max(F.when(F.col("value").isNotNull(), gap)).alias("gap")).where("rows > 0 AND rows_then > 0")
    return found.select(
        *keys,
        (100 * (F.col("rows") - F.col("known_now")) / F.col("rows")).alias("missing_pct"),
        (100 * (F.col("rows_then") - F.col("known_then")) / F.col("rows_then")).alias("prev_missing_pct"),
        F.when(~F.col("column_name").isin(*texts), F.col("gap")).alias("shift"),
    )
