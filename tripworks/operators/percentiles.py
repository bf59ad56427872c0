"""Per-group percentiles, exact or approximate, in one distributed pass.

Exact percentiles follow one rule: P_q is the smallest value whose share of
the group's non-NULL, non-NaN values at or below it is at least q.  They are
computed by counting each distinct value (a map-side combined aggregate, so
a hot group ships one row per distinct value, not one per trip), then a
running count over the sorted distinct values of each group.  NULL is kept
as one more counted value, so group sizes come out of the same pass.  Memory grows
with the number of distinct values, not with the rows.

Approximate percentiles use Spark's quantile sketch with a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.functions.columns import nan_to_null

# Quantiles are compared as integers in millionths so that rank tests are exact.
_SCALE = 1_000_000


def _scaled(q: float) -> int:
    p = int(round(q * _SCALE))
    if not 0 < p <= _SCALE:
        raise ValueError(f"quantile out of (0, 1]: {q}")
    return p


def quantile_label(q: float) -> str:
    return f"q{_scaled(q)}"


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    quantiles: Sequence[float],
) -> DataFrame:
    """Exact percentiles per group and measure.

    Returns ``group_cols..., measure, rows, n, q<millionths>...``: one row per
    group of ``df`` and measure, where ``rows`` counts the group's rows and
    ``n`` its non-NULL, non-NaN values; a percentile is NULL when ``n`` is 0.
    NULL values are counted as one more distinct value, so every group shows
    up without a second pass over ``df``.
    """
    group_cols = list(group_cols)
    long = df.select(
        *group_cols,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("measure"), nan_to_null(expr).alias("value"))
                      for name, expr in measures.items()])
        ).alias("m"),
    ).select(*group_cols, "m.measure", "m.value")
    keys = [*group_cols, "measure"]
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n_value"))
    known = F.when(F.col("value").isNotNull(), F.col("n_value"))
    ordered = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        "value",
        F.sum(known).over(ordered).alias("at_or_below"),
        F.coalesce(F.sum(known).over(whole), F.lit(0)).alias("n"),
        F.sum("n_value").over(whole).alias("rows"),
    )
    picks = [
        F.min(F.when(F.col("value").isNotNull()
                     & (F.col("at_or_below") * F.lit(_SCALE) >= F.lit(_scaled(q)) * F.col("n")), F.col("value")))
        .alias(quantile_label(q))
        for q in quantiles
    ]
    return ranked.groupBy(*keys).agg(F.first("rows").alias("rows"), F.first("n").alias("n"), *picks)


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    quantiles: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """``group_cols..., measure, q<millionths>...`` from quantile sketches.

    Each result has a rank within ``n / accuracy`` of the exact one; a group
    without values gets NULL.  All measures share one aggregation, so the
    input is read once.
    """
    group_cols = list(group_cols)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    aggs = [
        F.percentile_approx(nan_to_null(expr), qs, accuracy).alias(f"m{i}")
        for i, expr in enumerate(measures.values())
    ]
    wide = df.groupBy(*group_cols).agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"m{i}").alias("values"))
                  for i, name in enumerate(measures)])
    ).alias("r")
    return (
        wide.select(*group_cols, rows)
        .select(*group_cols, F.col("r.measure").alias("measure"),
                *[F.col("r.values")[i].alias(quantile_label(q)) for i, q in enumerate(quantiles)])
    )
