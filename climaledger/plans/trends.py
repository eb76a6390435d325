"""How the weather of each calendar month changes over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.functions.text import repair_umlaut
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.plans.panel import build_panel, monthly_means
from climaledger.plans.variance import WEATHER_MEASURES
from climaledger.sources import tables

# The form of precipitation is a code, so a mean of it has no trend.
TREND_MEASURES = [m for m in WEATHER_MEASURES if m != "rskf"]


def monthly_trends(monthly: DataFrame, states: DataFrame, measures: list[str]) -> DataFrame:
    """Change per ten years of each measure, by region and calendar month.

    ``monthly`` has one row per station and month, ``states`` one per station.
    All stations of a region share one slope, but each keeps a level of its
    own: a warm station that opens late does not pass for a warming climate.
    Region null stands for all stations, those without a state included.  A
    trend is null where no station has values in two years.
    """
    year = F.year("month").cast("double")
    # One row per station and calendar month; what follows no longer grows with the years.
    sums = (monthly.groupBy("stations_id", F.month("month").alias("monat"))
            .agg(*[f(m, year).alias(f"{m}_{name}") for m in measures
                   for name, f in (("xy", F.regr_sxy), ("xx", F.regr_sxx), ("n", F.regr_count))]))
    regions = F.explode(F.array_distinct(F.array("bundesland", F.lit(None).cast("string"))))
    per_measure = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{k}").alias(k) for k in ("xy", "xx", "n")])
        for m in measures]))
    return (sums.join(states, "stations_id", "left")
            .select("monat", regions.alias("region"), *sums.columns[2:])
            .select("region", "monat", per_measure.alias("m"))
            .groupBy("region", "monat", "m.measure")
            .agg((10 * F.try_divide(F.sum("m.xy"), F.sum("m.xx"))).alias("trend"), F.sum("m.n").alias("n")))


def climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of every weather measure per federal state and calendar month, to see whether seasons shift."""
    sheet = tables.station_sheet(spark, data_dir)
    states = sheet.groupBy("stations_id").agg(F.min(repair_umlaut("bundesland")).alias("bundesland"))
    monthly = monthly_means(build_panel(spark, data_dir, with_marker=True))
    return monthly_trends(monthly, broadcast_if_bounded(states, bound_by=sheet), TREND_MEASURES)
