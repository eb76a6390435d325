"""Nationwide German public holidays as a calendar table built in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Holidays on the same date every year: (month, day).
FIXED_HOLIDAYS = [(1, 1), (5, 1), (10, 3), (12, 25), (12, 26)]
# Holidays relative to Easter Sunday, in days: Good Friday, Easter Monday,
# Ascension Day, Whit Monday.
EASTER_OFFSETS = [-2, 1, 39, 50]
# Nationwide only in one year: the last nationwide Repentance Day and the
# 500th anniversary of the Reformation.
ONE_OFF_HOLIDAYS = ["1994-11-16", "2017-10-31"]


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm, 1876)."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    ell = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ell) / 451).cast("int")
    n = h + ell - 7 * m + 114
    return F.make_date(y, F.floor(n / 31).cast("int"), (n % 31) + 1)


def public_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Distinct nationwide holiday dates of the years ``first_year..last_year`` (column ``datum``).

    The table has at most eleven rows per year, so it is safe to broadcast.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y"))
    easter = easter_sunday(F.col("y"))
    dates = ([F.make_date(F.col("y"), F.lit(mo), F.lit(dy)) for mo, dy in FIXED_HOLIDAYS]
             + [F.date_add(easter, off) for off in EASTER_OFFSETS])
    one_off = [F.when(F.col("y") == F.year(F.lit(d).cast("date")), F.lit(d).cast("date"))
               for d in ONE_OFF_HOLIDAYS]
    return (years.select(F.explode(F.array(*dates, *one_off)).alias("datum"))
            .where(F.col("datum").isNotNull()).distinct())


def flag_public_holidays(df: DataFrame, day: str, calendar: DataFrame,
                         name: str = "feiertag") -> DataFrame:
    """Add a non-null boolean column that is true on a calendar date."""
    cal = calendar.select(F.col("datum").alias("_holiday"))
    return (df.join(F.broadcast(cal), F.col(day) == F.col("_holiday"), "left")
            .withColumn(name, F.col("_holiday").isNotNull()).drop("_holiday"))
