"""Nationwide public holidays."""

import datetime as dt

from dateutil.easter import easter
from pyspark.sql import functions as F

from climaledger.functions.calendar import easter_sunday, flag_public_holidays, public_holidays


def test_easter_matches_dateutil(spark):
    years = spark.range(1900, 2101).select(F.col("id").cast("int").alias("y"))
    got = {r.y: r.e for r in years.select("y", easter_sunday(F.col("y")).alias("e")).collect()}
    assert got == {y: easter(y) for y in range(1900, 2101)}


def test_fixture_dates(spark):
    cal = public_holidays(spark, 1994, 2023)
    cases = {dt.date(2020, 4, 10): True, dt.date(2020, 4, 12): False,
             dt.date(2020, 1, 6): False, dt.date(2008, 5, 1): True,
             dt.date(1994, 11, 16): True, dt.date(1995, 11, 22): False,
             dt.date(2017, 10, 31): True, dt.date(2018, 10, 31): False}
    days = spark.createDataFrame([(d,) for d in cases], "d date")
    flagged = flag_public_holidays(days, "d", cal)
    assert flagged.count() == len(cases)      # coinciding holidays give one row
    assert {r.d: r.feiertag for r in flagged.collect()} == cases
    in_range = cal.where(F.col("datum") <= F.lit(dt.date(2023, 12, 23)))
    assert in_range.count() == 269
