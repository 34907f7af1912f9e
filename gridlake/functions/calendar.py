"""Calendar attributes of UTC days: ISO weekday, meteorological season and
the nine nationwide German public holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(day) -> Column:
    """ISO weekday of a date, Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(day)) + 1).cast("int")


def season(day) -> Column:
    """Meteorological season: winter is December to February."""
    m = F.month(_col(day))
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def easter_sunday(year) -> Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian algorithm),
    in integer arithmetic so it stays a native expression."""
    y = _col(year).cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = F.pmod(h + l_ - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


# Holidays fixed by date, as (month, day, name).
FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (5, 1, "Labour Day"),
    (10, 3, "German Unity Day"),
    (12, 25, "Christmas Day"),
    (12, 26, "Second Day of Christmas"),
]

# Holidays tied to Easter Sunday, as (offset in days, name).
EASTER_HOLIDAYS = [
    (-2, "Good Friday"),
    (1, "Easter Monday"),
    (39, "Ascension Day"),
    (50, "Whit Monday"),
]


def holiday_name(day, easter=None) -> Column:
    """Name of the nationwide public holiday on a date, else null.

    ``easter`` may name a column already holding the year's Easter Sunday,
    which keeps the generated code small when several columns need it."""
    d = _col(day)
    easter = easter_sunday(F.year(d)) if easter is None else _col(easter)
    expr = None
    for month, dom, name in FIXED_HOLIDAYS:
        cond = (F.month(d) == month) & (F.dayofmonth(d) == dom)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    for offset, name in EASTER_HOLIDAYS:
        expr = expr.when(F.date_diff(d, easter) == offset, name)
    return expr


def is_holiday(day) -> Column:
    return holiday_name(day).isNotNull()


def period_start(day, period: str) -> Column:
    """First day of the day, week (Monday), month or year holding a date."""
    unit = {"day": "day", "week": "week", "month": "month", "year": "year"}[period]
    return F.to_date(F.date_trunc(unit, _col(day).cast("timestamp")))


def dim_date(spark: SparkSession, first_day, last_day) -> DataFrame:
    """Calendar dimension: one row per day from first_day to last_day.

    The bounds are column expressions or values; no row when first > last."""
    first = F.lit(first_day) if not isinstance(first_day, Column) else first_day
    last = F.lit(last_day) if not isinstance(last_day, Column) else last_day
    days = spark.range(1).select(
        F.explode(
            F.when(first <= last, F.sequence(first.cast("date"), last.cast("date"), F.expr("interval 1 day")))
            .otherwise(F.array().cast("array<date>"))
        ).alias("date")
    )
    return with_calendar(days, "date")


def with_calendar(df: DataFrame, day_col: str = "date") -> DataFrame:
    """Calendar columns of a date column (the dim_date layout)."""
    df = df.withColumn("_easter", easter_sunday(F.year(F.col(day_col))))
    d = F.col(day_col)
    return df.select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_weekday(d).alias("iso_weekday"),
        F.weekofyear(d).alias("iso_week"),
        season(d).alias("season"),
        (iso_weekday(d) >= 6).alias("is_weekend"),
        holiday_name(d, "_easter").isNotNull().alias("is_holiday"),
        holiday_name(d, "_easter").alias("holiday_name"),
    )
