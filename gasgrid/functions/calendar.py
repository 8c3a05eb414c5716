"""Calendar expressions: report weeks, release days and seasons.

The weekly storage report is released on Thursday of its Monday-based week, or
on Friday when that Monday is an exchange holiday, at 10:30 New York time. It
covers the week ending the Friday strictly before the release.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RELEASE_ZONE = "America/New_York"
RELEASE_HOUR = 10
RELEASE_MINUTE = 30

# Winter months of the demand masks and features (October to March).
MASK_WINTER_MONTHS = (10, 11, 12, 1, 2, 3)
# Winter months of the trading signal and season tracker (November to March).
TRADING_WINTER_MONTHS = (11, 12, 1, 2, 3)


def week_monday(d: Column) -> Column:
    """Monday of the date's Monday-based week."""
    return F.trunc(d, "week")


def friday_strictly_before(d: Column) -> Column:
    """The Friday strictly before a date (Thursday - 6, Friday - 7, Saturday - 1)."""
    return F.date_sub(d, F.pmod(F.weekday(d) - F.lit(5), F.lit(7)) + F.lit(1))


def release_day(monday: Column, monday_is_holiday: Column) -> Column:
    """Thursday of the week, or Friday when its Monday is a holiday."""
    return F.date_add(monday, F.when(monday_is_holiday, F.lit(4)).otherwise(F.lit(3)))


def release_instant(release_date: Column) -> Column:
    """10:30 New York time on the release date, as a UTC instant."""
    return F.make_timestamp(
        F.year(release_date), F.month(release_date), F.dayofmonth(release_date),
        F.lit(RELEASE_HOUR), F.lit(RELEASE_MINUTE), F.lit(0), F.lit(RELEASE_ZONE))


def in_months(d: Column, months: tuple[int, ...]) -> Column:
    return F.month(d).isin(list(months))


def season_label(d: Column, months: tuple[int, ...]) -> Column:
    return F.when(in_months(d, months), F.lit("winter")).otherwise(F.lit("summer"))


def season_start(d: Column, winter_months: tuple[int, ...] = TRADING_WINTER_MONTHS) -> Column:
    """1 November on or before the date in winter, else 1 April of the year.

    An October date outside the winter months starts its season on 1 April.
    """
    y = F.year(d)
    nov_start = F.when(F.month(d) >= 11, F.make_date(y, F.lit(11), F.lit(1))).otherwise(
        F.make_date(y - 1, F.lit(11), F.lit(1)))
    return F.when(in_months(d, winter_months), nov_start).otherwise(
        F.make_date(y, F.lit(4), F.lit(1)))


def season_target(d: Column, winter_months: tuple[int, ...] = MASK_WINTER_MONTHS) -> Column:
    """The coming 1 April for winter dates, else the coming 1 November."""
    y = F.year(d)
    coming_apr = F.when(F.month(d) >= 4, F.make_date(y + 1, F.lit(4), F.lit(1))).otherwise(
        F.make_date(y, F.lit(4), F.lit(1)))
    coming_nov = F.when(F.month(d) >= 11, F.make_date(y + 1, F.lit(11), F.lit(1))).otherwise(
        F.make_date(y, F.lit(11), F.lit(1)))
    return F.when(in_months(d, winter_months), coming_apr).otherwise(coming_nov)


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d)
