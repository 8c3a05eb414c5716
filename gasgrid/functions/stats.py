"""Small statistics expressions over array columns and groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_percentile(level: Column, history: Column) -> Column:
    """Rank percentile of a level among an array of history values.

    With L values below the level and R at or below it, out of n:
    (L + R + [R > L]) * 50 / n, rounded to 1 decimal; 50 with no history and
    NULL for a NULL level.
    """
    x = level.cast("double")
    n = F.size(history)
    below = F.size(F.filter(history, lambda h: h < x))
    at_or_below = F.size(F.filter(history, lambda h: h <= x))
    bump = F.when(at_or_below > below, F.lit(1)).otherwise(F.lit(0))
    pct = F.bround((below + at_or_below + bump) * F.lit(50.0) / n, 1)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(n == 0, F.lit(50.0)).otherwise(pct)


def percentile_regime(pct: Column, low: float = 35.0, high: float = 65.0) -> Column:
    """Above 65 Surplus, below 35 Deficit, else Balanced; NULL with the percentile."""
    return (F.when(pct.isNull(), F.lit(None))
            .when(pct > high, F.lit("Surplus"))
            .when(pct < low, F.lit("Deficit"))
            .otherwise(F.lit("Balanced")))


def array_mean(arr: Column) -> Column:
    """Mean of a double array; NULL for an empty one."""
    return F.try_divide(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x), F.size(arr).cast("double"))


def array_pop_std(arr: Column, mean: Column) -> Column:
    """Population deviation of a double array around its precomputed mean column; NULL when empty.

    The mean rides in the fold's accumulator, so it is evaluated once per row
    even when the optimizer inlines its expression (a column referenced inside
    a lambda would otherwise be recomputed for every element).
    """
    init = F.struct(F.lit(0.0).alias("ss"), mean.cast("double").alias("m"))
    folded = F.aggregate(arr, init, lambda acc, x: F.struct(
        (acc["ss"] + (x - acc["m"]) * (x - acc["m"])).alias("ss"), acc["m"].alias("m")))
    return F.sqrt(F.try_divide(folded["ss"], F.size(arr).cast("double")))


def leading_count(arr: Column, pred, carry: Column | None = None) -> Column:
    """Number of leading elements of an array that satisfy ``pred(x, c)``.

    ``c`` is ``carry`` (for example a per-row threshold), passed through the
    fold's accumulator so it is evaluated once per row, not once per element.
    """
    c0 = carry if carry is not None else F.lit(None)
    init = F.struct(F.lit(0).alias("n"), F.lit(True).alias("run"), c0.alias("c"))

    def step(acc, x):
        ok = acc["run"] & pred(x, acc["c"])
        return F.struct(F.when(ok, acc["n"] + 1).otherwise(acc["n"]).alias("n"), ok.alias("run"),
                        acc["c"].alias("c"))
    return F.aggregate(arr, init, step)["n"]
