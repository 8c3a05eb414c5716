"""Temperature conversions and degree days as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degree-day base temperature in degrees Fahrenheit.
BASE_F = 65.0


def kelvin_to_celsius(k: Column) -> Column:
    return k - F.lit(273.15)


def celsius_to_fahrenheit(c: Column) -> Column:
    return c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def hdd(f: Column, base: float = BASE_F) -> Column:
    """Heating degree days, max(0, base - F); NULL stays NULL."""
    return F.when(f.isNotNull(), F.greatest(F.lit(0.0), F.lit(base) - f))


def cdd(f: Column, base: float = BASE_F) -> Column:
    """Cooling degree days, max(0, F - base); NULL stays NULL."""
    return F.when(f.isNotNull(), F.greatest(F.lit(0.0), f - F.lit(base)))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)
