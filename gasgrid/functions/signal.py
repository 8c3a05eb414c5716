"""The directional trading-signal rule and outcome rules as Column expressions.

Rule, with threshold t:
  sign  = +1 in winter, else -1
  shift = -t/2 when drift > drift_threshold, +t/2 when drift < -drift_threshold, else 0
  scale = 1.3 when percentile < 25, 0.7 when percentile > 75, else 1
  z     = (sign * surprise + shift) * scale
  signal = sign(z) when |z| > t, else 0
  confidence = min(1, 0.5 + (|z| - t) / (3t)) for a call, 0.5 * (1 - |z| / t) when neutral
A NULL drift or percentile is neutral; a NULL surprise gives NULL signal and confidence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signal_z(surprise: Column, drift: Column, percentile: Column, is_winter: Column,
             threshold: float = 3.0, drift_threshold: float = 0.05,
             winter_sign: int = 1) -> Column:
    s = surprise.cast("double")
    sign = F.when(is_winter, F.lit(float(winter_sign))).otherwise(F.lit(float(-winter_sign)))
    d = drift.cast("double")
    shift = (F.when(d > drift_threshold, F.lit(-threshold / 2))
             .when(d < -drift_threshold, F.lit(threshold / 2))
             .otherwise(F.lit(0.0)))
    p = percentile.cast("double")
    scale = F.when(p < 25, F.lit(1.3)).when(p > 75, F.lit(0.7)).otherwise(F.lit(1.0))
    return (sign * s + shift) * scale


def directional_signal(z: Column, threshold: float = 3.0) -> Column:
    """+1, -1 or 0 as a smallint; NULL when z is NULL."""
    return (F.when(z.isNull(), F.lit(None))
            .when(F.abs(z) > threshold, F.signum(z))
            .otherwise(F.lit(0.0))).cast("smallint")


def signal_confidence(z: Column, threshold: float = 3.0) -> Column:
    """Confidence in [0, 1], 3 decimals."""
    a = F.abs(z)
    raw = F.when(a > threshold,
                 F.least(F.lit(1.0), F.lit(0.5) + (a - threshold) / (3 * threshold))
                 ).otherwise(F.lit(0.5) * (F.lit(1.0) - a / threshold))
    return F.bround(raw, 3).cast("decimal(5,3)")


def band_signal(move: Column, band: float = 0.02) -> Column:
    """+1 above +band, -1 below -band, else 0; NULL for an unknown move."""
    m = move.cast("double")
    return (F.when(m.isNull(), F.lit(None))
            .when(m > band, F.lit(1)).when(m < -band, F.lit(-1))
            .otherwise(F.lit(0))).cast("smallint")


def sign_signal(move: Column) -> Column:
    """Sign of the move; 0 when unknown."""
    return F.coalesce(F.signum(move.cast("double")), F.lit(0.0)).cast("smallint")


def signal_label(signal: Column) -> Column:
    return (F.when(signal == 1, F.lit("Bullish"))
            .when(signal == -1, F.lit("Bearish"))
            .when(signal == 0, F.lit("Neutral")))
