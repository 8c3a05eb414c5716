"""Weekly storage reports: vintages, derived history, percentiles and the season tracker.

A report value can be revised; each revision is a new row (a vintage) with a
later ``published_at``. Reading "as known at a cutoff" keeps rows published by
then and takes the newest per week and region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasgrid.functions.calendar import (MASK_WINTER_MONTHS, TRADING_WINTER_MONTHS,
                                        iso_week, iso_year, season_label, season_start,
                                        season_target)
from gasgrid.functions.stats import percentile_regime, rank_percentile
from gasgrid.sources.tables import as_date_col, as_instant_col

WEEK_KEY = ["report_date", "region"]
# Measures of a storage vintage that a later vintage may revise.
REVISED_FIELDS = ["working_gas_bcf", "net_change_bcf", "five_year_avg_bcf", "year_ago_bcf"]


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order`` (a ranking window, top 1)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def published_by(df: DataFrame, cutoff, col: str = "published_at") -> DataFrame:
    """Rows published at or before the cutoff; a date means midnight UTC at its start."""
    if cutoff is None:
        return df
    return df.filter(F.col(col) <= as_instant_col(cutoff))


def newest_vintage() -> list[Column]:
    """Order that puts the newest vintage first: highest published_at, then revision."""
    return [F.col("published_at").desc(), F.col("revision_number").desc()]


def latest_vintage(storage: DataFrame, cutoff=None) -> DataFrame:
    """Newest vintage per report week and region."""
    return latest_by(published_by(storage, cutoff), WEEK_KEY, newest_vintage())


def storage_as_of(storage: DataFrame, cutoff=None) -> DataFrame:
    return latest_vintage(storage, cutoff).select(
        "report_date", "region", "published_at", "revision_number", "working_gas_bcf",
        "net_change_bcf", "five_year_avg_bcf", "year_ago_bcf")


def storage_history_columns(latest: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Fill net change, year-ago level and five-year same-week average where empty.

    net change = level - level exactly 7 days earlier; year ago = level exactly
    364 days earlier; five-year average = mean of non-NULL levels with the same
    ISO week in the five preceding ISO years. Stored non-NULL values win.
    Range frames on the day number give the exact-offset lookups without a self-join.
    ``per`` names columns that tell several histories apart, such as the release each was known at.
    """
    lvl = F.col("working_gas_bcf")
    by_day = Window.partitionBy(*per, "region").orderBy(F.unix_date(F.col("report_date")))
    by_week = Window.partitionBy(*per, "region", "_wk").orderBy(F.col("_iy")).rangeBetween(-5, -1)
    derived = (latest
               .withColumn("_wk", iso_week(F.col("report_date")))
               .withColumn("_iy", iso_year(F.col("report_date")))
               .withColumn("_prev", F.max(lvl).over(by_day.rangeBetween(-7, -7)))
               .withColumn("_yago", F.max(lvl).over(by_day.rangeBetween(-364, -364)))
               .withColumn("_avg5", F.avg(lvl.cast("double")).over(by_week)))
    return derived.select(
        *per, "report_date", "region", "published_at", "revision_number", "working_gas_bcf",
        F.coalesce(F.col("net_change_bcf"), lvl - F.col("_prev")).cast("decimal(18,3)")
        .alias("net_change_bcf"),
        F.coalesce(F.col("year_ago_bcf"), F.col("_yago")).cast("decimal(18,3)").alias("year_ago_bcf"),
        F.coalesce(F.col("five_year_avg_bcf").cast("double"), F.col("_avg5").cast("double"))
        .alias("five_year_avg_bcf"))


def same_week_percentile(latest: DataFrame, history: int = 10, per: tuple[str, ...] = ()) -> DataFrame:
    """Percentile of each level among the newest ``history`` same-ISO-week levels before it.

    History rows are earlier latest vintages of the same region and ISO week
    with a non-NULL level. Non-NULL rows read a bounded row frame over the
    non-NULL subset; rows with a NULL level only need the history count.
    ``per`` names columns that tell several histories apart.
    """
    lvl = F.col("working_gas_bcf")
    base = latest.withColumn("_wk", iso_week(F.col("report_date")))
    w = Window.partitionBy(*per, "region", "_wk").orderBy("report_date")
    known = (base.filter(lvl.isNotNull())
             .withColumn("_hist", F.collect_list(lvl.cast("double")).over(w.rowsBetween(-history, -1)))
             .withColumn("history_count", F.size("_hist"))
             .withColumn("percentile", rank_percentile(lvl, F.col("_hist")))
             .drop("_hist"))
    unknown = (base.withColumn("history_count", F.least(
                   F.lit(history), F.count(lvl).over(w.rowsBetween(Window.unboundedPreceding, -1))))
               .filter(lvl.isNull())
               .withColumn("percentile", F.lit(None).cast("double")))
    return (known.unionByName(unknown).drop("_wk")
            .withColumn("history_count", F.col("history_count").cast("int"))
            .withColumn("regime", percentile_regime(F.col("percentile"))))


def storage_percentile(latest: DataFrame, history: int = 10) -> DataFrame:
    return same_week_percentile(latest, history).select(
        "report_date", "region", "working_gas_bcf", "history_count", "percentile", "regime")


def season_projection(df: DataFrame, x: Column, y: Column, target: Column, keys: list[str],
                      order: str, min_rows: int = 3) -> DataFrame:
    """Expanding least-squares line of y on x per key, read at ``target``.

    Adds ``projected`` (1 dp) and ``r_squared`` (3 dp), NULL under ``min_rows``
    usable rows. A flat series has R² 0.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    yd, xd = y.cast("double"), x.cast("double")
    slope, icept = F.regr_slope(yd, xd).over(w), F.regr_intercept(yd, xd).over(w)
    r2, n = F.regr_r2(yd, xd).over(w), F.regr_count(yd, xd).over(w)
    var_y = F.var_pop(F.when(xd.isNotNull(), yd)).over(w)
    ok = n >= min_rows
    return (df.withColumn("projected", F.when(ok, F.bround(icept + slope * target.cast("double"), 1)))
            .withColumn("r_squared", F.when(ok, F.when(var_y == 0, F.lit(0.0))
                                            .otherwise(F.bround(r2, 3)))))


def seasonal_report(latest: DataFrame, winter_months: tuple[int, ...] = TRADING_WINTER_MONTHS,
                    history: int = 15) -> DataFrame:
    """Weekly season tracker per region.

    Same-week history before the season start is the same as same-week history
    before the report: an earlier year's week is at least 52 weeks back, while a
    season is at most seven months long.
    """
    rd = F.col("report_date")
    pct = same_week_percentile(latest, history)
    labelled = (pct.withColumn("season", season_label(rd, winter_months))
                .withColumn("season_start", season_start(rd, winter_months))
                .withColumn("target_date", season_target(rd, winter_months)))
    proj = season_projection(labelled, F.unix_date(rd), F.col("working_gas_bcf"),
                             F.unix_date(F.col("target_date")), ["region", "season_start"], "report_date")
    summary = F.format_string(
        "%s %s week of %s: %s Bcf, %s percentile (%s); end-of-season projection %s Bcf by %s (R2 %s)",
        F.col("region"), F.col("season"), F.col("report_date").cast("string"),
        F.coalesce(F.col("working_gas_bcf").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("percentile").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("regime"), F.lit("n/a")),
        F.coalesce(F.col("projected").cast("string"), F.lit("n/a")),
        F.col("target_date").cast("string"),
        F.coalesce(F.col("r_squared").cast("string"), F.lit("n/a")))
    return proj.select("report_date", "region", "working_gas_bcf", "percentile", "regime", "season",
                       "season_start", "target_date", F.col("projected").alias("projected_bcf"),
                       "r_squared", summary.alias("summary"))


def regime_vs_average(history: DataFrame, band: float = 5.0) -> DataFrame:
    """Regime from the percent deviation of the level from its five-year average."""
    avg = F.col("five_year_avg_bcf")
    dev = F.when(avg != 0, F.lit(100.0) * (F.col("working_gas_bcf").cast("double") - avg) / avg)
    regime = (F.when(dev.isNull(), F.lit(None)).when(dev < -band, F.lit("Deficit"))
              .when(dev > band, F.lit("Surplus")).otherwise(F.lit("Balanced")))
    return history.select("report_date", "region", dev.alias("deviation_pct"), regime.alias("regime"))


def storage_overview(history: DataFrame, n: int = 104) -> DataFrame:
    """The newest ``n`` weeks of total storage (a top-n report)."""
    return (history.filter(F.col("region") == "total")
            .orderBy(F.col("report_date").desc()).limit(n)
            .select("report_date", "working_gas_bcf", "five_year_avg_bcf", "year_ago_bcf"))


def latest_estimates(estimates: DataFrame) -> DataFrame:
    """Newest model estimate per report week (ties: larger estimate)."""
    return latest_by(estimates, ["report_date"],
                     [F.col("generated_at").desc(), F.col("model_estimate_bcf").desc_nulls_last()])


def storage_detail(history: DataFrame, estimates: DataFrame, as_of, weeks: int = 104) -> DataFrame:
    """Latest vintages over a lookback, with the model estimate on the total region only."""
    end = as_date_col(as_of)
    rows = history.filter(F.col("report_date").between(F.date_sub(end, 7 * weeks), end))
    est = latest_estimates(estimates).select(F.col("report_date").alias("_rd"), "model_estimate_bcf")
    joined = rows.join(est, (rows["report_date"] == est["_rd"]) & (rows["region"] == F.lit("total")), "left")
    return joined.select("report_date", "region", "working_gas_bcf", "net_change_bcf", "model_estimate_bcf")


def recent_changes(detail: DataFrame, n: int = 52) -> DataFrame:
    """The last ``n`` non-NULL weekly net changes per region, flagged when storage fell."""
    w = Window.partitionBy("region").orderBy(F.col("report_date").desc())
    return (detail.filter(F.col("net_change_bcf").isNotNull())
            .withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n)
            .select("report_date", "region", "net_change_bcf",
                    (F.col("net_change_bcf") < 0).alias("is_withdrawal")))


def season_labels(storage: DataFrame) -> DataFrame:
    """Mask season, trading season, season start and projection target per report date."""
    rd = F.col("report_date")
    return (storage.select("report_date").distinct()
            .select("report_date",
                    season_label(rd, MASK_WINTER_MONTHS).alias("mask_season"),
                    season_label(rd, TRADING_WINTER_MONTHS).alias("trading_season"),
                    season_start(rd, TRADING_WINTER_MONTHS).alias("season_start"),
                    season_target(rd, MASK_WINTER_MONTHS).alias("target")))


def revision_history(storage: DataFrame, tolerance: str = "0.001") -> DataFrame:
    """Every stored vintage after the first of its week and region, per field it changed.

    Vintages are ordered by publication (then revision number) within a week
    and region, and each is compared with the one before it: a field is logged
    when both values are non-NULL and differ by more than ``tolerance`` in
    decimals, as the landing-time revision log does. A window per week and
    region holds only that week's few vintages.
    """
    w = Window.partitionBy(*WEEK_KEY).orderBy("published_at", "revision_number")
    vint = storage.select(*WEEK_KEY, "published_at", "revision_number", *REVISED_FIELDS).distinct()
    paired = vint.select(*WEEK_KEY, "published_at", "revision_number", F.row_number().over(w).alias("_seq"),
                         F.array(*[F.struct(F.lit(c).alias("field_name"),
                                            F.lag(c).over(w).cast("decimal(18,3)").alias("old_value"),
                                            F.col(c).cast("decimal(18,3)").alias("new_value"))
                                   for c in REVISED_FIELDS]).alias("_fields"))
    tol = F.lit(tolerance).cast("decimal(18,3)")
    return (paired.filter(F.col("_seq") > 1)
            .select(*WEEK_KEY, "published_at", "revision_number", F.inline("_fields"))
            .filter(F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
                    & (F.abs(F.col("new_value") - F.col("old_value")) > tol))
            .select(F.lit("storage_weekly").alias("table_name"), *WEEK_KEY, "field_name", "old_value",
                    "new_value", (F.col("new_value") - F.col("old_value")).cast("decimal(18,3)").alias("delta"),
                    "published_at", F.col("revision_number").cast("int").alias("revision_number")))


def season_end_scenarios(latest: DataFrame) -> DataFrame:
    """Where each level would end its season if the remaining weeks went as in each earlier year.

    The change of an earlier year is read at the same distance of whole weeks, k times 364 days before. Both
    its ends are looked up by region and date, so the work is one row per report and earlier year.
    """
    level = latest.filter(F.col("working_gas_bcf").isNotNull()).select("region", "report_date", "working_gas_bcf")
    target = season_target(F.col("report_date"), TRADING_WINTER_MONTHS)
    left = 7 * F.floor(F.datediff(target, "report_date") / 7).cast("int")
    rows = level.withColumns({"target_date": target, "_left": left})
    first = level.groupBy("region").agg(F.min("report_date").alias("_first"))
    years = F.floor(F.datediff("report_date", "_first") / 364).cast("int")
    asked = rows.join(first, "region").filter(years > 0).select(
        "region", "report_date", "working_gas_bcf", "_left", F.explode(F.sequence(F.lit(1), years)).alias("_k"))

    def at(name: str) -> DataFrame:
        return level.select("region", F.col("report_date").alias(f"_{name}"), F.col("working_gas_bcf").alias(f"_{name}_bcf"))

    asked = asked.withColumn("_then", F.date_sub("report_date", 364 * F.col("_k")))
    asked = asked.withColumn("_end", F.date_add("_then", F.col("_left")))
    scenario = F.col("working_gas_bcf") + F.col("_end_bcf") - F.col("_then_bcf")
    found = asked.join(at("then"), ["region", "_then"]).join(at("end"), ["region", "_end"]).groupBy(
        "region", "report_date").agg(
        F.count(F.lit(1)).alias("years"), F.min(scenario).alias("low_bcf"), F.avg(scenario.cast("double")).alias("mean_bcf"),
        F.max(scenario).alias("high_bcf"))
    outcome = at("end").withColumnRenamed("_end_bcf", "outcome_bcf")
    return (rows.join(found, ["region", "report_date"], "left").withColumn("_end", F.date_add("report_date", F.col("_left")))
            .join(outcome, ["region", "_end"], "left")
            .select("report_date", "region", "working_gas_bcf", "target_date",
                    F.coalesce("years", F.lit(0)).cast("int").alias("years"), F.col("low_bcf").cast("decimal(18,3)"),
                    "mean_bcf", F.col("high_bcf").cast("decimal(18,3)"), "outcome_bcf"))
