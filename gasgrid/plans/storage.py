"""Registered storage, consensus and calendar jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gasgrid.operators import calendar, consensus, gaps, storage
from gasgrid.plans.inputs import DEFAULT_AS_OF, Tables
from gasgrid.sources.tables import table_scan


def table_scan_lookback(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        lookback_months: int = 36) -> DataFrame:
    """Every stored storage vintage of the last 36 months up to as_of."""
    t = Tables(spark, data_dir)
    return table_scan(t.storage_weekly, "report_date", as_of, lookback_months).select(
        "report_date", "published_at", "region", "working_gas_bcf", "revision_number")


def storage_as_of(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Storage per week and region as known at a cutoff (all rows by default)."""
    return storage.storage_as_of(Tables(spark, data_dir).storage_weekly, cutoff)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.storage_history_columns(storage.latest_vintage(Tables(spark, data_dir).storage_weekly))


def storage_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest vintages with net change, year-ago level and five-year average filled in."""
    return history(spark, data_dir).select(
        "report_date", "region", "working_gas_bcf", "net_change_bcf", "year_ago_bcf", "five_year_avg_bcf")


def storage_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-ISO-week rank percentile and regime of each latest level."""
    return storage.storage_percentile(storage.latest_vintage(Tables(spark, data_dir).storage_weekly))


def seasonal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly season tracker with end-of-season projection."""
    return storage.seasonal_report(storage.latest_vintage(Tables(spark, data_dir).storage_weekly))


def season_end_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where storage could end the season if its remaining weeks went as in each earlier year."""
    return storage.season_end_scenarios(storage.latest_vintage(Tables(spark, data_dir).storage_weekly))


def regime_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime from the deviation of the level from its five-year average."""
    return storage.regime_vs_average(history(spark, data_dir))


def storage_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 104 weeks of total storage."""
    return storage.storage_overview(history(spark, data_dir))


def storage_detail(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   weeks: int = 104) -> DataFrame:
    """Latest vintages of all regions over a lookback, with the model estimate on total."""
    return storage.storage_detail(history(spark, data_dir), Tables(spark, data_dir).estimate_log,
                                  as_of, weeks)


def recent_changes(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The last 52 non-NULL net changes per region."""
    return storage.recent_changes(storage_detail(spark, data_dir, as_of))


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season labels per storage report date."""
    return storage.season_labels(Tables(spark, data_dir).storage_weekly)


def latest_consensus(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """The consensus in force per report week."""
    return consensus.latest_consensus(Tables(spark, data_dir).consensus_weekly, cutoff)


def release_calendar(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2019, 1, 1),
                     end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Release date, instant and covered week per report week."""
    return calendar.release_calendar(spark, Tables(spark, data_dir).exchange_holidays, start, end)


def consensus_coverage(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2022, 1, 1),
                       end: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Consensus row count, coverage and largest estimate per calendar week."""
    t = Tables(spark, data_dir)
    cal = calendar.release_calendar(spark, t.exchange_holidays, start, end)
    return consensus.consensus_coverage(cal, t.consensus_weekly)


def next_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next release on or after each landed request date."""
    t = Tables(spark, data_dir)
    dates = t.landed_responses.select("request_date").distinct()
    return calendar.next_release(dates, "request_date", t.exchange_holidays).select(
        "request_date", "next_release_date", "week_ending")


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of missing dates in the stored series, as a list for backfills."""
    t = Tables(spark, data_dir)
    stored = gaps.stored_dates(t.storage_weekly, t.supply_demand_weekly, t.futures_settles, t.regional_forecasts)
    return gaps.data_gaps(stored, t.exchange_holidays)


def storage_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored storage vintage after the first, per field it changed against the one before."""
    return storage.revision_history(Tables(spark, data_dir).storage_weekly)


_LATEST = """
l AS (SELECT * FROM storage_weekly
      QUALIFY row_number() OVER (PARTITION BY report_date, region
                                 ORDER BY published_at DESC, revision_number DESC) = 1),
h AS (SELECT *, weekofyear(report_date) AS wk, isoyear(report_date) AS iy FROM l),
hc AS (
  SELECT h.report_date, h.region, h.working_gas_bcf,
         CAST(COALESCE(h.net_change_bcf, h.working_gas_bcf - p.working_gas_bcf) AS DECIMAL(18,3))
           AS net_change_bcf,
         CAST(COALESCE(h.year_ago_bcf, y.working_gas_bcf) AS DECIMAL(18,3)) AS year_ago_bcf,
         COALESCE(CAST(h.five_year_avg_bcf AS DOUBLE),
                  (SELECT AVG(CAST(x.working_gas_bcf AS DOUBLE)) FROM h x
                   WHERE x.region = h.region AND x.wk = h.wk AND x.iy BETWEEN h.iy - 5 AND h.iy - 1))
           AS five_year_avg_bcf
  FROM h
  LEFT JOIN l p ON p.region = h.region AND p.report_date = h.report_date - 7
  LEFT JOIN l y ON y.region = h.region AND y.report_date = h.report_date - 364)
"""

# Latest vintages (l) and their derived history columns (hc), for statements of other jobs.
LATEST_VINTAGE_CTES = _LATEST

STORAGE_AS_OF_SQL = "WITH " + _LATEST + """
SELECT report_date, region, published_at, revision_number, working_gas_bcf, net_change_bcf,
       five_year_avg_bcf, year_ago_bcf FROM l
"""

STORAGE_HISTORY_COLUMNS_SQL = "WITH " + _LATEST + "SELECT * FROM hc"

STORAGE_PERCENTILE_SQL = "WITH " + _LATEST + """,
hist AS (
  SELECT c.report_date, c.region, x.working_gas_bcf AS v,
         row_number() OVER (PARTITION BY c.report_date, c.region ORDER BY x.report_date DESC) AS rn
  FROM h c JOIN h x ON x.region = c.region AND x.wk = c.wk AND x.report_date < c.report_date
                   AND x.working_gas_bcf IS NOT NULL),
agg AS (
  SELECT c.report_date, c.region, c.working_gas_bcf, COUNT(hh.v) AS n,
         COUNT(CASE WHEN hh.v < c.working_gas_bcf THEN 1 END) AS lo,
         COUNT(CASE WHEN hh.v <= c.working_gas_bcf THEN 1 END) AS le
  FROM h c LEFT JOIN hist hh ON hh.report_date = c.report_date AND hh.region = c.region AND hh.rn <= 10
  GROUP BY ALL),
p AS (
  SELECT report_date, region, working_gas_bcf, CAST(n AS INTEGER) AS history_count,
         CASE WHEN working_gas_bcf IS NULL THEN NULL WHEN n = 0 THEN 50.0
              ELSE round_even((lo + le + CASE WHEN le > lo THEN 1 ELSE 0 END) * 50.0 / n, 1) END
           AS percentile
  FROM agg)
SELECT *, CASE WHEN percentile IS NULL THEN NULL WHEN percentile > 65 THEN 'Surplus'
               WHEN percentile < 35 THEN 'Deficit' ELSE 'Balanced' END AS regime
FROM p
"""

REGIME_VS_AVERAGE_SQL = "WITH " + _LATEST + """,
d AS (SELECT report_date, region,
             CASE WHEN five_year_avg_bcf <> 0 THEN
               100.0 * (CAST(working_gas_bcf AS DOUBLE) - five_year_avg_bcf) / five_year_avg_bcf END
               AS deviation_pct
      FROM hc)
SELECT *, CASE WHEN deviation_pct IS NULL THEN NULL WHEN deviation_pct < -5 THEN 'Deficit'
               WHEN deviation_pct > 5 THEN 'Surplus' ELSE 'Balanced' END AS regime
FROM d
"""

STORAGE_OVERVIEW_SQL = "WITH " + _LATEST + """
SELECT report_date, working_gas_bcf, five_year_avg_bcf, year_ago_bcf FROM hc
WHERE region = 'total' ORDER BY report_date DESC LIMIT 104
"""

STORAGE_DETAIL_SQL = "WITH " + _LATEST + """,
e AS (SELECT * FROM estimate_log
      QUALIFY row_number() OVER (PARTITION BY report_date
                                 ORDER BY generated_at DESC, model_estimate_bcf DESC NULLS LAST) = 1)
SELECT hc.report_date, hc.region, hc.working_gas_bcf, hc.net_change_bcf,
       CASE WHEN hc.region = 'total' THEN e.model_estimate_bcf END AS model_estimate_bcf
FROM hc LEFT JOIN e ON e.report_date = hc.report_date
WHERE hc.report_date BETWEEN DATE '2026-03-27' - 728 AND DATE '2026-03-27'
"""

RECENT_CHANGES_SQL = "WITH " + _LATEST + """
SELECT report_date, region, net_change_bcf, net_change_bcf < 0 AS is_withdrawal FROM hc
WHERE report_date BETWEEN DATE '2026-03-27' - 728 AND DATE '2026-03-27' AND net_change_bcf IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY report_date DESC) <= 52
"""

TABLE_SCAN_LOOKBACK_SQL = """
SELECT report_date, published_at, region, working_gas_bcf, revision_number FROM storage_weekly
WHERE report_date >= DATE '2023-03-27' AND report_date <= DATE '2026-03-27'
"""

LATEST_CONSENSUS_SQL = """
SELECT report_date, published_at, source_name, mean_estimate_bcf, high_estimate_bcf,
       low_estimate_bcf, respondent_count
FROM consensus_weekly
QUALIFY row_number() OVER (PARTITION BY report_date
                           ORDER BY published_at DESC, source_name ASC NULLS LAST) = 1
"""

_CALENDAR = """
w AS (SELECT CAST(g AS DATE) AS week_start
      FROM generate_series(CAST(date_trunc('week', DATE '{start}') AS TIMESTAMP),
                           CAST(date_trunc('week', DATE '{end}') AS TIMESTAMP), INTERVAL 7 DAY) t(g)),
cal AS (
  SELECT w.week_start,
         w.week_start + CASE WHEN w.week_start IN (SELECT holiday_date FROM exchange_holidays)
                             THEN 4 ELSE 3 END AS release_date
  FROM w)
"""

RELEASE_CALENDAR_SQL = "WITH " + _CALENDAR.format(start="2019-01-01", end="2026-12-31") + """
SELECT week_start, release_date,
       timezone('America/New_York', CAST(release_date AS TIMESTAMP) + INTERVAL 10 HOUR + INTERVAL 30 MINUTE)
         AS release_instant,
       release_date - CAST(((isodow(release_date) - 1) - 5 + 7) % 7 + 1 AS INTEGER) AS week_ending
FROM cal
"""

CONSENSUS_COVERAGE_SQL = "WITH " + _CALENDAR.format(start="2022-01-01", end="2026-03-27") + """,
c2 AS (SELECT release_date, release_date - CAST(((isodow(release_date) - 1) - 5 + 7) % 7 + 1 AS INTEGER) AS week_ending
       FROM cal)
SELECT c2.week_ending, c2.release_date, COUNT(c.report_date) AS row_count, COUNT(c.report_date) > 0 AS covered,
       MAX(c.mean_estimate_bcf) AS max_mean_estimate_bcf
FROM c2 LEFT JOIN consensus_weekly c ON c.report_date = c2.week_ending
GROUP BY ALL
"""

NEXT_RELEASE_SQL = """
WITH d AS (SELECT DISTINCT request_date, CAST(date_trunc('week', request_date) AS DATE) AS mon
           FROM landed_responses),
r AS (SELECT request_date,
             mon + CASE WHEN mon IN (SELECT holiday_date FROM exchange_holidays) THEN 4 ELSE 3 END AS this_rel,
             mon + 7 + CASE WHEN mon + 7 IN (SELECT holiday_date FROM exchange_holidays) THEN 4 ELSE 3 END
               AS next_rel
      FROM d),
n AS (SELECT request_date, CASE WHEN this_rel >= request_date THEN this_rel ELSE next_rel END AS next_release_date
      FROM r)
SELECT request_date, next_release_date,
       next_release_date - CAST(((isodow(next_release_date) - 1) - 5 + 7) % 7 + 1 AS INTEGER) AS week_ending
FROM n
"""

SEASON_LABELS_SQL = """
SELECT DISTINCT report_date,
  CASE WHEN month(report_date) IN (10, 11, 12, 1, 2, 3) THEN 'winter' ELSE 'summer' END AS mask_season,
  CASE WHEN month(report_date) IN (11, 12, 1, 2, 3) THEN 'winter' ELSE 'summer' END AS trading_season,
  CASE WHEN month(report_date) IN (11, 12) THEN make_date(year(report_date), 11, 1)
       WHEN month(report_date) IN (1, 2, 3) THEN make_date(year(report_date) - 1, 11, 1)
       ELSE make_date(year(report_date), 4, 1) END AS season_start,
  CASE WHEN month(report_date) IN (10, 11, 12) THEN make_date(year(report_date) + 1, 4, 1)
       WHEN month(report_date) IN (1, 2, 3) THEN make_date(year(report_date), 4, 1)
       ELSE make_date(year(report_date), 11, 1) END AS target
FROM storage_weekly
"""

STORAGE_REVISION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT report_date, region, published_at, revision_number, working_gas_bcf, net_change_bcf,
                  five_year_avg_bcf, year_ago_bcf FROM storage_weekly),
p AS (SELECT *, row_number() OVER w AS seq,
             lag(working_gas_bcf) OVER w AS o_w, lag(net_change_bcf) OVER w AS o_n,
             lag(five_year_avg_bcf) OVER w AS o_f, lag(year_ago_bcf) OVER w AS o_y
      FROM v WINDOW w AS (PARTITION BY report_date, region ORDER BY published_at, revision_number)),
u AS (SELECT report_date, region, published_at, revision_number, 'working_gas_bcf' AS field_name,
             o_w AS old_value, working_gas_bcf AS new_value FROM p WHERE seq > 1
      UNION ALL SELECT report_date, region, published_at, revision_number, 'net_change_bcf', o_n, net_change_bcf
      FROM p WHERE seq > 1
      UNION ALL SELECT report_date, region, published_at, revision_number, 'five_year_avg_bcf', o_f,
             five_year_avg_bcf FROM p WHERE seq > 1
      UNION ALL SELECT report_date, region, published_at, revision_number, 'year_ago_bcf', o_y, year_ago_bcf
      FROM p WHERE seq > 1)
SELECT 'storage_weekly' AS table_name, report_date, region, field_name,
       CAST(old_value AS DECIMAL(18,3)) AS old_value, CAST(new_value AS DECIMAL(18,3)) AS new_value,
       CAST(new_value - old_value AS DECIMAL(18,3)) AS delta, published_at, revision_number
FROM u WHERE old_value IS NOT NULL AND new_value IS NOT NULL AND ABS(new_value - old_value) > 0.001
"""

DATA_GAPS_SQL = """
WITH stored AS (
  SELECT DISTINCT 'storage' AS source, region AS series, report_date AS day, 7 AS step FROM storage_weekly
  UNION SELECT 'fundamentals', 'all', week_ending_date, 7 FROM supply_demand_weekly
  UNION SELECT 'settlement', 'all', trade_date, 1 FROM futures_settles
  UNION SELECT 'model_run', model_name || '|' || init_hour, forecast_date, 1 FROM regional_forecasts
        WHERE model_name <> 'ACTUAL'
  UNION SELECT 'observation', region, valid_date, 1 FROM regional_forecasts
        WHERE model_name = 'ACTUAL' AND lead_days = 0),
spans AS (SELECT source, series, step, min(day) AS first,
                 (SELECT max(day) FROM stored n WHERE n.source = s.source) AS last
          FROM stored s GROUP BY ALL),
due AS (SELECT source, series, CAST(unnest(generate_series(first, last, to_days(step))) AS DATE) AS day FROM spans),
open AS (SELECT * FROM due WHERE source <> 'settlement'
         OR (isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM exchange_holidays))),
flagged AS (SELECT o.*, s.day IS NULL AS missing FROM open o LEFT JOIN stored s USING (source, series, day)),
-- A stretch is named by the number of dates present before it.
stretches AS (SELECT *, count(*) FILTER (WHERE NOT missing) OVER (PARTITION BY source, series ORDER BY day) AS present
              FROM flagged)
SELECT source, series, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing
FROM stretches WHERE missing GROUP BY source, series, present
"""

SEASON_END_SCENARIOS_SQL = """
WITH l AS (SELECT report_date, region, working_gas_bcf AS level FROM storage_weekly
           QUALIFY row_number() OVER (PARTITION BY report_date, region
                                      ORDER BY published_at DESC, revision_number DESC) = 1),
r AS (SELECT *, CASE WHEN month(report_date) >= 11 THEN make_date(year(report_date) + 1, 4, 1)
                     WHEN month(report_date) <= 3 THEN make_date(year(report_date), 4, 1)
                     ELSE make_date(year(report_date), 11, 1) END AS target_date
      FROM l WHERE level IS NOT NULL),
h AS (SELECT *, CAST((target_date - report_date) // 7 * 7 AS INT) AS days FROM r),
s AS (SELECT h.report_date, h.region, h.level + b.level - a.level AS scenario
      FROM h JOIN l a ON a.region = h.region AND a.report_date < h.report_date AND (h.report_date - a.report_date) % 364 = 0
             JOIN l b ON b.region = h.region AND b.report_date = a.report_date + h.days
      WHERE a.level IS NOT NULL AND b.level IS NOT NULL)
SELECT h.report_date, h.region, h.level AS working_gas_bcf, h.target_date, count(s.scenario) AS years,
       min(s.scenario) AS low_bcf, avg(s.scenario) AS mean_bcf, max(s.scenario) AS high_bcf, any_value(o.level) AS outcome_bcf
FROM h LEFT JOIN s USING (report_date, region)
LEFT JOIN l o ON o.region = h.region AND o.report_date = h.report_date + h.days
GROUP BY ALL
"""
