"""Parsing of landed vendor deliveries into typed rows.

Deliveries land as rows ``(request_date, feed, series_id, published_at, body)``
with the JSON body as text. JSON leaves are declared as strings and converted
with ``try_cast`` after trimming, so padded numbers parse and "n/a", blanks,
truncated or non-JSON bodies give NULL instead of failing the job. Every parser
is a projection plus at most one grouped aggregate; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasgrid.functions.calendar import friday_strictly_before
from gasgrid.operators.calendar import next_release
from gasgrid.operators.storage import REVISED_FIELDS, latest_vintage

# Storage report series and the region each one reports.
STORAGE_SERIES = {
    "STG-TOTAL-W": "total",
    "STG-EAST-W": "east",
    "STG-MIDWEST-W": "midwest",
    "STG-MOUNTAIN-W": "mountain",
    "STG-PACIFIC-W": "pacific",
    "STG-SOUTHCENTRAL-W": "south_central",
}

# Weekly fundamentals series and their columns; residential and commercial are summed.
SUPPLY_DEMAND_SERIES = {
    "SD-LNG-EXPORTS": "lng_exports_bcfd",
    "SD-DRY-PRODUCTION": "dry_gas_production_bcfd",
    "SD-MEXICO-EXPORTS": "pipeline_exports_mexico_bcfd",
    "SD-INDUSTRIAL": "industrial_demand_bcfd",
    "SD-RESIDENTIAL": "residential",
    "SD-COMMERCIAL": "commercial",
}

# Source tags written with each consensus feed.
PRIMARY_SOURCE = "Barchart"
SECONDARY_SOURCE = "Refinitiv"
MANUAL_SOURCE = "Manual"
REPORT_SOURCE = "EIA_API"
SETTLEMENT_SOURCE = "Barchart"


def _s(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


STORAGE_BODY = T.StructType([T.StructField("response", T.StructType([
    T.StructField("data", T.ArrayType(_s("period", "value")), True)]), True)])
PRIMARY_BODY = T.StructType([T.StructField(
    "results", T.ArrayType(_s("meanEstimate", "highEstimate", "lowEstimate", "numEstimates")), True)])
SECONDARY_BODY = T.StructType([T.StructField(
    "estimates", T.ArrayType(_s("mean", "high", "low", "count")), True)])
MANUAL_BODY = _s("report_date", "mean_estimate_bcf", "source_name")
SETTLEMENT_BODY = T.StructType([T.StructField(
    "results", T.ArrayType(_s("lastPrice", "volume", "openInterest")), True)])
BAR_BODY = T.StructType([T.StructField("results", T.ArrayType(_s("close")), True)])
SERIES_BODY = T.StructType([T.StructField("response", T.StructType([
    T.StructField("data", T.ArrayType(_s("value")), True)]), True)])


def is_json_object(body: Column) -> Column:
    """Whether a text is exactly one JSON object: not cut off, and with nothing after it.

    JSON parsers stop at the end of the first value. So the text is parsed as the first of two items, and
    the second one, a digest that the text can't foresee, must come right after it.
    """
    digest = F.md5(body.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    return F.ltrim(body, F.lit(" \t\r\n")).startswith("{") & F.coalesce(
        F.try_variant_get(pair, "$[1]", "string") == digest, F.lit(False))


def parse_json(body: Column, schema: T.StructType) -> Column:
    """The body's fields; NULL unless it is exactly one JSON object."""
    return F.when(is_json_object(body), F.from_json(body, schema, {"mode": "PERMISSIVE"}))


def number(text: Column, dtype: str = "decimal(10,3)") -> Column:
    """Trimmed text as a number; NULL when it is not one."""
    return F.trim(text).try_cast(dtype)


def count_number(text: Column) -> Column:
    """Trimmed text as a whole count; NULL when it is not numeric."""
    return F.trim(text).try_cast("decimal(20,3)").try_cast("bigint")


def _feed(landed: DataFrame, feed: str) -> DataFrame:
    return landed.filter(F.col("feed") == F.lit(feed))


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def storage_items(body: Column) -> Column:
    return parse_json(body, STORAGE_BODY)["response"]["data"]


def item_of_week(items: Column, report_date: Column) -> Column:
    """The first storage item whose period is the report week."""
    week = F.date_format(report_date, "yyyy-MM-dd")
    return F.try_element_at(F.filter(items, lambda x: F.trim(x["period"]) == week), F.lit(1))


def parse_storage_reports(landed: DataFrame) -> DataFrame:
    """Storage deliveries as typed vintages, one per (report_date, region, published_at).

    The report week is the Friday strictly before the request date; its value
    is the first data item whose period equals that week. Unknown series and
    malformed, empty or unmatched bodies give no row.
    """
    rows = (_feed(landed, "storage")
            .withColumn("region", _lookup(STORAGE_SERIES, F.col("series_id")))
            .filter(F.col("region").isNotNull())
            .withColumn("report_date", friday_strictly_before(F.col("request_date")))
            .withColumn("_item", item_of_week(storage_items(F.col("body")), F.col("report_date")))
            .filter(F.col("_item").isNotNull())
            .withColumn("working_gas_bcf", number(F.col("_item")["value"])))
    # Replays of one delivery collapse; differing bodies resolve by body text.
    return (rows.groupBy("report_date", "region", "published_at")
            .agg(F.min_by("working_gas_bcf", "body").alias("working_gas_bcf")))


def number_vintages(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """The parsed vintages that are not stored, as rows to append.

    Per week and region they count up in the order of their publication, from one more than the highest
    stored revision, or from 0 where none is stored.
    """
    new = parsed.join(stored.select("report_date", "region", "published_at"),
                      ["report_date", "region", "published_at"], "left_anti")
    top = stored.groupBy("report_date", "region").agg(F.max("revision_number").alias("_top"))
    place = F.row_number().over(Window.partitionBy("report_date", "region").orderBy("published_at"))
    return (new.withColumn("_place", place).join(top, ["report_date", "region"], "left")
            .select("report_date", "region", "published_at", "working_gas_bcf",
                    (F.coalesce(F.col("_top"), F.lit(-1)) + F.col("_place")).cast("int").alias("revision_number"),
                    F.lit(REPORT_SOURCE).alias("data_source")))


def storage_report_ingest(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """New storage vintages to append, numbered as revisions of the stored ones."""
    return number_vintages(parse_storage_reports(landed), stored)


def storage_revision_log(new_vintages: DataFrame, stored: DataFrame, tolerance: str = "0.001") -> DataFrame:
    """One row per field a new vintage changes against the latest stored vintage.

    Both values must be non-NULL and differ by more than ``tolerance``, compared
    in decimals. The revision number is the old one plus one for every field
    of a vintage.
    """
    old = latest_vintage(stored).select(
        "report_date", "region", F.col("revision_number").alias("_old_rev"),
        *[F.col(c).alias("_old_" + c) for c in REVISED_FIELDS])
    nv = new_vintages
    for c in REVISED_FIELDS:
        if c not in nv.columns:
            nv = nv.withColumn(c, F.lit(None).cast("decimal(10,3)"))
    paired = nv.join(old, ["report_date", "region"], "inner")
    fields = F.array(*[F.struct(F.lit(c).alias("field_name"),
                                F.col("_old_" + c).cast("decimal(18,3)").alias("old_value"),
                                F.col(c).cast("decimal(18,3)").alias("new_value"))
                       for c in REVISED_FIELDS])
    tol = F.lit(tolerance).cast("decimal(18,3)")
    return (paired.select("report_date", "region", "published_at", "_old_rev",
                          F.inline(fields))
            .filter(F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
                    & (F.abs(F.col("new_value") - F.col("old_value")) > tol))
            .select(F.lit("storage_weekly").alias("table_name"), "report_date", "region", "field_name",
                    "old_value", "new_value",
                    (F.col("new_value") - F.col("old_value")).cast("decimal(18,3)").alias("delta"),
                    "published_at", (F.col("_old_rev") + 1).cast("int").alias("revision_number")))


def _vendor_consensus(landed: DataFrame, feed: str, schema: T.StructType, array_field: str,
                      mean: str, high: str, low: str, count: str, source: str) -> DataFrame:
    first = F.try_element_at(parse_json(F.col("body"), schema)[array_field], F.lit(1))
    return (_feed(landed, feed)
            .withColumn("_r", first)
            .select("request_date", "published_at",
                    number(F.col("_r")[mean]).alias("mean_estimate_bcf"),
                    number(F.col("_r")[high]).alias("high_estimate_bcf"),
                    number(F.col("_r")[low]).alias("low_estimate_bcf"),
                    count_number(F.col("_r")[count]).cast("int").alias("respondent_count"),
                    F.lit(source).alias("source_name"))
            .filter(F.col("mean_estimate_bcf").isNotNull()))


def parse_consensus(landed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Primary, secondary and manual consensus deliveries as typed estimates.

    Vendor estimates belong to the week covered by the first release on or
    after their request date. Manual entries name their week; a blank source
    becomes ``Manual``. Entries without a numeric mean give no row.
    """
    primary = _vendor_consensus(landed, "consensus_primary", PRIMARY_BODY, "results", "meanEstimate",
                                "highEstimate", "lowEstimate", "numEstimates", PRIMARY_SOURCE)
    secondary = _vendor_consensus(landed, "consensus_secondary", SECONDARY_BODY, "estimates", "mean",
                                  "high", "low", "count", SECONDARY_SOURCE)
    vendor = primary.unionByName(secondary)
    weeks = next_release(vendor.select("request_date").distinct(), "request_date", holidays)
    vendor = vendor.join(weeks.select("request_date", F.col("week_ending").alias("report_date")),
                         "request_date").drop("request_date")
    m = parse_json(F.col("body"), MANUAL_BODY)
    src = F.trim(m["source_name"])
    manual = (_feed(landed, "consensus_manual")
              .select(F.trim(m["report_date"]).try_cast("date").alias("report_date"), "published_at",
                      number(m["mean_estimate_bcf"]).alias("mean_estimate_bcf"),
                      F.lit(None).cast("decimal(10,3)").alias("high_estimate_bcf"),
                      F.lit(None).cast("decimal(10,3)").alias("low_estimate_bcf"),
                      F.lit(None).cast("int").alias("respondent_count"),
                      F.when(src.isNull() | (src == ""), F.lit(MANUAL_SOURCE)).otherwise(src)
                      .alias("source_name"))
              .filter(F.col("mean_estimate_bcf").isNotNull() & F.col("report_date").isNotNull()))
    parsed = vendor.unionByName(manual)
    key = ["report_date", "published_at", "source_name"]
    # Repeated deliveries of one estimate collapse to one row.
    return parsed.groupBy(*key).agg(
        F.min_by(F.struct("mean_estimate_bcf", "high_estimate_bcf", "low_estimate_bcf", "respondent_count"),
                 F.struct("mean_estimate_bcf", "high_estimate_bcf", "low_estimate_bcf",
                          "respondent_count")).alias("_v")
    ).select(*key, "_v.*")


def consensus_ingest(landed: DataFrame, stored: DataFrame, holidays: DataFrame) -> DataFrame:
    """Parsed consensus rows whose (report_date, published_at, source_name) is not stored."""
    parsed = parse_consensus(landed, holidays)
    s = stored.select("report_date", "published_at", "source_name")
    cond = ((parsed["report_date"] == s["report_date"]) & (parsed["published_at"] == s["published_at"])
            & parsed["source_name"].eqNullSafe(s["source_name"]))
    return parsed.join(s, cond, "left_anti").select(
        "report_date", "published_at", "mean_estimate_bcf", "high_estimate_bcf", "low_estimate_bcf",
        "respondent_count", "source_name")


def parse_settlements(landed: DataFrame) -> DataFrame:
    """Settlement deliveries: one row per trade date, the earliest delivery winning."""
    first = F.try_element_at(parse_json(F.col("body"), SETTLEMENT_BODY)["results"], F.lit(1))
    rows = (_feed(landed, "settlement").withColumn("_r", first)
            .select(F.col("request_date").alias("trade_date"), "published_at", "body",
                    number(F.col("_r")["lastPrice"], "decimal(8,4)").alias("front_month_settle"),
                    F.coalesce(count_number(F.col("_r")["openInterest"]), F.lit(0)).alias("open_interest"),
                    F.coalesce(count_number(F.col("_r")["volume"]), F.lit(0)).alias("volume"))
            .filter(F.col("front_month_settle").isNotNull()))
    return (rows.groupBy("trade_date")
            .agg(F.min_by(F.struct("front_month_settle", "open_interest", "volume"),
                          F.struct("published_at", "body")).alias("_v"))
            .select("trade_date", F.col("_v.front_month_settle").alias("front_month_settle"),
                    F.lit(None).cast("decimal(8,4)").alias("twelve_month_strip"),
                    F.col("_v.open_interest").cast("bigint").alias("open_interest"),
                    F.col("_v.volume").cast("bigint").alias("volume"),
                    F.lit(SETTLEMENT_SOURCE).alias("data_source")))


def settlement_ingest(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Parsed settlements for trade dates not yet stored."""
    return parse_settlements(landed).join(stored.select("trade_date"), "trade_date", "left_anti")


def parse_minute_bars(landed: DataFrame) -> DataFrame:
    """Minute bars: bar time and close; repeated deliveries of a bar count once."""
    first = F.try_element_at(parse_json(F.col("body"), BAR_BODY)["results"], F.lit(1))
    return (_feed(landed, "minute_bar")
            .select("request_date", F.col("published_at").alias("bar_time"), "body")
            .dropDuplicates(["request_date", "bar_time", "body"])
            .withColumn("close", number(first["close"], "decimal(8,4)")))


def parse_supply_demand(landed: DataFrame) -> DataFrame:
    """Six fundamentals series combined into one row per week ending.

    Each series uses its earliest delivery; a failed series is NULL and the
    row is kept. The row's published_at is the latest among the deliveries used.
    """
    first = F.try_element_at(parse_json(F.col("body"), SERIES_BODY)["response"]["data"], F.lit(1))
    per_series = (_feed(landed, "supply_demand")
                  .withColumn("_col", _lookup(SUPPLY_DEMAND_SERIES, F.col("series_id")))
                  .filter(F.col("_col").isNotNull())
                  .withColumn("_value", number(first["value"], "decimal(8,3)"))
                  .groupBy(F.col("request_date").alias("week_ending_date"), "_col")
                  .agg(F.min("published_at").alias("_pub"),
                       F.min_by("_value", F.struct("published_at", "body")).alias("_value")))
    cols = list(SUPPLY_DEMAND_SERIES.values())
    wide = (per_series.groupBy("week_ending_date").pivot("_col", cols)
            .agg(F.first("_value").alias("v"), F.max("_pub").alias("p")))
    pub = F.greatest(*[F.col(f"{c}_p") for c in cols])
    return wide.select(
        "week_ending_date", pub.alias("published_at"),
        F.col("lng_exports_bcfd_v").alias("lng_exports_bcfd"),
        F.col("dry_gas_production_bcfd_v").alias("dry_gas_production_bcfd"),
        F.col("pipeline_exports_mexico_bcfd_v").alias("pipeline_exports_mexico_bcfd"),
        (F.col("residential_v") + F.col("commercial_v")).cast("decimal(8,3)")
        .alias("residential_commercial_demand_bcfd"),
        F.col("industrial_demand_bcfd_v").alias("industrial_demand_bcfd"),
        F.lit(REPORT_SOURCE).alias("data_source"))


def supply_demand_ingest(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Combined weekly rows whose (week_ending_date, published_at) is not stored."""
    return parse_supply_demand(landed).join(
        stored.select("week_ending_date", "published_at"), ["week_ending_date", "published_at"], "left_anti")


# Feeds whose list of items sits in one field of the body: its schema, that field and the item's value.
LISTED_FEEDS = {
    "consensus_primary": (PRIMARY_BODY, "results", "meanEstimate"),
    "consensus_secondary": (SECONDARY_BODY, "estimates", "mean"),
    "settlement": (SETTLEMENT_BODY, "results", "lastPrice"),
    "minute_bar": (BAR_BODY, "results", "close"),
}
FEEDS = ["storage", "supply_demand", "consensus_manual", *LISTED_FEEDS]


def quarantine(landed: DataFrame) -> DataFrame:
    """Distinct deliveries without a usable value, each with the first ``reason`` that applies.

    - ``unknown_feed``, ``unknown_series``: no ingest reads it;
    - ``not_json``: the body is not exactly one JSON object;
    - ``empty``: the feed's list is absent or has no items;
    - ``unmatched``: no storage item of the report week, or a manual entry without a date;
    - ``not_numeric``: the value is absent or no finite number.
    """
    feed, body = F.col("feed"), F.col("body")
    series = {"storage": STORAGE_SERIES, "supply_demand": SUPPLY_DEMAND_SERIES}
    no_series = F.lit(False)
    for name, known in series.items():
        no_series = no_series | ((feed == name) & ~F.coalesce(F.col("series_id").isin(list(known)), F.lit(False)))
    manual = parse_json(body, MANUAL_BODY)
    data = storage_items(body)
    week = item_of_week(data, friday_strictly_before(F.col("request_date")))
    weekly = parse_json(body, SERIES_BODY)["response"]["data"]
    # Per feed: number of items, whether one belongs to the delivery, and its value.
    items = F.when(feed == "storage", F.size(data)).when(feed == "supply_demand", F.size(weekly)).when(
        feed == "consensus_manual", F.lit(1))
    value = F.when(feed == "storage", week["value"]).when(
        feed == "supply_demand", F.try_element_at(weekly, F.lit(1))["value"]).when(
        feed == "consensus_manual", manual["mean_estimate_bcf"])
    for name, (schema, field, of) in LISTED_FEEDS.items():
        listed = parse_json(body, schema)[field]
        items = items.when(feed == name, F.size(listed))
        value = value.when(feed == name, F.try_element_at(listed, F.lit(1))[of])
    unmatched = F.when(feed == "storage", week.isNull()).when(
        feed == "consensus_manual", F.trim(manual["report_date"]).try_cast("date").isNull()).otherwise(F.lit(False))
    checked = landed.distinct().withColumns({
        "_object": is_json_object(body), "_items": F.coalesce(items, F.lit(0)), "_unmatched": unmatched,
        "_number": number(value, "decimal(38,6)")})
    reason = (F.when(~F.coalesce(feed.isin(FEEDS), F.lit(False)), "unknown_feed").when(no_series, "unknown_series")
              .when(~F.coalesce(F.col("_object"), F.lit(False)), "not_json").when(F.col("_items") < 1, "empty")
              .when(F.col("_unmatched"), "unmatched").when(F.col("_number").isNull(), "not_numeric"))
    return checked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*landed.columns, "reason")
