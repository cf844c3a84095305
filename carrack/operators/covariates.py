"""Covariates: exchange rates, commodity prices, national accounts, REER.

All covariate tables are keyed by month (and country), so their size is set
by the calendar and the country list, never by trade volume.  They are
joined to trade rows by broadcast after a row-count check
(``operators.joins``); the joins match months exactly and never carry a
value forward.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrack.functions.codes import add_months_id, month_id_of_date, month_index, month_start, partner_id
from carrack.operators.joins import join_small, small_side

# Commodity series of the catalogue, in the order their columns appear in
# wide tables (energy, then metals, then agriculture).
COMMODITY_CODES = [
    "DCOILWTICO", "DCOILBRENTEU", "DHHNGSP",
    "PCOPPUSDM", "PALUMUSDM", "PNICKUSDM", "PZINCUSDM", "PTINUSDM", "PLEADUSDM", "PIORECRUSDM",
    "PWHEAMTUSDM", "PMAIZMTUSDM", "PSOYBUSDM", "PRICENPQUSDM", "PCOFFOTMUSDM", "PCOCOUSDM",
    "PSUGAISAUSDM", "PCOTTINDUSDM",
]

# Standard national-accounts names: (text the source name must contain,
# standard column), tried in this order, case-sensitively.
INDICATOR_NAMES = [
    ("GDP", "gdp_constant_sa"),
    ("Gross domestic product", "gdp_constant_sa"),
    ("Final consumption expenditure", "final_consumption_constant_sa"),
    ("Gross capital formation", "gross_capital_formation_constant_sa"),
    ("Changes in inventories", "changes_inventories_constant_sa"),
]
INDICATOR_COLUMNS = ["gdp_constant_sa", "final_consumption_constant_sa",
                     "gross_capital_formation_constant_sa", "changes_inventories_constant_sa"]
# Words that select national-accounts rows, matched ignoring case.
INDICATOR_KEYWORDS = ["gdp", "consumption expenditure", "capital formation", "inventories"]

_FX_BODY = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("rates", T.MapType(T.StringType(), T.StringType())),
])


# ---------------------------------------------------------------- exchange rates

def fx_parsed(fx_responses: DataFrame) -> DataFrame:
    """Responses with their parsed body; ``usable`` marks a 200 response
    whose body is a JSON object holding an object ``rates``.  A truncated or
    missing body parses to null instead of failing the job."""
    body = F.from_json("body", _FX_BODY, {"mode": "PERMISSIVE"})
    return (fx_responses
            .withColumn("parsed", body)
            .withColumn("usable", (F.col("http_status") == 200)
                        & F.col("body").isNotNull()
                        & F.col("parsed.rates").isNotNull()
                        & F.coalesce(F.try_parse_json("body").isNotNull(), F.lit(False))))


def fx_winners(fx_responses: DataFrame, start_month: int | None = None,
               end_month: int | None = None) -> DataFrame:
    """Per requested date, the usable response fetched last (ties to the
    larger request id)."""
    parsed = fx_parsed(fx_responses)
    month = month_id_of_date("requested_date")
    if start_month is not None:
        parsed = parsed.where(month >= start_month)
    if end_month is not None:
        parsed = parsed.where(month <= end_month)
    return (parsed.where("usable")
            .groupBy("requested_date")
            .agg(F.max_by(F.struct("request_id", "parsed"), F.struct("fetched_at", "request_id")).alias("w"))
            .select("requested_date", F.col("w.request_id").alias("request_id"),
                    F.col("w.parsed").alias("parsed")))


def fx_monthly_rates(fx_responses: DataFrame, start_month: int | None = None,
                     end_month: int | None = None) -> DataFrame:
    """One rate per currency and month, keyed by the following month."""
    winners = fx_winners(fx_responses, start_month, end_month)
    return (winners
            .select(add_months_id(month_id_of_date("requested_date"), 1).alias("month_id_join"),
                    F.col("parsed.date").try_cast("date").alias("snapshot_date"),
                    F.explode("parsed.rates").alias("currency", "rate_text"))
            .withColumn("rate", F.col("rate_text").try_cast("double"))
            .where(F.col("rate").isNotNull())
            .select("month_id_join", "currency", "rate", "snapshot_date"))


def fx_response_audit(fx_responses: DataFrame) -> DataFrame:
    parsed = fx_parsed(fx_responses)
    counts = parsed.groupBy("requested_date").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if("usable").alias("n_usable"))
    winners = fx_winners(fx_responses).select(
        "requested_date", F.col("request_id").alias("used_request_id"),
        F.size(F.map_filter("parsed.rates", lambda k, v: v.try_cast("double").isNotNull()))
         .cast("int").alias("n_currencies"))
    status = (F.when(F.col("n_usable") == 0, F.lit("failed"))
               .when(F.col("n_requests") > 1, F.lit("retried"))
               .otherwise(F.lit("ok")))
    return (counts.join(winners, "requested_date", "left")
            .select("requested_date", "n_requests", "n_usable", "used_request_id",
                    "n_currencies", status.alias("status")))


def fx_rate_maps(rates: DataFrame) -> DataFrame:
    """One ``currency -> rate`` map per join month."""
    return (rates.groupBy("month_id_join")
            .agg(F.map_from_entries(F.collect_list(F.struct("currency", "rate"))).alias("fx_rates")))


# ------------------------------------------------------------- commodity prices

def commodity_codes(commodity_series: DataFrame) -> list[str]:
    """Catalogue codes in wide-column order: the known series first, any
    other catalogue code after them.  The catalogue has a few dozen rows at
    most; only its codes reach the driver."""
    present = [r.series_code for r in commodity_series.select("series_code").distinct().collect()]
    known = [c for c in COMMODITY_CODES if c in present]
    return known + sorted(c for c in present if c not in COMMODITY_CODES)


def commodity_monthly_prices(obs: DataFrame, catalogue: DataFrame,
                             start: str = "2020-12-01", end: str = "2025-10-31") -> DataFrame:
    """Month-end value of each catalogued series, keyed by the next month.

    The latest vintage of each (series, date) wins; a month's value is that
    of its latest date with a non-null value; every month between a series'
    first and last observed months gets a row, null when it has no value.
    """
    in_range = (obs.where(F.col("obs_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                .join(small_side(catalogue.select("series_code").distinct()), "series_code", "left_semi"))
    latest = (in_range.groupBy("series_code", "obs_date")
              .agg(F.max_by(F.col("value"), F.col("realtime_start")).alias("value_text"))
              .withColumn("value", F.when(F.col("value_text") == ".", F.lit(None))
                          .otherwise(F.col("value_text").try_cast("double")))
              .withColumn("month_id_obs", month_id_of_date("obs_date")))
    monthly = (latest.groupBy("series_code", "month_id_obs")
               .agg(F.max_by(F.col("value"), F.when(F.col("value").isNotNull(), F.col("obs_date")))
                    .alias("value")))
    span = (monthly.groupBy("series_code")
            .agg(F.min(month_index("month_id_obs")).alias("lo"), F.max(month_index("month_id_obs")).alias("hi"))
            .select("series_code", F.explode(F.sequence("lo", "hi")).alias("idx"))
            .select("series_code",
                    ((F.col("idx") / 12).cast("int") * 100 + F.col("idx") % 12 + 1).alias("month_id_obs")))
    return (span.join(monthly, ["series_code", "month_id_obs"], "left")
            .select("series_code", "month_id_obs",
                    add_months_id("month_id_obs", 1).alias("month_id_join"), "value"))


def latest_figures(obs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(series_code, obs_date, value) of catalogued series: the latest vintage of each date, where it is a number."""
    catalogued = obs.join(small_side(catalogue.select("series_code").distinct()), "series_code", "left_semi")
    return (catalogued.groupBy("series_code", "obs_date").agg(F.max_by("value", "realtime_start").alias("value"))
            .withColumn("value", F.col("value").try_cast("double")).where("value is not null and not isnan(value)"))


def figures_as_known(figures: DataFrame, origins: list[int]) -> DataFrame:
    """What was known before the first day of each origin month, from figures (series_code, obs_date, value,
    published_on) of which later ones revise earlier ones.

    One row per series, origin and calendar month with a known figure: the month's latest date with one, and the figure
    published last for it.  Publications and origins are put in one order per series and month, and each origin takes
    the running maximum of what lies before it.  The groups are bounded by the calendar.
    """
    month = ["series_code", "month_id_obs"]
    figure = F.struct("obs_date", "published_on", "value")
    published = figures.select("series_code", month_id_of_date("obs_date").alias("month_id_obs"),
                               F.col("published_on").alias("day"), F.lit(1).alias("order"),
                               F.lit(None).cast("int").alias("origin"), figure.alias("figure"))
    starts = F.array(*[F.struct(F.lit(o).alias("origin"), month_start(F.lit(o)).alias("day")) for o in origins])
    asked = published.select(*month).distinct().select(*month, F.inline(starts)).select(
        *month, "day", F.lit(0).alias("order"), "origin", F.lit(None).cast(published.schema["figure"].dataType).alias("figure"))
    before = Window.partitionBy(*month).orderBy("day", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = published.union(asked).withColumn("figure", F.max("figure").over(before))
    return known.where("origin is not null and figure is not null").select(
        "series_code", "origin", "month_id_obs", "figure.obs_date", "figure.value", "figure.published_on")


def commodity_wide(monthly: DataFrame, codes: list[str]) -> DataFrame:
    """One row per join month, one column per catalogue code."""
    return (monthly.groupBy("month_id_join")
            .agg(*[F.max(F.when(F.col("series_code") == c, F.col("value"))).alias(c) for c in codes]))


# ------------------------------------------------------- national accounts, REER

def standard_indicator_name(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for needle, name in INDICATOR_NAMES:
        expr = (F.when(col.contains(needle), F.lit(name)) if expr is None
                else expr.when(col.contains(needle), F.lit(name)))
    return expr.otherwise(col)


def national_accounts_rows(macro: DataFrame, price_type: str = "Constant prices",
                           adjustment: str = "Seasonally adjusted (SA)") -> DataFrame:
    """Selected indicator rows with their standard name, repeated rows once."""
    ind = F.lower(F.col("INDICATOR"))
    keyword = None
    for k in INDICATOR_KEYWORDS:
        keyword = ind.contains(k) if keyword is None else keyword | ind.contains(k)
    return (macro.where((F.col("PRICE_TYPE") == price_type) & (F.col("S_ADJUSTMENT") == adjustment)
                        & F.col("INDICATOR").isNotNull() & keyword & F.col("VALUE").isNotNull())
            .select(F.col("ISO3").alias("country_id"), F.col("PERIOD").alias("month_id"),
                    "INDICATOR", standard_indicator_name("INDICATOR").alias("name"), "VALUE")
            .distinct())


def indicator_columns(rows: DataFrame) -> list[str]:
    """Pivot columns: the four standard names, then any other kept name.  The
    set of names is bounded by the indicator list, not the data volume."""
    names = [r.name for r in rows.select("name").distinct().collect()]
    return INDICATOR_COLUMNS + sorted(n for n in names if n not in INDICATOR_COLUMNS)


def indicators_wide(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per country and month; a cell fed by several values keeps the
    smallest of them."""
    return (rows.groupBy("country_id", "month_id")
            .agg(*[F.min(F.when(F.col("name") == c, F.col("VALUE"))).alias(c) for c in columns]))


def indicator_name_collisions(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("country_id", "month_id", "name")
            .agg(F.count_distinct("INDICATOR").alias("n_names"),
                 F.count_distinct("VALUE").alias("n_values"),
                 F.min("VALUE").alias("min_value"), F.max("VALUE").alias("max_value"))
            .where((F.col("n_names") > 1) | (F.col("n_values") > 1)))


MONTH_COLUMN = re.compile(r"^m[0-9]{6}$")


def reer_long(reer_wide: DataFrame) -> DataFrame:
    """Monthly REER rows per country and indicator from the wide sheet."""
    months = [c for c in reer_wide.columns if MONTH_COLUMN.match(c)]
    reer = reer_wide.where(F.col("indicator").isNotNull() & F.lower("indicator").contains("reer"))
    stacked = reer.select(
        "country_id", "indicator",
        F.explode(F.array(*[F.struct(F.lit(int(c[1:])).alias("month_id"),
                                     F.col(c).cast("double").alias("REER")) for c in months])).alias("cell"))
    return (stacked.select("country_id", "indicator", "cell.month_id", "cell.REER")
            .where(F.col("REER").isNotNull())
            .distinct())


def reer_fanout(reer_rows: DataFrame) -> DataFrame:
    return (reer_rows.groupBy("country_id", "month_id")
            .agg(F.count(F.lit(1)).alias("n_indicators"),
                 F.array_sort(F.collect_list("indicator")).alias("indicators"))
            .where(F.col("n_indicators") > 1))


# ------------------------------------------------------------------ enrichment

def attach_external(trade: DataFrame, rate_maps: DataFrame, wide_prices: DataFrame,
                    codes: list[str]) -> DataFrame:
    """Month M sees the rates and prices keyed to M (observed in M-1)."""
    fx = rate_maps.withColumnRenamed("month_id_join", "month_id")
    prices = wide_prices.withColumnRenamed("month_id_join", "month_id")
    out = join_small(trade, fx, "month_id", "left")
    out = join_small(out, prices, "month_id", "left")
    return out.select(*trade.columns, "fx_rates", *codes)


def attach_indicators(trade: DataFrame, indicators: DataFrame, reer_rows: DataFrame) -> DataFrame:
    """Same-month indicators and REER; a country-month with k REER rows
    repeats the trade row k times."""
    keyed = trade.withColumn("_country", partner_id("country_id"))
    ind = indicators.select(F.col("country_id").alias("_country"), "month_id", *INDICATOR_COLUMNS)
    reer = reer_rows.select(F.col("country_id").alias("_country"), "month_id", "REER",
                            F.col("indicator").alias("reer_indicator"))
    out = join_small(keyed, ind, ["_country", "month_id"], "left")
    out = join_small(out, reer, ["_country", "month_id"], "left")
    return out.select(*trade.columns, *INDICATOR_COLUMNS, "REER", "reer_indicator")


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    any_ind = F.coalesce(*[F.col(c) for c in INDICATOR_COLUMNS]).isNotNull()
    per_country = (enriched.groupBy("reporter", "country_id")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(any_ind).alias("n_with_indicators"),
                        F.count("REER").alias("n_with_reer")))
    return (per_country.groupBy("reporter")
            .agg(F.sum("n_rows").alias("n_rows"),
                 F.sum("n_with_indicators").alias("n_with_indicators"),
                 F.sum("n_with_reer").alias("n_with_reer"),
                 F.count_if(F.col("n_with_indicators") == 0).alias("n_countries_without")))
