"""The model panel: one row per series (reporter, product, partner, flow) and
month, cut to each month's top partners, with lagged commodity prices and a
scaffold row for the month to forecast.

Scale notes.  The panel is an aggregate: its size is bounded by reporters ×
products × top partners × flows × months, whatever the trade volume.  Every
per-series window or ``collect_list`` holds at most one element per month of
history, so no group grows with the data; the partner ranking partitions by
(reporter, month, flow), whose groups hold one row per partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrack.functions.codes import month_index, not_aggregate_partner, pad_hs4, panel_flow
from carrack.operators.joins import join_small, small_side
from carrack.session import scratch_path
from carrack.sources.sinks import saved_table

SERIES = ["reporter", "product_id_hs4", "country_id", "trade_flow_name"]
SOURCE_COLUMNS = ["reporter", "month_id", "trade_flow_name", "country_id", "product_id_hs4", "trade_value"]


def harmonised_sources(*sources: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """Union the trade sources, harmonise labels and codes, drop aggregate
    partners and count identical rows once.  ``further`` columns are kept as they are."""
    rows = None
    for src in sources:
        part = src.select(*SOURCE_COLUMNS, *further)
        rows = part if rows is None else rows.unionByName(part)
    return (rows.select(
                "reporter", "month_id",
                panel_flow("trade_flow_name").alias("trade_flow_name"),
                F.upper("country_id").alias("country_id"),
                pad_hs4("product_id_hs4").alias("product_id_hs4"),
                "trade_value", *further)
            .where(not_aggregate_partner("country_id"))
            .distinct())


def duplicate_keys(harmonised: DataFrame) -> DataFrame:
    return (harmonised.groupBy(*SERIES, "month_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("trade_value").alias("total_value"))
            .where(F.col("n_rows") > 1)
            .select(*SERIES, "month_id", "n_rows", "total_value"))


def summed_panel(harmonised: DataFrame) -> DataFrame:
    return harmonised.groupBy(*SERIES, "month_id").agg(F.sum("trade_value").alias("trade_value"))


def partner_ranks(summed: DataFrame, top_n: int = 30) -> DataFrame:
    """Top partners per reporter, month and flow by total value over products."""
    totals = (summed.groupBy("reporter", "month_id", "trade_flow_name", "country_id")
              .agg(F.sum("trade_value").alias("total_value")))
    w = (Window.partitionBy("reporter", "month_id", "trade_flow_name")
         .orderBy(F.desc_nulls_last("total_value"), F.asc("country_id")))
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("reporter", "month_id", "trade_flow_name", "rank", "country_id", "total_value"))


def model_panel(harmonised: DataFrame, prices_wide: DataFrame, codes: list[str],
                top_n: int = 30, target_month: int = 202511) -> tuple[DataFrame, DataFrame]:
    """Panel rows with commodities and the scaffold month; also returns the
    per-month top-partner membership it was cut to.  The summed panel, a
    bounded aggregate read by the ranking, the cut and the scaffold, is saved
    once to the shared folder."""
    summed = saved_table(summed_panel(harmonised), scratch_path(harmonised.sparkSession, "summed-panel"))
    members = partner_ranks(summed, top_n)
    keys = ["reporter", "month_id", "trade_flow_name", "country_id"]
    kept = summed.join(small_side(members.select(*keys)), keys, "left_semi")
    prices = prices_wide.withColumnRenamed("month_id_join", "month_id")
    with_prices = join_small(kept, prices, "month_id", "left")
    scaffold = (kept.where(F.col("month_id") != target_month).select(*SERIES).distinct()
                .join(kept.where(F.col("month_id") == target_month).select(*SERIES), SERIES, "left_anti")
                .withColumn("month_id", F.lit(target_month))
                .withColumn("trade_value", F.lit(None).cast("double")))
    for c in codes:
        scaffold = scaffold.withColumn(c, F.lit(None).cast("double"))
    columns = [*SERIES, "month_id", "trade_value", *codes]
    return with_prices.select(*columns).unionByName(scaffold.select(*columns)), members


def aligned_series(panel: DataFrame, train_start: int, train_end: int, test_month: int) -> DataFrame:
    """Series with a training row and a test-month row; ``y_true`` may be null."""
    train = (panel.where(F.col("month_id").between(train_start, train_end))
             .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_train_rows")))
    test = panel.where(F.col("month_id") == test_month).groupBy(*SERIES).agg(
        F.max("trade_value").alias("y_true"))
    return train.join(test, SERIES, "inner").select(*SERIES, "n_train_rows", "y_true")


def training_rows(panel: DataFrame, aligned: DataFrame, train_start: int, train_end: int) -> DataFrame:
    return (panel.where(F.col("month_id").between(train_start, train_end))
            .join(aligned.select(*SERIES), SERIES, "left_semi"))


def series_histories(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One month-ordered history per series: ``months``, ``values`` (nulls
    kept) and any ``extra`` columns as arrays in the same order, plus ``n``.
    Each array holds one element per month of history."""
    extra = extra or []
    entries = F.array_sort(F.collect_list(F.struct("month_id", "trade_value", *extra)))
    grouped = rows.groupBy(*SERIES).agg(entries.alias("h"))
    out = grouped.select(
        *SERIES,
        F.col("h.month_id").alias("months"),
        F.col("h.trade_value").alias("values"),
        *[F.col(f"h.{c}").alias(c) for c in extra],
        F.size("h").cast("int").alias("n"))
    return out


def series_lags(rows: DataFrame, lags=(1, 2, 3, 6, 12)) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("month_id")
    return rows.select(*SERIES, "month_id", F.col("trade_value").alias("y"),
                       *[F.lag("trade_value", L).over(w).alias(f"lag_{L}") for L in lags])


def last_observation(histories: DataFrame) -> DataFrame:
    return histories.select(
        *SERIES,
        F.try_element_at(F.filter("values", lambda v: v.isNotNull()), F.lit(-1)).alias("last_obs_value"),
        F.try_element_at("months", F.lit(-1)).alias("last_obs_month"))


def target_mean_encoding(rows: DataFrame) -> DataFrame:
    """Unsmoothed mean training value per product, partner and flow, and the
    reporter's global mean."""
    levels = [("product", "product_id_hs4"), ("country", "country_id"), ("flow", "trade_flow_name")]
    parts = [rows.groupBy("reporter", F.col(col).alias("level_value"))
             .agg(F.avg("trade_value").alias("mean_value"), F.count("trade_value").alias("n_values"))
             .withColumn("level", F.lit(level)) for level, col in levels]
    parts.append(rows.groupBy("reporter")
                 .agg(F.avg("trade_value").alias("mean_value"), F.count("trade_value").alias("n_values"))
                 .withColumn("level", F.lit("global"))
                 .withColumn("level_value", F.lit(None).cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("reporter", "level", "level_value", "mean_value", "n_values")


def top_partners_per_product(aligned: DataFrame, n: int = 20) -> DataFrame:
    w = (Window.partitionBy("reporter", "product_id_hs4", "trade_flow_name")
         .orderBy(F.desc("y_true"), F.asc("country_id")))
    return (aligned.where(F.col("y_true").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("reporter", "product_id_hs4", "trade_flow_name", "rank", "country_id", "y_true"))


def series_gaps(panel: DataFrame, target_month: int) -> DataFrame:
    rows = panel.where(F.col("month_id") < target_month).select(*SERIES, "month_id")
    w = Window.partitionBy(*SERIES).orderBy("month_id")
    gaps = rows.withColumn("gap", month_index("month_id") - F.lag(month_index("month_id")).over(w) - 1)
    return (gaps.groupBy(*SERIES)
            .agg(F.min("month_id").alias("first_month"), F.max("month_id").alias("last_month"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"))
            .withColumn("n_missing",
                        (month_index("last_month") - month_index("first_month") + 1 - F.col("n_rows")).cast("int"))
            .select(*SERIES, "first_month", "last_month", "n_rows", "n_missing", "longest_gap"))
