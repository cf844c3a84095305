"""Checks of trade figures: mirrored flows, outlying values, late lines, shifts in market share, stale tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrack.operators.joins import join_small, small_side

SERIES = ["reporter", "trade_flow_name", "product_id_hs4"]
PARTNER_FLOW = ["reporter", "month_id", "trade_flow_name", "country_id"]


def mirrored_flows(rolled: DataFrame) -> DataFrame:
    """What one reporter says it exported to another beside what the other says it imported.

    Both sides of a flow get the same key and meet in one aggregate, so there is no join of trade rows."""
    exports = F.col("trade_flow_name") == "Exports"
    reporters = small_side(rolled.select(F.col("reporter").alias("country_id")).distinct())
    between = rolled.where("reporter != country_id").join(reporters, "country_id", "left_semi")
    return (between
            .groupBy("month_id", F.when(exports, F.col("reporter")).otherwise(F.col("country_id")).alias("exporter"),
                     F.when(exports, F.col("country_id")).otherwise(F.col("reporter")).alias("importer"), "product_id_hs4")
            .agg(F.sum(F.when(exports, F.col("trade_value"))).alias("exporter_value"),
                 F.sum(F.when(~exports, F.col("trade_value"))).alias("importer_value"))
            .withColumn("gap", F.col("importer_value") - F.col("exporter_value")))


def grouped_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` and number of rows ``n`` per group, for groups of any size.

    Equal values are counted first.  Counts per narrow range of values then tell which ranges hold the middle
    ranks, and only the values in those ranges are sorted."""
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies")).withColumn("range", F.floor(F.col(value) * 64))
    by_range = Window.partitionBy(*keys).orderBy("range")
    ranges = (counted.groupBy(*keys, "range").agg(F.sum("copies").alias("held"))
              .withColumn("upto", F.sum("held").over(by_range))
              .withColumn("n", F.sum("held").over(Window.partitionBy(*keys)))
              .withColumn("low", F.expr("(n + 1) div 2")).withColumn("high", F.expr("n div 2 + 1"))
              .withColumn("before", F.col("upto") - F.col("held"))
              .where("before < high and upto >= low").drop("held", "upto"))
    by_value = Window.partitionBy(*keys, "range").orderBy(value)
    middle = join_small(counted, ranges, [*keys, "range"], "inner").withColumn(
        "rank", F.col("before") + F.sum("copies").over(by_value))
    first = {side: F.min(F.when(F.col("rank") >= F.col(side), F.col(value))) for side in ("low", "high")}
    return middle.groupBy(*keys).agg(F.first("n").alias("n"), ((first["low"] + first["high"]) / 2).alias("median"))


def value_outliers(lines: DataFrame, threshold: float = 3.5, min_lines: int = 10) -> DataFrame:
    """Clean lines whose value is far from what is usual for their reporter, flow and product.

    The score is the distance of the value's logarithm from the group's median, in units of the scaled median
    distance.  Groups with fewer than ``min_lines`` positive values, or without spread, have no outliers."""
    columns = ["line_id", "reporter", "month_id", "trade_flow_name", "country_id", "product_id_hs4", "trade_value"]
    logs = lines.where("trade_value > 0 and not isnan(trade_value)").select(*columns, F.ln("trade_value").alias("log")).checkpoint()
    centred = join_small(logs, grouped_median(logs, SERIES, "log").where(F.col("n") >= min_lines), SERIES, "inner")
    away = centred.withColumn("away", F.abs(F.col("log") - F.col("median"))).drop("n", "median", "log")
    spread = grouped_median(away, SERIES, "away").where("median > 0")
    scored = join_small(away, spread, SERIES, "inner").withColumn("score", F.col("away") / (1.4826 * F.col("median")))
    return scored.where(F.col("score") > threshold).select(*columns, "score")


def reporting_delay(lines: DataFrame) -> DataFrame:
    """Lines and value of every reporter and month by the months they took to arrive, and the share known by then.

    ``lines`` are clean lines with ``loaded_at``; months are those of UTC, whatever the session's time zone."""
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    delay = (F.year(loaded) * 12 + F.month(loaded)) - (F.expr("month_id div 100 * 12 + month_id % 100"))
    month = Window.partitionBy("reporter", "month_id")
    return (lines.groupBy("reporter", "month_id", delay.cast("int").alias("delay"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("trade_value"), F.lit(0.0)).alias("trade_value"))
            .withColumn("known_share", F.sum("n_lines").over(month.orderBy(F.asc_nulls_last("delay")))
                        / F.sum("n_lines").over(month)))


def market_share_shift(summed: DataFrame, before: tuple[int, int], after: tuple[int, int]) -> DataFrame:
    """Each partner's share of a reporter's trade in a product in two periods (first and last month), and the share of
    the market that changed hands.  Shares of a market without a positive total are null."""
    market = Window.partitionBy(*SERIES)

    def within(period: tuple[int, int]) -> Column:
        return F.col("month_id").between(*period)

    def value(period: tuple[int, int]) -> Column:
        return F.sum(F.when(within(period), F.coalesce("trade_value", F.lit(0.0))).otherwise(0.0))

    def share(name: str) -> Column:
        total = F.sum(name).over(market)
        return F.when(total > 0, F.col(name) / total)

    shares = (summed.where(within(before) | within(after)).groupBy(*SERIES, "country_id")
              .agg(value(before).alias("value_before"), value(after).alias("value_after"))
              .withColumns({"share_before": share("value_before"), "share_after": share("value_after")}))
    return shares.withColumn("moved_share", F.sum(F.abs(F.col("share_after") - F.col("share_before"))).over(market) / 2)


def table_differences(finished: DataFrame, raw: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Two tables of monthly series values compared per partner, month and flow: totals, products, and the number of
    products that only one side has or whose values differ by more than ``tolerance``."""
    keys = [*PARTNER_FLOW, "product_id_hs4"]
    value = F.coalesce("trade_value", F.lit(0.0))
    none = F.lit(None).cast("double")
    both = (finished.select(*keys, value.alias("finished"), none.alias("raw"))
            .unionAll(raw.select(*keys, none.alias("finished"), value.alias("raw")))
            .groupBy(*keys).agg(F.sum("finished").alias("finished"), F.sum("raw").alias("raw")))
    same = F.coalesce(F.abs(F.col("finished") - F.col("raw")) <= tolerance, F.lit(False))
    return both.groupBy(*PARTNER_FLOW).agg(
        F.sum("finished").alias("finished_value"), F.sum("raw").alias("raw_value"),
        F.count("finished").alias("finished_products"), F.count("raw").alias("raw_products"),
        F.count_if(~same).alias("n_differ"))
