"""Forecast submissions: export, format validation and scoring.

Submitted files arrive parsed into text fields, one row per data line.  The
checks are column expressions; the scoring joins submission keys with the
reported values of the target month, aggregated first, so the join is
between two tables keyed once per (reporter, partner, product, flow).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrack.functions.codes import pad_hs4
from carrack.functions.metrics import smape, smape_pairs

SUBMISSION_KEY = ["Country1", "Country2", "ProductCode", "TradeFlow"]

# Format rules of a submission line, checked in this order.
_ISO3 = r"\A[A-Z]{3}\z"
_HS4 = r"\A[0-9]{4}\z"
_PLAIN_NUMBER = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def export_rows(forecasts: DataFrame, reporter: str) -> DataFrame:
    """One reporter's forecasts in the five-column submission layout."""
    return (forecasts.where(F.col("reporter") == reporter)
            .select(F.col("reporter").alias("Country1"), F.col("country_id").alias("Country2"),
                    F.col("product_id_hs4").alias("ProductCode"),
                    F.col("trade_flow_name").alias("TradeFlow"),
                    F.greatest(F.col("y_pred"), F.lit(0.0)).alias("Value")))


def validate_lines(submissions: DataFrame) -> DataFrame:
    def ok(c: str, pattern: str) -> F.Column:
        return F.col(c).isNotNull() & F.col(c).rlike(pattern)
    value = F.col("Value").try_cast("double")
    reason = (F.when(~ok("Country1", _ISO3), F.lit("country1"))
               .when(~ok("Country2", _ISO3), F.lit("country2"))
               .when(~ok("ProductCode", _HS4), F.lit("product"))
               .when(F.col("TradeFlow").isNull() | ~F.col("TradeFlow").isin("Export", "Import"), F.lit("flow"))
               .when(~ok("Value", _PLAIN_NUMBER) | value.isNull() | (value < 0), F.lit("value")))
    return submissions.select("*", reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def validation_report(checked: DataFrame) -> DataFrame:
    """Per file: lines and invalid lines per rule."""
    return (checked.groupBy("entry_file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(~F.col("valid")).alias("n_invalid"),
                 *[F.count_if(F.col("reason") == r).alias(f"n_{r}")
                   for r in ("country1", "country2", "product", "flow", "value")]))


def truth_values(parsed_lines: DataFrame, month: int) -> DataFrame:
    """Reported values of ``month`` keyed like a submission."""
    rows = parsed_lines.where(F.col("period") == month)
    return (rows.groupBy(F.col("reporterISO").alias("Country1"),
                         F.upper("partnerISO").alias("Country2"),
                         pad_hs4("cmdCode").alias("ProductCode"),
                         F.col("flowDesc").alias("TradeFlow"))
            .agg(F.sum("primaryValue").alias("actual")))


def score(checked: DataFrame, truth: DataFrame) -> DataFrame:
    """sMAPE per submitted file over its valid keys that have a truth key
    (a key repeated in one file keeps its first line), with counts of scored
    pairs, unmatched keys and invalid lines."""
    valid = checked.where("valid")
    w = Window.partitionBy("entry_file", *SUBMISSION_KEY).orderBy("line_no")
    first = (valid.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
             .select("entry_file", *SUBMISSION_KEY, F.col("Value").try_cast("double").alias("forecast")))
    matched = first.join(truth.withColumn("_truth", F.lit(True)), SUBMISSION_KEY, "left")
    per_file = matched.groupBy("entry_file").agg(
        smape(F.when(F.col("_truth"), F.col("actual")), F.col("forecast")).alias("smape"),
        smape_pairs(F.when(F.col("_truth"), F.col("actual")), F.col("forecast")).alias("n_scored"),
        F.count_if(F.col("_truth").isNull()).alias("n_unmatched"))
    files = checked.groupBy("entry_file").agg(F.count_if(~F.col("valid")).alias("n_invalid"))
    return (files.join(per_file, "entry_file", "left")
            .select("entry_file", "smape",
                    F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
                    F.coalesce("n_unmatched", F.lit(0)).cast("long").alias("n_unmatched"),
                    F.col("n_invalid").cast("long").alias("n_invalid")))
