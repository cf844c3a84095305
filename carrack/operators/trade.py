"""Customs-extract operators: clean lines, HS4 roll-up, diversity and reports.

Scale notes.  Trade lines are the only input that grows with volume.  The one
line-level shuffle is the de-duplication of re-sent lines, keyed by the
whole line (uniformly spread, so a hot partner or product cannot skew it).  Everything
after it is a map-side-combined aggregate whose size is bounded by reporters ×
months × partners × products × flows, independent of how many lines arrive.
Windows over rolled rows are partitioned by (reporter, month, partner): a
group holds at most one row per product and flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrack.functions.codes import (
    customs_flow, hs4_of_product, not_aggregate_partner, pad_hs4, partner_id, trimmed,
)
from carrack.operators.joins import join_small

ROLLUP_KEYS = ["reporter", "month_id", "trade_flow_name", "country_id", "product_id_hs4"]
PARTNER_MONTH = ["reporter", "month_id", "country_id"]


def clean_trade_lines(trade_rows: DataFrame, dedupe: bool = True, further: tuple[str, ...] = ()) -> DataFrame:
    """Normalised customs lines, one per ``line_id``, with the ``further`` columns as they are.

    Partner ids are trimmed and upper-cased, product codes repaired and cut to
    HS4, flows mapped to ``Imports`` / ``Exports``; lines without partner,
    product or a known flow are dropped.  Re-sent lines are exact copies, so
    filtering before the de-duplication is equivalent and shrinks its shuffle.
    Callers that only count distinct values may skip the de-duplication.

    Copies share every column, so the de-duplication is a ``distinct`` over
    the kept columns: a hash aggregate whose shuffle key is the whole line,
    spread evenly whatever the partner or product.
    """
    cleaned = (trade_rows
            .select(
                "line_id", "reporter", "month_id",
                customs_flow("trade_flow_name").alias("trade_flow_name"),
                partner_id("country_id").alias("country_id"),
                "country_name",
                hs4_of_product("product_id").alias("product_id_hs4"),
                "trade_value", *further)
            .where(F.col("country_id").isNotNull()
                   & F.col("product_id_hs4").isNotNull()
                   & F.col("trade_flow_name").isNotNull()))
    return cleaned.distinct() if dedupe else cleaned


def hs4_value_rollup(lines: DataFrame) -> DataFrame:
    """Sum clean lines to reporter, month, flow, partner and HS4.

    ``trade_value`` is the sum of non-null values (0 when all are null),
    ``n_lines`` the number of distinct lines, ``country_name`` one of the
    partner names seen in the group.
    """
    return (lines.groupBy(*ROLLUP_KEYS)
            .agg(F.coalesce(F.sum("trade_value"), F.lit(0.0)).alias("trade_value"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.array_min(F.collect_set("country_name")).alias("country_name")))


def with_product_diversity(rolled: DataFrame) -> DataFrame:
    """Attach ``nb_product``: distinct HS4 codes of the row's reporter, month
    and partner over both flows.  The window group is bounded by the product
    list, whatever the line volume."""
    w = Window.partitionBy(*PARTNER_MONTH)
    return rolled.withColumn(
        "nb_product", F.size(F.collect_set("product_id_hs4").over(w)).cast("long"))


def product_diversity(rolled: DataFrame) -> DataFrame:
    """Distinct HS4 counts per reporter, month and partner: both flows together
    and each flow alone.  Input rows are distinct per flow and code."""
    return (rolled.groupBy(*PARTNER_MONTH)
            .agg(F.count_distinct("product_id_hs4").alias("nb_product"),
                 F.count_if(F.col("trade_flow_name") == "Imports").alias("nb_imports"),
                 F.count_if(F.col("trade_flow_name") == "Exports").alias("nb_exports")))


def product_dimension(hs4_names: DataFrame) -> DataFrame:
    """One current name per normalised HS4 code: the row with the largest
    ``sheet_row`` wins, even when its name is null; names are trimmed."""
    code = pad_hs4("product_id_hs4")
    return (hs4_names
            .where(F.length(F.trim("product_id_hs4")) > 0)
            .select(code.alias("product_id_hs4"),
                    F.struct(F.col("sheet_row"), F.trim("product_name_hs4").alias("name")).alias("entry"))
            .groupBy("product_id_hs4")
            .agg(F.max("entry").alias("entry"))
            .select("product_id_hs4", F.col("entry.name").alias("product_name_hs4")))


def diversity_gate(df: DataFrame, min_products: int, inclusive: bool = False) -> DataFrame:
    nb = F.col("nb_product")
    return df.where(nb >= min_products if inclusive else nb > min_products)


def hs4_rollup(lines: DataFrame, names: DataFrame, min_products: int = 200) -> DataFrame:
    """Stage-one table: HS4 roll-up, partner diversity, gate, product names."""
    gated = diversity_gate(with_product_diversity(hs4_value_rollup(lines)), min_products)
    named = join_small(gated, product_dimension(names), on="product_id_hs4", how="left")
    return named.select("reporter", "month_id", "trade_flow_name", "country_id", "country_name",
                        "product_id_hs4", "trade_value", "nb_product", "product_name_hs4")


def stage_audit(rolled_with_diversity: DataFrame, min_products: int = 200) -> DataFrame:
    """Rows, partners and product-count range before and after the gate."""
    kept = F.col("nb_product") > min_products
    return (rolled_with_diversity.groupBy("reporter")
            .agg(F.count(F.lit(1)).alias("rows_before"),
                 F.count_if(kept).alias("rows_after"),
                 F.count_distinct("country_id").alias("countries_before"),
                 F.count_distinct(F.when(kept, F.col("country_id"))).alias("countries_after"),
                 F.min("nb_product").alias("nb_product_min"),
                 F.max("nb_product").alias("nb_product_max")))


def trade_balance(rolled: DataFrame) -> DataFrame:
    exports = F.sum(F.when(F.col("trade_flow_name") == "Exports", F.col("trade_value")).otherwise(0.0))
    imports = F.sum(F.when(F.col("trade_flow_name") == "Imports", F.col("trade_value")).otherwise(0.0))
    return (rolled.groupBy(*PARTNER_MONTH)
            .agg(exports.alias("exports"), imports.alias("imports"))
            .withColumn("balance", F.col("exports") - F.col("imports")))


def partner_ranking(rolled: DataFrame, n: int = 20) -> DataFrame:
    """Partners by total value over the whole extract, per reporter."""
    totals = rolled.groupBy("reporter", "country_id").agg(F.sum("trade_value").alias("total_value"))
    w = Window.partitionBy("reporter").orderBy(F.desc("total_value"), F.asc("country_id"))
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("reporter", "rank", "country_id", "total_value"))


def monthly_totals(rolled: DataFrame) -> DataFrame:
    return (rolled.groupBy("reporter", "month_id", "trade_flow_name")
            .agg(F.sum("trade_value").alias("total_value"),
                 F.count_distinct("country_id").alias("n_partners"),
                 F.count_distinct("product_id_hs4").alias("n_products")))


def submission_scope(rolled: DataFrame, month: int = 202412, n: int = 20,
                     min_products: int = 200) -> DataFrame:
    """Partners a submission must cover: per reporter and flow, the ``n``
    largest in ``month`` among partners trading at least ``min_products``
    HS4 products over both flows."""
    in_month = rolled.where(F.col("month_id") == month)
    diversity = product_diversity(in_month).select(*PARTNER_MONTH, "nb_product")
    totals = (in_month.groupBy("reporter", "month_id", "trade_flow_name", "country_id")
              .agg(F.sum("trade_value").alias("total_value")))
    eligible = (totals.join(diversity, PARTNER_MONTH)
                .where((F.col("nb_product") >= min_products) & not_aggregate_partner("country_id")))
    w = Window.partitionBy("reporter", "trade_flow_name").orderBy(F.desc("total_value"), F.asc("country_id"))
    return (eligible.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("reporter", "trade_flow_name", "rank", "country_id", "total_value", "nb_product"))


# Validation rules of raw customs lines, in the order they are checked.
def trade_line_checks(trade_rows: DataFrame) -> DataFrame:
    """One row per distinct ``line_id`` with all columns the roll-up reads and the
    first failing rule."""
    partner = F.upper(trimmed("country_id"))
    product = trimmed("product_id")
    flow = F.lower(trimmed("trade_flow_name"))
    reason = (F.when(F.col("country_id").isNull() | ~partner.rlike("^[A-Z0-9]{3}$"), F.lit("no_partner"))
               .when(F.col("product_id").isNull() | ~product.rlike("^[0-9]{4,8}$"), F.lit("bad_product"))
               .when(flow.isNull() | ~flow.isin("import", "imports", "export", "exports"), F.lit("bad_flow"))
               .when(F.col("trade_value").isNull(), F.lit("no_value")))
    lines = trade_rows.select("line_id", "reporter", "month_id", "country_id", "country_name",
                              "product_id", "trade_flow_name", "trade_value")
    return (lines.distinct()
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def partner_name_variants(lines: DataFrame) -> DataFrame:
    """Partner ids that carry several spellings of their name in clean lines:
    one row per reporter, partner id and spelling, with the lines using it,
    the id's number of spellings and ``reported_name``, the smallest spelling,
    which is the name the roll-up reports for a group that sees them all.

    The aggregate is per spelling (map-side combined), and the window groups
    hold one row per spelling of one id, so a partner with a large share of
    the lines costs no more than any other.
    """
    per_name = (lines.where(F.col("country_name").isNotNull())
                .groupBy("reporter", "country_id", "country_name")
                .agg(F.count(F.lit(1)).alias("n_lines")))
    w = Window.partitionBy("reporter", "country_id")
    return (per_name
            .withColumn("n_variants", F.count(F.lit(1)).over(w))
            .withColumn("reported_name", F.min("country_name").over(w))
            .where(F.col("n_variants") > 1)
            .select("reporter", "country_id", "country_name", "n_lines", "n_variants", "reported_name"))
