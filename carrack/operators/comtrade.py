"""Statistics-office monthly CSV files, landed line by line.

Files differ in encoding (UTF-8 or ISO-8859-1), column order, width (some
data lines carry extra fields) and whether they have a ``qty`` column.  Each
file is therefore described once, by one aggregation over its lines
(``file_inventory``): encoding, header names, widths.  Lines are then parsed
against their own file's description with a join on ``file_name``.

Scale notes.  The description table has one row per file, so it is joined
by broadcast after a row-count check; beyond the bound the join falls back
to a shuffle join, which adaptive execution splits if one file is huge.  All
tokenising is a built-in regular expression, evaluated in parallel per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrack.functions.arrays import bound
from carrack.functions.codes import pad_hs4, partner_id
from carrack.functions.csvtext import (
    LATIN1, UTF8, as_double, as_int, csv_fields, decode_as, field_count, is_utf8, raw_tokens, unquote,
)
from carrack.operators.joins import small_side

MONTHLY_FILE = r"^[A-Z]{3}_[MX]_[0-9]{6}.*_HS4\.csv$"

# Columns of a merged monthly file, with their parsed types.
MERGE_COLUMNS = [
    ("reporterISO", "string"), ("flowCode", "string"), ("flowDesc", "string"),
    ("refYear", "int"), ("period", "int"), ("partnerISO", "string"),
    ("partnerDesc", "string"), ("cmdCode", "string"), ("cmdDesc", "string"),
    ("qty", "double"), ("primaryValue", "double"),
]

# Every column of a statistics-office file, in the order of the usual header.
ALL_COLUMNS = [
    ("typeCode", "string"), ("freqCode", "string"), ("refPeriodId", "string"), ("refYear", "int"),
    ("refMonth", "int"), ("period", "int"), ("reporterCode", "string"), ("reporterISO", "string"),
    ("reporterDesc", "string"), ("flowCode", "string"), ("flowDesc", "string"), ("partnerCode", "string"),
    ("partnerISO", "string"), ("partnerDesc", "string"), ("classificationCode", "string"), ("cmdCode", "string"),
    ("cmdDesc", "string"), ("aggrLevel", "string"), ("qtyUnitAbbr", "string"), ("qty", "double"),
    ("netWgt", "double"), ("primaryValue", "double"), ("isReported", "string"),
]

COMBINED_COLUMNS = [
    ("refYear", "int"), ("period", "int"), ("flowDesc", "string"), ("partnerISO", "string"),
    ("cmdCode", "string"), ("qty", "double"), ("primaryValue", "double"),
]


def file_kind(file_name) -> F.Column:
    name = F.col(file_name)
    return (F.when(name.contains("_final") | name.contains("_Additional"), F.lit("derived"))
             .when(name.rlike(MONTHLY_FILE), F.lit("monthly"))
             .otherwise(F.lit("other")))


def describe(files: DataFrame) -> DataFrame:
    """Kind, reporter, flow, month, encoding, header names and acceptance of
    per-file aggregates holding ``utf8`` and ``header_raw``."""
    monthly = F.col("kind") == "monthly"
    return (files
            .withColumn("kind", file_kind("file_name"))
            .withColumn("header", csv_fields(decode_as("header_raw", "utf8")))
            .withColumn("has_qty", F.coalesce(F.array_contains("header", "qty"), F.lit(False)))
            .withColumn("reporter", F.when(monthly, F.substring("file_name", 1, 3)))
            .withColumn("flow_code", F.when(monthly, F.substring("file_name", 5, 1)))
            .withColumn("month_id", F.when(monthly, F.substring("file_name", 7, 6).cast("int")))
            .withColumn("encoding", F.when(F.col("utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)))
            .withColumn("accepted", monthly & F.col("has_qty")))


def _with_header_line(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-file aggregates joined with the raw header line.  Only header lines
    are grouped here: an aggregate over binary text sorts its input, which
    must not be every data line."""
    headers = lines.where(F.col("line_no") == 0).groupBy("file_name").agg(F.max("raw").alias("header_raw"))
    return files.join(headers, "file_name", "left")


def raw_headers(lines: DataFrame) -> DataFrame:
    """(file_name, utf8, header_raw): whether all of a file's lines are valid UTF-8, and its header line or null."""
    return _with_header_line(lines.groupBy("file_name").agg(F.bool_and(is_utf8("raw")).alias("utf8")), lines)


def file_headers(lines: DataFrame) -> DataFrame:
    """The part of a file's description that parsing needs: encoding (one
    validity check per line, no tokenising) and header names."""
    return describe(raw_headers(lines)).withColumn("header_fields", F.size("header").cast("int"))


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: kind, reporter, flow, month, encoding, header
    names and widths, ``qty`` presence and acceptance by the monthly merge."""
    per_line = lines.select(
        "file_name", "line_no",
        is_utf8("raw").alias("valid_utf8"),
        field_count("raw").alias("n_fields"))
    data = F.col("line_no") > 0
    files = per_line.groupBy("file_name").agg(
        F.bool_and("valid_utf8").alias("utf8"),
        F.max(F.when(~data, F.col("n_fields"))).alias("header_fields"),
        F.count_if(data).alias("data_lines"),
        F.max(F.when(data, F.col("n_fields"))).alias("max_data_fields"))
    return describe(_with_header_line(files, lines)).select(
        "file_name", "kind", "reporter", "flow_code", "month_id", "encoding",
        F.col("header_fields").cast("int").alias("header_fields"),
        F.col("data_lines").cast("long").alias("data_lines"),
        F.col("max_data_fields").cast("int").alias("max_data_fields"),
        "has_qty", "accepted", "utf8", "header")


def inventory_report(inventory: DataFrame) -> DataFrame:
    return inventory.drop("utf8", "header")


def parse_data_lines(lines: DataFrame, files: DataFrame, wanted: list[str]) -> DataFrame:
    """Data lines (``line_no > 0``) decoded by their file's encoding and split.

    ``fields`` holds the values of the ``wanted`` columns in that order, found by the file's ``names``; a column that
    the file or the line lacks is null.  Where each stands is looked up once per file, and only these fields
    are unquoted.  ``n_fields`` counts all fields of the line, ``header_fields`` those of the header."""
    places = F.array(*[F.array_position("names", F.lit(name)).cast("int") - 1 for name in wanted])
    meta = small_side(files.select(
        "file_name", "utf8", F.size("names").alias("header_fields"), places.alias("places"),
        F.coalesce(F.array_contains("names", "qty"), F.lit(False)).alias("has_qty")))
    line = bound(raw_tokens(decode_as("raw", "utf8")), lambda tokens: F.struct(
        F.size(tokens).alias("n_fields"),
        F.transform(F.transform("places", lambda place: F.get(tokens, place)), unquote).alias("fields")))
    # The one-element explode is a plan barrier: filters on parsed fields
    # (such as the quantity rule) stay above it instead of being pushed down
    # with a second copy of the tokeniser in them.
    return (lines.where(F.col("line_no") > 0)
            .join(meta, "file_name")
            .select("file_name", "line_no", "has_qty", "header_fields", F.explode(F.array(line)).alias("line"))
            .select("file_name", "line_no", "has_qty", "header_fields", "line.n_fields", "line.fields"))


def parse_columns(lines: DataFrame, files: DataFrame, columns, *further: str) -> DataFrame:
    """Data lines with the named ``columns`` parsed to their types, and the ``further`` ones of ``parse_data_lines``."""
    parsed = parse_data_lines(lines, files, [name for name, _ in columns])
    return parsed.select("file_name", "line_no", *further, *typed_columns(columns))


def typed_columns(columns) -> list[F.Column]:
    out = []
    for place, (name, kind) in enumerate(columns):
        value = F.get("fields", F.lit(place))
        if kind == "double":
            value = as_double(value)
        elif kind == "int":
            value = as_int(value)
        out.append(value.alias(name))
    return out


def non_negative_number(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def select_monthly_files(inventory: DataFrame, reporters, years) -> DataFrame:
    """Accepted monthly files of the given reporters and years."""
    return inventory.where(
        F.col("accepted")
        & F.col("reporter").isin(list(reporters))
        & (F.col("month_id") / 100).cast("int").isin([int(y) for y in years]))


def monthly_name_filter(reporters, years) -> F.Column:
    """File-name predicate applied to lines before any aggregation, so only the
    candidate files are described and parsed."""
    rep = "|".join(reporters)
    yrs = "|".join(str(int(y)) for y in years)
    return F.col("file_name").rlike(f"^({rep})_[MX]_({yrs})[0-9]{{2}}")


def merge_monthly(lines: DataFrame, reporters=("USA",), years=(2021, 2022, 2025)) -> DataFrame:
    """Merge monthly files of the reporters and years by column name, keeping
    lines whose ``qty`` is a number >= 0.  Carries the file's reporter, year
    and flow code for partitioned output."""
    candidates = lines.where(monthly_name_filter(reporters, years))
    files = (select_monthly_files(file_headers(candidates), reporters, years)
             .withColumn("names", F.col("header")))
    return parse_columns(candidates, files, MERGE_COLUMNS).where(non_negative_number(F.col("qty")))


def merge_files(lines: DataFrame, files: DataFrame, columns=MERGE_COLUMNS) -> DataFrame:
    """Data lines of the accepted ones of the described ``files`` by column name, keeping lines whose ``qty`` is a
    number >= 0."""
    accepted = files.where("accepted").withColumn("names", F.col("header"))
    return parse_columns(lines, accepted, columns).where(non_negative_number(F.col("qty")))


def skipped_files(files: DataFrame) -> DataFrame:
    """Described files that no merge accepts, with the reason."""
    reason = (F.when(F.col("kind") == "derived", "derived output of an earlier run")
              .when(F.col("kind") == "other", "not a monthly file by its name")
              .otherwise("no qty column"))
    return files.where(~F.col("accepted")).select("file_name", "kind", reason.alias("reason"))


def skipped_monthly_files(lines: DataFrame, reporters=("USA",), years=(2021, 2022, 2025)) -> DataFrame:
    """Monthly files of the reporters and years that the merge skips because
    they have no ``qty`` column."""
    files = file_headers(lines.where(monthly_name_filter(reporters, years)))
    return (files.where((F.col("kind") == "monthly") & ~F.col("has_qty"))
            .select("file_name", "reporter", "flow_code", "month_id", "encoding", "header_fields"))


REQUIRED_FOR_NORMALIZE = ("reporterISO", "period", "flowDesc", "partnerISO", "partnerDesc",
                          "cmdCode", "primaryValue", "qty")
NORMALIZE_COLUMNS = [(name, kind) for name, kind in MERGE_COLUMNS if name in REQUIRED_FOR_NORMALIZE]


def require_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def check_monthly_headers(lines: DataFrame, reporters, years, names=REQUIRED_FOR_NORMALIZE) -> None:
    """Fail when a monthly file that the merge accepts lacks one of the columns,
    naming the files (the first 20) and what they lack.  Only header lines are looked at: the names are ASCII, which
    reads the same in either encoding."""
    headers = lines.where((F.col("line_no") == 0) & monthly_name_filter(reporters, years))
    check_headers(select_monthly_files(file_headers(headers), reporters, years), names)


def check_headers(files: DataFrame, names=REQUIRED_FOR_NORMALIZE) -> None:
    """Fail when one of the described ``files`` lacks one of the columns; see ``check_monthly_headers``."""
    missing = F.array_except(F.array(*map(F.lit, names)), F.col("header"))
    rows = files.select("file_name", missing.alias("missing")).where(F.size("missing") > 0).limit(20).collect()
    if rows:
        raise ValueError("missing required columns: " + "; ".join(
            f"{', '.join(r.missing)} in {r.file_name}" for r in rows))


def normalize_merged(merged: DataFrame, min_products: int = 200) -> DataFrame:
    """Canonical trade rows from merged lines with a per-flow diversity count.

    ``nb_product`` counts distinct HS4 codes per reporter, flow, month and
    partner.  It is computed on distinct (key, code) tuples, combined map-side,
    and joined back, so a hot partner never gathers its lines in one task.
    """
    require_columns(merged, REQUIRED_FOR_NORMALIZE)
    rows = (merged.select(
                "file_name", "line_no",
                F.col("reporterISO").alias("reporter"),
                F.col("period").alias("month_id"),
                F.col("flowDesc").alias("trade_flow_name"),
                partner_id("partnerISO").alias("country_id"),
                F.col("partnerDesc").alias("country_name"),
                pad_hs4("cmdCode").alias("product_id_hs4"),
                F.col("primaryValue").alias("trade_value"),
                F.col("qty").alias("quantity"))
            .where(F.col("country_id").isNotNull() & F.col("product_id_hs4").isNotNull()))
    keys = ["reporter", "trade_flow_name", "month_id", "country_id"]  # all but the last may be null
    diversity = (rows.select(*keys, "product_id_hs4").distinct()
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_product")))
    diversity = small_side(diversity.where(F.col("nb_product") > min_products)
                           .withColumnsRenamed({key: f"gate_{key}" for key in keys}))
    same_group = [F.col(key).eqNullSafe(F.col(f"gate_{key}")) for key in keys]
    return rows.join(diversity, same_group, "inner").select(
        "file_name", "line_no", "reporter", "month_id", "trade_flow_name", "country_id",
        "country_name", "product_id_hs4", "trade_value", "quantity", "nb_product")


def repair_combined(lines: DataFrame) -> DataFrame:
    """Combined multi-month extracts whose header sits one field too far
    right: field i takes header name i+1 and the last field is unnamed.  Keep
    lines whose ``qty`` is a number > 200, or all lines when there is no
    ``qty`` name."""
    candidates = lines.where(F.col("file_name").contains("_combined"))
    files = (file_headers(candidates)
             .withColumn("names", F.concat(F.slice("header", F.lit(2), F.size("header")), F.array(F.lit("unnamed_extra_col")))))
    typed = parse_columns(candidates, files, COMBINED_COLUMNS, "has_qty")
    qty = F.col("qty")
    kept = typed.where(~F.col("has_qty") | (qty.isNotNull() & ~F.isnan(qty) & (qty > 200)))
    return kept.drop("has_qty")


def check_combined_names(lines: DataFrame) -> None:
    """Fail when the repaired names lack ``refYear`` or ``flowDesc``."""
    files = file_headers(lines.where(F.col("file_name").contains("_combined")))
    names = F.concat(F.slice("header", F.lit(2), F.size("header")), F.array(F.lit("unnamed_extra_col")))
    bad = files.where(~F.coalesce(F.array_contains(names, "refYear") & F.array_contains(names, "flowDesc"), F.lit(False)))
    rows = bad.select("file_name").limit(20).collect()
    if rows:
        raise ValueError("combined extract lacks refYear or flowDesc: "
                         + ", ".join(r.file_name for r in rows))


def ragged_headers(inventory: DataFrame) -> DataFrame:
    """Files with a data line wider than the header; names padded with
    ``unnamed_col_<i>`` placeholders up to the widest line."""
    wide = inventory.where(F.col("max_data_fields") > F.col("header_fields"))
    extra = F.transform(F.sequence(F.lit(0), F.col("max_data_fields") - F.col("header_fields") - 1),
                        lambda i: F.concat(F.lit("unnamed_col_"), i.cast("string")))
    return wide.select("file_name", "header_fields", "max_data_fields",
                       F.concat("header", extra).alias("column_names"))


def value_inventory(merged: DataFrame) -> DataFrame:
    return (merged.groupBy("reporterISO", "refYear", "flowDesc")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("period").alias("n_months"),
                 F.min("period").alias("first_period"),
                 F.max("period").alias("last_period"),
                 F.count_distinct(partner_id("partnerISO")).alias("n_partners"),
                 F.count_distinct(pad_hs4("cmdCode")).alias("n_products")))


def validate_monthly_lines(lines: DataFrame) -> DataFrame:
    """Every data line of monthly files with its first broken rule, whether it
    is wider than its header, and whether the monthly merge keeps it."""
    monthly_lines = lines.where(F.col("file_name").rlike(MONTHLY_FILE)
                                & ~F.col("file_name").contains("_final")
                                & ~F.col("file_name").contains("_Additional"))
    files = (file_headers(monthly_lines).where(F.col("kind") == "monthly")
             .withColumn("names", F.col("header")))
    parsed = parse_data_lines(monthly_lines, files, ["qty", "partnerISO", "cmdCode", "primaryValue"])
    qty_text, partner, product, value_text = (F.get("fields", F.lit(place)) for place in range(4))
    qty, value, has_qty = as_double(qty_text), as_double(value_text), F.col("has_qty")
    reason = (F.when(~has_qty, F.lit("no_qty_column"))
               .when(qty_text.isNull(), F.lit("qty_missing"))
               .when(qty.isNull() | F.isnan(qty), F.lit("qty_invalid"))
               .when(qty < 0, F.lit("qty_negative"))
               .when(partner.isNull(), F.lit("no_partner"))
               .when(product.isNull(), F.lit("no_product"))
               .when(value.isNull() | F.isnan(value), F.lit("value_invalid")))
    return parsed.select(
        "file_name", "line_no", reason.alias("reason"),
        (F.col("n_fields") > F.col("header_fields")).alias("too_wide"),
        (has_qty & non_negative_number(qty)).alias("merged"))


def monthly_lines(lines: DataFrame) -> DataFrame:
    """Every data line of monthly files (with or without ``qty``), parsed by
    its own header into the merge columns, without the quantity filter."""
    monthly = lines.where(F.col("file_name").rlike(MONTHLY_FILE)
                          & ~F.col("file_name").contains("_final")
                          & ~F.col("file_name").contains("_Additional"))
    files = (file_headers(monthly).where(F.col("kind") == "monthly")
             .withColumn("names", F.col("header")))
    return parse_columns(monthly, files, MERGE_COLUMNS)
