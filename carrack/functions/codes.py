"""Column expressions for codes, labels and month ids.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aggregate partners that are not countries: the world total and "other Asia".
AGGREGATE_PARTNERS = ("W00", "S19")


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text without white space around it, tabs and line ends included."""
    return F.trim(as_col(c), F.lit(" \t\n\x0b\f\r"))


def partner_id(c) -> Column:
    """Partner ISO-3 code: surrounding white space removed, upper case."""
    return F.upper(trimmed(c))


def even_product_code(c) -> Column:
    """Customs product code: trimmed; a code of odd length lost its leading
    zero when it was stored as a number, so it gets one back."""
    code = trimmed(c)
    return F.when(F.length(code) % 2 == 1, F.concat(F.lit("0"), code)).otherwise(code)


def hs4_of_product(c) -> Column:
    """HS4 product: the first four characters of the repaired product code."""
    return F.substring(even_product_code(c), 1, 4)


def pad_hs4(c) -> Column:
    """Pad a short code with leading zeros to four characters; longer codes
    are kept whole (a bare ``lpad`` would truncate them)."""
    code = trimmed(c)
    return F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)


def customs_flow(c) -> Column:
    """Map customs flow labels to ``Imports`` / ``Exports`` ignoring case and
    blanks; any other label gives null."""
    folded = F.lower(trimmed(c))
    return (F.when(folded.isin("import", "imports"), F.lit("Imports"))
             .when(folded.isin("export", "exports"), F.lit("Exports")))


def panel_flow(c) -> Column:
    """Model-panel flow label: ``Export`` / ``Import``; others unchanged."""
    col = as_col(c)
    return (F.when(col.isin("Exports", "Export"), F.lit("Export"))
             .when(col.isin("Imports", "Import"), F.lit("Import"))
             .otherwise(col))


def month_of(month_id) -> Column:
    """Calendar month number 1..12 of a YYYYMM id."""
    return as_col(month_id) % 100


def month_start(month_id) -> Column:
    m = as_col(month_id)
    return F.make_date((m / 100).cast("int"), m % 100, F.lit(1))


def month_id_of_date(d) -> Column:
    d = as_col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def add_months_id(month_id, n: int) -> Column:
    """YYYYMM id shifted by ``n`` calendar months (202212 + 1 = 202301)."""
    return month_id_of_date(F.add_months(month_start(month_id), n))


def month_index(month_id) -> Column:
    """Months since year 0: consecutive months differ by one."""
    m = as_col(month_id)
    return (m / 100).cast("int") * 12 + m % 100 - 1


def not_aggregate_partner(c) -> Column:
    col = as_col(c)
    return col.isNull() | ~col.isin(*AGGREGATE_PARTNERS)
