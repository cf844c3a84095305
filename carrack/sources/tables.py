"""Declared schemas and readers of the landed input tables.

Every input is read with a declared schema so that codes stay text (a product
code such as ``0101`` never becomes the number 101) and a reader never has to
infer types from a sample.  Readers return lazy DataFrames; column pruning and
filters written downstream reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADE_ROWS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("month_id", T.IntegerType()),
    T.StructField("trade_flow_name", T.StringType()),
    T.StructField("country_id", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("trade_value", T.DoubleType()),
    T.StructField("port_code", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

COMTRADE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
])

HS4_NAMES = T.StructType([
    T.StructField("product_id_hs4", T.StringType()),
    T.StructField("product_name_hs4", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
])

FX_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COMMODITY_OBS = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.StringType()),
    T.StructField("realtime_start", T.DateType()),
])

COMMODITY_SERIES = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("commodity_group", T.StringType()),
    T.StructField("frequency", T.StringType()),
])

MACRO_INDICATORS = T.StructType([
    T.StructField("ISO3", T.StringType()),
    T.StructField("PERIOD", T.IntegerType()),
    T.StructField("INDICATOR", T.StringType()),
    T.StructField("PRICE_TYPE", T.StringType()),
    T.StructField("S_ADJUSTMENT", T.StringType()),
    T.StructField("VALUE", T.DoubleType()),
    T.StructField("UNIT", T.StringType()),
])

FORECAST_SUBMISSIONS = T.StructType([
    T.StructField("entry_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("Country1", T.StringType()),
    T.StructField("Country2", T.StringType()),
    T.StructField("ProductCode", T.StringType()),
    T.StructField("TradeFlow", T.StringType()),
    T.StructField("Value", T.StringType()),
])

DECLARED = {
    "trade_rows": TRADE_ROWS,
    "comtrade_lines": COMTRADE_LINES,
    "hs4_names": HS4_NAMES,
    "fx_responses": FX_RESPONSES,
    "commodity_obs": COMMODITY_OBS,
    "commodity_series": COMMODITY_SERIES,
    "macro_indicators": MACRO_INDICATORS,
    "forecast_submissions": FORECAST_SUBMISSIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; declared tables get their schema, others
    (the wide effective-exchange-rate sheet, whose month columns vary) are
    read with the schema stored in the file."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work when the scan
    yields fewer splits than the cluster has task slots (a table landed as a
    few large row groups).  A scan that is already split widely is returned
    unchanged, so large inputs never pay for an extra shuffle."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


class Tables:
    """Named access to the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
