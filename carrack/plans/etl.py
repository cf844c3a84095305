"""The four ETL stages as one entry point, the later three optional.

Stage 1 builds the gated HS4 table from customs extracts; stage 2 attaches
last month's exchange rates and commodity prices; stage 3 merges and
normalises the statistics-office files; stage 4 attaches same-month
national-accounts indicators and effective exchange rates.  Each stage
writes its outputs under ``out_dir`` and the returned table lists them with
their row counts.  A missing optional input skips its stage; a failing
stage raises.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carrack.plans import comtrade_jobs, covariate_jobs, trade_jobs
from carrack.session import path_exists, scratch_path
from carrack.sources.tables import table_path


def _present(spark: SparkSession, data_dir: str, *names: str) -> bool:
    return all(path_exists(spark, table_path(data_dir, n)) for n in names)


def run_etl(spark: SparkSession, data_dir: str, out_dir: str, min_products: int = 200,
            external: bool = True, comtrade: bool = True, indicators: bool = True) -> DataFrame:
    done: list[tuple[int, str, str, int]] = []

    stage1 = trade_jobs.ingest_trade_extracts(spark, data_dir, os.path.join(out_dir, "stage1"), min_products)
    done.append((1, "hs4_trade", os.path.join(out_dir, "stage1", "hs4_trade"), stage1.count()))
    rolled = stage1.drop("year")  # the later stages read the written table, not the raw extracts

    if external and _present(spark, data_dir, "fx_responses", "commodity_obs", "commodity_series"):
        path = os.path.join(out_dir, "stage2")
        enriched = covariate_jobs.enrich_external(spark, data_dir, path, trade=rolled)
        done.append((2, "hs4_external", os.path.join(path, "hs4_external"), enriched.count()))

    if comtrade and _present(spark, data_dir, "comtrade_lines"):
        path = os.path.join(out_dir, "stage3")
        canonical = comtrade_jobs.normalize_comtrade(spark, data_dir, path, min_products)
        done.append((3, "comtrade_canonical", os.path.join(path, "comtrade_canonical"), canonical.count()))

    if indicators and _present(spark, data_dir, "macro_indicators", "reer_wide"):
        path = os.path.join(out_dir, "stage4")
        with_ind, _ = covariate_jobs.add_indicators(spark, data_dir, path, trade=rolled)
        done.append((4, "with_indicators", os.path.join(path, "with_indicators"), with_ind.count()))

    return spark.createDataFrame(done, "stage int, output string, path string, n_rows bigint")


def full_etl_run(spark: SparkSession, data_dir: str, min_products: int = 200) -> DataFrame:
    return run_etl(spark, data_dir, scratch_path(spark, "full_etl_run"), min_products)
