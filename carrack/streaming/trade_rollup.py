"""Keep the HS4 value roll-up current while customs lines arrive.

Lines are read with Structured Streaming from a landing folder of Parquet
files.  Re-sent lines are dropped by streaming de-duplication on ``line_id``
(state kept for all time, since a copy may arrive months later; the state
store of a cluster holds it, RocksDB being the usual provider), and the
remaining lines are aggregated per roll-up key in update mode, with no
watermark, so lines that arrive long after their month still count.

Each micro-batch's changed keys are upserted into a keyed result table.
Without a transactional table format the upsert is a change log: the batch
writes its rows under ``batch_id=<n>`` (replacing that folder if the batch
is replayed after a restart), and ``read_rollup`` keeps, per key, the row of
the latest batch.  Offsets and aggregation state live in the checkpoint
folder, so a restart neither loses nor repeats lines.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrack.operators.trade import ROLLUP_KEYS, clean_trade_lines
from carrack.session import path_exists
from carrack.sources.tables import TRADE_ROWS

RESULT_COLUMNS = [*ROLLUP_KEYS, "trade_value", "n_lines"]


def rollup_updates(lines: DataFrame) -> DataFrame:
    """Streaming roll-up: clean lines, each ``line_id`` once, summed per key."""
    clean = clean_trade_lines(lines, dedupe=False).dropDuplicates(["line_id"])
    return (clean.groupBy(*ROLLUP_KEYS)
            .agg(F.sum("trade_value").alias("trade_value"), F.count(F.lit(1)).alias("n_lines")))


def _upsert_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id")
              .parquet(table_dir))
    return write


def start_rollup_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the roll-up stream over ``landing_dir``.  With ``available_now``
    it processes what has landed and stops; otherwise it keeps running."""
    lines = (spark.readStream.schema(TRADE_ROWS)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing_dir))
    writer = (rollup_updates(lines).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_upsert_batch(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current roll-up: per key, the row written by the latest batch."""
    schema = ("reporter string, month_id int, trade_flow_name string, country_id string, "
              "product_id_hs4 string, trade_value double, n_lines bigint, batch_id bigint")
    if not path_exists(spark, table_dir):  # no batch has been written yet
        return spark.createDataFrame([], schema).drop("batch_id")
    log = spark.read.schema(schema).parquet(table_dir)
    latest = log.groupBy(*ROLLUP_KEYS).agg(
        F.max_by(F.struct("trade_value", "n_lines"), F.col("batch_id")).alias("v"))
    return latest.select(*ROLLUP_KEYS,
                         F.coalesce(F.col("v.trade_value"), F.lit(0.0)).alias("trade_value"),
                         F.col("v.n_lines").alias("n_lines"))
