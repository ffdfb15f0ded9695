"""Streaming sources and per-batch sinks shared by the streaming jobs.

The feed lands as Parquet files in a landing folder, in ``ingest_ts`` order; fraud reports
land the same way in ``reported_ts`` order. The file source's checkpointed offsets record
which files each micro-batch read, so a restarted query resumes after the last committed
batch.

Sinks written from ``foreachBatch`` put every micro-batch's rows in their own ``batch_id``
partition and overwrite only that partition. A batch replayed after a failure therefore
replaces its earlier, possibly partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.sources.tables import FEED_SCHEMA

REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()), T.StructField("trans_num", T.StringType()),
    T.StructField("cc_num", T.LongType()), T.StructField("reported_ts", T.TimestampType()),
    T.StructField("label", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("note", T.StringType()),
])

BATCH_COLUMN = "batch_id"


def read_feed_stream(spark: SparkSession, landing_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream of feed records from the Parquet files of a landing folder, oldest first.

    A micro-batch takes all waiting files unless ``files_per_batch`` sets a limit.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def read_report_stream(spark: SparkSession, landing_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream of fraud reports from the Parquet files of a landing folder, oldest first."""
    reader = spark.readStream.schema(REPORT_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of a table, replacing any rows
    an earlier attempt of the same batch wrote. A batch without rows still leaves a file, so
    the table can be read."""
    df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType | None = None,
                 ) -> DataFrame:
    """All micro-batch partitions written so far; empty (with ``schema``) before the first."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        if schema is None:
            raise
        empty = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        return spark.createDataFrame([], empty)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest micro-batch for each key of a per-batch change log."""
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (log.withColumn("_r", F.row_number().over(latest))
            .where(F.col("_r") == 1).drop("_r", BATCH_COLUMN))
