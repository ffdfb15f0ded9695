"""Readers for the feed and its reference tables.

Tables live in one folder as ``<name>.parquet``. The feed can also arrive as headered CSV
landing files; those bind columns by header name and read every field as text, so the same
cleaning applies to both.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED = "card_txns"
REPORTS = "fraud_reports"
CARDHOLDERS = "cardholders"
MERCHANTS = "merchants"
CHARGEBACKS = "chargebacks"

# The landed feed's columns, in delivery order.
FEED_COLUMNS = (
    "trans_num", "trans_date_trans_time", "unix_time", "cc_num", "merchant_id", "merchant",
    "category", "amt", "first", "last", "gender", "street", "city", "state", "zip", "lat",
    "long", "city_pop", "job", "dob", "merch_lat", "merch_long", "is_fraud", "ingest_ts",
    "source_file",
)

# Types of the feed's non-text columns; every other feed column is text.
FEED_TYPES = {
    "unix_time": T.LongType(), "cc_num": T.LongType(), "merchant_id": T.LongType(),
    "lat": T.DoubleType(), "long": T.DoubleType(), "city_pop": T.LongType(),
    "merch_lat": T.DoubleType(), "merch_long": T.DoubleType(), "ingest_ts": T.TimestampType(),
}

FEED_SCHEMA = T.StructType([
    T.StructField(name, FEED_TYPES.get(name, T.StringType()), True) for name in FEED_COLUMNS
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED)


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORTS)


def read_cardholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CARDHOLDERS)


def read_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MERCHANTS)


def read_chargebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHARGEBACKS)


def read_feed_csv(spark: SparkSession, path: str, multi_line: bool = False, infer_schema: bool = False) -> DataFrame:
    """Headered CSV landing files, every field as text, columns bound by each file's own header.

    Files may differ in the order and number of their columns. Spark takes one header for all
    files of a read, so files are grouped by their first line and each group is read by itself.
    Finding the first lines is a separate pass over the text. Quoted fields may hold commas
    and doubled quotes; an empty field reads as NULL. ``multi_line`` allows line breaks inside
    quoted fields, at the cost of reading each file in one task. ``infer_schema`` lets Spark
    infer types; a column that is text in some files is then text in all.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block"))
    headers: dict[str, list[str]] = {}
    for row in lines.where("block = 0").groupBy("file").agg(F.first("value").alias("header")).collect():
        headers.setdefault(row.header.strip("\r\ufeff"), []).append(unquote(row.file))
    groups = sorted(headers.values()) if len(headers) > 1 else [path]
    parts = [_read_headered(spark, files, multi_line, infer_schema) for files in groups]
    text = {field.name for part in parts for field in part.schema if isinstance(field.dataType, T.StringType)}
    parts = [part.select(*[F.col(f"`{name}`").cast("string").alias(name) if name in text else F.col(f"`{name}`") for name in part.columns])
             for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_headered(spark: SparkSession, files: str | list[str], multi_line: bool, infer_schema: bool) -> DataFrame:
    return (spark.read
            .option("header", True)
            .option("inferSchema", infer_schema)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE")
            .csv(files))


def read_transactions(spark: SparkSession, path: str, format: str = "parquet",
                      infer_schema: bool = False) -> DataFrame:
    """The landed feed at ``path``: a Parquet table, or headered CSV files.

    CSV fields are read as text unless ``infer_schema`` asks Spark to infer types, which
    costs an extra pass over the files; cleaning accepts either, since it converts text and
    typed columns alike.
    """
    if format == "csv":
        return read_feed_csv(spark, path, infer_schema=infer_schema)
    return spark.read.format(format).load(path)
