"""Structured Streaming jobs over the landed feed and fraud reports.

Every job takes a streaming DataFrame (see ``source``), an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``. Offsets and operator state live in the
checkpoint folder, so stopping a query anywhere and starting it again with the same folders
resumes after the last committed micro-batch: nothing is skipped and nothing counted twice.
Each job has a reader that returns its current result from the output folder.

Outputs are per-batch partitions (see ``source.write_batch``). Running aggregates keep their
totals in Spark's state store and write, per batch, the current totals of the groups the
batch touched; the result is the latest row per group. For a large state, configure the
RocksDB state store provider in the session.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions import derive
from txnrisk.functions.parse import hour_of_day
from txnrisk.operators.clean import canonicalize, clean_transactions, valid_condition
from txnrisk.operators.curate import latest_records
from txnrisk.operators.profiles import CATEGORY_MIN_COUNT, rate_from_sums
from txnrisk.sources.storage import write_table
from txnrisk.sources.tables import FEED_COLUMNS
from txnrisk.streaming.source import BATCH_COLUMN, latest_per_key, read_batches, write_batch

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600
LATE_LIMIT_SECONDS = 259_200
VELOCITY_WINDOW_SECONDS = 600
VELOCITY_MIN_TRANSACTIONS = 5


def _start(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None],
           checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _rates_from_totals() -> list:
    return rate_from_sums("_rows", "_frauds")


# ---------------------------------------------------------------------------------------
# First-seen transactions


def start_first_seen(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Emit each transaction id once, as first delivered, to an append-only table.

    The state store keeps, per ``trans_num``, its earliest-landed record and the timestamps
    of the first and latest micro-batch that carried it. A batch emits exactly the ids whose
    first batch is the current one, with their earliest record, even when one batch carries
    several versions of an id. Batch timestamps are fixed in the offset log, so a replayed
    batch emits the same rows.
    """
    firsts = (feed.withColumn("_batch_ts", F.current_timestamp())
              .groupBy("trans_num").agg(
                  F.min_by(F.struct(*FEED_COLUMNS), "ingest_ts").alias("_record"),
                  F.min("_batch_ts").alias("_first_batch"),
                  F.max("_batch_ts").alias("_last_batch")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select("_record.*")
        write_batch(new, out_dir, batch_id)

    return _start(firsts, "update", emit, checkpoint_dir, available_now)


def read_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every emitted first-seen record, feed columns only."""
    return spark.read.parquet(out_dir).drop(BATCH_COLUMN)


# ---------------------------------------------------------------------------------------
# Running profiles that are small enough to republish whole


def _start_running_profile(feed: DataFrame, keys: list[str], min_count: int | None,
                           out_dir: str, checkpoint_dir: str, available_now: bool,
                           with_amount: bool) -> StreamingQuery:
    valid = clean_transactions(feed)
    if "hour" in keys:
        valid = valid.withColumn("hour", hour_of_day("transaction_time")) \
            .where(F.col("hour").isNotNull())
    totals = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                      F.sum("is_fraud").alias("_frauds"),
                                      F.sum("amount").alias("_amount"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        extra = [(F.col("_amount") / F.col("_rows")).alias("avg_amount")] if with_amount else []
        result = batch.select(*keys, *_rates_from_totals(), *extra)
        if min_count is not None:
            result = result.where(F.col("total_transactions") >= min_count)
        write_batch(result, out_dir, batch_id)

    return _start(totals, "complete", publish, checkpoint_dir, available_now)


def start_fraud_by_hour(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a table of fraud rate per wall-clock hour current after every micro-batch.

    The aggregate has at most 24 groups, so each batch republishes the whole table.
    """
    return _start_running_profile(feed, ["hour"], None, out_dir, checkpoint_dir,
                                  available_now, with_amount=False)


def start_category_rates(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                         min_count: int = CATEGORY_MIN_COUNT,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a table of fraud rate and mean amount per category current after every batch."""
    return _start_running_profile(feed, ["merchant_category"], min_count, out_dir,
                                  checkpoint_dir, available_now, with_amount=True)


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as republished by the latest micro-batch."""
    published = spark.read.parquet(out_dir)
    last = published.agg(F.max(BATCH_COLUMN).alias("_last"))
    return (published.join(last, published[BATCH_COLUMN] == last["_last"])
            .drop(BATCH_COLUMN, "_last"))


# ---------------------------------------------------------------------------------------
# Merchant-hour totals: a growing table, updated group by group


def start_merchant_hourly(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per merchant and UTC hour of the transaction: rows, frauds and amount, late rows
    included. Each batch writes the current totals of the groups it touched."""
    valid = clean_transactions(feed, keep=("merchant_id", "unix_time"))
    totals = (valid.withColumn("window_start",
                               derive.floor_seconds("unix_time", HOUR_SECONDS))
              .groupBy("merchant_id", "window_start")
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum("is_fraud").alias("_frauds"),
                   F.sum("amount").alias("total_amount")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("merchant_id", "window_start", *_rates_from_totals(),
                                 "total_amount"), out_dir, batch_id)

    return _start(totals, "update", upsert, checkpoint_dir, available_now)


def read_latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest written row of every group of an updated table."""
    return latest_per_key(spark.read.parquet(out_dir), keys)


# ---------------------------------------------------------------------------------------
# Daily event-time windows with a late-data limit


def _keep_on_time(batch: DataFrame, prior_max: int | None, limit_seconds: int) -> DataFrame:
    """Rows of one micro-batch whose ``unix_time`` is at most ``limit_seconds`` before the
    largest ``unix_time`` of valid records that landed strictly earlier.

    The earlier maximum combines the previous batches (``prior_max``), earlier minutes of
    this batch (a running maximum over per-minute maxima, a few rows per minute of landing),
    and earlier landings within the same minute (a window per landing minute).
    """
    landed = (batch.withColumn("_us", F.unix_micros("ingest_ts"))
              .withColumn("_minute", F.floor(F.col("_us") / 60_000_000)))
    per_minute = landed.groupBy("_minute").agg(F.max("unix_time").alias("_minute_max"))
    before_minute = per_minute.withColumn(
        "_before_minute", F.max("_minute_max").over(
            Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)))
    within_minute = F.max("unix_time").over(
        Window.partitionBy("_minute").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1))
    threshold = F.greatest(F.lit(prior_max).cast("long"), F.col("_before_minute"),
                           F.col("_within_minute"))
    return (landed.withColumn("_within_minute", within_minute)
            .join(before_minute.select("_minute", "_before_minute"), "_minute")
            .where(threshold.isNull() | (F.col("unix_time") >= threshold - limit_seconds))
            .drop("_us", "_minute", "_before_minute", "_within_minute"))


def start_daily_windows(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                        limit_seconds: int = LATE_LIMIT_SECONDS,
                        available_now: bool = True) -> StreamingQuery:
    """Daily fraud counts in UTC event-time windows, dropping records that land more than
    ``limit_seconds`` behind the largest event time already seen.

    Per batch the job writes: the batch's largest valid event time (``maxima``), its kept
    rows summed per day (``partials``), and the days whose window closed with this batch,
    with their final totals (``closed``). A day closes when the largest event time passes its
    end by ``limit_seconds``; after that no record of it can be kept, so its totals are final.
    """
    valid = clean_transactions(feed, keep=("unix_time", "ingest_ts"))
    spark = feed.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read several times below, so it is held for the batch's duration.
        rows = batch.select("unix_time", "ingest_ts", "is_fraud").persist()
        try:
            _close_days(rows, batch_id)
        finally:
            rows.unpersist()

    def _close_days(rows: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, f"{out_dir}/maxima") if batch_id > 0 else None
        prior = (earlier.where(F.col(BATCH_COLUMN) < batch_id)
                 .agg(F.max("max_unix_time")).first()[0]) if earlier is not None else None
        kept = _keep_on_time(rows, prior, limit_seconds)
        partial = (kept.withColumn("window_start", derive.floor_seconds("unix_time", DAY_SECONDS))
                   .groupBy("window_start")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.sum("is_fraud").alias("_frauds")))
        write_batch(partial, f"{out_dir}/partials", batch_id)
        batch_max = rows.agg(F.max("unix_time").alias("max_unix_time")).first()[0]
        new_max = max(v for v in (prior, batch_max) if v is not None) \
            if (prior is not None or batch_max is not None) else None
        write_batch(spark.createDataFrame([(new_max,)], "max_unix_time long"),
                    f"{out_dir}/maxima", batch_id)
        if new_max is None:
            return
        closes_before = new_max - limit_seconds
        closed_before = prior - limit_seconds if prior is not None else None
        # Only days ending in (closed_before, closes_before] can close with this batch; the
        # filter lets Parquet statistics skip the partials of every other day.
        day_end = F.unix_seconds("window_start") + DAY_SECONDS
        closing = day_end <= closes_before
        if closed_before is not None:
            closing = closing & (day_end > closed_before)
        newly_closed = (spark.read.parquet(f"{out_dir}/partials")
                        .where((F.col(BATCH_COLUMN) <= batch_id) & closing)
                        .groupBy("window_start")
                        .agg(F.sum("_rows").alias("_rows"), F.sum("_frauds").alias("_frauds")))
        write_batch(newly_closed.select("window_start", *_rates_from_totals()),
                    f"{out_dir}/closed", batch_id)

    return _start(valid, "append", process, checkpoint_dir, available_now)


def read_daily_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every day with kept records and its totals so far, closed or still open."""
    totals = (spark.read.parquet(f"{out_dir}/partials")
              .groupBy("window_start")
              .agg(F.sum("_rows").alias("_rows"), F.sum("_frauds").alias("_frauds")))
    return totals.select("window_start", *_rates_from_totals()).orderBy("window_start")


# ---------------------------------------------------------------------------------------
# Labels from streaming fraud reports


def start_label_merge(reports: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep each reported transaction's deciding report current as reports stream in.

    The state store holds, per ``trans_num``, the greatest (reported_ts, report_id, label)
    of its non-pending reports; a repeated report row leaves it unchanged. Each batch writes
    the current decision of the transactions it touched.
    """
    deciders = (reports.where(F.col("label").isNotNull())
                .groupBy("trans_num")
                .agg(F.max(F.struct("reported_ts", "report_id", "label")).alias("_d")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("trans_num", F.col("_d.report_id").alias("report_id"),
                                 F.col("_d.label").cast("int").alias("report_label")),
                    out_dir, batch_id)

    return _start(deciders, "update", upsert, checkpoint_dir, available_now)


def read_merged_labels(spark: SparkSession, out_dir: str, curated: DataFrame) -> DataFrame:
    """Curated transactions with their current final label and deciding report."""
    decided = read_latest(spark, out_dir, ["trans_num"])
    joined = curated.join(decided, "trans_num", "left")
    return joined.select("trans_num",
                         F.coalesce("report_label", "is_fraud").alias("is_fraud"),
                         "report_id")


# ---------------------------------------------------------------------------------------
# Card velocity alerts over first-seen transactions


def start_velocity_alerts(first_seen: DataFrame, out_dir: str, checkpoint_dir: str,
                          window_seconds: int = VELOCITY_WINDOW_SECONDS,
                          min_transactions: int = VELOCITY_MIN_TRANSACTIONS,
                          available_now: bool = True) -> StreamingQuery:
    """Alert on cards with ``min_transactions`` or more valid first-seen transactions in an
    aligned ``window_seconds`` window of event time, late arrivals included.

    ``first_seen`` streams the first-seen table. Its rows are de-duplicated by id, which
    makes a re-written first-seen batch harmless, then counted per (card, window) in the
    state store. Each batch writes the windows at or above the threshold that it touched.
    """
    valid = (canonicalize(first_seen.dropDuplicates(["trans_num"]),
                          keep=("cc_num", "unix_time"))
             .where(valid_condition()))
    counts = (valid.withColumn("window_start", derive.floor_seconds("unix_time", window_seconds))
              .groupBy("cc_num", "window_start")
              .agg(F.count(F.lit(1)).alias("txn_count"),
                   F.sum("is_fraud").cast("bigint").alias("frauds")))

    def alert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("txn_count") >= min_transactions), out_dir, batch_id)

    return _start(counts, "update", alert, checkpoint_dir, available_now)


# ---------------------------------------------------------------------------------------
# Incremental ingest into a curated table


def start_incremental_ingest(feed: DataFrame, log_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Ingest landed records batch by batch into a change log keyed by ``trans_num``.

    Each batch writes the latest landed version of every id it carries; ``write_curated``
    then keeps the latest version per id over the whole log. A later version, valid or
    not, replaces an earlier one, and a replayed batch rewrites only its own partition.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_records(batch), log_dir, batch_id)

    return _start(feed, "append", append, checkpoint_dir, available_now)


def curated_records(records: DataFrame) -> DataFrame:
    """The valid ones of the latest records per ``trans_num``, in curated columns."""
    current = canonicalize(records,
                           keep=("cc_num", "merchant_id", "unix_time", "ingest_ts"))
    return current.where(valid_condition()).select(
        "trans_num", "cc_num", "merchant_id", "unix_time", "ingest_ts", "merchant_category",
        "amount", "state", "is_fraud")


def write_curated(spark: SparkSession, log_dir: str, curated_dir: str) -> DataFrame:
    """Bring the curated table at ``curated_dir`` up to date with the ingest log; returns it.

    The table is kept in versions, named by the last batch they contain. A version holds the
    latest record of every id, valid or not, and is made from the version before and the
    batches since then. Earlier batches aren't read again. Without new batches nothing is
    written.
    """
    log = spark.read.parquet(log_dir)
    newest = log.agg(F.max(BATCH_COLUMN)).first()[0]
    try:
        versions = spark.read.parquet(curated_dir)
        stored = versions.agg(F.max("up_to_batch")).first()[0]
    except AnalysisException:  # no version yet
        stored = None
    if newest is not None and (stored is None or newest > stored):
        records = log.drop(BATCH_COLUMN)
        if stored is not None:
            records = log.where(F.col(BATCH_COLUMN) > stored).drop(BATCH_COLUMN).unionByName(
                versions.where(F.col("up_to_batch") == stored).drop("up_to_batch"))
        write_table(latest_records(records), f"{curated_dir}/up_to_batch={newest}", mode="overwrite")
        stored = newest
    if stored is None:  # batches have been written, but none with rows
        return curated_records(log.drop(BATCH_COLUMN))
    return curated_records(spark.read.parquet(f"{curated_dir}/up_to_batch={stored}"))
