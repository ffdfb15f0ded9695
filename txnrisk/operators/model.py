"""Fraud scoring with Spark MLlib: train on earlier labelled transactions, score later ones.

Features come from each payment's own columns plus one learned table: the training fraud
rate of its merchant category, smoothed toward the overall training rate (unseen categories
get the overall rate). The category table is one row per category, joined by key. Training
and scoring are MLlib estimators and transformers, so both run distributed over partitions.

Learning reads its rows many times, so they are first written with only the columns it needs,
and what precedes it (choosing each payment's current record, applying reports) is done once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.functions.parse import parse_iso_date
from txnrisk.sources.storage import ensure_checkpoint_dir, run_dir, write_table

# Transactions before this instant (2025-10-01 00:00 UTC) train the model; later ones test it.
TRAIN_BEFORE_UNIX = 1_759_276_800
# Weight, in rows, of the overall rate when smoothing a category's training fraud rate.
CATEGORY_PRIOR_ROWS = 50.0
# Rows that one task holds while trees are trained; more rows make more tasks, not larger ones.
TRAINING_ROWS_PER_TASK = 250_000

FEATURES = ("category_rate", "log_amount", "hour", "is_night", "age_years", "log_city_pop",
            "distance_km", "is_female")
# The columns that ``with_features`` reads.
FEATURE_INPUTS = ("merchant_category", "amount", "unix_time", "dob", "latitude", "longitude", "merch_lat",
                  "merch_long", "city_population", "gender")


def split_by_time(txns: DataFrame, cutoff: int = TRAIN_BEFORE_UNIX) -> tuple[DataFrame, DataFrame]:
    """(rows before the cutoff, rows at or after it)."""
    return (txns.where(F.col("unix_time") < cutoff), txns.where(F.col("unix_time") >= cutoff))


def category_rates(train: DataFrame,
                   prior_rows: float = CATEGORY_PRIOR_ROWS) -> tuple[DataFrame, float]:
    """(smoothed training fraud rate per category, overall training fraud rate).

    The counts are stored, so that Spark knows how small they are and sends them to the payments
    instead of gathering all payments of a category in one task.
    """
    per_category = write_table(train.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("is_fraud") == 1).cast("int")).alias("frauds")),
        run_dir(train.sparkSession, "category-counts"))
    totals = per_category.agg(F.sum("frauds").alias("f"), F.sum("rows").alias("n")).first()
    overall = (totals["f"] or 0) / totals["n"] if totals["n"] else 0.0
    smoothed = ((F.col("frauds") + F.lit(overall * prior_rows))
                / (F.col("rows") + F.lit(prior_rows)))
    return per_category.select("merchant_category", smoothed.alias("category_rate")), overall


def with_features(txns: DataFrame, rates: DataFrame, overall_rate: float) -> DataFrame:
    """Adds the model's feature columns; NULL inputs become neutral values."""
    hour = derive.utc_hour("unix_time")
    age = derive.whole_years_between(parse_iso_date("dob"), derive.utc_date("unix_time"))
    dist = derive.haversine_km("latitude", "longitude", "merch_lat", "merch_long")
    return (txns.join(rates, "merchant_category", "left")
            .withColumn("category_rate", F.coalesce("category_rate", F.lit(overall_rate)))
            .withColumn("log_amount", F.log1p("amount"))
            .withColumn("hour", hour.cast("double"))
            .withColumn("is_night", ((hour >= 22) | (hour < 4)).cast("double"))
            .withColumn("age_years", F.coalesce(age.cast("double"), F.lit(-1.0)))
            .withColumn("log_city_pop",
                        F.coalesce(F.log1p(F.col("city_population").cast("double")),
                                   F.lit(-1.0)))
            .withColumn("distance_km", F.coalesce(dist, F.lit(-1.0)))
            .withColumn("is_female", F.coalesce((F.col("gender") == "F").cast("double"),
                                                F.lit(0.5))))


def in_even_parts(train: DataFrame, rows: int, rows_per_task: int = TRAINING_ROWS_PER_TASK) -> DataFrame:
    """``train``, which has ``rows`` rows, dealt out evenly: a part per core, or more if they would get too large."""
    return train.repartition(max(train.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task)))


def _fit(gbt: GBTClassifier, inputs: Sequence[str], labelled: DataFrame) -> PipelineModel:
    """Fit ``gbt`` on the columns ``inputs`` and ``label``.

    Training reads its rows several times before it has its own compact copy, so they are
    computed once and kept on disk until it ends.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    rows = labelled.select(*inputs, "label").persist(StorageLevel.DISK_ONLY)
    try:
        return Pipeline(stages=[assembler, gbt]).fit(rows)
    finally:
        rows.unpersist()


def fit_classifier(train_features: DataFrame, seed: int = 42) -> PipelineModel:
    """Gradient-boosted trees on the feature columns, label ``is_fraud``.

    Predictions so far are checkpointed every ten iterations to the shared checkpoint folder,
    so a lost executor costs at most ten iterations of work. Each row's tree node isn't cached:
    in trees this shallow, finding it again is faster than storing it after every level.
    """
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=40,
                        stepSize=0.1, subsamplingRate=0.8, seed=seed, checkpointInterval=10)
    return _fit(gbt, FEATURES, train_features.withColumn("label", (F.col("is_fraud") == 1).cast("double")))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``score``, the model's probability of fraud."""
    return (model.transform(features)
            .withColumn("score", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def train_and_score(txns: DataFrame, cutoff: int = TRAIN_BEFORE_UNIX) -> DataFrame:
    """Train on rows before ``cutoff`` and score the rest: trans_num, score, is_fraud.

    Without any earlier row nothing is known of fraud, and every score is 0.
    """
    stored = write_table(txns.select("trans_num", *FEATURE_INPUTS, "is_fraud"),
                         run_dir(txns.sparkSession, "classifier-rows"))
    train, test = split_by_time(stored, cutoff)
    rows = train.count()
    if not rows:
        return test.select("trans_num", F.lit(0.0).alias("score"), "is_fraud")
    rates, overall = category_rates(train)
    features = with_features(train, rates, overall).select(*FEATURES, "is_fraud")
    model = fit_classifier(in_even_parts(features, rows))
    scored = score(model, with_features(test, rates, overall))
    return scored.select("trans_num", "score", "is_fraud")


def area_under_roc(scored: DataFrame, score_col: str = "score",
                   label_col: str = "is_fraud") -> float:
    """Area under the ROC curve of a score against a 0/1 label."""
    data = scored.select(F.col(score_col).cast("double").alias("s"),
                         (F.col(label_col) == 1).cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(data)


# Score bands for evaluation: lower edges of each band, ascending; the last band ends at 1.
SCORE_BAND_EDGES = (0.0, 0.01, 0.05, 0.1, 0.25, 0.5)


def evaluate_by_score_band(scored: DataFrame, edges=SCORE_BAND_EDGES) -> DataFrame:
    """Precision, recall and calibration of a score against the label, per score band.

    Per band: rows, frauds, mean score and observed fraud rate (calibration), and the
    precision and recall of flagging every row scoring at or above the band's lower edge.
    The cumulative figures are running sums over the handful of band rows.
    """
    band = F.lit(len(edges))
    for i in range(len(edges) - 1, 0, -1):
        band = F.when(F.col("score") < edges[i], F.lit(i)).otherwise(band)
    lower = F.element_at(F.array(*[F.lit(float(e)) for e in edges]), F.col("score_band"))
    upper = F.element_at(F.array(*[F.lit(float(e)) for e in (*edges[1:], 1.0)]),
                         F.col("score_band"))
    per_band = (scored.withColumn("score_band", band.cast("int"))
                .groupBy("score_band")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.sum((F.col("is_fraud") == 1).cast("int")).cast("bigint").alias("frauds"),
                     F.avg("score").alias("mean_score")))
    from_top = Window.orderBy(F.col("score_band").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    flagged = F.sum("transactions").over(from_top)
    caught = F.sum("frauds").over(from_top)
    all_frauds = F.sum("frauds").over(everything)
    return (per_band
            .withColumn("band_lower", lower).withColumn("band_upper", upper)
            .withColumn("observed_fraud_rate", F.col("frauds") / F.col("transactions"))
            .withColumn("precision_at_threshold", caught / flagged)
            .withColumn("recall_at_threshold", F.when(all_frauds > 0, caught / all_frauds))
            .select("score_band", "band_lower", "band_upper", "transactions", "frauds",
                    "mean_score", "observed_fraud_rate", "precision_at_threshold",
                    "recall_at_threshold")
            .orderBy("score_band"))


REVIEW_FEATURES = (*FEATURES, "feed_label")


def fit_review_model(reported: DataFrame, seed: int = 42) -> PipelineModel:
    """Gradient-boosted trees predicting that a report overturns the feed's label."""
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=30,
                        seed=seed)
    return _fit(gbt, REVIEW_FEATURES, reported)


def review_scores(labelled: DataFrame) -> DataFrame:
    """Score unreported transactions by the likelihood that their feed label is wrong.

    ``labelled`` holds curated transactions with ``feed_is_fraud``, final ``is_fraud`` and
    ``label_source``. Reported transactions teach the model which feed labels reports
    overturn; every unreported transaction is then scored, highest first.
    """
    labelled = write_table(labelled.select("trans_num", "cc_num", *FEATURE_INPUTS, "feed_is_fraud", "is_fraud",
                                           "label_source"), run_dir(labelled.sparkSession, "review-rows"))
    rates, overall = category_rates(labelled.withColumn("is_fraud", F.col("feed_is_fraud")))
    prepared = (with_features(labelled, rates, overall)
                .withColumn("feed_label", F.col("feed_is_fraud").cast("double")))
    reported = (prepared.where(F.col("label_source") == "report")
                .withColumn("label",
                            (F.col("is_fraud") != F.col("feed_is_fraud")).cast("double")))
    unreported = prepared.where(F.col("label_source") == "feed")
    if reported.where(F.col("label") == 1).limit(1).count() == 0:
        scored = unreported.withColumn("score", F.lit(0.0))
    else:
        scored = score(fit_review_model(reported), unreported)
    return (scored.select("trans_num", "cc_num", "merchant_category", "amount",
                          "feed_is_fraud", F.col("score").alias("review_score"))
            .orderBy(F.col("review_score").desc(), F.col("trans_num")))
