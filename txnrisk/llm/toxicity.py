"""Toxic text, learnt from confirmed examples and unlabelled text.

Confirmed toxic texts are the positives. Everything else is unlabelled: it isn't taken for
clean, since some of it is toxic too. The classifiers minimise the non-negative risk for
positive-unlabelled learning (Kiryo et al., 2017): with the share of toxic text known, the
loss on clean text is the loss on unlabelled text less the part that its toxic share causes,
and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.rows import map_batches
from txnrisk.llm.shingles import LETTERS, small_batches, text_blocks, text_buffer, word_hashes
from txnrisk.sources.storage import run_dir, write_table

#: Training reads at most about so many toxic and unlabelled texts, chosen by a hash of the id.
MAX_TOXIC, MAX_UNLABELLED = 3_000, 12_000
CLASSIFIERS = 4
#: Besides whole words, their first so many bytes are features, which inflected words share.
BEGINNINGS = (4, 5, 6)
#: Standard errors by which a word must be more frequent in toxic texts.
_LEAST_EXCESS = 6
_STEPS, _RATE = 600, 0.5
_WORDS_SCHEMA = "doc_id long, words binary"
_WEIGHTS_SCHEMA = "word long, weight double"


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and the hashes of the distinct words and word beginnings of ``text``."""
    for batch in small_batches(batches):
        found = []
        for block in text_blocks(batch.column("text")):
            hashes, starts = word_hashes(*text_buffer(block), LETTERS, BEGINNINGS)
            found += [np.unique(hashes[:, a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())],
                                         names=["doc_id", "words"])


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> dict[int, float]:
    """Word weights of one linear classifier; key 0 is the intercept.

    Only words that toxic texts hold clearly more often than others get a weight, so the
    length of a text hardly moves its score. ``prior`` is the share of toxic
    texts among the unlabelled.
    """
    words, seen = np.unique(np.concatenate(toxic), return_counts=True)
    least = max(3, len(toxic) // 100)
    words, seen = words[seen >= least], seen[seen >= least]

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(words)), dtype=np.float32)
        for row, text in enumerate(texts):
            out[row, np.isin(words, text, assume_unique=True)] = 1
        return out

    plain = np.zeros(len(words))
    for text in unlabelled:
        plain[np.searchsorted(words, text[np.isin(text, words, assume_unique=True)])] += 1
    share = (seen + plain + 1) / (len(toxic) + len(unlabelled) + 2)
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(unlabelled)))
    excess = (seen / len(toxic) - plain / len(unlabelled)) / error
    words = words[excess > _LEAST_EXCESS]
    positive, rest = matrix(toxic), matrix(unlabelled)
    weights, intercept = np.zeros(len(words)), np.log(prior / (1 - prior))
    moment, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, _STEPS + 1):
        p_pos, p_rest = (1 / (1 + np.exp(-np.clip(texts @ weights.astype(np.float32) + intercept, -30, 30)))
                         for texts in (positive, rest))
        clean_risk = -np.log1p(-p_rest + 1e-12).mean() + prior * np.log1p(-p_pos + 1e-12).mean()
        pull_rest, pull_pos = p_rest / len(rest), p_pos / len(positive)
        if clean_risk >= 0:
            slope_rest, slope_pos = pull_rest, prior * ((p_pos - 1) / len(positive) - pull_pos)
        else:  # the estimate has gone below what a risk can be: step back out of it
            slope_rest, slope_pos = -pull_rest, prior * pull_pos
        slope = np.append(slope_rest.astype(np.float32) @ rest + slope_pos.astype(np.float32) @ positive, slope_rest.sum() + slope_pos.sum())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = _RATE / np.sqrt(step)
        change = rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        weights, intercept = weights - change[:-1], intercept - change[-1]
    kept = np.flatnonzero(weights)
    return {0: float(intercept)} | dict(zip(words[kept].view(np.int64).tolist(), weights[kept].tolist(), strict=True))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC,
          max_unlabelled: int = MAX_UNLABELLED, classifiers: int = CLASSIFIERS) -> dict[int, float]:
    """Mean word weights of several classifiers, each trained in a task of its own.

    Each gets all chosen toxic texts and its own part of the chosen unlabelled ones.

    ``labels`` (``doc_id``, ``toxic``) names the confirmed toxic texts; the share of ones
    among its labels is the prior. Without a toxic or an unlabelled text, or when all labels
    are one, nothing can be learnt and the result is empty.
    """
    spark = docs.sparkSession
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count, toxic = labels.agg(F.count("toxic"), F.sum(F.col("toxic").cast("long"))).first()
    total = docs.count()
    if not toxic or toxic == count or not total:
        return {}
    place = F.pmod(F.xxhash64(F.lit("examples"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = (labels.where("toxic = 1").where(place < max_toxic / toxic).select("doc_id", F.lit(True).alias("positive"))
              .unionByName(docs.where(place < max_unlabelled / total).select("doc_id", F.lit(False).alias("positive"))))
    examples = write_table(chosen, run_dir(spark, "toxicity-examples"))
    texts = docs.select("doc_id", "text").join(F.broadcast(examples.select("doc_id").distinct()), "doc_id")
    words = map_batches(texts, _distinct_words, _WORDS_SCHEMA)
    own = F.array(F.pmod(F.xxhash64(F.lit("bag"), "doc_id"), F.lit(classifiers)))
    every = F.array([F.lit(bag).cast("long") for bag in range(classifiers)])
    bagged = examples.join(words, "doc_id").withColumn("bag", F.explode(F.when(F.col("positive"), every).otherwise(own)))
    prior = toxic / count

    def fit(bag: pd.DataFrame) -> pd.DataFrame:
        bag = bag.sort_values("doc_id")
        found = {kind: [np.frombuffer(w, dtype=np.uint64) for w in part["words"]]
                 for kind, part in bag.groupby("positive")}
        weights = fit_weights(found[True], found[False], prior) if len(found) == 2 else {}
        return pd.DataFrame({"word": list(weights), "weight": list(weights.values())}).astype(
            {"word": "int64", "weight": "float64"})

    fitted = write_table(bagged.groupBy("bag").applyInPandas(fit, _WEIGHTS_SCHEMA), run_dir(spark, "toxicity-weights"))
    trained = fitted.where("word = 0").count()
    return {row.word: row.weight / trained
            for row in fitted.groupBy("word").agg(F.sum("weight").alias("weight")).collect()}


class Scorer:
    """Scores texts with the weights from ``train``."""

    def __init__(self, weights: dict[int, float]) -> None:
        self._words = np.sort(np.array([word for word in weights if word], dtype=np.int64).view(np.uint64))
        self._values = np.array([weights[word] for word in self._words.view(np.int64).tolist()])
        self._intercept = weights.get(0, -np.inf)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        sums = [np.zeros(0)]
        for block in text_blocks(texts):
            hashes, starts = word_hashes(*text_buffer(block), LETTERS, BEGINNINGS)
            total = np.zeros(len(block))
            if len(self._words) and hashes.size:
                at = np.minimum(np.searchsorted(self._words, hashes), len(self._words) - 1)
                hit = np.nonzero(self._words[at] == hashes)
                text = np.searchsorted(starts, hit[1], side="right") - 1
                once = np.unique(text * len(self._words) + at[hit])
                np.add.at(total, once // len(self._words), self._values[once % len(self._words)])
            sums.append(total)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + self._intercept, -700, 700)))


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs``.

    The score is the probability that a text is toxic, from the distinct words of the whole
    text. A null or empty text gets the score of a text without telling words. Without
    weights every score is next to 0.
    """
    scorer = Scorer(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = scorer(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return map_batches(docs.select("doc_id", "text"), score_batches, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """The rows of ``docs`` that ``score`` doesn't predict to be toxic, with all their columns."""
    scorer = Scorer(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(scorer(batch.column("text")) < 0.5))

    return map_batches(docs, keep, docs.schema)
