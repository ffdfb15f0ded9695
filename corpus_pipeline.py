"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
All but the last return the columns of ``documents``. Between stages the documents are written
to the shared folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import byte_bpe, exact_copies, near_copies, packing, personal_data, toxicity
from txnrisk.llm.queries import toxicity_weights
from txnrisk.llm.rows import rows_with, rows_without
from txnrisk.sources.storage import run_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's ``labels``, doesn't find toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity_weights(docs, labels))


def _with_row_key(docs: DataFrame, text: Column) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart by id and ``text``, as one id may stand on several texts, or be null."""
    name = next(name for n in range(len(docs.columns) + 1) if (name := f"row_key{n}") not in docs.columns)
    return docs.withColumn(name, F.concat_ws("/", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), text.cast("string"))), name


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id. A row that is repeated stays once."""
    keyed, key = _with_row_key(docs, F.sha2(F.coalesce("text", F.lit("")), 256))
    copies, own = _with_row_key(exact_copies.find_copies(docs).select("doc_id", "kept", "text_sha256"), F.col("text_sha256"))
    copies = write_table(copies.select("kept", F.col(own).alias(key)), run_dir(spark, "pipeline-copies"))
    kept = rows_without(keyed, copies.where("NOT kept"), key)
    repeated = copies.where("kept").groupBy(key).count().where("count > 1")
    if not repeated.isEmpty():
        kept = rows_without(kept, repeated, key).union(rows_with(kept, repeated, key).dropDuplicates([key]))
    return kept.drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies (80 % of five-word runs shared): the smallest id."""
    keyed, key = _with_row_key(docs, F.xxhash64("text"))
    classes, own = _with_row_key(near_copies.find_near_copies(docs), F.col("text_hash"))
    dropped = write_table(classes.where("doc_id <> component_id").select(F.col(own).alias(key)), run_dir(spark, "pipeline-near-copies"))
    return rows_without(keyed, dropped, key).drop(key)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack_sequences(byte_bpe.token_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), run_dir(spark, f"pipeline-{name.replace(' ', '-')}-out"))
    return docs
