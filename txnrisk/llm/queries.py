"""The text operators applied to a folder of tables, one function per result.

Each takes ``(spark, tables_dir)`` and reads whole tables: ``documents`` (``doc_id``, ``text``),
``labels`` (``doc_id``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``, ``label``). Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (byte_bpe, exact_copies, inner_products, licences, near_copies, packing, page_text, personal_data,
                         token_alignment, toxicity, unigram_counts, vector_codes)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of up to 8192 tokens: which document tokens go where."""
    return packing.pack_sequences(byte_bpe.token_counts(_table(spark, tables_dir, "documents")))


def held_out() -> Column:
    """A fifth of the documents, by id, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_weights(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Classifier weights learnt without the held-out documents."""
    return toxicity.train(docs.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether its label was held out."""
    docs = _table(spark, tables_dir, "documents")
    weights = toxicity_weights(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, weights).withColumn("held_out", held_out())


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their tokens and of the text decoded again."""
    return byte_bpe.round_trip(_table(spark, tables_dir, "documents"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_copies.find_copies(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers, plain or disguised."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under a unigram tokenizer."""
    return unigram_counts.count_tokens(_table(spark, tables_dir, "documents"), unigram_counts.read_vocabulary())


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector id, the five other vectors with the largest inner products."""
    return inner_products.top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share 85 % of their runs of four words."""
    return near_copies.find_near_copies(_table(spark, tables_dir, "documents"), words=4, percent=85)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, tables_dir, "pages"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or quotes."""
    return licences.scan_licences(_table(spark, tables_dir, "documents"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors as 16-byte codes, with what each code loses."""
    return vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, weighted by how common that is."""
    return token_alignment.align_tokenizers(_table(spark, tables_dir, "documents"))
