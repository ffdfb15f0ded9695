"""Every stage of the corpus pipeline, with reused and missing ids. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm import exact_copies

STAGES = dict(corpus_pipeline.STAGES)


def _text(seed: int, words: int = 60) -> list[str]:
    chance = random.Random(seed)
    return [f"w{chance.randrange(5000)}" for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    near = _text(2)
    near[30] = "other"
    rows = [(1, "unique text"), (1, " ".join(_text(1))), (2, " ".join(_text(1))), (3, " ".join(_text(2))), (5, " ".join(near)),
            (5, "also unique"), (6, "twice"), (6, "twice"), (None, "lost"), (None, "lost"), (7, None), (8, ""), (None, "unique text"),
            (9_007_199_254_740_993, "write jane@example.com")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit("clash") for name in ("row_key0", "kept", "digest")})


def _texts(rows):
    return Counter((row.doc_id, row.text) for row in rows.collect())


def test_copies_go_by_row_and_not_by_id(spark, docs):
    kept = STAGES["exact copies"](spark, docs, "")
    assert kept.columns == docs.columns
    assert _texts(kept) == Counter([
        (1, "unique text"), (2, " ".join(_text(1))), (3, " ".join(_text(2))), *((r.doc_id, r.text) for r in docs.where("doc_id = 5").collect()),
        (6, "twice"), (None, "lost"), (8, ""), (9_007_199_254_740_993, "write jane@example.com")])


def test_near_copies_leave_other_texts_of_their_id(spark, docs):
    kept = STAGES["near copies"](spark, docs.where("doc_id IN (3, 5)"), "")
    assert kept.columns == docs.columns and _texts(kept) == Counter([(3, " ".join(_text(2))), (5, "also unique")])


def test_large_ids_stay_exact_beside_missing_ones(docs):
    found = {row.doc_id: row for row in exact_copies.find_copies(docs).collect()}
    assert found[9_007_199_254_740_993].keep_id == 9_007_199_254_740_993
    assert found[None].keep_id in (None, 1)


def test_masking_and_packing_keep_every_document(spark, docs):
    masked = STAGES["personal data"](spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("text = 'write [email]'").count() == 1
    packed = STAGES["packing"](spark, masked, "")
    assert {row.doc_id for row in packed.collect()} == {row.doc_id for row in docs.collect()}


def test_toxic_documents_go_and_clean_ones_stay(spark, tmp_path):
    chance, mean = random.Random(3), ["vile", "scum", "filth"]
    rows = [(n, " ".join(_text(n, 40) + (chance.choices(mean, k=12) if n % 4 == 0 else []))) for n in range(2000)]
    spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(1000)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = STAGES["toxicity"](spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    ids = {row.doc_id for row in kept.collect()}
    assert sum(n % 4 == 0 for n in ids) <= 25 and sum(n % 4 != 0 for n in ids) >= 1470
