"""Exact search for the vectors with the largest inner products.

Vectors are compared in blocks, the longest first. A rotation by singular vectors puts most of
each vector's length into its first components, so a product over these alone, plus the most
that the rest can add (Cauchy-Schwarz), rules out most candidates early. What remains is
computed in whole numbers. Bounds only save work and never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.rows import map_batches
from txnrisk.sources.storage import run_dir, write_table

VECTOR_BLOCK, QUERY_BLOCK = 4096, 512
#: The rotation is fitted to about so many vectors; any rotation gives the same results.
ROTATION_SAMPLE = 4096
#: A task holds queries of about so many bytes while the vectors pass by.
QUERY_BYTES = 32 << 20
_STEP = 1024
_BLOCK_SCHEMA = "ids binary, vectors binary, first_length2 double"


class Tops:
    """The best candidates so far for each query of a block."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.rows = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int64)
        self.scores = np.zeros(0, dtype=np.float64)
        self.least = np.full(queries, -np.inf)  # what a candidate must reach

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take candidates in; of equal scores the smaller id is better."""
        rows, ids, scores = (np.concatenate(pair) for pair in ((self.rows, rows), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < self.top
        self.rows, self.ids, self.scores = rows[kept], ids[order][kept], scores[order][kept]
        full = place == self.top - 1
        self.least[rows[full]] = scores[order][full]


class Block:
    """Vectors with what their comparison needs: lengths, and the rotated vectors with the length of their rest."""

    def __init__(self, ids: bytes, vectors: bytes, rotation: np.ndarray) -> None:
        self.first = max(1, len(rotation) // 4)
        self.ids = np.frombuffer(ids, dtype=np.int64)
        self.vectors = np.frombuffer(vectors).reshape(-1, len(rotation))
        turned = self.vectors @ rotation
        self.length = np.linalg.norm(self.vectors, axis=1)
        self.rest = np.linalg.norm(turned[:, self.first:], axis=1)
        self.turned = turned[:, :self.first].copy()


def search_block(queries: Block, candidates: Block, tops: Tops) -> None:
    """Compare one block of queries with one of candidates (sorted from longest to shortest)."""
    for start in range(0, len(candidates.ids), _STEP):
        part = slice(start, start + _STEP)
        slack = 1e-9 * queries.length * candidates.length[start] + 1e-6  # for rounding
        active = np.flatnonzero(queries.length * candidates.length[start] + slack >= tops.least)
        if not len(active):
            return  # all further vectors are shorter
        bound = queries.turned[active] @ candidates.turned[part].T + np.outer(queries.rest[active], candidates.rest[part])
        hopeful = np.flatnonzero((bound + slack[active, None] >= tops.least[active, None]).any(axis=0)) + start
        if not len(hopeful):
            continue
        scores = queries.vectors[active] @ candidates.vectors[hopeful].T
        scores[queries.ids[active][:, None] == candidates.ids[hopeful][None, :]] = -np.inf
        least = tops.least[active]
        if len(hopeful) > tops.top:
            least = np.maximum(least, np.partition(scores, -tops.top, axis=1)[:, -tops.top])
        row, column = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
        tops.add(active[row], candidates.ids[hopeful[column]], scores[row, column])


def _blocks(size: int):
    """Pack rows of ``vec_id`` and whole-number components into blocks, in their order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_ids: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.tobytes()], pa.binary()), pa.array([vectors[0] @ vectors[0]])],
                names=["ids", "vectors", "first_length2"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held_ids.append(batch.column("vec_id").to_numpy(zero_copy_only=False))
            values = batch.column("whole").flatten().to_numpy(zero_copy_only=False)
            held.append(values.reshape(batch.num_rows, -1))
            if sum(map(len, held_ids)) >= size:
                ids, vectors = np.concatenate(held_ids), np.concatenate(held)
                for start in range(0, len(ids) - size + 1, size):
                    yield block(ids[start:start + size], vectors[start:start + size])
                rest = len(ids) - len(ids) % size
                held_ids, held = [ids[rest:]], [vectors[rest:]]
        if held_ids and sum(map(len, held_ids)):
            yield block(np.concatenate(held_ids), np.concatenate(held))

    return pack


def whole_vectors(vectors: DataFrame, scale: int, is_query: Column) -> DataFrame:
    """``vec_id``, ``whole`` (each component times ``scale``, rounded down), the squared length and the mark ``asked``.

    Vectors that are null or empty, or hold a null, infinite or NaN component, are left out.
    Shorter vectors are filled up with zeros.
    """
    usable = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = usable.select("vec_id", whole.alias("whole"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    width = usable.agg(F.max(F.size("whole"))).first()[0] or 0
    filled = F.concat("whole", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("whole")))
    length = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x * x)
    return usable.select("vec_id", filled.alias("whole"), length.alias("length2"), "asked")


def _one_of_each_id(vectors: DataFrame) -> DataFrame:
    """``vectors`` itself if no id is repeated, else one row of each id."""
    if vectors.groupBy("vec_id").count().where("count > 1").isEmpty():
        return vectors
    one = vectors.groupBy("vec_id").agg(F.min(F.struct("whole", "length2")).alias("least"), F.max("asked").alias("asked"))
    return write_table(one.select("vec_id", "least.*", "asked"), run_dir(vectors.sparkSession, "whole-vectors"))


def _rotation(vectors: DataFrame, count: int) -> np.ndarray:
    place = F.pmod(F.xxhash64(F.lit("rotation"), "vec_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = [row.whole for row in vectors.where(place < ROTATION_SAMPLE / count).select("whole").collect()]
    if not sample:
        return np.eye(len(vectors.select("whole").first().whole))
    return np.linalg.svd(np.array(sample), full_matrices=True)[2].T


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = 5, scale: int = 256) -> DataFrame:
    """For each query among ``vectors``, the other vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries by their
    columns. Products are of whole numbers, as ``whole_vectors`` makes them. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores the smaller
    ``vec_id`` comes first. Fewer than ``top`` other vectors give fewer rows. Where several rows
    have one ``vec_id``, the least of their vectors stands for it, asked if any of them is.

    A task compares a group of queries with a slice of the vectors. It reads the queries first
    and then the vectors, the longest ones before the others.
    """
    spark = vectors.sparkSession
    stored = _one_of_each_id(write_table(whole_vectors(vectors, scale, is_query), run_dir(spark, "whole-vectors")))
    count, asked = stored.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    schema = "query_id long, vec_id long, score long"
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = _rotation(stored, count)
    slices, groups = 2 * spark.sparkContext.defaultParallelism, asked * len(rotation) * 8 // QUERY_BYTES + 1

    def everywhere(places: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(places - 1)))

    def place(places: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(places)).cast("int")

    longest_first = [F.col("length2").desc(), "vec_id"]
    vector_blocks = map_batches(stored.repartitionByRange(count // VECTOR_BLOCK + 1, *longest_first).sortWithinPartitions(*longest_first)
                                .select("vec_id", "whole"), _blocks(VECTOR_BLOCK), _BLOCK_SCHEMA)
    query_blocks = map_batches(stored.where("asked").repartitionByRange(asked // QUERY_BLOCK + 1, "vec_id").select("vec_id", "whole"),
                               _blocks(QUERY_BLOCK), _BLOCK_SCHEMA)
    blocks = (query_blocks.select(F.lit(True).alias("asked"), "*", place(groups).alias("group"), everywhere(slices).alias("slice"))
              .unionByName(vector_blocks.select(F.lit(False).alias("asked"), "*", place(slices).alias("slice"), everywhere(groups).alias("group")))
              .repartition(slices * groups, "slice", "group")
              .sortWithinPartitions("slice", "group", F.col("asked").desc(), F.col("first_length2").desc()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, []

        def found() -> Iterator[pa.RecordBatch]:
            for queries, tops in held:
                yield pa.RecordBatch.from_arrays([pa.array(queries.ids[tops.rows]), pa.array(tops.ids), pa.array(tops.scores.astype(np.int64))],
                                                 names=["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                ids, values, is_asked, *at = (batch.column(name)[row].as_py() for name in ("ids", "vectors", "asked", "slice", "group"))
                if at != here:
                    yield from found()
                    here, held = at, []
                block = Block(ids, values, rotation)
                if is_asked:
                    held.append((block, Tops(len(block.ids), top)))
                    continue
                for queries, tops in held:
                    search_block(queries, block, tops)
        yield from found()

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (map_batches(blocks, search, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
