"""Vectors compressed to a few bytes: product codes, learnt by exact whole-number clustering.

Vectors are cut into equal parts, and every part is replaced by the number of the nearest
entry in its own codebook. Codebooks are learnt by Lloyd's algorithm. Every vector keeps the
number of each part's entry and the exact distance to it. After entries have moved, a part
whose entry stayed where it was needs to be compared with the moved entries only; the kept
distance stands for all others. Parts whose own entry moved are compared with all entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.rows import map_batches
from txnrisk.sources.storage import run_dir, write_table

#: Whole-number components are at most this large, so that no squared distance overflows.
LARGEST_COMPONENT = 1 << 24
#: At most so many labels can hold more than this fraction of all rows.
_CROWDED_FRACTION = 1_000


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``parts`` to each row of ``entries``."""
    peak = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 8 * int(peak) ** 2 * parts.shape[1] < 1 << 53:  # floating-point products are exact
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T).astype(np.int64)
    return np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its distance; of equally near ones, the first."""
    found = distances(parts, entries)
    nearest = found.argmin(axis=1)
    return nearest, found[np.arange(len(parts)), nearest]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``assign``, from the codes and distances before the ``moved`` entries moved."""
    codes, kept = codes.astype(np.int64), kept.copy()
    active = np.flatnonzero(moved)
    lost = moved[codes]
    if lost.any():
        codes[lost], kept[lost] = assign(parts[lost], entries)
    if len(active) and not lost.all():
        stayed = np.flatnonzero(~lost)
        other, distance = assign(parts[stayed], entries[active])
        other = active[other]
        nearer = (distance < kept[stayed]) | ((distance == kept[stayed]) & (other < codes[stayed]))
        codes[stayed[nearer]], kept[stayed[nearer]] = other[nearer], distance[nearer]
    return codes, kept


def _vectors(column: pa.Array, parts: int) -> np.ndarray:
    """Whole-number vectors as an array of vectors, parts and components."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").astype(np.int64).reshape(len(column), parts, -1)


def _encode(books: np.ndarray, moved: np.ndarray | None):
    """Codes and distances of every vector; from the earlier ones if only some entries ``moved``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("whole"), len(books))
            if moved is not None:
                old_codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, len(books))
                old_kept = np.frombuffer(b"".join(batch.column("distances").to_pylist()), np.int64).reshape(-1, len(books))
            codes, kept = np.zeros((len(vectors), len(books)), np.uint8), np.zeros((len(vectors), len(books)), np.int64)
            for part, entries in enumerate(books):
                codes[:, part], kept[:, part] = assign(vectors[:, part], entries) if moved is None else reassign(
                    vectors[:, part], entries, moved[part], old_codes[:, part], old_kept[:, part])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("whole"), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array([row.tobytes() for row in kept], pa.binary()), pa.array(kept.sum(axis=1), pa.int64())],
                names=["vec_id", "label", "whole", "codes", "distances", "error"])
    return encode


def _sums(shape: tuple[int, int, int]):
    """Per codebook component, the sum over the entry's parts; then per entry, their number."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(parts * entries * (width + 1), dtype=np.int64)
        for batch in batches:
            vectors = _vectors(batch.column("whole"), parts)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            entry = np.arange(parts) * entries + codes
            place = entry[:, :, None] * width + np.arange(width)
            totals[:parts * entries * width] += np.bincount(place.ravel(), vectors.ravel(), parts * entries * width).astype(np.int64)
            totals[parts * entries * width:] += np.bincount(entry.ravel(), minlength=parts * entries)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["place", "total"])
    return add


def _moved_books(encoded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape
    totals = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for row in (map_batches(encoded.select("whole", "codes"), _sums(books.shape), "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        totals[row.place] = row.total
    sums, counts = totals[:parts * entries * width].reshape(books.shape), totals[parts * entries * width:].reshape(parts, entries, 1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def _whole(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the usable vectors as 32-bit whole numbers, all of one length."""
    usable = vectors.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            whole = np.zeros((len(column), width), dtype="<i4")
            whole[np.arange(width) < lengths[:, None]] = np.clip(values, -LARGEST_COMPONENT, LARGEST_COMPONENT)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in whole], pa.binary())],
                                             names=["vec_id", "label", "whole"])

    label = vectors.schema["label"].dataType.simpleString()
    return map_batches(usable.select(F.col("vec_id").cast("long"), "label", "embedding"), fill, f"vec_id long, label {label}, whole binary")


def _with_label_errors(encoded: DataFrame) -> DataFrame:
    """``encoded`` with ``label_error``, the error summed over the rows of the same label.

    Sums of labels with many rows, of which there are few, go to all tasks; only rows of
    other labels are shuffled.
    """
    sums = encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    sums = write_table(sums, run_dir(encoded.sparkSession, "label-errors"))
    crowded = F.col("rows") > (sums.agg(F.sum("rows")).first()[0] or 0) / _CROWDED_FRACTION
    many, few = F.broadcast(sums.where(crowded)), sums.where(~crowded)
    same = F.col("label").eqNullSafe(F.col("of_label"))
    return encoded.join(many, same).unionByName(encoded.join(many, same, "left_anti").join(few, same))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks' digest.

    Components become whole numbers (times ``scale``, rounded down, at most 2 ** 24 in size).
    Codebooks begin with the vectors of the smallest ``vec_id`` and are improved ``rounds``
    times. Returns ``vec_id``; ``code``, two hexadecimal digits per part; ``error``, the squared
    distance between a vector and its code; ``label_error``, its sum over equal labels (nulls
    are one label); and ``codebooks_sha256``.

    Vectors that are null or hold a null, infinite or NaN component are left out. Shorter
    vectors are filled up with zeros. Repeated rows are kept; with too few vectors, codebooks
    have fewer entries. Other columns are ignored. No usable vectors, no rows.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks have 1 to 256 entries")
    spark = vectors.sparkSession
    stored = write_table(_whole(vectors, parts, scale), run_dir(spark, "vector-numbers"))
    first = [row.whole for row in stored.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()]
    if first:
        books = _vectors(pa.array(first, pa.binary()), parts).transpose(1, 0, 2)
    else:
        books = np.zeros((parts, 1, 1), dtype=np.int64)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in stored.schema) + ", codes binary, distances binary, error long"
    moved = None
    for turn in range(rounds + 1):
        stored = write_table(map_batches(stored, _encode(books, moved), schema), run_dir(spark, "vector-codes"))
        if turn < rounds:
            books, before = _moved_books(stored, books), books
            moved = (books != before).any(axis=2)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return _with_label_errors(stored.select("vec_id", "label", "codes", "error")).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
