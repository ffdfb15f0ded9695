"""Exact copies of texts, found through a minimal perfect hash over known digests.

A history of texts is kept as one row per distinct SHA-256 digest. The history is dealt into
shards, and each shard becomes a minimal perfect hash: every digest has a slot of its own and
no slot is empty, so a shard costs little more than its digests. A slot holds the full digest
and the id of the row that stays. A lookup computes a slot and compares all 32 bytes, so a
text that isn't in the history can't be taken for one that is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shingles import mix
from txnrisk.sources.storage import run_dir, write_table

SHARD_DIGESTS = 2048
#: Shards with more lookups than this are looked up in several tasks at once.
SHARD_LOOKUPS = 2048
#: At most so many shards can hold more than this fraction of all lookups.
CROWDED_FRACTION = 65536

_NO_ID = np.iinfo(np.int64).min  # stands for a null id in the index

_INDEX_SCHEMA = "shard long, shards long, pilots binary, digests binary, winners binary, sizes binary"
_FOUND_SCHEMA = "doc_id long, digest binary, keep_id long, group_size long"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the 32-byte SHA-256 digest of ``text``; a null text counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def copy_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest ``doc_id`` and how many rows have the digest.

    Rows are combined before the shuffle, so a text that fills a third of the table costs one
    row per task.
    """
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilots and slots of a minimal perfect hash over distinct digests (rows of 32 bytes).

    Digests are split into small buckets. The largest bucket chooses first: it tries pilots
    until all its digests fall into free slots. ``slot_of`` repeats the computation.
    """
    count = len(digests)
    bucket, key = _bucket_and_key(digests, _buckets(count))
    order = np.argsort(bucket, kind="stable")
    starts = np.searchsorted(bucket[order], np.arange(_buckets(count) + 1))
    sizes = np.diff(starts)
    pilots = np.zeros(_buckets(count), dtype=np.uint32)
    slots = np.zeros(count, dtype=np.int64)
    free = np.ones(count, dtype=bool)
    for b in np.argsort(-sizes, kind="stable"):
        members = order[starts[b]:starts[b + 1]]
        if not len(members):
            break
        tried, step = 0, 256
        while True:
            trial = np.arange(tried, tried + step, dtype=np.uint64)
            places = _slot(key[members][None, :], trial[:, None], count)
            good = free[places].all(axis=1)
            if len(members) > 1:
                ordered = np.sort(places, axis=1)
                good &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if good.any():
                first = int(np.argmax(good))
                pilots[b], slots[members] = tried + first, places[first]
                free[places[first]] = False
                break
            tried, step = tried + step, 4096
    return pilots, slots


def slot_of(digests: np.ndarray, pilots: np.ndarray, count: int) -> np.ndarray:
    """The slot in which each digest would be, whether or not it is in the history."""
    bucket, key = _bucket_and_key(digests, len(pilots))
    return _slot(key, pilots[bucket].astype(np.uint64), count)


def _buckets(count: int) -> int:
    return count // 4 + 1


def _bucket_and_key(digests: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    words = np.ascontiguousarray(digests).view(np.uint64).reshape(len(digests), 4)
    return (words[:, 1] % np.uint64(buckets)).astype(np.int64), words[:, 2]


def _slot(key: np.ndarray, pilot: np.ndarray, count: int) -> np.ndarray:
    return (mix(key ^ mix(pilot + np.uint64(1))) % np.uint64(count)).astype(np.int64)


def _as_rows(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint8).reshape(-1, 32)


def _build_shard(rows: pa.Table) -> pa.Table:
    digests = _as_rows(rows["digest"])
    pilots, slots = perfect_hash(digests)
    filled = np.argsort(slots)
    held = {"pilots": pilots, "digests": digests[filled], "winners": rows["keep_id"].fill_null(_NO_ID).to_numpy()[filled],
            "sizes": rows["group_size"].to_numpy()[filled]}
    return pa.table({name: rows[name][:1] for name in ("shard", "shards")} | {
        name: pa.array([values.tobytes()], pa.binary()) for name, values in held.items()})


def build_index(history: DataFrame) -> DataFrame:
    """The stored index over a history with the columns of ``copy_groups``; one row per shard.

    The number of shards follows the size of the history, so a shard is built and looked up
    in bounded memory. An empty history gives an index without rows.
    """
    spark = history.sparkSession
    stored = write_table(history, run_dir(spark, "copy-history"))
    shards = stored.count() // SHARD_DIGESTS + 1
    dealt = stored.withColumns({"shard": F.expr(f"pmod(xxhash64(digest), {shards}L)"),
                                "shards": F.lit(shards).cast("long")})
    return write_table(dealt.groupBy("shard").applyInArrow(_build_shard, _INDEX_SCHEMA),
                       run_dir(spark, "copy-index"))


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    found = {name: pa.nulls(len(rows), pa.int64()) for name in ("keep_id", "group_size")}
    if len(rows) and len(index):
        shard = {name: index[name][0].as_py() for name in ("pilots", "digests", "winners", "sizes")}
        known = np.frombuffer(shard["digests"], dtype=np.uint8).reshape(-1, 32)
        asked = _as_rows(rows["digest"])
        slots = slot_of(asked, np.frombuffer(shard["pilots"], dtype=np.uint32), len(known))
        other = ~(known[slots] == asked).all(axis=1)
        winners, sizes = (np.frombuffer(shard[name], dtype=np.int64)[slots] for name in ("winners", "sizes"))
        found = {"keep_id": pa.array(winners, mask=other | (winners == _NO_ID)), "group_size": pa.array(sizes, mask=other)}
    return pa.table({"doc_id": rows["doc_id"], "digest": rows["digest"], **found})


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """For every row of ``text_digests``, the history's ``keep_id`` and ``group_size``, or nulls.

    A shard asked for by very many rows (a text that fills a third of the table) is sent to
    several tasks, and its rows are dealt among them.
    """
    first = index.select("shards").first()
    if first is None:
        return digests.select("doc_id", "digest", F.lit(None).cast("long").alias("keep_id"),
                              F.lit(None).cast("long").alias("group_size"))
    asked = digests.withColumn("shard", F.expr(f"pmod(xxhash64(digest), {first.shards}L)"))
    crowded = max(SHARD_LOOKUPS, digests.count() // CROWDED_FRACTION)
    parts = (asked.groupBy("shard").count().where(F.col("count") > crowded)
             .select("shard", F.ceil(F.col("count") / crowded).alias("parts")))
    one = F.coalesce("parts", F.lit(1))
    asked = (asked.join(F.broadcast(parts), "shard", "left")
             .select("doc_id", "digest", "shard", F.pmod(F.xxhash64("doc_id"), one).alias("part")))
    sent = (index.join(F.broadcast(parts), "shard", "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), one - 1))).drop("parts"))
    return (asked.groupBy("shard", "part").cogroup(sent.groupBy("shard", "part"))
            .applyInArrow(_look_up, _FOUND_SCHEMA))


def find_copies(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which rows of ``docs`` (``doc_id``, ``text``) stay when equal texts are reduced to one.

    With a ``history`` (from ``copy_groups``), a text it knows keeps the history's row and all
    its copies in ``docs`` go. Texts it doesn't know are grouped among themselves, and the
    largest ``doc_id`` stays. Without one, the texts that repeat within ``docs`` are the
    history, so one call handles a whole table.

    One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``. Null and empty texts are equal. A repeated ``doc_id`` gives one result row
    for each of its rows. A null ``doc_id`` is less than any other; of equal texts without any id,
    all are marked as kept. Other columns of ``docs`` are ignored. No rows in, no rows out.
    """
    digests = write_table(text_digests(docs), run_dir(docs.sparkSession, "digests"))
    if history is None:
        history = copy_groups(digests).where("group_size > 1")
    found = write_table(look_up(digests, build_index(history)), run_dir(docs.sparkSession, "copy-lookup"))
    new = found.where("group_size IS NULL").select("doc_id", "digest")
    members = found.where("group_size IS NOT NULL").select("doc_id", "digest", "keep_id", "group_size")
    grouped = new.join(copy_groups(new), "digest").select("doc_id", "digest", "keep_id", "group_size")
    return members.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
