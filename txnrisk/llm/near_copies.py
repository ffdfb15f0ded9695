"""Near copies of texts: an exact similarity join on sets of word shingles.

Two texts link when their sets of shingles are similar enough (Jaccard). Small and large sets
are joined differently. A small set lists all its subsets of the size that two similar sets
must share, and equal subsets meet. A large set is listed under its first elements in one
common order, rare ones first; similar sets always share one of these. The boundary between
small and large is where listing subsets starts to cost more than scanning lists.

Groups of thousands of near copies don't cause thousands squared comparisons. In every list,
all sets are first compared with one set only, the list's centre: the one whose own lists are
longest, which is the most typical of a group and so the same in many lists. Sets that this
links need no comparison with each other to be in one class. Only sets that it leaves outside
the centre's class meet the rest of their lists. Two sets are compared there only if the list
is early enough among those of either for as many more to follow as similar sets share, and if
a short signature of their contents allows it. Equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.rows import map_batches, rows_beside, rows_with
from txnrisk.llm.shingles import mix, shingle_sets, small_batches
from txnrisk.operators.graph import connected_components
from txnrisk.sources.storage import run_dir, write_table

#: So many of the most frequent shingles come last in the common order. This saves work only.
COMMON_SHINGLES = 65_536

_SIGNATURE = ("bits0", "bits1", "bits2", "bits3")
_SETS_SCHEMA = "doc_id long, text_hash long, set_id long, size int, shingle long, uses long, " + ", ".join(f"{bits} long" for bits in _SIGNATURE)
_LISTS_SCHEMA = "key long, set_id long, size int, place int"


def least_overlap(size: int, other: int, percent: int) -> int:
    """Elements that sets of these sizes must share to be similar enough."""
    return -(-percent * (size + other) // (100 + percent))


def smallest_partner(size: int, percent: int) -> int:
    """Size of the smallest set that can be similar enough to a set of this size."""
    return -(-percent * size // 100)


def subset_sizes(size: int, percent: int) -> list[int]:
    """Sizes of the subsets under which a small set meets all similar sets of other contents."""
    partners = range(smallest_partner(size, percent), 100 * size // percent + 1)
    needed = {least_overlap(size, other, percent) for other in partners if other != size}
    if least_overlap(size, size, percent) < size:
        needed.add(least_overlap(size, size, percent))
    return sorted(k for k in needed if k <= size)


def small_boundary(percent: int, list_length: float) -> int:
    """The largest size for which subsets cost no more than scanning lists of the given mean length."""
    size = 0
    while sum(comb(size + 1, k) for k in subset_sizes(size + 1, percent)) <= list_length * (
            size + 2 - smallest_partner(size + 1, percent)):
        size += 1
    return size


def set_hash(elements: np.ndarray) -> int:
    """A 64-bit name of a sorted set."""
    return int.from_bytes(blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def signature(elements: np.ndarray) -> np.ndarray:
    """For each of 256 classes of elements, whether the set has an odd number of them, in four 64-bit values.

    Two signatures differ in at most as many bits as the sets differ in elements.
    """
    odd = np.bincount((elements >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _summaries(words: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text, and a row per shingle that several texts of the batch have."""
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            shingles, uses = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            shared = uses > 1
            shingles, uses = shingles[shared].view(np.int64), uses[shared]
            texts, others = len(sets), len(shingles)
            signatures = np.array([signature(s) for s in sets], dtype=np.int64).reshape(texts, len(_SIGNATURE))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(others, pa.int64())]),
                pa.concat_arrays([batch.column("text_hash"), pa.nulls(others, pa.int64())]),
                pa.concat_arrays([pa.array([set_hash(s) for s in sets], pa.int64()), pa.nulls(others, pa.int64())]),
                pa.concat_arrays([pa.array([len(s) for s in sets], pa.int32()), pa.nulls(others, pa.int32())]),
                pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(shingles)]),
                pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(uses, pa.int64())]),
                *(pa.concat_arrays([pa.array(bits), pa.nulls(others, pa.int64())]) for bits in signatures.T)],
                names=["doc_id", "text_hash", "set_id", "size", "shingle", "uses", *_SIGNATURE])
    return summarise


def list_keys(elements: np.ndarray, common: np.ndarray, percent: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set is listed, and each key's place in the set's order.

    ``common`` holds the frequent shingles, sorted; they come last in the order.
    """
    size = len(elements)
    keys, places = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int32)]
    if size > boundary or size >= smallest_partner(boundary + 1, percent):
        # A set that only larger ones are to find (all large ones are) needs fewer places.
        length = size + 1 - (smallest_partner(size, percent) if size > boundary else least_overlap(size, size, percent))
        frequent = np.zeros(size, dtype=bool)
        if len(common):
            frequent = common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] == elements
        order = elements[~frequent][:length]
        if len(order) < length:
            order = np.concatenate([order, elements[frequent][:length - len(order)]])
        keys.append(order)
        places.append(np.arange(len(order), dtype=np.int32))
    if size <= boundary:
        total = elements.sum()
        for k in subset_sizes(size, percent):
            removed = np.array([elements[list(gone)].sum() for gone in combinations(range(size), size - k)], dtype=np.uint64)
            keys.append(mix(total - removed + np.uint64(k)))
            places.append(np.zeros(len(removed), dtype=np.int32))
    return np.concatenate(keys), np.concatenate(places)


def _listings(words: int, percent: int, boundary: int, common: np.ndarray):
    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task are listed once
        for batch in small_batches(batches):
            keys, places, names, sizes = [], [], [], []
            for elements in shingle_sets(batch.column("text"), words):
                name = set_hash(elements)
                if not len(elements) or name in seen:
                    continue
                seen.add(name)
                own_keys, own_places = list_keys(elements, common, percent, boundary)
                keys.append(own_keys)
                places.append(own_places)
                names.append(np.full(len(own_keys), name))
                sizes.append(np.full(len(own_keys), len(elements), dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(names)),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places))],
                    names=["key", "set_id", "size", "place"])
    return list_sets


def _can_link(percent: int, a: str, b: str) -> str:
    """SQL: by their sizes and the place of the first element each shares with any set, two sets can be similar."""
    needed = f"ceil({percent} * ({a}.size + {b}.size) / {100 + percent}.0)"
    return (f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size) "
            f"AND least({a}.size - {a}.first, {b}.size - {b}.first) >= {needed}")


def _least_meetings(percent: int, boundary: int, a: str, b: str) -> str:
    """SQL: in how many lists two similar sets of these sizes must meet.

    Of the elements they must share, only so many can lie behind the listed ones.
    """
    needed = f"ceil({percent} * ({a}.size + {b}.size) / {100 + percent}.0)"
    behind = f"ceil({percent} * greatest({a}.size, {b}.size) / 100.0) - 1"
    return f"IF(least({a}.size, {b}.size) > {boundary}, greatest(1, {needed} - ({behind})), 1)"


def _may_be_similar(percent: int, boundary: int, a: str, b: str) -> str:
    """SQL: a list is where two sets are to be compared, and their signatures allow them to be similar.

    Of the lists that two sets share, this holds in the first one, in an order common to all sets.
    """
    needed = f"ceil({percent} * ({a}.size + {b}.size) / {100 + percent}.0)"
    different = " + ".join(f"bit_count({a}.{bits} ^ {b}.{bits})" for bits in _SIGNATURE)
    return (f"least({a}.later, {b}.later) + 1 >= {_least_meetings(percent, boundary, a, b)} "
            f"AND {a}.size + {b}.size - ({different}) >= 2 * {needed}")


def _sets(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays([pa.array([set_hash(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "elements"])
    return make


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "elements_a"):
            linked = []
            for a, b in zip(batch.column("elements_a"), batch.column("elements_b"), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return compare


def _verified(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``: names of sets) whose sets are similar enough."""
    spark = docs.sparkSession
    named = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    needed = named.join(nodes, "set_id").select(F.col("node").alias("doc_id"))
    sets = write_table(map_batches(rows_with(docs.select("doc_id", "text"), needed).select("text"), _sets(words),
                                   "set_id long, elements binary"), run_dir(spark, "near-copy-sets"))
    a = sets.select(F.col("set_id").alias("a"), F.col("elements").alias("elements_a"))
    b = sets.select(F.col("set_id").alias("b"), F.col("elements").alias("elements_b"))
    return write_table(map_batches(pairs.join(a, "a").join(b, "b").select("a", "b", "elements_a", "elements_b"),
                                   _compare(percent), "a long, b long").distinct(), run_dir(spark, "near-copy-links"))


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of near copies among the whole texts of ``docs`` (``doc_id``, ``text``).

    Texts link when their sets of runs of ``words`` words share at least ``percent`` of what
    they hold together. Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` that links lead to, and ``text_hash``, which with
    ``doc_id`` tells the rows apart if ids repeat. A text with fewer words is one shingle. Null texts and texts without words link with nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    read = write_table(map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), _summaries(words), _SETS_SCHEMA),
                       run_dir(spark, "near-copy-summaries"))
    texts = read.where("size IS NOT NULL").drop("shingle", "uses")
    frequent = read.where("uses IS NOT NULL").groupBy("shingle").agg(F.sum("uses").alias("uses"))
    mean_uses = frequent.agg(F.avg("uses")).first()[0] or 1.0
    common = [row.shingle for row in frequent.orderBy(F.col("uses").desc(), "shingle").limit(COMMON_SHINGLES)
              .select("shingle").collect()]
    common = np.sort(np.array(common, dtype=np.int64).view(np.uint64))
    boundary = small_boundary(percent, mean_uses)
    nodes = write_table(texts.where("size > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), *[F.first(bits).alias(bits) for bits in _SIGNATURE]), run_dir(spark, "near-copy-nodes"))

    lists = write_table(map_batches(docs.select("text"), _listings(words, percent, boundary, common), _LISTS_SCHEMA),
                        run_dir(spark, "near-copy-lists"))
    shared = (lists.groupBy("key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"), F.count(F.lit(1)).alias("length"))
              .where("least <> most").select("key", "length"))
    shared = write_table(shared, run_dir(spark, "near-copy-keys"))
    own, from_long = Window.partitionBy("set_id"), Window.partitionBy("set_id").orderBy(F.desc("length"), F.desc("key"))
    met = rows_beside(lists, shared, "key").distinct().select(
        "key", "set_id", "size", F.min("place").over(own).alias("first"), (F.row_number().over(from_long) - 1).alias("later"),
        F.sum("length").over(own).alias("company"))
    met = write_table(met, run_dir(spark, "near-copy-meetings"))
    centres = met.groupBy("key").agg(F.max(F.struct("company", "set_id", "size", "first")).alias("centre"),
                                     F.struct(F.min("size").alias("size")).alias("smallest"), F.struct(F.max("size").alias("size")).alias("largest"))
    members = write_table(met.drop("company").join(centres, "key"), run_dir(spark, "near-copy-members"))
    # Pairs that meet too rarely are left to the second round.
    pairs = (members.alias("m").where("m.set_id <> m.centre.set_id").where(_can_link(percent, "m", "m.centre"))
             .groupBy(F.least("set_id", "centre.set_id").alias("a"), F.greatest("set_id", "centre.set_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("meetings"),
                  F.first(F.expr(_least_meetings(percent, boundary, "m", "m.centre"))).alias("needed"))
             .where("4 * meetings >= needed").select("a", "b"))
    links = _verified(docs, write_table(pairs, run_dir(spark, "near-copy-pairs")), nodes, words, percent)

    classes = connected_components(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
    labels = write_table(classes.select(F.col("node").alias("set_id"), F.col("component").alias("class")),
                         run_dir(spark, "near-copy-classes"))
    # A set whose later lists are too few for any set of this list has met all similar ones before.
    # Partners in between need no fewer meetings than the smallest or largest one, but for rounding.
    fewest = ", ".join(_least_meetings(percent, boundary, "m", f"m.{end}") for end in ("smallest", "largest"))
    labelled = (members.alias("m").where(f"m.later + 2 >= least({fewest})").join(labels, "set_id", "left")
                .withColumn("class", F.coalesce("class", "set_id"))
                .join(labels.select(F.col("set_id").alias("centre_id"), F.col("class").alias("centre_class")),
                      F.col("centre.set_id") == F.col("centre_id"), "left")
                .withColumn("outside", F.col("class") != F.coalesce("centre_class", "centre.set_id"))
                .join(nodes.select("set_id", *_SIGNATURE), "set_id")
                .select("key", "set_id", "size", "first", "later", "class", "outside", *_SIGNATURE))
    open_lists = write_table(labelled, run_dir(spark, "near-copy-labelled"))
    rest = (open_lists.where("outside").alias("x").join(open_lists.alias("y"), "key")
            .where("x.class <> y.class AND (NOT y.outside OR x.set_id < y.set_id)").where(_can_link(percent, "x", "y"))
            .where(_may_be_similar(percent, boundary, "x", "y"))
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())
    more = _verified(docs, write_table(rest, run_dir(spark, "near-copy-pairs")), nodes, words, percent)

    found = connected_components(links.unionByName(more).select(F.col("a").alias("node"), F.col("b").alias("other")))
    linked = write_table(found.withColumnRenamed("node", "set_id").join(nodes.select("set_id", "node"), "set_id"), run_dir(spark, "near-copy-linked"))
    smallest = linked.groupBy("component").agg(F.min("node").alias("component_id"))
    linked = linked.join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("size") > 0, F.coalesce("component_id", "node")).otherwise(F.col("doc_id"))
    return (texts.join(nodes.select("set_id", "node").join(linked, "set_id", "left"), "set_id", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"), "text_hash"))
