"""How often tokens of two tokenizers stand for the same text, and each document's share of it.

Both tokenizers encode every text once. Where a token of each ends at the same byte, the text
is cut into groups, and all tokens of one group are linked.

Every pair of linked ids gets a number of its own through a minimal perfect hash. Tasks then
count documents into dense vectors, which are summed in a tree. The hash also holds the pairs,
so a pair that was never counted can't be taken for another. The documents are aligned once
more to look their pairs up.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.byte_bpe import default_tokenizer, encode_text, encoding, read_tokenizer
from txnrisk.llm.rows import map_batches
from txnrisk.llm.shingles import mix, small_batches
from txnrisk.sources.storage import run_dir, write_table

#: Pairs in one perfect hash. More distinct pairs are counted and looked up one hash after the other.
HASH_PAIRS = 4_000_000
#: Counts that travel together, and vectors summed in one task of the tree.
COUNT_BLOCK, FAN_IN = 65_536, 32
#: Bytes of tokens that are aligned at once.
_BLOCK_BYTES = 1 << 20
#: Groups with more links than this are counted by distinct ids instead of link by link.
_LARGE_GROUP = 4_096

_TOKENS_SCHEMA = "doc_id long, a binary, b binary"
_RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                  "groups_sha256 string")


def default_pieces() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Tokenizers(NamedTuple):
    """Both tokenizers, the bytes that each id stands for, and their lengths."""

    first: tiktoken.Encoding
    second: sentencepiece.SentencePieceProcessor
    spelled: list[bytes]
    lengths: tuple[np.ndarray, np.ndarray]
    written: list[str]

    @property
    def id_type(self) -> str:
        """How ids are stored."""
        return "<u2" if max(map(len, self.lengths)) <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def tokenizers(first: str, second: bytes) -> Tokenizers:
    """Both tokenizers from their files' contents; built once per Python worker."""
    encoder, processor = encoding(first), sentencepiece.SentencePieceProcessor(model_proto=second)
    names = (processor.id_to_piece(n) for n in range(processor.get_piece_size()))
    spelled = [bytes([int(name[3:-1], 16)]) if processor.is_byte(n) else name.replace("▁", " ").encode()
               for n, name in enumerate(names)]
    lengths = np.zeros(encoder.n_vocab, dtype=np.int64)
    for n in range(encoder.n_vocab):
        lengths[n] = len(encoder.decode_single_token_bytes(n))
    written = [f"{n}{mark}" for count, marks in ((encoder.n_vocab, ",|"), (len(spelled), ",;")) for mark in marks for n in range(count)]
    return Tokenizers(encoder, processor, spelled, (lengths, np.array([len(piece) for piece in spelled])), written)


class Aligned:
    """Tokens of some documents, each side in one array, cut into groups."""

    def __init__(self, batch: pa.RecordBatch, known: Tokenizers):
        self.known = known
        sides, starts = [], []
        for name in "ab":
            column = [ids or b"" for ids in batch.column(name).to_pylist()]
            sides.append(np.frombuffer(b"".join(column), dtype=known.id_type).astype(np.int64))
            starts.append(np.cumsum([0, *map(len, column)]) // np.dtype(known.id_type).itemsize)
        self.a, self.b = sides
        self.starts_a, self.starts_b = starts
        # Both sides of a document spell the same bytes, so documents end at common places.
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(known.lengths, sides, strict=True))
        at_a, at_b = (np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, dtype=bool) for _ in range(2))
        at_a[ends_a], at_b[ends_b] = True, True
        self.last_a, self.last_b = at_b[ends_a], at_a[ends_b]  # the last tokens of their groups
        self.group_a, self.group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        self.edges_a, self.edges_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (self.last_a, self.last_b))
        self.groups_at = np.searchsorted(self.edges_a, self.starts_a)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs of ids (the first one in the upper half), how often, and in which document."""
        sizes_a, sizes_b = np.diff(self.edges_a), np.diff(self.edges_b)
        large = sizes_a * sizes_b > _LARGE_GROUP
        times = np.where(large, 0, sizes_b)[self.group_a]
        a = np.repeat(np.arange(len(self.a)), times)
        before = np.cumsum(times) - times
        b = np.arange(len(a)) - before[a] + self.edges_b[self.group_a[a]]
        pairs, uses, groups = [self.a[a] << 32 | self.b[b]], [np.ones(len(a), dtype=np.int64)], [self.group_a[a]]
        for group in np.flatnonzero(large).tolist():
            ids_a, uses_a = np.unique(self.a[self.edges_a[group]:self.edges_a[group + 1]], return_counts=True)
            ids_b, uses_b = np.unique(self.b[self.edges_b[group]:self.edges_b[group + 1]], return_counts=True)
            pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
            uses.append((uses_a[:, None] * uses_b).ravel())
            groups.append(np.full(len(pairs[-1]), group))
        documents = np.searchsorted(self.groups_at, np.concatenate(groups), side="right") - 1
        return np.concatenate(pairs), np.concatenate(uses), documents

    def digests(self) -> list[str]:
        """Per document, the digest of its groups' ids; empty without tokens."""
        count_a, count_b = map(len, self.known.lengths)
        order = np.zeros(len(self.a) + len(self.b), dtype=np.int64)
        order[np.arange(len(self.a)) + self.edges_b[self.group_a]] = self.a + count_a * self.last_a
        order[np.arange(len(self.b)) + self.edges_a[self.group_b + 1]] = self.b + count_b * self.last_b + 2 * count_a
        written, at = self.known.written, self.starts_a + self.starts_b
        return [sha256("".join([written[n] for n in order[first:after].tolist()])[:-1].encode()).hexdigest() if after > first else ""
                for first, after in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def _encode(sent: Broadcast):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(*sent.value)
        for batch in small_batches(batches):
            sides: tuple[list, list] = [], []
            for text in batch.column("text").to_pylist():
                a = b = None
                if text:
                    ids = known.second.encode(text)
                    if b"".join([known.spelled[n] for n in ids]) == f" {text}".encode():
                        a, b = (np.array(x, dtype=known.id_type).tobytes() for x in (encode_text(f" {text}", known.first), ids))
                sides[0].append(a)
                sides[1].append(b)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array(side, pa.binary()) for side in sides)],
                                             names=["doc_id", "a", "b"])
    return encode


def _aligned(batches: Iterator[pa.RecordBatch], sent: Broadcast) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    for batch in small_batches(batches, "a", _BLOCK_BYTES):
        yield batch, Aligned(batch, tokenizers(*sent.value))


class PairHash:
    """A minimal perfect hash: each key has a slot of its own below their number.

    Keys that share their place with no other settle in the first level; the rest go on to
    the next. A key's slot is the number of settled places before its own.
    """

    def __init__(self, keys: np.ndarray):
        left, levels = keys, []
        while len(left):
            size = -(-len(left) * 5 // 4 // 64) * 64 + 64
            place = self._place(left, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[place]]
        self.starts = np.cumsum([0, *map(len, levels)])
        bits = np.concatenate([np.zeros(0, bool), *levels])
        self.bits = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.concatenate([[0], np.bitwise_count(self.bits)]), dtype=np.int64)[:-1]
        self.keys = np.empty_like(keys)
        self.keys[self._settled(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        turn = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys.view(np.uint64) + turn) % np.uint64(size)).astype(np.int64)

    def _settled(self, keys: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (start, after) in enumerate(zip(self.starts[:-1].tolist(), self.starts[1:].tolist(), strict=True)):
            place = self._place(keys[rest], level, after - start) + start
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)) == 1
            earlier = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[rest[here]] = (self.before[place >> 6] + earlier)[here]
            rest = rest[~here]
        return slots

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A slot for each key, and whether the slot really holds the key."""
        slots = self._settled(keys)
        return slots, (slots >= 0) & (self.keys[slots] == keys) if len(self.keys) else np.zeros(len(keys), dtype=bool)


def _distinct_pairs(sent: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, more = np.zeros(0, dtype=np.int64), []
        for _, aligned in _aligned(batches, sent):
            more.append(np.unique(aligned.links()[0]))
            if sum(map(len, more)) > HASH_PAIRS:
                found, more = np.unique(np.concatenate([found, *more])), []
                if len(found) > HASH_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(found)], names=["pair"])
                    found = found[:0]
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate([found, *more])))], names=["pair"])
    return find


def _document_counts(sent: Broadcast, hashed: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_hash = hashed.value
        counts = np.zeros(len(pair_hash.keys), dtype=np.int64)
        for _, aligned in _aligned(batches, sent):
            pairs, _, documents = aligned.links()
            distinct, place = np.unique(pairs, return_inverse=True)
            slots, known = pair_hash.look_up(distinct)
            once = np.unique(documents * len(distinct) + place) % max(1, len(distinct))
            counts[slots[known]] += np.bincount(once, minlength=len(distinct))[known]
        blocks = {start // COUNT_BLOCK: part.tobytes() for start in range(0, len(counts), COUNT_BLOCK)
                  if (part := counts[start:start + COUNT_BLOCK]).any()}
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(blocks.values(), pa.binary())], names=["block", "counts"])
    return count


def _add_vectors(vectors: pd.DataFrame) -> pd.DataFrame:
    total = reduce(np.add, (np.frombuffer(counts, dtype=np.int64) for counts in vectors["counts"]))
    return pd.DataFrame({"block": vectors["block"].iloc[:1], "part": vectors["part"].iloc[:1] // FAN_IN, "counts": [total.tobytes()]})


def _summed(vectors: DataFrame, tasks: int, length: int) -> np.ndarray:
    """The sum of all tasks' vectors, added in a tree so that no task reads more than a few."""
    vectors = vectors.withColumn("part", F.expr(f"spark_partition_id() div {FAN_IN}").cast("long"))
    while True:
        vectors = vectors.groupBy("block", "part").applyInPandas(_add_vectors, "block long, part long, counts binary")
        tasks = -(-tasks // FAN_IN)
        if tasks <= 1:
            break
    total = np.zeros(length, dtype=np.int64)
    for row in vectors.collect():
        total[row.block * COUNT_BLOCK:][:COUNT_BLOCK] = np.frombuffer(row.counts, dtype=np.int64)
    return total


def _looked_up(sent: Broadcast, counted: Broadcast):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_hash, counts, highest = counted.value
        for batch, aligned in _aligned(batches, sent):
            pairs, uses, documents = aligned.links()
            distinct, place = np.unique(pairs, return_inverse=True)
            slots, known = pair_hash.look_up(distinct)
            of_pair, best = np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=bool)
            of_pair[known] = counts[slots[known]]
            best[known] = of_pair[known] == highest[distinct[known] >> 32]
            sums = np.zeros((3, batch.num_rows), dtype=np.int64)
            for total, values in zip(sums, (uses, uses * best[place], uses * of_pair[place]), strict=True):
                np.add.at(total, documents, values)
            columns = [np.diff(aligned.starts_a), np.diff(aligned.starts_b), np.diff(aligned.groups_at), *sums]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns), pa.array(aligned.digests(), pa.string())],
                                             names=[column.split()[0] for column in _RESULT_SCHEMA.split(", ")])
    return look_up


def align_tokenizers(docs: DataFrame, tokenizer_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers over every whole ``text`` of ``docs``.

    A byte-level BPE file encodes a space and the text; a piece model encodes the text and adds
    that space itself. Names of special tokens are plain text. Two ids are linked wherever their
    tokens share a group, and a pair's count is the number of documents that link it. Returns
    per row ``doc_id``; the tokens of either side (``n_a``, ``n_b``); ``n_groups``; ``n_links``;
    ``n_best``, the links whose pair has the highest count of its first id; ``count_sum``, the
    counts of all links; and ``groups_sha256``, a digest of the groups' ids.

    Null and empty texts, and texts that the piece model can't spell byte for byte, have zeros
    and an empty digest, and count nowhere. Repeated rows count as documents of their own.
    Other columns are ignored. No rows in, no rows out.
    """
    spark = docs.sparkSession
    with open(pieces_path or default_pieces(), "rb") as file:
        model = file.read()
    sent = spark.sparkContext.broadcast((read_tokenizer(tokenizer_path or default_tokenizer()), model))
    tokens = write_table(map_batches(docs.select("doc_id", "text"), _encode(sent), _TOKENS_SCHEMA), run_dir(spark, "tokens"))
    pairs = write_table(map_batches(tokens, _distinct_pairs(sent), "pair long").distinct(), run_dir(spark, "token-pairs"))
    hashes = max(1, -(-pairs.count() // HASH_PAIRS))
    results = []
    for number in range(hashes):
        # All pairs of one first id go to the same hash, which so knows the highest of their counts.
        own = pairs.where(F.expr(f"pmod(xxhash64(shiftright(pair, 32)), {hashes}) = {number}"))
        pair_hash = PairHash(own.toArrow().column("pair").to_numpy().astype(np.int64))
        counted = map_batches(tokens, _document_counts(sent, spark.sparkContext.broadcast(pair_hash)), "block long, counts binary")
        counts = _summed(counted, tokens.rdd.getNumPartitions(), len(pair_hash.keys))
        highest = np.zeros(1 + int((pair_hash.keys >> 32).max(initial=0)), dtype=np.int64)
        np.maximum.at(highest, pair_hash.keys >> 32, counts)
        results.append(map_batches(tokens, _looked_up(sent, spark.sparkContext.broadcast((pair_hash, counts, highest))), _RESULT_SCHEMA))
    if hashes == 1:
        return results[0]
    # Equal rows have equal parts, so each is summed once and then repeated.
    same = [name for name in results[0].columns if name not in ("n_best", "count_sum")]
    parts = reduce(DataFrame.union, [result.withColumn("hash", F.lit(number)) for number, result in enumerate(results)])
    return (parts.groupBy(*same, "hash").agg(F.first("n_best").alias("n_best"), F.first("count_sum").alias("count_sum"),
                                             F.count(F.lit(1)).cast("int").alias("copies"))
            .groupBy(*same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.max("copies").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*results[0].columns))
