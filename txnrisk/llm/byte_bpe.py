"""Byte-level BPE of whole texts, encoding passages that documents share only once.

Texts are cut where a rolling hash of the last bytes says so. Such cuts depend on content
alone, so a passage copied into many documents gives the same chunks in all of them. Spark
counts the chunks; those that save most are encoded once and sent to every task as a
dictionary of bounded size. Everything else is encoded where it stands.

A cut may fall inside a token. Around each cut, the text between the nearest safe places is
therefore encoded anew as one piece. A place is safe where a lone space parts two other
characters: no token reaches across, so from there on the joined pieces agree exactly with the
encoding of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.rows import map_batches
from txnrisk.llm.shingles import small_batches, text_blocks, text_buffer

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Mean bytes from one cut to the next (a power of two), and the fewest.
CHUNK_BYTES, LEAST_BYTES = 1024, 128
#: The dictionary of shared chunks holds at most so many, each of at most so many bytes.
DICTIONARY_CHUNKS, DICTIONARY_CHUNK_BYTES = 4096, 4096
#: Short pieces whose token counts a task remembers; others are encoded each time.
_KNOWN_PIECES = 400_000
#: White space too long for the split pattern, which would run out of stack.
_LONG = 10_000
_LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{_LONG},}}")
_WINDOW_STEPS = 4  # the rolling hash covers 2 ** 4 bytes
_GEAR = np.random.default_rng(20_031).integers(0, 2**32, 256, dtype=np.uint32)
_SPACES = np.array([byte in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32) for byte in range(256)])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to tasks, which may not reach the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(tokenizer: str) -> tiktoken.Encoding:
    """An encoder from a tokenizer file's text; built once per Python worker."""
    stated = json.loads(tokenizer)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in stated["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in stated["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def safe_places(data: np.ndarray) -> np.ndarray:
    """Sorted positions of lone spaces between other characters, where no token reaches across."""
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(data[1:-1] == 32) + 1
    at = at[~_SPACES[data[at - 1]] & ~_SPACES[data[at + 1]]]
    # White space outside ASCII begins with one of these bytes; its neighbours are left alone.
    after, back2, back3 = data[at + 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    return at[(after != 0xC2) & ((after < 0xE1) | (after > 0xE3)) & (back2 != 0xC2) & ((back3 < 0xE1) | (back3 > 0xE3))]


def cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the rolling hash of the bytes before them cuts the text."""
    rolling = _GEAR[data]
    for step in range(_WINDOW_STEPS):
        width = 1 << step
        rolling[width:] += rolling[:-width] << np.uint32(width)
    return np.flatnonzero((rolling >> np.uint32(16)) % np.uint32(CHUNK_BYTES) == 0) + 1


def pieces(texts: pa.Array) -> Iterator[list[bytes]]:
    """Each text as pieces that can be encoded apart: chunks between cuts, and the repairs at the cuts."""
    for block in text_blocks(texts):
        data, bounds = text_buffer(block)
        raw, cut, safe = data.tobytes(), cuts(data) if len(data) else data, safe_places(data)
        for first, after in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own_safe = safe[np.searchsorted(safe, first + 1):np.searchsorted(safe, after - 1)]
            edges, last = [first], first
            if len(own_safe):
                for place in cut[np.searchsorted(cut, first, "right"):np.searchsorted(cut, after)].tolist():
                    if place - last >= LEAST_BYTES:
                        right = int(np.searchsorted(own_safe, place))
                        edges += [int(own_safe[n]) for n in (right - 1, right)
                                  if 0 <= n < len(own_safe) and own_safe[n] > edges[-1]]
                        last = place
            edges.append(after)
            yield [raw[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]


def encode_text(text: str, encoder: tiktoken.Encoding, special: bool = False) -> list[int]:
    """Token ids of a whole text. With ``special``, the name of a special token becomes that token."""
    special = special and any(name in text for name in encoder.special_tokens_set)
    encode = partial(encoder.encode, allowed_special="all") if special else encoder.encode_ordinary
    if len(text) < _LONG:
        return encode(text)
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        # As the split pattern has it, the last white space before other text goes with that text.
        end = run.end() - (run.end() < len(text))
        ids += encode(text[done:run.start()])
        ids += encoder._encode_single_piece(text[run.start():end])
        done = end
    return ids + encode(text[done:]) if ids else encode(text)


def encode_piece(piece: bytes, encoder: tiktoken.Encoding) -> bytes:
    """Token ids as little-endian 32-bit integers."""
    return np.asarray(encode_text(piece.decode("utf-8", "replace"), encoder, special=True), dtype="<u4").tobytes()


def _chunks(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    """The pieces that can be shared, each with a hash of 64 bits."""
    for text in pieces(texts):
        for piece in text:
            if LEAST_BYTES <= len(piece) <= DICTIONARY_CHUNK_BYTES:
                yield int.from_bytes(blake2b(piece, digest_size=8).digest(), "little", signed=True), piece


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's hash and size, with how often the batch has it."""
    for batch in small_batches(batches):
        uses: dict[int, int] = {}
        sizes: dict[int, int] = {}
        for key, piece in _chunks(batch.column("text")):
            uses[key] = uses.get(key, 0) + 1
            sizes[key] = len(piece)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (uses, uses.values(), sizes.values())],
                                         names=["key", "uses", "size"])


def shared_chunks(docs: DataFrame, tokenizer: str) -> dict[bytes, bytes]:
    """The chunks that save most when encoded once, with their token ids.

    All chunks of all texts are counted by their hashes. Only then are the texts of the best
    ones fetched, so it doesn't matter how far apart the documents lie that share them.
    """
    counted = map_batches(docs.select("text"), _count_chunks, "key long, uses long, size long")
    summed = counted.groupBy("key").agg(F.sum("uses").alias("uses"), F.max("size").alias("size")).where("uses > 1")
    best = summed.orderBy((F.col("uses") * F.col("size")).desc(), "key").limit(DICTIONARY_CHUNKS).select("key")
    wanted = {row.key for row in best.collect()}
    if not wanted:
        return {}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = set(wanted)
        for batch in small_batches(batches):
            found = {key: piece for key, piece in _chunks(batch.column("text")) if key in missing} if missing else {}
            missing -= found.keys()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], names=["key", "chunk"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [encode_piece(chunk, encoding(tokenizer)) for chunk in batch.column("chunk").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(ids, pa.binary())], names=["chunk", "ids"])

    fetched = map_batches(docs.select("text"), fetch, "key long, chunk binary").groupBy("key").agg(F.min("chunk").alias("chunk"))
    return {bytes(row.chunk): bytes(row.ids) for row in fetched.select("chunk").mapInArrow(encode, "chunk binary, ids binary").collect()}


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every whole ``text``, as ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. They equal those of the tokenizer
    file's own library without added special tokens; the name of a special token in a text
    becomes that token. Null and empty texts have no tokens. Other columns are ignored.
    """
    return _with_tokens(docs, tokenizer_path, _ids_row, "doc_id long, n_tokens long, ids binary")


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every whole ``text``; digests instead of the ids and the decoded text.

    As ``encode_texts``, with ``ids_sha256`` and ``decoded_sha256`` in place of ``ids``.
    """
    return _with_tokens(docs, tokenizer_path, _digests_row,
                        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode(ids: bytes, encoder: tiktoken.Encoding) -> str:
    """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
    return encoder.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist()).decode("utf-8", "replace")


def _ids_row(ids: bytes, encoder: tiktoken.Encoding) -> tuple:
    return len(ids) // 4, ids


def _digests_row(ids: bytes, encoder: tiktoken.Encoding) -> tuple:
    return len(ids) // 4, sha256(ids).hexdigest(), sha256(decode(ids, encoder).encode()).hexdigest()


def _with_tokens(docs: DataFrame, tokenizer_path: str | None, row, schema: str) -> DataFrame:
    spark = docs.sparkSession
    tokenizer = read_tokenizer(tokenizer_path or default_tokenizer())
    shared = spark.sparkContext.broadcast((tokenizer, shared_chunks(docs, tokenizer)))
    names = [column.split()[0] for column in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, known = shared.value
        encoder = encoding(text)
        for batch in small_batches(batches):
            rows = []
            for parts in pieces(batch.column("text")):
                ids = b"".join([known.get(piece) or encode_piece(piece, encoder) for piece in parts])
                rows.append(row(ids, encoder))
            types = [pa.int64(), pa.binary()] if row is _ids_row else [pa.int64(), pa.string(), pa.string()]
            columns = zip(*rows, strict=True) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)

    return map_batches(docs.select("doc_id", "text"), encode, schema)


def token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole ``text``, as ``encode_texts`` would count.

    Texts are cut at every safe place and each distinct piece of a batch is encoded once, which
    is far faster where words repeat. Null and empty texts have no tokens.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path or default_tokenizer()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(tokenizer.value)
        known: dict[bytes, int] = {}

        def count_piece(piece: bytes) -> int:
            size = known.get(piece)
            if size is None:
                size = len(encode_text(piece.decode("utf-8", "replace"), encoder, special=True))
                if len(piece) <= 32 and len(known) < _KNOWN_PIECES:
                    known[piece] = size
            return size

        for batch in small_batches(batches):
            totals = []
            for block in text_blocks(batch.column("text")):
                data, bounds = text_buffer(block)
                raw, edges = data.tobytes(), np.sort(np.concatenate([safe_places(data), bounds]), kind="stable")
                places = edges.tolist()
                found = [raw[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]
                lengths = list(map(known.get, found))
                for place, size in enumerate(lengths):
                    if size is None:
                        lengths[place] = count_piece(found[place])
                sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                at = np.searchsorted(edges, bounds)
                totals.append(sums[at[1:]] - sums[at[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(totals) if totals else [], pa.int64())],
                names=["doc_id", "n_tokens"])

    return map_batches(docs.select("doc_id", "text"), count, "doc_id long, n_tokens long")
