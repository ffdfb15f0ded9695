"""Word shingles of many texts at once, as sorted 64-bit hashes.

Works on the byte buffer of a whole Arrow column, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z as a-z
_PLACE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTORS = np.random.default_rng(20_021).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the texts' boundaries; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


#: Words end at a space or one of the control characters tab to carriage return.
BETWEEN_SPACES = np.array([byte != 32 and not 9 <= byte <= 13 for byte in range(256)])
#: Words consist of letters; every byte of a character outside ASCII counts as one.
LETTERS = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


def word_hashes(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = BETWEEN_SPACES,
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and where each text's words begin in that list (one entry more at the end).

    A word is a longest run of the bytes that ``word_bytes`` marks. Upper-case ASCII letters
    count as lower case. With ``beginnings``, the result has a row of hashes for whole words
    and then one for their first so many bytes each.
    """
    shape = (len(beginnings) + 1, 0) if beginnings else 0
    starts_at = np.zeros(len(bounds), dtype=np.int64)
    if not len(data):
        return np.zeros(shape, dtype=np.uint64), starts_at
    in_word = word_bytes[data]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = in_word[edges]
    starts = np.flatnonzero(first)
    starts_at[:] = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(shape, dtype=np.uint64), starts_at
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    factors = np.full(int(lengths.max()), _PLACE_FACTOR)
    factors[0] = 1
    np.multiply.accumulate(factors, out=factors)
    codes = np.where(in_word[starts[0]:], _BYTE_CODES[data[starts[0]:]], np.uint64(0))
    codes *= factors[place]
    words = mix(np.add.reduceat(codes, starts - starts[0]))
    if not beginnings:
        return words, starts_at
    cut = [mix(np.add.reduceat(np.where(place < size, codes, np.uint64(0)), starts - starts[0]) + np.uint64(size))
           for size in beginnings]
    return np.stack([words, *cut]), starts_at


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of the column (or one longer text), to bound memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first, done = 0, 0
        while first < batch.num_rows:
            after = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(first, after - first)
            first, done = after, int(ends[after - 1])


def text_blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes (or one longer text), so arrays stay in the cache."""
    data, bounds = text_buffer(texts)
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield texts.slice(first, after - first)
        first = after


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """As ``shingles_of_block``, for any number of texts."""
    for block in text_blocks(texts):
        yield from shingles_of_block(block, words)


def shingles_of_block(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `words` words.

    A text with fewer words has its whole word sequence as the only shingle; a text without
    words (or a null) has none.
    """
    data, bounds = text_buffer(texts)
    hashes, starts = word_hashes(data, bounds)
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for place in range(words):
        runs += hashes[place:place + len(runs)] * _WORD_FACTORS[place]
    runs = mix(runs)
    for first, after in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if after - first >= words:
            yield np.unique(runs[first:after - words + 1])
        elif after > first:
            short = hashes[first:after] * _WORD_FACTORS[:after - first]
            yield mix(np.array([short.sum() + np.uint64(after - first)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
