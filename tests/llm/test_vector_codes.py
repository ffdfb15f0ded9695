"""Vector codes against a plain Lloyd's algorithm that compares everything every time."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import vector_codes


def _plain(rows, parts, entries, rounds):
    """Codes with everything in Python's own whole numbers."""
    kept = [(i, [int(np.floor(float(x) * 256)) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda n: kept[n][0])[:entries]
    books = [[cut[n][p] for n in first] for p in range(parts)]

    def nearest():
        return [[min((sum((a - b) ** 2 for a, b in zip(v[p], entry, strict=True)), k) for k, entry in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, code in zip(cut, codes, strict=True) if code[p][1] == k]
                if own:
                    books[p][k] = tuple(sum(column) // len(own) for column in zip(*own, strict=True))
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [(i, "".join(f"{k:02x}" for _, k in code), sum(d for d, _ in code), label) for (i, _, label), code in zip(kept, nearest(), strict=True)]
    sums = Counter()
    for *_, error, label in found:
        sums[label] += error
    return Counter((i, code, error, sums[label], digest) for i, code, error, label in found)


@pytest.mark.parametrize(("entries", "rounds", "spread"), [(8, 3, 1.0), (64, 2, 0.01), (5, 0, 1.0), (16, 2, 60_000.0)])
def test_codes_match_plain_clustering(spark, entries, rounds, spread):
    chance = np.random.default_rng(entries)
    rows = [(i, [float(np.float32(x)) for x in chance.normal(size=8) * spread], int(chance.integers(4)) or None) for i in range(300)]
    rows += [(400 + i, rows[7][1], 9) for i in range(40)] + [(500, None, 1), (501, [None] * 8, 1), (502, [float("nan")] * 8, None)]
    rows = [(i, v and [x and float(np.clip(x, -60_000, 60_000)) for x in v], label) for i, v, label in rows]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    frame = frame.withColumns({name: F.lit("clash") for name in ("whole", "codes", "error", "of_label")})
    found = vector_codes.compress_vectors(frame, 4, entries, rounds).collect()
    assert Counter(map(tuple, found)) == _plain(rows, 4, entries, rounds)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], None), (2, [], 1), (None, [1e30], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_codes.compress_vectors(frame, 2, 2, 1).collect()
    assert Counter(row.vec_id for row in found) == {1: 2, 2: 1, None: 1}
    assert vector_codes.compress_vectors(frame.where("false")).count() == 0


def test_moved_entries_are_enough(monkeypatch):
    chance = np.random.default_rng(1)
    parts, old = chance.integers(-9, 9, (5000, 3)), chance.integers(-9, 9, (20, 3))
    new, codes_and_kept = old.copy(), vector_codes.assign(parts, old)
    new[[2, 7]] = chance.integers(-9, 9, (2, 3))
    found = vector_codes.reassign(parts, new, (new != old).any(axis=1), *codes_and_kept)
    assert all((a == b).all() for a, b in zip(found, vector_codes.assign(parts, new), strict=True))
