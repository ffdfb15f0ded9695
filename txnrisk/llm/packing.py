"""Pack token sequences into training sequences of several permitted lengths.

Best-fit decreasing: the longest piece goes first, into the open bin that it fills best. When
none has room, a bin is opened. Its size is the one with the least cost per token of content,
judged by filling each size from the pieces still to come. At the end each bin shrinks to
the cheapest size that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.storage import run_dir, write_table

#: Permitted sequence lengths. By default a bin costs its length, padding included.
CAPACITIES = (1024, 2048, 4096, 8192)
#: Pieces packed together in one group: enough to fill bins well, few enough for one task.
GROUP_PIECES = 4096

_PACKED_SCHEMA = ("doc_id long, piece long, start long, n_tokens long, bin_id long, bin_offset long, "
                  "bin_tokens long, capacity long")


def pack(lengths: Sequence[int], costs: Mapping[int, float]) -> tuple[list[int], list[int]]:
    """The bin of each length, and the final capacity of each bin.

    ``lengths`` are positive, sorted from longest to shortest, and none exceeds the largest
    capacity. ``costs`` maps permitted capacities to what a bin of that size costs.
    """
    placed, room_of, used = [], [], []
    by_room: list[tuple[int, int]] = []  # (room left, bin) of bins that aren't full
    falling = [-length for length in lengths]
    for at, length in enumerate(lengths):
        best = bisect_left(by_room, (length, -1))
        if best < len(by_room):
            room, number = by_room.pop(best)
        else:
            room, number = _cheapest(falling, at, costs), len(used)
            room_of.append(room)
            used.append(0)
        placed.append(number)
        used[number] += length
        if room > length:
            insort(by_room, (room - length, number))
    final = [min((cost, size) for size, cost in costs.items() if size >= content)[1] for content in used]
    return placed, final


def _cheapest(falling: list[int], at: int, costs: Mapping[int, float]) -> int:
    """The capacity with the least cost per token when filled greedily from position ``at`` on."""
    choices = []
    for size, cost in costs.items():
        room, place = size, at
        if -falling[at] > size:
            continue
        while place < len(falling):
            room += falling[place]
            place = bisect_left(falling, -room, place + 1)
        choices.append((cost / (size - room), size))
    return min(choices)[1]


def pack_sequences(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES,
                   costs: Mapping[int, float] | None = None) -> DataFrame:
    """Where every token of every document goes; ``lengths`` has ``doc_id`` and ``n_tokens``.

    Documents longer than the largest capacity are cut into pieces of that length and a rest.
    Each piece gives one row: ``doc_id``, ``piece`` (from 0), ``start`` and ``n_tokens`` in the
    document, the bin as ``bin_id``, ``bin_offset``, ``bin_tokens`` (its content) and ``capacity``.
    Documents without tokens, or with a null count, keep a row without a bin. Repeated rows are
    packed as often as they occur. The result doesn't depend on how the input is partitioned.
    """
    costs = dict(costs or {size: float(size) for size in capacities})
    longest = max(costs)
    tokens = F.coalesce("n_tokens", F.lit(0)).cast("long")
    pieces = lengths.select("doc_id", tokens.alias("all_tokens")).select(
        "doc_id", "all_tokens",
        F.explode(F.expr(f"sequence(0L, greatest(all_tokens - 1, 0L) div {longest})")).alias("piece")).select(
        "doc_id", "piece", (F.col("piece") * longest).alias("start"),
        F.least(F.lit(longest), F.col("all_tokens") - F.col("piece") * longest).alias("n_tokens"))
    pieces = write_table(pieces, run_dir(lengths.sparkSession, "packing-pieces"))
    groups = pieces.count() // GROUP_PIECES + 1

    def pack_group(table: pa.Table) -> pa.Table:
        rows = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)  # keeps large ids exact beside nulls
        rows = rows.sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True])
        bins, sizes = pack(rows["n_tokens"].tolist(), costs)
        rows["bin_id"] = bins
        rows["capacity"] = [sizes[number] for number in bins]
        in_bin = rows.groupby("bin_id")["n_tokens"]
        rows["bin_offset"] = in_bin.cumsum() - rows["n_tokens"]
        rows["bin_tokens"] = in_bin.transform("sum")
        rows["bin_id"] += rows["group"] * (1 << 32)
        return pa.Table.from_pandas(rows[[column.split()[0] for column in _PACKED_SCHEMA.split(", ")]], preserve_index=False)

    dealt = pieces.where("n_tokens > 0").withColumn("group", F.expr(f"pmod(xxhash64(doc_id, piece), {groups}L)"))
    packed = dealt.groupBy("group").applyInArrow(pack_group, _PACKED_SCHEMA)
    return packed.unionByName(pieces.where("n_tokens = 0"), allowMissingColumns=True)
