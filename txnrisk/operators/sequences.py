"""Ordered sequences, such as a card's payments, when one of them is too long for a task.

Most sequences fit in a task, and a window over their key orders them. A very long one is cut
into pieces at quantiles of its own order, so that each piece fits. What a piece needs from
those before it is computed per piece and carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sequences with more rows than this are cut.
SEQUENCE_ROWS = 1_000_000
_MOST_PIECES = 1_000


def long_sequence_cuts(rows: DataFrame, key: str, at: str, most: int = SEQUENCE_ROWS) -> DataFrame | None:
    """Where to cut the sequences (``key``) of more than ``most`` rows, as values of ``at``; None if there are none.

    One row per long sequence, so at most one for every ``most`` rows. Rows with the same ``at``
    always stay in one piece.
    """
    long = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > most)
    longest = long.agg(F.max("rows")).first()[0]
    if longest is None:
        return None
    parts = min(_MOST_PIECES, longest // most + 1)
    shares = F.array(*[F.lit(n / parts) for n in range(1, parts)])
    named = long.select(F.col(key).alias("long_key"))
    return (rows.join(F.broadcast(named), F.col(key).eqNullSafe(F.col("long_key")), "left_semi")
            .groupBy(F.col(key).alias("long_key"))
            .agg(F.array_distinct(F.percentile_approx(at, shares)).alias("cuts")))


def with_pieces(rows: DataFrame, cuts: DataFrame | None, key: str, at: str) -> DataFrame:
    """``rows`` with the number of their ``piece``: from 0 in sequences that are cut, null in others."""
    if cuts is None:
        return rows.withColumn("piece", F.lit(None).cast("int"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col(at)))
    return (rows.join(F.broadcast(cuts), F.col(key).eqNullSafe(F.col("long_key")), "left")
            .withColumn("piece", F.when(F.col("cuts").isNotNull(), place)).drop("long_key", "cuts"))


def consecutive(rows: DataFrame, key: str, order: list[str], most: int = SEQUENCE_ROWS) -> DataFrame:
    """Each row but a sequence's first as the struct ``row``, with the one just before it as ``previous``.

    ``order`` begins with the column at which long sequences may be cut. ``rows`` is read more
    than once, so it should be a stored table.
    """
    cuts = long_sequence_cuts(rows, key, order[0], most)
    pieces = with_pieces(rows, cuts, key, order[0]).select(key, "piece", F.struct(*order, *[
        name for name in rows.columns if name not in order]).alias("row"))
    within = pieces.withColumn("previous", F.lag("row").over(Window.partitionBy(key, "piece").orderBy("row")))
    pairs = within.where("previous IS NOT NULL").select("previous", "row")
    if cuts is None:
        return pairs
    edges = pieces.where("piece IS NOT NULL").groupBy(key, "piece").agg(F.min("row").alias("row"), F.max("row").alias("last"))
    across = edges.withColumn("previous", F.lag("last").over(Window.partitionBy(key).orderBy("piece")))
    return pairs.unionByName(across.where("previous IS NOT NULL").select("previous", "row"))
