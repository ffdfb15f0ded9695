"""Connected components of large graphs, and of the card-merchant fraud graph.

Components are found with alternating large-star and small-star steps (Kiveris et al., 2014).
Each step links nodes to the smallest node they know of, so chains shorten by a factor per
round and the number of rounds grows with the logarithm of a chain's length. Edges are written
to the shared folder every round, which keeps the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.storage import run_dir, write_table

#: Added to merchant ids, so that no merchant has the number of a card and cards come first.
MERCHANT_NODES = 1 << 62


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges point to the smaller node."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = (edges.join(least, "node").where("other > least")
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return moved.unionByName(least.select("node", F.col("least").alias("other"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every node with a link.

    ``edges`` has two long columns ``node`` and ``other``, in any direction and any number of
    times. Links of a node to itself and links with nulls are ignored.
    """
    folder = run_dir(edges.sparkSession, "components")
    edges = edges.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    state, done, turn = None, False, 0
    while not done:
        edges = write_table(_small_star(_large_star(edges)), f"{folder}/{turn}")
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        state, done, turn = seen, seen == state, turn + 1
    return edges.select("node", F.col("other").alias("component")).unionByName(
        edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())


def fraud_edges(txns: DataFrame) -> DataFrame:
    """Distinct (card, merchant) pairs of fraudulent payments."""
    return (txns.where(F.col("is_fraud") == 1)
            .select("cc_num", "merchant_id").distinct())


def fraud_card_merchant_components(txns: DataFrame) -> DataFrame:
    """Per card in the fraud graph: its component (smallest card number) and the number of
    cards and merchants in that component."""
    edges = fraud_edges(txns).select(F.col("cc_num").alias("node"),
                                     (F.col("merchant_id") + F.lit(MERCHANT_NODES)).alias("other"))
    nodes = connected_components(edges)
    is_card = F.col("node") < F.lit(MERCHANT_NODES)
    sizes = nodes.groupBy("component").agg(F.count_if(is_card).alias("component_cards"),
                                           F.count_if(~is_card).alias("component_merchants"))
    return (nodes.where(is_card).join(sizes, "component")
            .select(F.col("node").alias("cc_num"), F.col("component").alias("component_id"),
                    "component_cards", "component_merchants"))
