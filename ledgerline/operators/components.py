"""Connected components of any graph given as an edge table.

Large-star and small-star steps alternate: the first connects every node's larger neighbours to
the least node it knows, the second every node's smaller neighbours.  Each step keeps the
components, never adds edges, and ends in one star per component after a number of rounds that
grows with the logarithm of the nodes, for long chains in any order too.  Rounds are written to the
shared folder and read back, so lineage stays short, a lost executor loses nothing, and Spark
plans the next joins from real sizes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

log = logging.getLogger(__name__)


def _state(pairs: DataFrame) -> tuple:
    """Fingerprint of an edge set: its size and two order-free sums of hashes."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
                           F.bit_xor(F.xxhash64("lo", "hi"))).first())


def _star_round(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        pairs.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("hi"), F.least("least", "node").alias("lo")).distinct())
    roots = large.groupBy("hi").agg(F.min("lo").alias("root"))
    return (large.join(roots, "hi").where("lo <> root")
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                 .union(roots.select("hi", F.col("root").alias("lo"))).distinct())


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of a proper edge; component is its least node.

    Edges have no direction and may repeat; those with a null end or equal ends are ignored, so a
    node without any other edge is absent.
    """
    a, b = F.col(left), F.col(right)
    pairs = stored(edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                        .distinct(), "edges")
    state, rounds = _state(pairs), 0
    while state[0]:
        pairs = stored(_star_round(pairs), "stars")
        rounds += 1
        before, state = state, _state(pairs)
        if state == before:
            break
    log.info("components settled after %d rounds", rounds)
    return (pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
                 .union(pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
