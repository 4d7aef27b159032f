"""Connected components."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``'s representative node.

    Uses randomized contraction: each iteration maps every node to the lowest-hash node among itself
    and its neighbours, and these representatives become the next iteration's nodes. Reseeding the
    hash shrinks any graph by a constant factor each time, so even a long chain converges in a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration is materialized to limit recomputation after executor loss.
    """
    current_edges = edges.toDF("node", "other")
    current_edges = current_edges.union(current_edges.select("other", "node"))
    contractions = []
    for seed in count():
        node_key, neighbour_key = (
            F.struct(
                F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("leader")
            )
            for name in ("node", "other")
        )
        representatives = materialize(
            current_edges.groupBy("node").agg(
                F.min(F.least(node_key, neighbour_key))["leader"].alias("leader")
            )
        )
        contractions.append(representatives)
        current_edges = materialize(
            current_edges.join(representatives, "node")
            .join(representatives.toDF("other", "other_leader"), "other")
            .filter(F.col("leader") != F.col("other_leader"))
            .select(F.col("leader").alias("node"), F.col("other_leader").alias("other"))
            .distinct()
        )
        if current_edges.isEmpty():
            break

    components = contractions.pop().toDF("node", "component")
    for representatives in reversed(contractions):
        components = representatives.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components
