"""Connected components of repositories linked through shared commits.

The graph is kept bipartite (repository - commit hash) so no repository pairs
are ever materialised, however many forks share a hash. Labels spread by
alternating min-aggregations over the two sides, with pointer jumping, until no
label changes; each round is checkpointed to the shared checkpoint folder, which cuts lineage and
lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.operators.joins import join_hot_keys
from commitlens.session import require_checkpoint_root


def min_label_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Component label (least node) per node appearing in ``edges(node, via)``.

    Two nodes are connected when they share a ``via`` value, directly or through
    others. Rounds needed grow with the component diameter, not with data size.
    """
    require_checkpoint_root(edges.sparkSession)
    edges = edges.select(node, via).distinct().checkpoint(eager=True)
    # First round folded into the start: each node takes the least node sharing any ``via`` with it.
    via_min = edges.groupBy(via).agg(F.min(node).alias("vlabel"))
    labels = (edges.join(via_min, via).groupBy(node).agg(F.min("vlabel").alias("label"))
              .checkpoint(eager=True))
    nodes = labels.count()
    while True:
        via_min = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("vlabel"))
        proposed = edges.join(via_min, via).groupBy(node).agg(F.min("vlabel").alias("proposed"))
        stepped = labels.join(proposed, node, "left").select(
            node, F.least("label", F.coalesce("proposed", "label")).alias("new"), F.col("label").alias("old"))
        stepped = stepped.checkpoint(eager=True)
        # Pointer jumping: a node also takes its label's label, so long chains collapse in a logarithmic number
        # of rounds. All nodes of a large component share one label, so these are dealt out over many tasks.
        parents = stepped.select(F.col(node).alias("new"), F.col("new").alias("_parent_label"))
        named = stepped.groupBy("new").agg(F.count("*").alias("_n")).join(parents, "new")
        jumped = join_hot_keys(stepped, named, ["new"], "_n", node, how="left", total=nodes)
        updated = jumped.select(node, F.least("new", F.coalesce("_parent_label", "new")).alias("label"), "old").withColumn(
            "_changed", F.col("label") < F.col("old")).checkpoint(eager=True)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select(node, "label")
        if changed == 0:
            return labels
