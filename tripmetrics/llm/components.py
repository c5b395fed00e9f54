"""Groups that links join together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links``.

    ``links`` has long columns ``a`` and ``b``.  Every round each id takes the
    smallest label among its neighbours and then that label's own label, which
    halves the way to go; rounds grow with the logarithm of a chain's length.
    """
    joined = links.where("a != b")
    both = stored(joined.select("a", "b").union(joined.select("b", "a")).distinct(), "neighbours")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        # A label is itself an id, and all ids take their smallest neighbour's label in a round.
        ahead = labels.select(F.col("id").alias("component"), F.col("component").alias("ahead"))
        labels = stored(
            lower.join(ahead, "component", "left")
            .select("id", F.least("component", F.coalesce("ahead", "component")).alias("component"), "old"),
            "labels",
        )
        changed = labels.where("component != old").limit(1).count()
        labels = labels.select("id", "component")
        if not changed:
            return labels
