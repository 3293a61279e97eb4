"""Join connected component labels back to their nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.scratch import materialize


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` label to each ``node``. An isolated node forms its own component."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def with_smallest_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's component."""
    connected_nodes = nodes.select("node", "first_id").join(components, "node")
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = components.join(materialize(min_ids), "component").drop("component")
    joined = nodes.join(component_ids, "node", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "first_id"))
