"""Label connected components by their minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.operators.components import connected_components
from hourlake.operators.skew import lookup_join
from hourlake.session import checkpoint


def with_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component` and `component_id` (the component's minimum `id`) to rows with a `node` and an `id`.

    Each row of `edges_df` links nodes `a` and `b`. Isolated nodes form singleton components.
    """
    labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    labelled_df = checkpoint(
        labelled_df.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids_df = checkpoint(
        labelled_df.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return lookup_join(labelled_df, min_ids_df, ["component"])
