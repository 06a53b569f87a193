"""Count cosine similarity links for large near-duplicate clusters exactly, without materializing all pairs.

Members within half the threshold angle of their cluster's centroid form its core. By the triangle inequality they
are all linked to each other, so only pairs involving a non-core (`rim`) node are compared, in tiles of bounded size.
Likewise, an external node can link to a cluster only if its angle to the centroid is at most the cluster's radius
plus the threshold angle. Each such candidate is replicated to the cluster and compared with all of its members.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hourlake.llm.frames import block_count, explode_block_ids
from hourlake.llm.vectors import to_unit_matrix
from hourlake.operators.skew import lookup_join
from hourlake.session import checkpoint

# Prevents rounding error from assigning a member to the core when it lies just outside.
_MARGIN = 1e-9
# Tolerance in radians that prevents rounding error from pruning a valid external candidate.
_RADIUS_MARGIN = 1e-6


def count_links_exactly(
    nodes_df: DataFrame, dim: int, threshold: float, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Count the links with at least one `crowded` endpoint. All nodes in a `component` share the same `crowded` flag.

    Returns two DataFrames. The first has `counted`, the number of rows linked to each `node`, where a node represents
    `weight` rows. The second has the edges from a component `a` to an external node `b` linked to one of its members.
    """
    members_df = nodes_df.filter("crowded").select(
        "component", "node", "weight", "vector"
    )
    means_df = (
        members_df.select("component", F.posexplode("vector"))
        .groupBy("component", "pos")
        .agg(F.avg("col").alias("x"))
    )
    centroids_df = means_df.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("centre")
    )
    centroids_df = checkpoint(centroids_df)
    min_core_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN

    @F.arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        # A zero-norm centroid gets similarity -1, so its core is empty and no candidates are pruned.
        with np.errstate(invalid="ignore"):
            cosines = (
                to_unit_matrix(vectors, dim) * to_unit_matrix(centroids, dim)
            ).sum(axis=1)
        return pa.array(np.nan_to_num(cosines, nan=-1).clip(-1, 1))

    with_centroid_df = lookup_join(members_df, centroids_df, ["component"])
    members_df = checkpoint(
        with_centroid_df.withColumn(
            "closeness", cosine_similarity("vector", "centre")
        ).drop("centre")
    )
    radii_df = members_df.groupBy("component").agg(
        F.acos(F.min("closeness")).alias("radius")
    )
    external_df = _find_external_candidates(
        nodes_df,
        checkpoint(centroids_df.join(radii_df, "component")),
        dim,
        threshold,
        tile_rows,
    )
    members_df = members_df.withColumns(
        {"own": F.lit(True), "core": F.col("closeness") >= min_core_cosine}
    ).drop("closeness")
    combined_df = checkpoint(
        members_df.unionByName(
            external_df.withColumns({"own": F.lit(False), "core": F.lit(False)})
        )
    )
    sizes_df = combined_df.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("weight")).otherwise(0)).alias("core_weight"),
        block_count(F.count_if("own"), tile_rows).alias("row_blocks"),
        F.ceil(F.count_if(~F.col("core")) / tile_rows).cast("int").alias("rim_blocks"),
    )
    combined_df = checkpoint(
        lookup_join(combined_df, checkpoint(sizes_df), ["component"])
    )

    def count_tile_links(key: tuple, members: pa.Table, non_core: pa.Table) -> pa.Table:
        is_link = (
            to_unit_matrix(members["vector"], dim)
            @ to_unit_matrix(non_core["vector"], dim).T
            >= threshold
        )
        is_link |= members["node"].to_numpy()[:, None] == non_core["node"].to_numpy()
        weights = members["weight"].to_numpy()
        is_member = non_core["own"].to_numpy()
        node_ids = np.concatenate(
            [members["node"].to_numpy(), non_core["node"].to_numpy()]
        )
        links_to_members = np.where(
            is_member,
            (weights * members["core"].to_numpy()) @ is_link,
            weights @ is_link,
        )
        link_counts = np.concatenate(
            [is_link @ non_core["weight"].to_numpy(), links_to_members]
        )
        target_components = pa.array(
            np.full(len(node_ids), key[0].as_py()),
            mask=np.append(np.ones(len(members), bool), is_member),
        )
        return pa.table(
            {"node": node_ids, "links": link_counts, "visited": target_components}
        ).filter(link_counts > 0)

    to_compare_df = combined_df.filter(F.col("rim_blocks") > 0)
    columns = ["node", "weight", "own", "core", "vector"]
    member_groups = _replicate_to_blocks(
        to_compare_df.filter("own"), "node", "row", ["component", "row", "rim"], columns
    )
    non_core_groups = _replicate_to_blocks(
        to_compare_df.filter(~F.col("core")),
        "node",
        "rim",
        ["component", "row", "rim"],
        columns,
    )
    tile_counts_df = checkpoint(
        member_groups.cogroup(non_core_groups).applyInArrow(
            count_tile_links, "node bigint, links bigint, visited bigint"
        )
    )
    # Subtract each member's self-link, which is counted once for both core and non-core members.
    core_links = (F.when(F.col("core"), F.col("core_weight")).otherwise(0) - 1).alias(
        "links"
    )
    links_df = tile_counts_df.select("node", "links").union(
        combined_df.filter("own").select("node", core_links)
    )
    external_edges_df = (
        tile_counts_df.filter(F.col("visited").isNotNull())
        .select("visited", "node")
        .toDF("a", "b")
    )
    return (
        links_df.groupBy("node").agg(F.sum("links").alias("counted")),
        external_edges_df,
    )


def _find_external_candidates(
    nodes_df: DataFrame,
    clusters_df: DataFrame,
    dim: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Pair each `component` with the external nodes that could link to it, given its `centre` and `radius`."""

    def find_tile_candidates(nodes: pa.Table, clusters: pa.Table) -> pa.Table:
        max_angles = (
            clusters["radius"].to_numpy() + math.acos(threshold) + _RADIUS_MARGIN
        )
        with np.errstate(invalid="ignore"):
            cosines = (
                to_unit_matrix(nodes["vector"], dim)
                @ to_unit_matrix(clusters["centre"], dim).T
            )
        node_idx, cluster_idx = np.nonzero(
            (max_angles >= math.pi) | (cosines >= np.cos(max_angles))
        )
        source_components = nodes["component"].to_numpy()[node_idx]
        target_components = clusters["component"].to_numpy()[cluster_idx]
        # Compare two `crowded` components in one direction only, to avoid double-counting links.
        is_candidate = ~nodes["crowded"].to_numpy()[node_idx] | (
            source_components > target_components
        )
        return pa.table(
            {
                "component": target_components[is_candidate],
                "node": nodes["node"].to_numpy()[node_idx[is_candidate]],
            }
        )

    block_counts = {
        "row_blocks": block_count(F.lit(nodes_df.count()), tile_rows),
        "rim_blocks": block_count(F.lit(clusters_df.count()), tile_rows),
    }
    node_groups = _replicate_to_blocks(
        nodes_df.withColumns(block_counts),
        "node",
        "row",
        ["row", "rim"],
        ["node", "component", "crowded", "vector"],
    )
    cluster_groups = _replicate_to_blocks(
        clusters_df.withColumns(block_counts),
        "component",
        "rim",
        ["row", "rim"],
        ["component", "centre", "radius"],
    )
    candidates_df = node_groups.cogroup(cluster_groups).applyInArrow(
        find_tile_candidates, "component bigint, node bigint"
    )
    return checkpoint(candidates_df).join(
        nodes_df.select("node", "weight", "vector"), "node"
    )


def _replicate_to_blocks(
    df: DataFrame, key: str, axis: str, tile_keys: list[str], columns: list[str]
) -> GroupedData:
    """Hash rows by `key` into blocks on `axis` (`row` or `rim`), replicate along the other axis, and group by tile."""
    other_axis = "rim" if axis == "row" else "row"
    bucketed_df = df.withColumn(
        axis, F.pmod(F.xxhash64(key), F.col(f"{axis}_blocks")).cast("int")
    )
    return (
        bucketed_df.withColumn(
            other_axis, explode_block_ids(F.col(f"{other_axis}_blocks"))
        )
        .select(*tile_keys, *columns)
        .groupBy(*tile_keys)
    )
