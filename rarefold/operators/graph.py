"""Graph algorithms implemented as iterative joins.

Each iteration is materialized, so losing an executor recomputes only one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column, named_struct
from rarefold.operators.joins import salted_join, find_hot_keys, repeated_join
from rarefold.runtime.scratch import materialize, release, create_scratch_folder
from rarefold.runtime.sizing import fits_broadcast
from rarefold.sources.incremental import BATCH, read_or_empty, write_batch


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `vertex` with its connected `component`, identified by one of its vertices.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex merges into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor. The number of
    iterations is therefore logarithmic even for long paths, and the total cost is a small
    multiple of the first iteration's.
    """
    src, dst = column(src_col), column(dst_col)
    both_directions = F.array(
        named_struct(vertex=src, neighbour=dst), named_struct(vertex=dst, neighbour=src)
    )
    adjacency_df = materialize(
        edges_df.select(F.inline(both_directions)).dropna().distinct(), "links"
    )
    merge_maps = []
    while not merge_maps or not adjacency_df.isEmpty():
        merge_maps.append(
            materialize(_min_neighbour(adjacency_df, seed=len(merge_maps)), "merges")
        )
        previous_df = adjacency_df
        adjacency_df = materialize(
            _contract_edges(adjacency_df, merge_maps[-1]), "links"
        )
        release(previous_df)

    components_df = merge_maps.pop().withColumnRenamed("into", "component")
    for merge_map_df in reversed(merge_maps):
        parent_components_df = components_df.withColumnRenamed("vertex", "into")
        components_df = salted_join(
            merge_map_df, parent_components_df, "into", "left"
        ).select("vertex", F.coalesce("component", "into").alias("component"))
    return components_df


def temporal_reachability(
    seeds_df: DataFrame, edges_df: DataFrame, src_col: str, dst_col: str, time_col: str
) -> DataFrame:
    """Find the vertices reachable from a seed edge along edges with non-decreasing times.

    Returns one row per reachable `vertex`, with the earliest `arrival` and the minimum `hops`
    after the seed edge. Each iteration expands only the vertices whose arrival time improved in
    the previous one.
    """
    edge_cols = (
        column(src_col).alias("vertex"),
        column(dst_col).alias("next"),
        column(time_col).alias("at"),
    )
    adjacency_df = materialize(edges_df.select(*edge_cols).dropna().distinct(), "links")
    arrivals_path = create_scratch_folder(edges_df.sparkSession, "arrivals")

    candidates_df = seeds_df.select(
        column(dst_col).alias("vertex"), column(time_col).alias("arrival")
    )
    with repeated_join(adjacency_df, "vertex") as join_outgoing_edges:
        for hops in count():
            visited_df = read_or_empty(
                edges_df.sparkSession, arrivals_path, candidates_df.schema
            )
            frontier_df = write_batch(
                _improved_arrivals(candidates_df, visited_df), arrivals_path, hops
            )
            if frontier_df.isEmpty():
                break
            valid_edges_df = join_outgoing_edges(frontier_df).filter(
                F.col("at") >= F.col("arrival")
            )
            candidates_df = valid_edges_df.select(
                F.col("next").alias("vertex"), F.col("at").alias("arrival")
            )
    release(adjacency_df)
    arrivals_by_vertex = edges_df.sparkSession.read.parquet(arrivals_path).groupBy(
        "vertex"
    )
    return arrivals_by_vertex.agg(
        F.min("arrival").alias("arrival"), F.min(BATCH).cast("int").alias("hops")
    )


def _improved_arrivals(candidates_df: DataFrame, visited_df: DataFrame) -> DataFrame:
    """Return each vertex's earliest candidate arrival if it precedes all recorded arrivals."""
    previous_df = visited_df.withColumnRenamed("arrival", "to_beat")
    earliest_df = (
        candidates_df.dropna()
        .unionByName(previous_df, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(*(F.min(name).alias(name) for name in ("arrival", "to_beat")))
    )
    is_improved = F.col("to_beat").isNull() | (F.col("arrival") < F.col("to_beat"))
    return earliest_df.filter(is_improved).drop("to_beat")


def _min_neighbour(adjacency_df: DataFrame, seed: int) -> DataFrame:
    if seed == 0:
        # Edges often point to the smallest vertex id in their component. Ordering by id first
        # contracts these star graphs in a single iteration.
        return adjacency_df.groupBy("vertex").agg(
            F.min(F.least("vertex", "neighbour")).alias("into")
        )
    vertex_key, neighbour_key = (
        named_struct(draw=F.xxhash64(F.lit(seed), name), name=F.col(name))
        for name in ("vertex", "neighbour")
    )
    return adjacency_df.groupBy("vertex").agg(
        F.min(F.least(vertex_key, neighbour_key))["name"].alias("into")
    )


def _contract_edges(adjacency_df: DataFrame, merge_map_df: DataFrame) -> DataFrame:
    """Relabel both endpoints of every edge, then drop self-loops and duplicate edges."""
    # Edges are stored in both directions, so both endpoint columns have the same hot keys.
    hot_keys = (
        () if fits_broadcast(merge_map_df) else find_hot_keys(adjacency_df, "vertex")
    )
    for _ in range(2):
        joined_df = salted_join(adjacency_df, merge_map_df, "vertex", hot=hot_keys)
        adjacency_df = joined_df.select(
            F.col("neighbour").alias("vertex"), F.col("into").alias("neighbour")
        )
    return adjacency_df.filter(F.col("vertex") != F.col("neighbour")).distinct()
