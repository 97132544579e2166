"""Connected components: task-local union-find to reduce edges, and a distributed algorithm for the final result."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.operators.reshape import explode_variants, summarise
from fairday.session import materialize, new_run_folder


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge components along the given edges, in place. ``roots`` maps each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star, which
    takes only a few iterations even for long chains. Neighbourhoods are aggregated, never collected.
    Nodes with only a self-loop are omitted.
    """
    spark = edge_list.sparkSession
    run_dir = new_run_folder(spark, "components")
    high = F.col("high")
    low = F.col("low")
    node = F.col("node")
    neighbour = F.col("other")
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    for iteration in itertools.count():
        # Write to Parquet because a checkpoint would retain size estimates, which square with every join.
        edges.filter(high != low).distinct().write.parquet(f"{run_dir}/{iteration}")
        edges = spark.read.schema(edges.schema).parquet(f"{run_dir}/{iteration}")
        adjacency = explode_variants(
            edges, [], [{"node": high, "other": low}, {"node": low, "other": high}]
        )
        in_star = (F.min(neighbour) > node) | (F.count("*") == 1)
        nodes = materialize(
            summarise(
                adjacency,
                ["node"],
                root=F.least(node, F.min(neighbour)),
                in_star=in_star,
            )
        )
        if nodes.filter(~F.col("in_star")).isEmpty():
            return nodes.select("node", "root")
        large_star = edges.join(nodes, low == node).select(
            "high", F.col("root").alias("low")
        )
        min_roots = materialize(
            summarise(large_star, [high.alias("node")], root=F.min(low))
        )
        edges = (
            large_star.join(min_roots, high == node)
            .select("low", "root")
            .union(min_roots)
            .toDF("high", "low")
        )
