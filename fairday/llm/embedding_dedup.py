"""Near-duplicate embedding detection: candidates from an inverted multi-index, verified by cosine similarity.

Each distinct vector is indexed in one cell and probes as many of its nearest cells as the target recall
requires. Cells are grouped into strips of 64, so a vector is shuffled once per strip rather than per cell.

Three techniques limit skew without losing any matches:

* Identical vectors are deduplicated into one node with a count.
* A strip with many indexed or query vectors is split into tiles. Each tile returns counts and a spanning
  forest instead of pairs.
* A dense cluster of near-duplicates that would fill a tile is handled outside the grid. Its members lie
  within half the threshold angle of its centre, so all pairs match and are counted without being
  enumerated. Other vectors close enough to the centre probe the cluster and are verified as usual.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.functions.draws import uniform
from fairday.llm.batches import Batches, to_list_array, to_padded_matrix
from fairday.llm.components import connected_components, union_components
from fairday.llm.frames import join_lookup, hash_salt, salt_bucket_count
from fairday.llm.multi_index import MultiIndex, find_dense_centres, normalize_rows
from fairday.operators.reshape import named, record, summarise
from fairday.session import materialize, get_shuffle_partitions

_CELLS_PER_STRIP = 64
_VECTOR_BATCH_SIZE = 512
_SAMPLES_PER_CENTROID = 16
_QUERIES_PER_INDEXED_VECTOR = 4
_ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """``target_recall`` is the recall for pairs at exactly ``min_cosine``; more similar pairs have higher recall.

    The index is fitted on at most ``sample_size`` distinct vectors, but all vectors are indexed. Its grid is
    sized so that the largest group has about ``cell_size`` vectors per cell. ``tile_size`` bounds task memory.
    """

    min_cosine: float = 0.93
    target_recall: float = 0.99
    sample_size: int = 32_768
    cell_size: int = 32
    tile_size: int = 2048
    seed: int = 42


@dataclass(frozen=True)
class _PartitionLayout:
    """Maps vectors to their home cell and probed cells. Dense cluster n is the only cell of strip ``-1 - n``."""

    index: MultiIndex
    visits: int
    crowds: np.ndarray
    link_angle: float

    def place(self, embeddings: pa.Array) -> pa.Array:
        """Assign each vector to its home strip (``resident``) and the strips it probes. Cells are bitmasks."""
        vectors = normalize_rows(to_padded_matrix(embeddings, self.crowds.shape[1]))
        cells = np.stack(
            list(islice(self.index.traverse(vectors), self.visits)), axis=1
        )
        angles = np.arccos(np.clip(vectors @ self.crowds.T, -1, 1))
        cluster_cells = -_CELLS_PER_STRIP * np.arange(1, len(self.crowds) + 1)
        home_cells = cells[:, 0].copy()
        for cluster in reversed(range(len(self.crowds))):
            home_cells[angles[:, cluster] <= self.link_angle / 2 - _ANGLE_MARGIN] = (
                cluster_cells[cluster]
            )
        query_idx, cluster = np.nonzero(
            (angles <= 1.5 * self.link_angle + _ANGLE_MARGIN)
            & (cluster_cells != home_cells[:, None])
        )

        indices = np.arange(len(vectors))
        vector_idx = np.concatenate(
            [indices, np.repeat(indices, self.visits), query_idx]
        )
        strip, bit = np.divmod(
            np.concatenate([home_cells, cells.ravel(), cluster_cells[cluster]]),
            _CELLS_PER_STRIP,
        )
        keys = np.stack(
            [strip, np.arange(len(vector_idx)) < len(home_cells), vector_idx]
        )
        order = np.lexsort(keys)
        starts = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
        strip, is_indexed, vector_idx = keys[:, order[starts]]
        fields = {
            "strip": strip,
            "cells": np.bitwise_or.reduceat(1 << bit[order], starts),
            "resident": is_indexed == 1,
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(), np.bincount(vector_idx)
        )


def _fit_layout(nodes: DataFrame, settings: EmbeddingDedupSettings) -> _PartitionLayout:
    group_sizes = nodes.groupBy("group").count()
    total, max_group_size, width = group_sizes.agg(
        F.sum("count"), F.max("count"), F.max("group.width")
    ).first()
    sample_key = uniform("index sample", settings.seed, "turn")
    sample_df = (
        nodes.filter(sample_key < 2 * settings.sample_size / total)
        .orderBy(sample_key)
        .limit(settings.sample_size)
    )
    sample = normalize_rows(
        to_padded_matrix(sample_df.select("vector").toArrow()["vector"], max(width, 2))
    )

    rng = np.random.default_rng(settings.seed)
    num_centroids = min(
        math.ceil(math.sqrt(max_group_size / settings.cell_size)),
        math.ceil(len(sample) / _SAMPLES_PER_CENTROID),
    )
    index = MultiIndex.fit(sample, num_centroids, rng)
    num_probes = index.visits_for(
        settings.target_recall, settings.min_cosine, sample, rng
    )
    max_angle = math.acos(settings.min_cosine)
    dense_centres = find_dense_centres(
        sample, math.cos(max_angle / 2), settings.tile_size / total
    )
    return _PartitionLayout(index, num_probes, dense_centres, max_angle)


def _assign_cells(nodes: DataFrame, layout: _PartitionLayout) -> DataFrame:
    @F.arrow_udf("array<struct<strip: long, cells: long, resident: boolean>>")
    def assign_strips(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        return pa.concat_arrays(
            [layout.place(vectors.slice(start, _VECTOR_BATCH_SIZE)) for start in starts]
        )

    return materialize(nodes.withColumn("stays", assign_strips("vector")))


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile's candidate pairs. To count each pair once, the query must have the smaller hash (``turn``)."""
    nodes, hashes, copies, cells, is_indexed = (
        tile[name].to_numpy()
        for name in ("node", "turn", "copies", "cells", "resident")
    )
    vectors = normalize_rows(to_padded_matrix(tile["vector"]))
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for cell in np.unique(cells[is_indexed]):
        candidates = np.flatnonzero(is_indexed & (cells == cell))
        queries = np.flatnonzero(~is_indexed & (cells & cell != 0))
        for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
            query_batch = queries[start : start + _VECTOR_BATCH_SIZE]
            is_similar = vectors[query_batch] @ vectors[candidates].T >= min_cosine
            query_idx, match_idx = np.nonzero(
                is_similar & (hashes[query_batch, None] < hashes[candidates])
            )
            query_idx = query_batch[query_idx]
            match_idx = candidates[match_idx]
            np.add.at(match_counts, query_idx, copies[match_idx])
            np.add.at(match_counts, match_idx, copies[query_idx])
            union_components(roots, query_idx, match_idx)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table(
        {"node": nodes, "reaches": min_nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _find_similarity_edges(
    assigned_nodes: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Return edges from ``node`` to a connected node (``reaches``), each with a partial match count (``links``)."""
    assignments = assigned_nodes.select(
        "node", "turn", "copies", "vector", "group", F.inline("stays")
    )
    strip_key = F.struct("group", "strip")
    is_indexed = F.col("resident")
    plan = record(
        resident_parts=salt_bucket_count(F.count_if(is_indexed), settings.tile_size),
        visitor_parts=salt_bucket_count(
            F.count_if(~is_indexed), _QUERIES_PER_INDEXED_VECTOR * settings.tile_size
        ),
        copies=F.sum(F.when(is_indexed, F.col("copies"))),
        first_node=F.min(F.when(is_indexed, F.col("node"))),
    )
    strips = summarise(
        assignments, [strip_key.alias("key")], value=plan, uses=F.count("*")
    )
    assignments = join_lookup(
        assignments,
        strip_key,
        materialize(strips.filter(F.isnotnull("value.copies"))),
        "plan",
    )

    def explode_tile_salts(role: str, has_role: Column) -> Column:
        """Hash rows with this role to one salt bucket, and replicate the other rows to every bucket."""
        num_salts = F.col(f"plan.{role}_parts")
        return F.explode(
            F.when(has_role, F.array(hash_salt("turn", num_salts))).otherwise(
                F.sequence(F.lit(0), num_salts - 1)
            )
        )

    salted = assignments.withColumn(
        "across", explode_tile_salts("resident", is_indexed)
    ).withColumn("down", explode_tile_salts("visitor", ~is_indexed))
    tile_keys = ["group", "strip", "across", "down"]
    min_cosine = settings.min_cosine
    tiles = (
        salted.drop("plan")
        .repartition(get_shuffle_partitions(assigned_nodes.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )
    verified = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, min_cosine),
        "node long, reaches long, links long",
    )
    cluster_members = assignments.filter(is_indexed & (F.col("strip") < 0))
    return materialize(
        verified.union(
            cluster_members.select(
                "node", "plan.first_node", F.col("plan.copies") - F.col("copies")
            )
        )
    )


def _with_components(nodes: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Add ``links`` (count of matching rows in other nodes) and the component's ``smallest_id``; null if unmatched."""
    if nodes.isEmpty():
        return nodes.withColumns({"links": F.lit(None), "smallest_id": F.lit(None)})
    edges = _find_similarity_edges(
        _assign_cells(nodes, _fit_layout(nodes, settings)), settings
    )
    roots = connected_components(edges.select("node", "reaches"))
    component_ids = materialize(
        summarise(roots.join(nodes, "node"), ["root"], smallest_id=F.min("first_id"))
    )
    matched_nodes = summarise(edges, ["node"], links=F.sum("links")).join(
        roots.join(component_ids, "root"), "node"
    )
    return nodes.join(matched_nodes, "node", "left")


def _assign_blocking_keys(
    embeddings: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Select ``vec_id``, ``vector`` and the blocking key ``group``, which is null if the row cannot be compared."""
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    group = F.when(is_valid, record(label=label, width=F.size(vector)))
    return embeddings.select(
        *named(
            {"vec_id": F.col(id_column).cast("long"), "group": group, "vector": vector}
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Rows are compared only if they have the same vector dimension and, given a label column, the same label.
    The cosine threshold is inclusive, and pairs below it never match. A row has no matches if its label
    is null, or its vector is null, empty, all zeros or contains a null or non-finite value.

    Duplicate rows match each other and are reported separately. A row with a null id can also match, and is
    kept only if all ids in its component are null. Other columns are ignored. Empty input produces empty output.
    """
    rows = _assign_blocking_keys(embeddings, id_column, vector_column, label_column)
    valid_rows = rows.filter(F.isnotnull("group"))
    distinct = summarise(
        valid_rows, ["group", "vector"], copies=F.count("*"), first_id=F.min("vec_id")
    )
    nodes = materialize(
        distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "turn": F.xxhash64("vector")}
        )
    )
    component_id = F.coalesce("smallest_id", "first_id", "vec_id")
    return rows.join(
        _with_components(nodes, settings), ["group", "vector"], "left"
    ).select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    probes: int = 2000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> float | None:
    """Estimate the recall of ``results`` from :func:`find_near_duplicate_vectors`; None if there are no true matches.

    At most ``probes`` randomly sampled rows are compared with all rows by brute force. Ids must be unique.
    """
    rows = _assign_blocking_keys(
        embeddings, id_column, vector_column, label_column
    ).filter(F.isnotnull("group"))
    total, width = rows.agg(F.count("*"), F.max("group.width")).first()
    rows = rows.withColumn("group", F.xxhash64("group"))
    sample_key = uniform("recall probes", settings.seed, "vec_id")
    sample = (
        rows.filter(sample_key * total < 2 * probes)
        .join(results, "vec_id")
        .orderBy(sample_key)
        .limit(probes)
        .toArrow()
    )
    if not len(sample):
        return None
    queries = (
        normalize_rows(to_padded_matrix(sample["vector"], width)),
        sample["group"].to_numpy(),
    )
    broadcast_queries = embeddings.sparkSession.sparkContext.broadcast(queries)
    min_cosine = settings.min_cosine

    def count_matches(batches: Batches) -> Batches:
        vectors, groups = broadcast_queries.value
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_VECTOR_BATCH_SIZE):
                is_similar = (
                    normalize_rows(to_padded_matrix(chunk["vector"], width)) @ vectors.T
                    >= min_cosine
                )
                yield pa.record_batch(
                    {
                        "matches": [
                            (
                                is_similar
                                & (chunk["group"].to_numpy()[:, None] == groups)
                            ).sum()
                        ]
                    }
                )

    true_matches = rows.mapInArrow(count_matches, "matches long").agg(
        F.sum("matches")
    ).first()[0] - len(sample)
    return (
        int(sample["n_links"].to_numpy().sum()) / true_matches if true_matches else None
    )
