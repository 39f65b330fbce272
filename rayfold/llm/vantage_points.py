"""Exact Hamming-distance self-join of 64-bit fingerprints using a vantage-point tree (Yianilos 1993).

Each node splits its fingerprints into those within a radius of its vantage point and those outside it. By the
triangle inequality, an inner fingerprint can only match an outer one if it is within the search distance of that
boundary. Such fingerprints are replicated to the outer branch as query-only points (flagged `visiting`), where they
descend only into branches that overlap their search radius. Every close pair therefore shares a leaf. The top
levels of the tree partition the fingerprints into shards, and each shard builds its own subtree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rayfold.llm.frames import sample_by_hash
from rayfold.runtime import map_in_arrow, partition_count_for_rows

LEAF_SIZE = 128

# Per-shard sample size and overall cap for fitting the top levels. The sample only affects shard balance.
SAMPLE_PER_SHARD = 256
MAX_SAMPLE_SIZE = 1 << 22

_MIN_SHARD_SIZE = 1024
_N_VANTAGE_CANDIDATES = 8
_N_TRIAL_POINTS = 256
_QUERIES_PER_BATCH = 4096


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 1 << 16
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all pairs within `max_distance` bits.

    The `fingerprint` column must be unique. Each shard finds all of its pairs but emits only a star graph per
    cluster, so the number of edges is linear in cluster size even for dense clusters.
    """
    n_points = fingerprints.count()
    n_shards = max(
        n_points // shard_size + 1,
        partition_count_for_rows(fingerprints.sparkSession, n_points, _MIN_SHARD_SIZE),
    )
    depth = (n_shards - 1).bit_length()
    sample = sample_by_hash(
        fingerprints,
        "fingerprint",
        n_points,
        min(SAMPLE_PER_SHARD << depth, MAX_SAMPLE_SIZE),
    )
    top_levels = _fit_levels(np.sort(sample.toArrow()["fingerprint"].to_numpy()), depth)
    broadcast_levels = fingerprints.sparkSession.sparkContext.broadcast(top_levels)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            visiting = np.zeros(len(points), bool)
            nodes = np.zeros(len(points), np.int32)
            for vantages, radii in broadcast_levels.value:
                inner, outer, visiting_outer = _partition_points(
                    points, visiting, vantages[nodes], radii[nodes], max_distance
                )
                points = np.concatenate([points[inner], points[outer]])
                visiting = np.concatenate([visiting[inner], visiting_outer[outer]])
                nodes = np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
            yield pa.record_batch(
                {"shard": nodes, "fingerprint": points, "visiting": visiting}
            )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        points = shard["fingerprint"].to_numpy()
        parents = np.arange(len(points))
        for left, right in find_close_pairs(
            points, shard["visiting"].to_numpy(), max_distance
        ):
            _union_components(parents, left, right)
        roots = points[_find_roots(parents, np.arange(len(points)))]
        return pa.table({"left": roots, "right": points}).filter(roots != points)

    sharded = map_in_arrow(
        fingerprints, assign_shards, "shard int, fingerprint bigint, visiting boolean"
    )
    return sharded.groupBy("shard").applyInArrow(
        build_shard_edges, "left bigint, right bigint"
    )


def find_close_pairs(
    points: np.ndarray, visiting: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of all close pairs of distinct points, leaf by leaf, except pairs of two query-only points."""
    stack = [(np.arange(len(points)), visiting)]
    while stack:
        indices, visiting = stack.pop()
        members = indices[~visiting]
        if len(members) > LEAF_SIZE:
            vantage, radius = _choose_split(points[members])
            inner, outer, visiting_outer = _partition_points(
                points[indices], visiting, vantage, radius, max_distance
            )
            stack += [
                (indices[inner], visiting[inner]),
                (indices[outer], visiting_outer[outer]),
            ]
            continue
        for start in range(0, len(indices), _QUERIES_PER_BATCH):
            queries = indices[start : start + _QUERIES_PER_BATCH]
            rows, columns = np.nonzero(
                _hamming_distance(points[queries, None], points[members])
                <= max_distance
            )
            is_distinct = queries[rows] != members[columns]
            yield queries[rows[is_distinct]], members[columns[is_distinct]]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def _partition_points(
    points: np.ndarray,
    visiting: np.ndarray,
    vantage: np.ndarray,
    radius: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the points that enter the inner branch, enter the outer, and would be query-only in the outer."""
    margin = _hamming_distance(points, vantage) - radius
    return (
        margin <= max_distance * visiting,
        margin > -max_distance,
        visiting | (margin <= 0),
    )


def _choose_split(points: np.ndarray) -> tuple[np.int64, np.int64]:
    """Pick the candidate vantage point with the highest distance variance, and the radius that splits most evenly."""
    if not len(points):
        return np.int64(0), np.int64(32)
    candidates = points[:: len(points) // _N_VANTAGE_CANDIDATES + 1]
    sample = points[:: len(points) // _N_TRIAL_POINTS + 1]
    vantage = candidates[
        _hamming_distance(candidates[:, None], sample).var(axis=1).argmax()
    ]
    n_within = np.bincount(_hamming_distance(points, vantage)).cumsum()
    return vantage, np.abs(2 * n_within - len(points)).argmin()


def _fit_levels(sample: np.ndarray, depth: int) -> list[np.ndarray]:
    """Return the vantage points and radii of each level's nodes. Node i has children 2i and 2i + 1."""
    levels, nodes = [], [sample]
    for _ in range(depth):
        splits = [_choose_split(points) for points in nodes]
        levels.append(np.array(splits).T)
        inner_masks = [
            _hamming_distance(points, vantage) <= radius
            for points, (vantage, radius) in zip(nodes, splits)
        ]
        nodes = [
            points[mask]
            for points, inner in zip(nodes, inner_masks)
            for mask in (inner, ~inner)
        ]
    return levels


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        roots = ancestors
    parents[nodes] = roots
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
