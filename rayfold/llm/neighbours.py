"""Approximate maximum inner product search using an inverted multi-index stored as a Spark table.

Entries are ordered by cell and partitioned into blocks, so a large cell spans several blocks. Each query probes
cells nearest first until they contain enough candidates, and is routed only to the blocks holding those cells.
Within each block, candidates are reranked by exact inner product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    nvl,
    pmod,
    row_number,
    xxhash64,
)

from rayfold.kernels.arrays import rebatch, to_matrix
from rayfold.llm.frames import join_skewed_lookup, sample_by_hash, materialize
from rayfold.llm.multi_index import Codebooks
from rayfold.llm.text_arrays import lengths_to_offsets
from rayfold.runtime import (
    map_in_arrow,
    default_partition_count,
    partition_count_for_rows,
)

# Target cell size, used to size the codebooks. The centroid limit caps the directory at about a million cells.
ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024

# Approximate upper bounds on the number of entries and queries that a task reranks at once.
BLOCK_ENTRIES = 8192
BLOCK_QUERIES = 1024

_MIN_ENTRIES_PER_BLOCK = 512
_QUERIES_PER_TASK = 64
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class Directory:
    """Index metadata broadcast to every task: the codebooks and each cell's entry offset, followed by the total."""

    codebooks: Codebooks
    entries_before: np.ndarray
    block_entries: int

    def nearest_cells(self, query: np.ndarray, n_candidates: int) -> np.ndarray:
        """Return non-empty cells in probe order, stopping once they contain at least `n_candidates` entries."""
        cells, get_offset = [], self.entries_before.item
        for cell in self.codebooks.traverse(query):
            if size := get_offset(cell + 1) - get_offset(cell):
                cells.append(cell)
                n_candidates -= size
                if n_candidates <= 0:
                    break
        return np.array(cells, np.int32)

    def blocks_of(self, cells: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return the blocks spanned by the given non-empty cells, and the list of those cells in each block."""
        cells = np.sort(cells)
        first_blocks = self.entries_before[cells] // self.block_entries
        n_blocks = (
            (self.entries_before[cells + 1] - 1) // self.block_entries
            - first_blocks
            + 1
        )
        blocks = np.repeat(
            first_blocks - lengths_to_offsets(n_blocks)[:-1], n_blocks
        ) + np.arange(n_blocks.sum())
        unique_blocks, n_cells = np.unique(blocks, return_counts=True)
        return unique_blocks, pa.ListArray.from_arrays(
            lengths_to_offsets(n_cells), np.repeat(cells, n_blocks)
        )


@dataclass(frozen=True)
class MultiIndex:
    """An index of equal-length vectors: its `entries` (`vec_id`, `embedding`, `cell`, `block`) and its directory."""

    entries: DataFrame
    dimension: int
    directory: Directory

    @property
    def n_entries(self) -> int:
        return int(self.directory.entries_before[-1])


def build_index(embeddings: DataFrame, sample_size: int = 32_768) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on a hash-based sample of about `sample_size` rows.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, has a null or non-finite component,
    or does not have the most common length. Rows are deduplicated on id and vector. Empty input produces an index
    that returns no matches. Other columns are ignored regardless of their names.
    """
    vectors = materialize(_filter_valid_embeddings(embeddings), "vectors")
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    dimension, n_entries = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (0, 0)
    vectors = vectors.filter(F.size("embedding") == dimension).withColumn(
        "draw", xxhash64("vec_id", "embedding")
    )
    sample = (
        sample_by_hash(vectors, "draw", n_entries, sample_size)
        .toArrow()
        .sort_by("draw")
    )
    n_centroids = min(math.isqrt(n_entries // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks.fit(
        _to_embedding_matrix(sample) if sample else np.zeros((1, dimension)),
        n_centroids,
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "cell", pa.array(codebooks.cells_of(_to_embedding_matrix(batch)))
            )

    entry_schema = vectors.withColumn("cell", lit(0).cast("bigint")).schema
    entries = materialize(
        map_in_arrow(vectors, assign_cells, entry_schema), "index-entries"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    entries_per_partition = (
        n_entries
        // partition_count_for_rows(
            embeddings.sparkSession, n_entries, _MIN_ENTRIES_PER_BLOCK
        )
        + 1
    )
    directory = Directory(
        codebooks,
        lengths_to_offsets(cell_sizes),
        min(entries_per_partition, BLOCK_ENTRIES),
    )

    cell_ranges = cell_counts.append_column(
        "before", pa.array(directory.entries_before[cell_counts["cell"].to_numpy()])
    )
    joined = entries.join(
        broadcast(embeddings.sparkSession.createDataFrame(cell_ranges)), "cell"
    )
    block_expr = f"(before + pmod(draw, count)) DIV {directory.block_entries} AS block"
    return MultiIndex(
        joined.selectExpr("vec_id", "embedding", "cell", block_expr),
        dimension,
        directory,
    )


def search(
    index: MultiIndex, queries: DataFrame, k: int, n_candidates: int
) -> DataFrame:
    """Return the top `k` of at least `n_candidates` entries per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Queries use the same columns as the indexed table, and those that would be invalid for indexing return no rows.
    Entries with the query's own id are excluded. The score is the double-precision inner product, summed in component
    order; ties are broken by the smaller id. If there are fewer than `k` other entries, all are returned. Different
    vectors with the same id are separate entries, but share one result list when used as queries.
    """
    return _search(index, _prepare_queries(index, queries), k, n_candidates).drop(
        "cell"
    )


def estimate_candidate_count(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    n_trials: int = 200,
) -> int:
    """Estimate the number of candidates that `search` needs to reach `target_recall`.

    Runs a brute-force search for about `n_trials` queries and locates each true neighbour in its query's probe order.
    """
    queries = _prepare_queries(index, queries)
    sampled_queries = sample_by_hash(queries, "query_id", queries.count(), n_trials)
    ground_truth = (
        _search(index, sampled_queries, k, index.n_entries)
        .groupBy("query_id")
        .agg(collect_list("cell").alias("cells"))
    )
    directory_bc = queries.sparkSession.sparkContext.broadcast(index.directory)

    def count_required_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_sizes = np.diff(directory_bc.value.entries_before)
        required_by_cell = np.zeros_like(cell_sizes)
        for batch in filter(len, batches):
            for query, cells in zip(
                _to_embedding_matrix(batch), batch["cells"].to_pylist()
            ):
                probe_order = directory_bc.value.nearest_cells(query, cell_sizes.sum())
                required_by_cell[probe_order] = (
                    lengths_to_offsets(cell_sizes[probe_order])[:-1] + 1
                )
                yield pa.record_batch({"needed": required_by_cell[cells]})

    required_counts = (
        map_in_arrow(
            ground_truth.join(sampled_queries, "query_id"),
            count_required_candidates,
            "needed bigint",
        )
        .toArrow()["needed"]
        .to_numpy()
    )
    return (
        int(np.quantile(required_counts, target_recall, method="higher"))
        if len(required_counts)
        else index.n_entries
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: nvl(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return (
        embeddings.filter(is_valid)
        .select(col("vec_id").cast("bigint"), "embedding")
        .distinct()
    )


def _prepare_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_embeddings(queries)
        .filter(F.size("embedding") == index.dimension)
        .withColumnRenamed("vec_id", "query_id")
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["embedding"]).astype(np.float64)


def _search(
    index: MultiIndex, queries: DataFrame, k: int, n_candidates: int
) -> DataFrame:
    spark = queries.sparkSession
    directory_bc = spark.sparkContext.broadcast(index.directory)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = directory_bc.value
        for batch in rebatch(filter(len, batches), _QUERIES_PER_TASK):
            probe_orders = (
                directory.nearest_cells(query, max(n_candidates, k + 1))
                for query in _to_embedding_matrix(batch)
            )
            blocks, cells = zip(*map(directory.blocks_of, probe_orders))
            probes = batch.take(
                np.repeat(np.arange(len(batch)), list(map(len, blocks)))
            )
            probes = probes.append_column("block", pa.array(np.concatenate(blocks)))
            yield probes.append_column("cells", pa.concat_arrays(cells))

    def rerank_block(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(probes, entries, k)

    partitioned_queries = queries.repartition(
        partition_count_for_rows(spark, queries.count(), _QUERIES_PER_TASK), "query_id"
    )
    probes = map_in_arrow(
        partitioned_queries,
        generate_probes,
        partitioned_queries.selectExpr(
            "*", "0L AS block", "NULL::array<int> AS cells"
        ).schema,
    )
    probes = materialize(probes, "visits")

    # Salt each block's queries (the `wave` column) to bound group size, and replicate the block once per salt value.
    salt_counts = probes.groupBy("block").agg(
        ceil(count("*") / BLOCK_QUERIES).alias("n_waves")
    )
    probes = join_skewed_lookup(probes, salt_counts, "block").withColumn(
        "wave", pmod(F.hash("query_id"), "n_waves")
    )
    entries = join_skewed_lookup(index.entries, salt_counts, "block").withColumn(
        "wave", expr("explode(sequence(0, n_waves - 1))")
    )
    group_keys = ("block", "wave")
    probes, entries = (
        df.drop("n_waves").repartition(default_partition_count(spark), *group_keys)
        for df in (probes, entries)
    )
    matches = (
        probes.groupBy(*group_keys)
        .cogroup(entries.groupBy(*group_keys))
        .applyInArrow(rerank_block, _MATCH_SCHEMA)
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return matches.select("query_id", rank, "vec_id", "score", "cell").filter(
        col("rank") <= k
    )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` entries within one block, considering only the cells that the query probes."""
    if not probes or not entries:
        return pa.schema(
            {"query_id": "int64", "vec_id": "int64", "score": "double", "cell": "int64"}
        ).empty_table()
    entries = entries.sort_by("cell")
    queries = _to_embedding_matrix(probes)
    vectors = _to_embedding_matrix(entries)
    query_ids = probes["query_id"].to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    probed_cells = pa.table(
        {
            "cell": pc.list_flatten(probes["cells"]),
            "row": pc.list_parent_indices(probes["cells"]),
        }
    )
    queries_by_cell = probed_cells.group_by("cell", use_threads=False).aggregate(
        [("row", "list")]
    )

    scores = np.full((len(queries), len(vectors)), -np.inf)
    for cell, rows in zip(
        queries_by_cell["cell"].to_pylist(), queries_by_cell["row_list"].to_numpy()
    ):
        cell_slice = slice(*np.searchsorted(cells, [cell, cell + 1]))
        scores[rows, cell_slice] = queries[rows] @ vectors[cell_slice].T
    scores[query_ids[:, None] == vec_ids] = -np.inf

    # Matrix multiplication can round identical vectors differently, so rescore the shortlist by summing in order.
    error_bounds = (
        np.abs(queries) @ np.abs(vectors).max(axis=0) * vectors.shape[1] * 2.0**-50
    )
    rows, entry_indices, exact_scores = [], [], []
    for row, approx_scores in enumerate(scores):
        kth_best = (
            np.partition(approx_scores, -k)[-k] if len(approx_scores) > k else -np.inf
        )
        shortlist = np.flatnonzero(
            (approx_scores >= kth_best - error_bounds[row]) & (approx_scores > -np.inf)
        )
        inner_products = np.cumsum(vectors[shortlist] * queries[row], axis=1)[:, -1]
        top_k = np.lexsort([vec_ids[shortlist], -inner_products])[:k]
        rows.append(np.full(len(top_k), row))
        entry_indices.append(shortlist[top_k])
        exact_scores.append(inner_products[top_k])
    rows, entry_indices, exact_scores = map(
        np.concatenate, (rows, entry_indices, exact_scores)
    )
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[entry_indices],
            "score": exact_scores,
            "cell": cells[entry_indices],
        }
    )
