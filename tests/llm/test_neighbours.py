import math

import numpy as np
import pytest

from rayfold.llm import neighbours, queries
from rayfold.llm.multi_index import Codebooks
from tests.llm.corpora import (
    sort_null_safe,
    records,
    read_table_rows,
    table,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 5,
    [1.0, None, 1.0, 1.0, 1.0],
    [math.nan] * 5,
    [math.inf] * 5,
    [9.0, 9.0],
]


def reference_nearest_neighbours(rows, query_ids, k):
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    for query_id, query in zip(ids, vectors):
        if query_id in query_ids:
            scores = sum(
                column * value for column, value in zip(vectors.T, query)
            ).tolist()
            top_k = sorted(
                (-score, vec_id)
                for score, vec_id in zip(scores, ids)
                if vec_id != query_id
            )[:k]
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
            )


def make_random_vectors(n_rows, dimension):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_rows, dimension)) * rng.lognormal(0, 0.3, (n_rows, 1))
    return list(enumerate(vectors.astype(np.float32).tolist()))


def recall(results, ground_truth):
    return len(
        {(row[0], *row[2:]) for row in results}
        & {(row[0], *row[2:]) for row in ground_truth}
    ) / len(ground_truth)


def test_traverse_visits_all_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = -np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_exhaustive_search_is_exact_with_ties_invalid_rows_and_skewed_cell(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ENTRIES", 32)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    valid_rows = make_random_vectors(200, 5)
    valid_rows += [(vec_id, valid_rows[0][1]) for vec_id in range(200, 300)]
    edge_case_rows = [
        *zip(range(1000, 2000, 10), INVALID_VECTORS),
        (None, valid_rows[1][1]),
        valid_rows[10],
    ]
    embeddings = with_conflicting_columns(
        table(spark, "embeddings", valid_rows + edge_case_rows)
    )
    index = neighbours.build_index(embeddings, sample_size=100)
    assert (
        index.n_entries == 300
        and index.entries.groupBy("block").count().agg({"count": "max"}).first()[0] < 64
    )

    results = neighbours.search(
        index, embeddings.filter("nvl(vec_id, 0) % 10 = 0"), 7, index.n_entries
    )
    assert records(results) == sort_null_safe(
        reference_nearest_neighbours(valid_rows, range(0, 300, 10), 7)
    )


def test_calibrated_search_scans_smaller_fraction_of_larger_index(spark):
    scan_fractions = []
    for n_rows in (4000, 40_000):
        rows = make_random_vectors(n_rows, 8)
        embeddings = table(spark, "embeddings", rows)
        index = neighbours.build_index(embeddings)
        n_candidates = neighbours.estimate_candidate_count(
            index, embeddings.filter("vec_id >= 20"), 10
        )
        results = neighbours.search(
            index, embeddings.filter("vec_id < 20"), 10, n_candidates
        ).collect()
        assert (
            recall(results, list(reference_nearest_neighbours(rows, range(20), 10)))
            >= 0.9
        )
        scan_fractions.append(n_candidates / n_rows)
    assert scan_fractions[1] < min(scan_fractions[0], 1 / 8)


@pytest.mark.parametrize(
    "rows", [[], [(0, [2.0])], [(0, [2.0]), (1, [-1.0]), (2, [3.0])]]
)
def test_fewer_rows_than_neighbours(spark, rows):
    embeddings = table(spark, "embeddings", rows)
    index = neighbours.build_index(embeddings)
    results = neighbours.search(
        index,
        embeddings,
        20,
        neighbours.estimate_candidate_count(index, embeddings, 20),
    )
    assert records(results) == sort_null_safe(
        reference_nearest_neighbours(rows, range(3), 20)
    )


def test_query_recall(spark, study_dir):
    ground_truth = list(
        reference_nearest_neighbours(
            read_table_rows(study_dir, "embeddings"), range(0, 500, 20), 20
        )
    )
    results = queries.nearest_embeddings(spark, study_dir).collect()
    assert len(results) == len(ground_truth) and recall(results, ground_truth) >= 0.9
