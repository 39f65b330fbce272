import random
import re
import string

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from rayfold.llm import near_dedup, queries, vantage_points
from rayfold.llm.components import connected_components
from rayfold.runtime import create_local_df
from tests.llm.corpora import (
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
    records,
    read_table_rows,
    table,
    with_conflicting_columns,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text, shingle_size=3):
    words = re.findall("[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_close_pairs(fingerprints, max_distance=2):
    unsigned = np.array(
        [fingerprint % 2**64 for fingerprint in fingerprints], np.uint64
    )
    is_close = np.triu(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, 1
    )
    return [
        (fingerprints[left], fingerprints[right])
        for left, right in zip(*np.nonzero(is_close))
    ]


def reference_near_dedup(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    distinct_fingerprints = list({fingerprint for _, fingerprint in doc_fingerprints})
    components = reference_connected_components(
        distinct_fingerprints, reference_close_pairs(distinct_fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_fingerprint_chains(seed, n_chains, chain_length):
    """Generate fingerprints from random chains that flip one to three bits per step."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(n_chains):
        fingerprint = rng.getrandbits(64)
        for _ in range(chain_length):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                fingerprint ^= 1 << bit
            fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints)


@given(st.text("aBÄ \n\x0b\x1c", max_size=40), st.integers(1, 4), st.integers(1, 9))
def test_simhash_is_independent_of_chunk_size(text, shingle_size, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_dedup, "STRETCH_BYTES", chunk_bytes)
        assert near_dedup.simhash(
            text.encode(), shingle_size
        ) % 2**64 == reference_simhash(text, shingle_size)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_vp_tree_finds_all_pairs_within_max_distance(monkeypatch, max_distance):
    monkeypatch.setattr(vantage_points, "LEAF_SIZE", 4)
    fingerprints = np.array(make_fingerprint_chains(max_distance, 60, 20))
    leaf_pairs = vantage_points.find_close_pairs(
        fingerprints, np.zeros(len(fingerprints), bool), max_distance
    )
    actual = {
        tuple(sorted(pair))
        for left, right in leaf_pairs
        for pair in zip(fingerprints[left], fingerprints[right])
    }
    assert actual == set(reference_close_pairs(fingerprints.tolist(), max_distance))


def test_sharding_preserves_components_with_fewer_edges(spark, cluster_like):
    dense_cluster = [
        (1 << high_bit) | (1 << low_bit)
        for high_bit in range(40)
        for low_bit in range(high_bit)
    ]
    fingerprints = make_fingerprint_chains(0, 60, 20) + dense_cluster
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = vantage_points.link_close_fingerprints(
        fingerprints_df, 2, shard_size=100
    ).collect()
    close_pairs = reference_close_pairs(fingerprints)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)
    assert len(edges) < len(close_pairs) / 3


def test_connected_components_of_path_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(25)]
        + [(5000, leaf) for leaf in range(100, 600)]
        + [(-1, -1)]
    )
    assignments = connected_components(
        create_local_df(spark, edges, "left bigint, right bigint")
    ).collect()
    components = {
        frozenset(node for node, label in assignments if label == component_id)
        for component_id in {label for _, label in assignments}
    }
    assert components == set(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).values()
    )
    assert len(assignments) == 528


def test_query_matches_reference(spark, study_dir):
    rows = read_table_rows(study_dir, "documents")
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_near_dedup(rows)
    ]
    assert records(queries.near_duplicates(spark, study_dir)) == sort_null_safe(
        expected
    )


def test_edge_cases_match_reference_and_dedup_keeps_one_row_per_component(
    spark, any_size
):
    base_text = generate_text(1, 3000)
    rows = [
        (9, base_text),
        (4, f"{base_text} tail"),
        (None, base_text.upper()),
        (7, f"head {base_text}"),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    actual = records(
        near_dedup.find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert sort_null_safe(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_null_safe(reference_near_dedup(rows))

    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert records(deduped_df, "doc_id") == sort_null_safe(
        row[:1] for row in set(actual) if row[0] == row[2]
    )


def test_empty_input(spark):
    assert near_dedup.drop_near_duplicates(table(spark, "documents", [])).isEmpty()
