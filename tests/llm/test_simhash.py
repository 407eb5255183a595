import numpy as np
import pytest
import xxhash

from foldwise.llm import components, simhash
from foldwise.llm.components import connected_components
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, column, get_physical_plan, setting


def reference_fingerprint(text, n=3):
    words = split_on_whitespace(text)
    shingles = [
        b" ".join(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_radius(fingerprints, radius):
    fingerprints = sorted(set(fingerprints))
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_near_duplicates(rows, radius=2):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = [fp for _, fp in doc_fingerprints]
    clusters = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in clusters[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


@pytest.mark.parametrize("n", [1, 3, 5])
def test_fingerprints_match_majority_vote_reference(n):
    texts = [text or "" for _, text, *_ in EDGE_CASE_ROWS] + ["tie of two shingles"]
    actual = simhash.compute_fingerprints([text.encode() for text in texts], n).view(
        np.uint64
    )
    assert actual.tolist() == [reference_fingerprint(text, n) for text in texts]


@pytest.mark.parametrize(
    "radius, cell_rows, tile_rows", [(2, 256, 9), (3, 0.02, 3), (0, 1, 9)]
)
def test_tiling_preserves_connected_components(
    table, monkeypatch, radius, cell_rows, tile_rows
):
    monkeypatch.setattr(simhash, "MIN_CELL_ROWS", cell_rows)
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(radius)
    fingerprints = np.append(rng.integers(-(2**63), 2**63, 40), [0, -1])
    for _ in range(4):
        flip_masks = np.bitwise_xor.reduce(
            1 << rng.integers(0, 80, (3, len(fingerprints)))
        )
        fingerprints = np.union1d(fingerprints, fingerprints ^ flip_masks)
    fingerprints = fingerprints.tolist()
    edges = simhash.build_fingerprint_edges(
        table(zip(fingerprints), "fingerprint long"), radius
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


@pytest.mark.parametrize("task_links", [5, 10**6])
def test_connects_path_and_star_graphs_regardless_of_task_edge_limit(
    table, monkeypatch, task_links
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", task_links)
    edges = [
        *((n, n + 1) for n in range(150)),
        *((500, n) for n in range(400, 480)),
        (-1, -2),
    ]
    roots = connected_components(table(edges, "a long, b long")).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(node for node, _ in roots) == sorted(nodes)
    actual = {
        frozenset(node for node, node_root in roots if node_root == root)
        for _, root in roots
    }
    assert actual == set(reference_connected_components(nodes, edges).values())


def test_clusters_extend_transitively_beyond_radius(table):
    words = generate_text(0, 900).split()
    rows = [(100 - n, " ".join(words[2 * n :][:600]), None, None) for n in range(60)]
    expected = list(reference_near_duplicates(rows))
    fingerprints = {doc_id: int(fp_hex, 16) for doc_id, fp_hex, _ in expected}
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, _, root in expected
    )
    assert_rows_equal(
        simhash.cluster_near_duplicates(table(rows, DOCUMENT_SCHEMA)), expected
    )


def test_edge_case_rows_are_deduplicated_to_one_per_cluster(odd_documents):
    expected = list(reference_near_duplicates(EDGE_CASE_ROWS))
    assert_rows_equal(simhash.cluster_near_duplicates(odd_documents), expected)
    deduped_df = simhash.drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    actual = [
        (f"{reference_fingerprint(row.text):016x}", row.doc_id)
        for row in deduped_df.collect()
    ]
    assert_rows_equal(actual, {row[1:] for row in expected})


def test_deduplicates_skewed_input_and_shuffles_text_once(spark, table):
    df = table(
        [(n, generate_text(n % 3 and n, 40), None, None) for n in range(900)],
        DOCUMENT_SCHEMA,
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = simhash.drop_near_duplicates(df)
        assert get_physical_plan(deduped_df).count("Exchange") == 2
        assert sorted(column(deduped_df, "doc_id")) == [
            n for n in range(900) if n % 3 or not n
        ]


def test_empty_table_has_no_clusters(no_documents):
    assert simhash.cluster_near_duplicates(no_documents).count() == 0
    assert simhash.drop_near_duplicates(no_documents).count() == 0
