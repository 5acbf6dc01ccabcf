import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from faremill.llm.components import connected_components
from faremill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_components,
)
from faremill.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    lower,
    generate_text,
    split_words,
)

NEAR_DUPLICATE_ROWS = [
    (100 * seed + variant, mutate_text(generate_text(seed, 300), variant, variant % 4))
    for seed in range(6)
    for variant in range(12)
]


def reference_simhash(text):
    words = split_words(lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_brute_force(spark):
    rows = NEAR_DUPLICATE_ROWS + EDGE_CASE_ROWS
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    distinct_fingerprints = {bits for _, bits in fingerprints}
    components = reference_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 3)
    )
    expected = Counter(
        (
            doc_id,
            f"{bits:016x}",
            min(
                (i for i, b in fingerprints if b in components[bits] and i is not None),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    )
    assert any(len(component) > 2 for component in components.values())
    assert (
        Counter(
            map(tuple, simhash_components(make_documents_df(spark, rows)).collect())
        )
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(1, 2048), (3, 2048), (3, 7), (4, 50)]
)
def test_near_duplicate_edges_preserve_connectivity_in_dense_clusters(
    spark, distance, tile_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    sparse = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 2))
        for centre in centres
        for _ in range(5)
    ]
    dense = [
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(20, 50), 5))
        for _ in range(300)
    ]
    fingerprints = {bits - 2**63 for bits in centres + sparse + dense}
    edges = find_near_duplicate_edges(
        spark.createDataFrame([(bits,) for bits in fingerprints], "bits long"),
        distance,
        tile_rows,
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_long_chains_and_hubs_are_connected(spark):
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(-199, 200), -200) | dict.fromkeys(
        [*range(1001, 1300), 2**63 - 1], 1000
    )


def test_salted_hubs_are_connected_and_plan_size_estimate_stays_bounded(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_STRIDE", 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 16)
    edges = [(200, leaf) for leaf in range(400)] + [(399, 400), (400, 401)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 402)]
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 200)),
            (2, generate_text(1, 200).upper()),
            (3, generate_text(3, 200)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [1, 3, 9001, 9004, 9005, 9006, 9007, 9008, 9009, None, -5, 2**63 - 1]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
