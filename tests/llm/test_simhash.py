import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playmart.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    group_near_duplicates,
)
from playmart.llm.vantage_tree import VantageTree
from playmart.storage.tables import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for index in (merged := groups[a] | groups[b]):
                groups[index] = merged
    return [
        (
            doc_id,
            fingerprint,
            min(rows[index][0] for index in group if rows[index][0] is not None),
        )
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]


def test_groups_match_brute_force_transitive_closure(large):
    base_words = generate_prose(1, 900).split()
    truncated_rows = [
        (step, " ".join(base_words[: 900 - 3 * step])) for step in range(25)
    ]
    rows = [
        *truncated_rows,
        *((100 + seed, generate_prose(seed, 30)) for seed in range(40)),
        *make_edge_case_rows(),
    ]
    expected = compute_reference_groups(rows)
    assert (
        max(
            Counter(
                component_id for _, component_id in {row[1:] for row in expected}
            ).values()
        )
        > 2
    )

    actual = group_near_duplicates(make_documents_df(large, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_hamming_pairs_are_exact_across_shard_boundaries(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(600)]
    # Skew the data by clustering half of the points around one centre.
    neighbours = [
        centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for centre in centres + centres[:1] * 1200
    ]
    points = np.unique(np.array(centres + neighbours, np.uint64))
    pair_mask = np.triu(np.bitwise_count(points[:, None] ^ points) <= distance, 1)
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = create_small_df(spark, zip(signed_points), "fingerprint bigint")
    actual = find_hamming_pairs(fingerprints_df, distance, shard_size=100).collect()
    assert sorted(map(sorted, actual)) == sorted(
        sorted((signed_points[a], signed_points[b]))
        for a, b in zip(*pair_mask.nonzero())
    )


def test_vantage_tree_prunes_search_and_splits_dense_cluster():
    rng = np.random.default_rng(0)
    uniform_points = rng.integers(0, 2**64, 20_000, np.uint64)
    clustered_points = np.unique(
        np.bitwise_or.reduce(
            np.uint64(1) << rng.integers(0, 64, (10_000, 6), np.uint64), axis=1
        )
    )
    tree = VantageTree.fit(np.concatenate([uniform_points, clustered_points]), 1024)
    assert len(tree.reach(uniform_points[:100], 2)[0]) < 100 * tree.leaves / 10
    assert np.bincount(tree.homes(clustered_points)).max() < len(clustered_points) / 10


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(large):
    text = generate_prose(1, 50)
    rows = [
        (7, text),
        (3, text.upper().replace("É", "é")),
        (3, text),
        (None, text),
        (4, None),
        (5, ""),
        (4, None),
    ]
    documents_df = make_documents_df(
        large, [*rows, (None, generate_prose(2, 50)), (None, generate_prose(3, 50))]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == [
        (3,),
        (4,),
        (None,),
        (None,),
    ]
