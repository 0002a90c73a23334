import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    frame,
    generate_text,
    split_words,
)
from tests.support import FAIL_ON_BROADCAST_CONF, create_isolated_session
from wagemart.llm.components import connected_components
from wagemart.llm.simhash import group_fingerprints, find_near_duplicate_groups


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    doubled_counts = [
        2 * np.count_nonzero(hashes >> np.uint64(bit) & np.uint64(1))
        for bit in range(64)
    ]
    return signed(
        sum(1 << bit for bit in range(64) if doubled_counts[bit] > len(hashes))
    )


def reference_components(fingerprints, radius):
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate in fingerprints.keys() - component_ids.keys():
                if (
                    (fingerprints[node] ^ fingerprints[candidate]) % 2**64
                ).bit_count() <= radius:
                    component_ids[candidate] = root
                    queue.append(candidate)
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(1, 900)
    rows = [(i, f"{original} {generate_text(i, i % 9)}") for i in range(30)]
    rows += [(40, "One Two"), (41, "one\ttwo"), (42, "É"), (43, "é"), *EDGE_CASE_ROWS]
    expected = reference_components(
        {
            doc_id: reference_fingerprint(text)
            for doc_id, text in expected_texts_by_id(rows).items()
        },
        2,
    )
    assert sorted(find_near_duplicate_groups(frame(spark, rows)).collect()) == expected


@pytest.mark.parametrize("radius, max_cell", [(2, 1000), (2, 3), (3, 4), (0, 32)])
def test_grouping_matches_brute_force_for_sparse_and_oversized_cells(
    spark, radius, max_cell
):
    rng = random.Random(radius)
    hashes = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(150):
        flipped_bits = rng.sample(rng.choice([range(64), range(8)]), rng.randint(0, 4))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(zip(rng.sample(range(1000), len(hashes)), map(signed, hashes)))

    df = spark.createDataFrame(fingerprints.items(), "doc_id long, fingerprint long")
    result = group_fingerprints(df, radius, max_cell)
    assert sorted(result.collect()) == reference_components(fingerprints, radius)


def test_grouping_does_not_broadcast(spark):
    fingerprints = {1: 0b0, 2: 0b11, 3: 0b1111, 4: 0b1111, 5: -1}
    session = create_isolated_session(spark, FAIL_ON_BROADCAST_CONF)
    df = session.createDataFrame(fingerprints.items(), "doc_id long, fingerprint long")
    assert sorted(group_fingerprints(df, 2, 32).collect()) == reference_components(
        fingerprints, 2
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (300, 300),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert sorted(result.collect()) == expected


def test_empty_table(spark):
    assert find_near_duplicate_groups(frame(spark, [])).collect() == []
