import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorpulse.llm import pigeonhole, queries
from doorpulse.llm.components import connected_components
from doorpulse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.comparing import index_by_key, collect_rows
from tests.llm import made_up
from tests.made_up import table


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels.tolist()


def make_edge_case_fingerprints():
    """Generate a dense cluster, a long chain, close pairs, and many fingerprints that share half their bits."""
    rng = random.Random(0)

    def flip_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre, fingerprints = rng.getrandbits(64), [rng.getrandbits(64)]
    for _ in range(80):
        fingerprints.append(flip_bits(fingerprints[-1], 3))
    fingerprints += [flip_bits(centre, rng.randint(1, 5)) for _ in range(300)] + [
        rng.getrandbits(32) for _ in range(200)
    ]
    fingerprints += [
        flip_bits(value, rng.randint(1, 6)) for value in fingerprints[-200:]
    ] + [0, 1 << 63, (1 << 64) - 1]
    return rng.sample(sorted(set(fingerprints)), len(set(fingerprints)))


def make_fingerprint_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return table(
        spark,
        [{"fingerprint": value, "node": i} for i, value in enumerate(signed)],
        "fingerprint long, node long",
    )


def test_fingerprints_match_reference(spark):
    long_text = made_up.generate_prose(random.Random(0), 70_000)
    texts = [
        None,
        " \t",
        "One",
        "one\x0bTWO",
        "É é\u00a0x y z",
        "a b c d",
        "a a a a a b",
        long_text,
    ]
    actual_df = made_up.documents(spark, texts).select(
        "doc_id", fingerprint(F.col("text")).alias("value")
    )
    assert {
        row["doc_id"]: row["value"] % (1 << 64) for row in collect_rows(actual_df)
    } == dict(enumerate(map(plain_fingerprint, texts)))


def test_threshold_allocation_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        levels for levels in product(range(5), repeat=3) if sum(levels) == 4
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda levels: costs[range(3), levels, row].sum()
        )


def test_correlated_bits_are_grouped_into_skipped_partition(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * rng.getrandbits(1)
        for _ in range(5000)
    ]
    plan = pigeonhole.plan_probes(make_fingerprint_df(spark, fingerprints), 3)
    thresholds = plan.thresholds(np.array(fingerprints, np.uint64).view(np.int64))
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    assert (thresholds[0] == -1).all() and ((thresholds + 1).sum(axis=0) == 4).all()


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.partition_count(count, 3) for count in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


@pytest.mark.parametrize(
    "max_distance, partitions, block_rows",
    [(3, 4, 16384), (3, 2, 160), (5, 4, 400), (0, 2, 16384)],
)
def test_components_match_brute_force(
    spark, limit, monkeypatch, max_distance, partitions, block_rows
):
    limit(block_rows=block_rows)
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    fingerprints = make_edge_case_fingerprints()
    components = index_by_key(
        connected_components(
            pigeonhole.find_hamming_edges(
                make_fingerprint_df(spark, fingerprints), max_distance
            )
        ),
        "node",
    )
    actual = [
        components[node]["component"] if node in components else node
        for node in range(len(fingerprints))
    ]
    assert actual == reference_connected_components(fingerprints, max_distance)


def test_components_of_chain_and_star_graphs_without_broadcast(spark, limit):
    limit(broadcast_bytes=480)
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
        (chain[0], chain[1]),
    ]
    actual_df = connected_components(
        table(
            spark, [{"node": a, "other": b} for a, b in edges], "node long, other long"
        )
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(1001, 1300), 5000], 1000
    )
    assert {
        node: row["component"] for node, row in index_by_key(actual_df, "node").items()
    } == expected


def test_handles_nulls_duplicates_and_empty_input(spark):
    first, second = (
        made_up.generate_prose(random.Random(seed), 3000) for seed in (1, 2)
    )
    texts = [None, "", first, first, f"{first} More.", first, second]
    ids = [4, 3, 5, 5, 6, None, -1]
    docs = made_up.documents(spark, texts, ids)
    groups = [
        (row["doc_id"], row["component_id"])
        for row in collect_rows(group_near_duplicates(docs))
    ]
    assert sorted(groups, key=str) == [
        (-1, -1),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (6, 5),
        (None, None),
    ]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and index_by_key(
        deduplicated_df, "doc_id"
    ).keys() == {-1, 3, 5, None}
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, tables):
    docs = made_up.run_sql(tables, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    fingerprints = [plain_fingerprint(doc["text"]) for doc in docs]
    expected = [
        {
            "doc_id": doc["doc_id"],
            "fingerprint": f"{value:016x}",
            "component_id": docs[root_index]["doc_id"],
        }
        for doc, value, root_index in zip(
            docs, fingerprints, reference_connected_components(fingerprints, 3)
        )
    ]
    assert index_by_key(
        queries.near_duplicate_groups(spark, tables), "doc_id"
    ) == index_by_key(expected, "doc_id")
