import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from courtline.llm import jobs
from courtline.llm.bk_tree import BkTree
from courtline.llm.components import EDGE_SCHEMA, connected_components
from courtline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.checks import settings
from tests.llm.corpus import (
    make_df,
    to_sorted_tuples,
    edge_case_rows,
    random_text,
    stored,
)


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(values, radius):
    groups = []
    for value in set(values):
        matching_groups = [
            g
            for g in groups
            if any(((value ^ v) % 2**64).bit_count() <= radius for v in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    return groups


def brute_force(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    for group in group_by_hamming_distance([value for _, value in fingerprints], 2):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, component_id) for doc_id, value in members)


def random_walks(num_walks, num_steps):
    rng, values = random.Random(0), set()
    for _ in range(num_walks):
        value = rng.getrandbits(64)
        for _ in range(num_steps):
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 2, 2, 3])):
                value ^= 1 << bit
            values.add(value)
    return np.array(sorted(values), np.uint64)


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark):
    result = near_duplicate_groups(make_df(spark, edge_case_rows())).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(edge_case_rows()))


def test_simhash_near_dedup_matches_brute_force(spark, twenty_teams):
    rows = brute_force(stored(twenty_teams, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", component_id) for doc_id, value, component_id in rows
    ]
    result_df = jobs.simhash_near_dedup(spark, twenty_teams)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    expected = [(3, text), (3, other_text), (None, random_text(3, 50)), (7, None)]
    duplicates = [(3, text), (4, f"{text} more"), (None, text), (8, "")]
    duplicates += [(n, other_text.replace("a", "A")) for n in range(10, 500)]
    result_df = drop_near_duplicates(make_df(spark, duplicates + expected))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.append(random_walks(10, 30), np.array([0, 2**64 - 1], np.uint64))
    tree = BkTree.from_bytes(BkTree.build(values).to_bytes())
    pairs = [(a, b) for a in values.tolist() for b in values.tolist()]
    actual = zip(*(side.tolist() for side in tree.within(values, radius)))
    assert sorted(actual) == sorted(
        (a, b) for a, b in pairs if (a ^ b).bit_count() <= radius
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_links_chains_and_skewed_band_across_small_trees(spark, max_broadcast_bytes):
    skewed_band = np.random.default_rng(0).integers(0, 2**18, 300, np.uint64)
    values = np.union1d(random_walks(8, 50), skewed_band).view(np.int64).tolist()
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    edges_df = link_fingerprints(fingerprints_df, 2, 32, max_broadcast_bytes)
    expected = [
        (v, min(group))
        for group in group_by_hamming_distance(values, 2)
        for v in group - {min(group)}
    ]
    assert to_sorted_tuples(
        connected_components(edges_df).collect()
    ) == to_sorted_tuples(expected)


def test_long_path_across_partitions_forms_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = make_df(
        spark, [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGE_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        roots = connected_components(edges_df).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 300)]


def test_drop_near_duplicates_shuffles_text_once(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        drop_near_duplicates(make_df(spark, edge_case_rows()[:9])).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*(row|first)#", capsys.readouterr().out))
        == 1
    )
