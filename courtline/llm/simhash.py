"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-trees.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bands, so
distinct fingerprints are sharded by band and looked up only in their own shards' BK-trees. The
trees are broadcast if their total size is within a threshold, and joined by shard otherwise.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from courtline.llm.arrays import SPAN_BATCH_SIZE, slice_spans, offsets, concat_ranges
from courtline.llm.bk_tree import BkTree
from courtline.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from courtline.llm.tasks import column, with_computed_columns
from courtline.llm.texts import Words, as_bytes
from courtline.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
TREE_NODES = 4096
NODE_BYTES = 16
MAX_BROADCAST_BYTES = 16 * 2**20


def with_simhash(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with its SimHash ``fingerprint``.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A shingle is ``shingle``
    consecutive words, ASCII-lowercased and joined by spaces; duplicates count each time. A shorter
    text forms a single shingle, and a text that is null or has no words has fingerprint zero.
    """
    compute = partial(_compute_fingerprints, shingle=shingle)
    return with_computed_columns(
        docs, [col("text")], compute, "fingerprint long", drop=["text"]
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum ``doc_id`` reachable through fingerprints at most ``radius``
    bits apart, and is null only if every id in the component is null. Duplicate rows are preserved,
    and texts with no words share a group.
    """
    fingerprints = materialize(with_simhash(docs.select("doc_id", "text"), shingle))
    members = _find_components(fingerprints, col("doc_id"), radius)
    component_ids = members.groupBy("root").agg(F.min("least").alias("component_id"))
    # Materializing a join input discards its partitioning, so Spark can split skewed join keys.
    labels = materialize(
        members.join(materialize(component_ids), "root").drop("root", "least")
    )
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each group of near duplicates.

    Duplicate rows are reduced to one. Different texts with the same id are distinguished by hash.
    """
    # Plain non-null key columns let the join and the deduplication share one shuffle.
    keys = ["unnamed", "id", "text_hash"]
    key_exprs = isnull("doc_id"), coalesce("doc_id", lit(0)), xxhash64("text")
    key_columns = [expr.alias(name) for name, expr in zip(keys, key_exprs)]
    fingerprints = materialize(with_simhash(docs.select(*key_columns, "text"), shingle))
    members = _find_components(fingerprints, struct(*keys), radius)
    canonical_keys = (
        members.groupBy("root").agg(F.min("least").alias("least")).select("least.*")
    )
    keyed_docs = docs.select(
        *key_columns, struct(*map(column, docs.columns)).alias("row")
    )
    return (
        keyed_docs.dropDuplicates(keys)
        .join(canonical_keys, keys, "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges that connect every pair of ``fingerprints`` within ``radius`` bits.

    The input must be deduplicated. A shard with more than ``tree_nodes`` fingerprints, for example
    due to a hot band value, is split into multiple trees. Tasks emit a spanning star for each
    component they find instead of every matching pair.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius is from 0 to 63 bits")
    num_nodes = fingerprints.count() * (radius + 1)
    trees = materialize(
        _build_shard_trees(
            fingerprints, radius, ceil(2 * num_nodes / tree_nodes), tree_nodes
        )
    )
    probes = trees.select(
        "shard", col("part").alias("probing"), col("tree").alias("probes")
    )
    lookups = probes.withColumn("part", explode(sequence(lit(0), "probing")))
    if num_nodes * NODE_BYTES <= max_broadcast_bytes:
        trees = broadcast(trees)
    paired = lookups.join(trees, ["shard", "part"]).select("tree", "probes")
    return paired.mapInArrow(
        lambda batches: contract_edges(_search_bk_trees(batches, radius)), EDGE_SCHEMA
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    words = Words.of([text.lower() for text in as_bytes(texts)])
    lengths = np.minimum(words.counts, shingle)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingles = slice_spans(
        *words.spans(
            concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros((len(counts), 64), np.int64)
    for text_bit_counts, (start, stop) in zip(
        bit_counts, pairwise(offsets(counts).tolist())
    ):
        for offset in range(start, stop, SPAN_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[offset : min(offset + SPAN_BATCH_SIZE, stop)].view(np.uint8)
            )
            text_bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return [np.packbits(2 * bit_counts > counts[:, None]).view(np.int64)]


def _find_components(
    fingerprints: DataFrame, sort_key: Column, radius: int
) -> DataFrame:
    """Return the minimum ``sort_key`` (``least``) and component ``root`` per ``fingerprint``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    roots = connected_components(link_fingerprints(distinct, radius))
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shards: int, tree_nodes: int
) -> DataFrame:
    bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    masks = np.array(
        [2**high - 2**low for low, high in pairwise(bounds)], np.uint64
    ).view(np.int64)
    bands = (xxhash64(lit(m), col("fingerprint").bitwiseAND(m)) for m in masks.tolist())
    shard_ids = array_distinct(
        array(*(pmod(band, lit(max(shards, 1))) for band in bands))
    )
    sharded = fingerprints.select("fingerprint", explode(shard_ids).alias("shard"))
    tree_counts = sharded.groupBy("shard").agg(
        F.ceil(count("*") / tree_nodes).alias("parts")
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).alias("part")
    members = (
        sharded.join(materialize(tree_counts.filter(col("parts") > 1)), "shard", "left")
        .groupBy("shard", salt)
        .agg(collect_list("fingerprint").alias("members"))
    )
    return with_computed_columns(
        members, [col("members")], _build_bk_trees, "tree binary", drop=["members"]
    )


def _build_bk_trees(members: pa.ListArray) -> list[list[bytes]]:
    return [
        [
            BkTree.build(group.values.to_numpy().view(np.uint64)).to_bytes()
            for group in members
        ]
    ]


def _search_bk_trees(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[tuple]:
    for batch in batches:
        for tree, probes in zip(batch["tree"], batch["probes"]):
            values = BkTree.from_bytes(probes.as_py()).values
            yield BkTree.from_bytes(tree.as_py()).within(values, radius)
