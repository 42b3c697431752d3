"""Suffix-array deduplication: remove every long byte substring that occurs more than once.

The suffix array is sparse (see ``suffix_sampling``) and is built by a distributed merge sort:

1. Sample the corpus to choose splitters that partition the sort order into equal-sized ranges.
2. Each block of documents sorts its suffixes and shuffles them to the ranges as front-coded runs,
   using a multi-level shuffle if there are many ranges (see ``suffix_route``).
3. Each range merges its runs with a loser tree, which yields the sorted suffixes along with the
   longest common prefix (LCP) lengths of adjacent ones. Repeats are detected from the LCP values.
4. The repeated spans are shuffled back to their source blocks and removed.

Bytes are compared directly, never by hash, so the result is exact.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, spark_partition_id

from courtline.llm.arrays import (
    merge_spans,
    offsets,
    compress_ints,
    iter_runs,
    decompress_ints,
)
from courtline.llm.exchange import Entries, Exchange, get_block_id
from courtline.llm.string_merge import Entry, common_prefix_length
from courtline.llm.suffix_route import ReceivedSuffixes, SuffixRoute
from courtline.llm.suffix_sampling import SuffixSampler
from courtline.llm.tasks import BLOCK_BYTES, Blocks, span_lists, with_computed_columns
from courtline.llm.texts import as_bytes, remove_spans
from courtline.runtime.scratch import materialize

MATCH_BYTES = 400
# Sampling rates for choosing splitters: 1 in N documents, then 1 in N of their suffixes.
DOCUMENT_STRIDE = 32
SUFFIX_STRIDE = 8
MIN_HOT_CORE_COUNT = 16
MAX_SPLITTERS = 2**14
# Each extra level reshuffles every suffix, so let runs shrink to a few kilobytes before adding one.
MAX_RUNS = 4096


class RangePartitioner(NamedTuple):
    """Range-partition cores at ``splitters``, then hash each interval into ``parts`` buckets.

    Equal substrings have equal cores, so they map to the same range for any value of ``parts``.
    """

    splitters: list[bytes]
    parts: int

    def of(self, core: bytes) -> int:
        return (
            bisect_right(self.splitters, core) * self.parts + crc32(core) % self.parts
        )


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
    max_fanout: int = MAX_RUNS,
    max_splitters: int = MAX_SPLITTERS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Substrings never
    cross document boundaries. Adds ``kept`` (binary, since removal may split a character),
    ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal half-open spans of byte offsets).

    Every input row is returned, regardless of its ``doc_id``. Null text is treated as empty, long
    texts are not truncated, and duplicate rows count as separate occurrences.

    A task sends at most ``max_fanout`` runs and holds at most ``max_splitters`` splitters,
    regardless of corpus size. Neither limit affects the result.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    blocks = Blocks(docs, block_bytes)
    exchange = Exchange(blocks, max_fanout)
    num_buckets = ceil(blocks.count / (max_splitters + 1))
    sampler, splitters = plan_ranges(docs, length, blocks.count, num_buckets)
    route = SuffixRoute(exchange.base, exchange.hops)
    sort_fn = partial(
        _sort_block,
        sampler=sampler,
        ranges=RangePartitioner(splitters, num_buckets),
        route=route,
    )
    repeats = exchange.through_shards(
        exchange.along(route, sort_fn),
        partial(_find_range_repeats, sampler=sampler),
        start=pa.int64(),
        size=pa.int64(),
    )
    return exchange.finish(
        repeats,
        _remove_repeated_spans,
        "kept binary, n_bytes long, n_removed long, "
        "removed_spans array<struct<start: long, end: long>>",
    )


def plan_ranges(
    docs: DataFrame, length: int, num_ranges: int, num_buckets: int = 1
) -> tuple[SuffixSampler, list[bytes]]:
    """Return a suffix sampler and the splitters for ``num_ranges`` balanced ranges.

    The sampler is refined until no hot core fills half a range. There is one splitter per
    ``num_buckets`` ranges. Both return values affect only load balancing.
    """
    is_sampled = pmod(F.hash("doc_id"), lit(DOCUMENT_STRIDE)) == 0
    texts = docs.filter(is_sampled).select("text")
    sampler = SuffixSampler(length)
    while True:
        sample = materialize(_sample_cores(texts, sampler))
        hot_threshold = max(MIN_HOT_CORE_COUNT, sample.count() // (2 * num_ranges))
        core_counts = sample.filter(F.length("core") < length).groupBy("core").count()
        hot_cores = {
            bytes(row.core)
            for row in core_counts.filter(col("count") > hot_threshold).collect()
        }
        if not hot_cores:
            break
        sampler = SuffixSampler(length, sampler.crowded | hot_cores)
    by_partition = sample.repartitionByRange(num_ranges // num_buckets, "core").groupBy(
        spark_partition_id()
    )
    return (
        sampler,
        sorted(bytes(row[1]) for row in by_partition.agg(F.min("core")).collect())[1:],
    )


def _sample_cores(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return the core of each distinct sampled segment.

    Duplicate segments count once because each block deduplicates them before the shuffle.
    """

    def sample_text_cores(text: bytes) -> list[tuple[int, bytes]]:
        cores_by_hash = {
            crc32(text[start:end]): core
            for start, _, end, core in sampler.anchors(text)
        }
        return [
            entry for entry in cores_by_hash.items() if entry[0] % SUFFIX_STRIDE == 0
        ]

    cores = with_computed_columns(
        texts,
        [col("text")],
        lambda column: [[sample_text_cores(text) for text in as_bytes(column)]],
        "cores array<struct<stretch: long, core: binary>>",
        drop=["text"],
    )
    return cores.select(inline("cores")).distinct()


def _text_bounds(texts: list[bytes]) -> np.ndarray:
    """Return text offsets in a block, padded so that spans from different texts never merge."""
    return offsets([len(text) + 1 for text in texts])


def _sort_block(
    block: pa.Table,
    sampler: SuffixSampler,
    ranges: RangePartitioner,
    route: SuffixRoute,
) -> Iterator[tuple]:
    """Emit the block's suffixes as sorted runs, each suffix with the bytes preceding its anchor.

    A segment that occurs several times in the block is sent once, so duplicates do not skew any
    range. Its occurrences are already known repeats and are sent as plain spans in an extra message.
    """
    texts = as_bytes(block["text"])
    block_id = get_block_id(block)
    bounds = _text_bounds(texts).tolist()
    seen, is_repeated = {}, np.zeros(bounds[-1], bool)
    for text, base in zip(texts, bounds):
        for start, anchor, end, core in sampler.anchors(text):
            address = base + anchor, block_id, ranges.of(core)
            first_anchor = seen.setdefault(
                (text[anchor:end], text[start:anchor]), address
            )[0]
            if first_anchor != base + anchor:
                is_repeated[base + start : base + end] = True
                is_repeated[
                    first_anchor - (anchor - start) : first_anchor + (end - anchor)
                ] = True
    local_spans = compress_ints(np.diff(is_repeated, prepend=False).nonzero()[0])
    return route.send(
        block_id, sorted(key + address for key, address in seen.items()), [local_spans]
    )


def _find_range_repeats(suffixes: ReceivedSuffixes, sampler: SuffixSampler) -> Entries:
    """Return a range's repeated spans, including block-local ones, keyed by source block."""
    block_spans = [
        (suffixes.task, *decompress_ints(spans).reshape(-1, 2).T)
        for spans in suffixes.own_spans
    ]
    block_spans += _spans_by_block(suffixes.merged, sampler)
    span_arrays = (np.stack(np.broadcast_arrays(*spans)) for spans in block_spans)
    block_ids, starts, ends = np.hstack([np.empty((3, 0), np.int64), *span_arrays])
    return {"to": block_ids, "start": starts, "size": ends - starts}


def _spans_by_block(merged: Iterable[Entry], sampler: SuffixSampler) -> Iterator[tuple]:
    """Yield ``(block_id, starts, ends)`` for the spans that repeat among the merged suffixes."""
    entries = list(_filter_shared_core_suffixes(merged, sampler.shortest_core))
    if not entries:
        return
    left_contexts, anchors, block_ids, _ = zip(*(payload for _, payload in entries))
    left, right = _repeated_extent(
        np.array([lcp for lcp, _ in entries]), left_contexts, sampler
    )
    anchors = np.array(anchors)
    block_ids = np.array(block_ids)
    repeat_indices = right.nonzero()[0]
    repeat_indices = repeat_indices[np.argsort(block_ids[repeat_indices])]
    starts = (anchors - left)[repeat_indices]
    ends = (anchors + right)[repeat_indices]
    for block_id, block_slice in iter_runs(block_ids[repeat_indices]):
        yield block_id, *merge_spans(starts[block_slice], ends[block_slice])


def _filter_shared_core_suffixes(
    merged: Iterable[Entry], min_lcp: int
) -> Iterator[tuple[int, object]]:
    """Yield ``(lcp, payload)`` for suffixes whose LCP with a neighbour is at least ``min_lcp``.

    The first suffix of each group is reported with an LCP of 0.
    """
    pending = None
    for lcp, _, payload in merged:
        if lcp < min_lcp:
            pending = payload
            continue
        if pending:
            yield 0, pending
            pending = None
        yield lcp, payload


def _repeated_extent(
    shared: np.ndarray, left_contexts: tuple[bytes, ...], sampler: SuffixSampler
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeated substrings extend to the left and right of each anchor.

    ``shared`` holds the LCP length of each suffix with its predecessor.

    Two substrings with the same anchor offset are equal if they match both forward and backward
    from the anchor. Matches in each direction form intervals of a sort order, so a substring
    repeats if another falls in the same two intervals. This avoids enumerating pairs.
    """
    num_suffixes = len(shared)
    reversed_contexts = [context[::-1] for context in left_contexts]
    order = sorted(range(num_suffixes), key=reversed_contexts.__getitem__)
    neighbours = zip(order, order[1:])
    backward_lcp = np.array(
        [
            0,
            *(
                common_prefix_length(reversed_contexts[a], reversed_contexts[b])
                for a, b in neighbours
            ),
        ]
    )
    rank = np.argsort(order)
    max_forward_lcp = np.maximum(shared, np.append(shared[1:], 0))
    max_backward_lcp = np.maximum(backward_lcp, np.append(backward_lcp[1:], 0))[rank]

    left = np.zeros(num_suffixes, np.int64)
    right = np.zeros(num_suffixes, np.int64)
    for offset in range(sampler.length - sampler.shortest_core + 1):
        right_length = sampler.length - offset
        candidates = (
            (max_forward_lcp >= right_length) & (max_backward_lcp >= offset)
        ).nonzero()[0]
        if not len(candidates):
            continue
        forward_ids = np.cumsum(shared < right_length)
        backward_ids = np.cumsum(backward_lcp < offset)
        interval_keys = (
            forward_ids[candidates] * (num_suffixes + 1)
            + backward_ids[rank[candidates]]
        )
        _, substring_ids, counts = np.unique(
            interval_keys, return_inverse=True, return_counts=True
        )
        repeat_indices = candidates[counts[substring_ids] > 1]
        left[repeat_indices] = offset
        right[repeat_indices] = np.maximum(right[repeat_indices], right_length)
    return left, right


def _remove_repeated_spans(block: pa.Table, repeats: pa.RecordBatch) -> list:
    texts = as_bytes(block["text"])
    bounds = _text_bounds(texts)
    starts = repeats["start"].to_numpy()
    starts, ends = merge_spans(starts, starts + repeats["size"].to_numpy())
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    starts = starts - bounds[text_indices]
    ends = ends - bounds[text_indices]
    for text_index, text_slice in iter_runs(text_indices):
        texts[text_index] = remove_spans(
            texts[text_index], starts[text_slice], ends[text_slice]
        )
    return [
        texts,
        np.diff(bounds) - 1,
        np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        span_lists(text_indices, starts, ends, len(texts)),
    ]
