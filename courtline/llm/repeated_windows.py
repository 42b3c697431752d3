"""Substring deduplication: remove word windows (n-grams) that occur in an earlier document.

1. Each block of documents counts its windows in a count-min sketch. The sketches are merged per
   shard, and each block receives the keys of its windows that are estimated to repeat. The sketch
   never underestimates, so there are no false negatives.
2. Only those candidates are grouped exactly, by a 128-bit digest of their words, to find the first
   document containing each.
3. Each block removes the windows that first occur in an earlier document.

Windows are deduplicated within each block before being sent to shards, so common passages do not
cause skew. Nothing is broadcast or collected, and shard and block sizes stay constant as the corpus
grows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from courtline.llm.arrays import (
    slice_spans,
    merge_spans,
    segment_ids,
    run_bounds,
    iter_runs,
    assign_shards,
    span_hashes,
)
from courtline.llm.count_min import (
    REPEAT_THRESHOLD,
    MergedSketch,
    PartitionSketch,
    sketch_keys,
)
from courtline.llm.exchange import MAX_FANOUT, Entries, Exchange
from courtline.llm.tasks import BLOCK_BYTES, Blocks, span_lists
from courtline.llm.texts import Words, as_bytes, remove_spans

WINDOW_WORDS = 13
MAX_DOC_ID = np.iinfo(np.int64).max
NO_LEADER = -1


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Remove from ``text`` each sequence of ``window`` words also found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched
    against the original input. Each word is removed with its trailing whitespace; the rest of the
    text is preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word ranges).

    Every input row is returned. Null, empty and short texts are unchanged, and long texts are not
    truncated. Rows sharing a ``doc_id`` are not deduplicated against each other; null ids sort last.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = Blocks(docs, block_bytes)
    exchange = Exchange(blocks, max_fanout)
    params = {"window": window, "shards": blocks.count}
    position_fields = {"window": pa.int32(), "leader": pa.int32()}
    sketches = exchange.from_blocks(
        partial(_build_sketch, **params), key=pa.uint64(), count=pa.uint8()
    )
    estimates = exchange.through_shards(
        sketches, _estimate_repeated_keys, key=pa.uint64()
    )
    candidates = exchange.through_blocks(
        estimates,
        partial(_digest_candidates, **params),
        high=pa.uint64(),
        low=pa.uint64(),
        doc_id=pa.int64(),
        **position_fields,
    )
    verdicts = exchange.through_shards(
        candidates, _confirm_duplicates, **position_fields
    )
    return exchange.finish(
        verdicts,
        partial(_remove_repeated_windows, window=window),
        "text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: long, end: long>>",
    )


def _window_keys(words: Words, window: int, shards: int) -> np.ndarray:
    return sketch_keys(span_hashes(*words.spans(words.windows(window), window)), shards)


def _doc_ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


def _build_sketch(block: pa.Table, window: int, shards: int) -> Entries:
    sketch = PartitionSketch.of(
        _window_keys(Words.of(as_bytes(block["text"])), window, shards)
    )
    return {"to": sketch.shards, "key": sketch.keys, "count": sketch.counts}


def _estimate_repeated_keys(shard: pa.RecordBatch) -> Entries:
    """Merge the block sketches and send the keys estimated to repeat to their source blocks."""
    keys = shard["key"].to_numpy()
    merged = MergedSketch(len(shard))
    merged.merge(PartitionSketch(keys, shard["count"].to_numpy()))
    repeated = shard.filter(merged.estimate(keys) >= REPEAT_THRESHOLD)
    return {"to": repeated["sender"], "key": repeated["key"]}


def _digest_candidates(
    block: pa.Table, estimates: pa.RecordBatch, window: int, shards: int
) -> Entries:
    """Route each candidate's first occurrence in the block (its leader) to a shard by digest.

    Later occurrences only reference their leader and are routed back to this block for its next
    pass.
    """
    words = Words.of(as_bytes(block["text"]))
    is_candidate = pc.is_in(_window_keys(words, window, shards), estimates["key"])
    windows = words.windows(window)[np.asarray(is_candidate)]
    digests = np.fromiter(
        map(xxh3_128_digest, slice_spans(*words.spans(windows, window))), "S16"
    )
    high, low = digests.view(np.uint64).reshape(-1, 2).T
    leaders = _min_by_digest(windows, high, low)
    is_leader = windows == leaders
    return {
        "to": np.where(
            is_leader, assign_shards(high, shards), block["block"][0].as_py()
        ),
        "high": high * is_leader,
        "low": low * is_leader,
        "doc_id": _doc_ids(block)[words.text_of(windows)] * is_leader,
        "window": windows,
        "leader": np.where(is_leader, NO_LEADER, leaders),
    }


def _min_by_digest(values: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return, for each entry, the minimum value among entries with the same digest."""
    order = np.lexsort((low, high))
    bounds = run_bounds(high[order], low[order])
    min_values = np.empty_like(values)
    min_values[order] = np.minimum.reduceat(values[order], bounds[:-1])[
        segment_ids(bounds)
    ]
    return min_values


def _confirm_duplicates(shard: pa.RecordBatch) -> Entries:
    """Send each block its leaders that occur in an earlier document, plus all its non-leaders."""
    is_leader = shard["leader"].to_numpy() == NO_LEADER
    doc_ids, high, low = (
        shard[name].to_numpy()[is_leader] for name in ("doc_id", "high", "low")
    )
    reply_mask = ~is_leader
    reply_mask[is_leader] = doc_ids > _min_by_digest(doc_ids, high, low)
    replies = shard.filter(reply_mask)
    return {
        "to": replies["sender"],
        "window": replies["window"],
        "leader": replies["leader"],
    }


def _remove_repeated_windows(
    block: pa.Table, verdicts: pa.RecordBatch, window: int
) -> list:
    texts = as_bytes(block["text"])
    words, doc_ids = Words.of(texts), _doc_ids(block)
    windows = verdicts["window"].to_numpy()
    leaders = verdicts["leader"].to_numpy()
    is_repeated = np.zeros(len(words.origins), bool)
    has_leader = leaders != NO_LEADER
    is_repeated[windows[~has_leader]] = True
    non_leaders = windows[has_leader]
    leaders = leaders[has_leader]
    in_later_doc = doc_ids[words.text_of(non_leaders)] > doc_ids[words.text_of(leaders)]
    is_repeated[non_leaders] = is_repeated[leaders] | in_later_doc

    # Offset each text by its index so that spans from adjacent texts are not merged.
    window_starts = is_repeated.nonzero()[0]
    window_starts += words.text_of(window_starts)
    starts, ends = merge_spans(window_starts, window_starts + window)
    shifted_bounds = words.bounds + np.arange(len(words.bounds))
    text_indices = np.searchsorted(shifted_bounds, starts, side="right") - 1
    starts = starts - shifted_bounds[text_indices]
    ends = ends - shifted_bounds[text_indices]

    for text_index, run in iter_runs(text_indices):
        offsets = words.origins[words.bounds[text_index] : words.bounds[text_index + 1]]
        offsets = np.append(offsets, len(texts[text_index]))
        texts[text_index] = remove_spans(
            texts[text_index], offsets[starts[run]], offsets[ends[run]]
        )
    return [
        pa.array(texts, pa.binary(), mask=block["text"].is_null().to_numpy()).view(
            pa.string()
        ),
        words.counts,
        np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        span_lists(text_indices, starts, ends, len(texts)),
    ]
