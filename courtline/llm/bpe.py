"""Distributed BPE: encode through a lookup table of distinct words and decode through a join.

The word table is hash-sharded and never collected, because the number of distinct words in a
corpus is unbounded. Each block requests a word only once, so frequent words do not cause skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtline.llm.arrays import offsets, assign_shards, span_hashes
from courtline.llm.exchange import MAX_FANOUT, Entries, Exchange
from courtline.llm.tasks import (
    BLOCK_BYTES,
    Blocks,
    column,
    numbered,
    iter_chunks,
    release_memory,
)
from courtline.llm.texts import SPACE, Words, as_bytes
from courtline.llm.word_encoder import WordEncoder
from courtline.runtime.scratch import create_small_dataframe

CASE_BIT = 0x20


def encode(
    docs: DataFrame,
    encoder: WordEncoder,
    key: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Replace each ``text`` with its full list of token ``ids``, empty for null or empty text.

    Blocks of documents are split into words, each distinct word in the corpus is encoded once in
    its shard, and the ids are joined back by word position. ``key`` is the integer column used to
    partition the rows. All rows are preserved, including duplicates and rows with a null ``key``.
    """
    blocks = Blocks(docs, block_bytes, key, compress=True)
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(encoder))
    exchange = Exchange(blocks, max_fanout)
    shards = blocks.count
    request_fn = partial(_build_word_requests, shards=shards)
    encode_fn = partial(_encode_shard, vocabulary=vocabulary)
    requests = exchange.from_blocks(
        request_fn, slot=pa.int32(), word=pa.list_(pa.uint8())
    )
    encoded = exchange.through_shards(
        requests, encode_fn, slot=pa.int32(), ids=pa.list_(pa.int32())
    )
    join_fn = partial(_join_by_position, shards=shards)
    return exchange.finish(encoded, join_fn, "ids array<int>", drop=["text"])


def decode(
    encoded: DataFrame,
    encoder: WordEncoder,
    separator: str = " ",
    keep_ids: bool = False,
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column of token pieces joined by ``separator``.

    Each text's distinct ids are joined to the id-to-piece table, which is bounded by the
    vocabulary size and is broadcast to avoid a shuffle. The pieces are then restored to token
    order. Special tokens are included, null and unknown ids are skipped, and a row with no ids
    decodes to an empty string.
    """
    vocab_rows = ((token_id, piece) for piece, token_id in encoder.ids.items())
    vocab_df = create_small_dataframe(
        encoded.sparkSession, vocab_rows, "id int, piece string"
    )
    passthrough = encoded.drop("ids", "decoded")
    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    row = struct(ids, *numbered("carried", map(column, passthrough.columns)))
    tokens = encoded.select(row.alias("row")).select(
        "row", posexplode_outer(array_distinct("row.ids")).alias("position", "id")
    )
    # Only a text's first exploded row keeps the input columns, which also marks the text boundary.
    first_row = when(coalesce("position", lit(0)) == 0, col("row")).alias("row")
    joined = tokens.join(broadcast(vocab_df), "id", "left").select(
        first_row, "id", "piece"
    )
    added_fields = StructType.fromDDL(
        "decoded string, ids array<int>" if keep_ids else "decoded string"
    )
    output_schema = StructType([*passthrough.schema.toNullable(), *added_fields])
    arrow_schema = to_arrow_schema(output_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        return (
            _concat_token_pieces(batch, separator, arrow_schema)
            for batch in _rebatch_on_text_boundaries(batches)
        )

    return joined.mapInArrow(decode_partition, output_schema)


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Wrap concatenated words in an Arrow binary array without copying their bytes."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _dictionary_encode_words(block: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text offsets, splitting in chunks to save memory."""
    word_arrays, word_counts = [], []
    for chunk in iter_chunks(block.select(["text"]).to_batches()):
        words = Words.of(as_bytes(chunk["text"]))
        word_arrays.append(_to_binary_array(words.data, words.starts))
        word_counts.append(words.counts)
    dict_array = pa.chunked_array(word_arrays).dictionary_encode().combine_chunks()
    return dict_array, offsets(np.concatenate(word_counts))


def _distinct_words(
    block: pa.Table, shards: int
) -> tuple[pa.ListArray, np.ndarray, pa.ListArray]:
    """Return the distinct words sorted by shard, their shard ids, and each text's word slots.

    A slot is an index into the sorted distinct words.
    """
    dict_array, text_bounds = _dictionary_encode_words(block)
    bounds = offsets(pc.binary_length(dict_array.dictionary).to_numpy())
    data = np.frombuffer(
        dict_array.dictionary.buffers()[2] or b"", np.uint8, bounds[-1]
    )
    # The hash ignores ASCII case and a trailing punctuation mark to colocate a word's variants.
    ends_in_punct = (data[bounds[1:] - 2] < ord("A")) & (np.diff(bounds) > 2)
    shard_ids = assign_shards(
        span_hashes(data | CASE_BIT, bounds[:-1], bounds[1:] - 1 - ends_in_punct),
        shards,
    )
    sort_keys = pa.table({"shard": shard_ids, "word": dict_array.dictionary})
    order = pc.sort_indices(
        sort_keys, [("shard", "ascending"), ("word", "ascending")]
    ).to_numpy()
    words = pa.ListArray.from_arrays(
        bounds - np.arange(len(bounds)), data[data != SPACE]
    )
    slots = np.argsort(order).astype(np.int32)[dict_array.indices.to_numpy()]
    return (
        words.take(order),
        shard_ids[order],
        pa.ListArray.from_arrays(text_bounds, slots),
    )


def _build_word_requests(block: pa.Table, shards: int) -> Entries:
    words, shard_ids, _ = _distinct_words(block, shards)
    return {"to": shard_ids, "slot": np.arange(len(words)), "word": words}


def _encode_shard(asked: pa.RecordBatch, vocabulary: Broadcast) -> Entries:
    """Encode each distinct word in this shard once and return the token ids for each request."""
    word_bytes = asked["word"]
    dict_array = _to_binary_array(
        word_bytes.values.to_numpy(), word_bytes.offsets.to_numpy()
    ).dictionary_encode()
    words = (
        word.decode(errors="replace") for word in dict_array.dictionary.to_pylist()
    )
    ids_by_word = pa.array(
        WordEncoder(*vocabulary.value).encode_each(words), pa.list_(pa.int32())
    )
    return {
        "to": asked["sender"],
        "slot": asked["slot"],
        "ids": ids_by_word.take(dict_array.indices),
    }


def _join_by_position(block: pa.Table, replies: pa.RecordBatch, shards: int) -> list:
    *_, slots = _distinct_words(block, shards)
    ids_by_slot = replies.sort_by("slot")["ids"]
    output_chunks = []
    for chunk in iter_chunks([pa.record_batch({"slots": slots})]):
        token_ids = ids_by_slot.take(chunk["slots"].flatten())
        bounds = offsets(chunk["slots"].value_lengths().to_numpy())
        output_chunks.append(
            pa.ListArray.from_arrays(token_ids.offsets.take(bounds), token_ids.values)
        )
    return [pa.chunked_array(output_chunks)]


def _rebatch_on_text_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no text is split across batches."""
    buffer = []
    for batch in batches:
        text_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(text_starts):
            last_start = text_starts[-1].as_py()
            yield pa.concat_batches([*buffer, batch[:last_start]])
            buffer, batch = [], batch[last_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _concat_token_pieces(
    tokens: pa.RecordBatch, separator: str, schema: pa.Schema
) -> pa.RecordBatch:
    ids, *passthrough = tokens["row"].drop_null().flatten()
    pieces = tokens["piece"].take(pc.index_in(ids.flatten(), tokens["id"]))
    null_indices = pc.indices_nonzero(pieces.is_null()).to_numpy().astype(np.int64)
    bounds = offsets(ids.value_lengths().to_numpy())
    bounds -= np.searchsorted(null_indices, bounds)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(bounds, pieces.drop_null()), separator
    )
    return pa.record_batch([*passthrough, texts, ids][: len(schema)], schema=schema)
