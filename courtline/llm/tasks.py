"""Helpers for running Arrow and NumPy code over documents in chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtline.llm.arrays import offsets, iter_runs
from courtline.runtime.scratch import materialize

CHUNK_BYTES = 2**18
BLOCK_BYTES = 8 * 2**20
ROW_BYTES = 64


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(prefix: str, columns: Iterable[Column]) -> list[Column]:
    """Alias columns as ``<prefix>_<index>`` to avoid collisions with the caller's column names."""
    return [col.alias(f"{prefix}_{index}") for index, col in enumerate(columns)]


def alias_passthrough_columns(docs: DataFrame, *exclude: str) -> DataFrame:
    """Alias all columns not in ``exclude`` so that downstream operators cannot overwrite them."""
    names = enumerate(docs.columns)
    return docs.toDF(
        *(name if name in exclude else f"shielded_{i}" for i, name in names)
    )


def restore_passthrough_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs)`` on ``df`` and select only the columns of ``docs``."""
    names = ((f"shielded_{i}", name) for i, name in enumerate(docs.columns))
    return df.select(
        *(
            column(alias if alias in df.columns else name).alias(name)
            for alias, name in names
        )
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_size``, without splitting rows.

    Size is measured on the first column, in bytes or list elements.
    """
    for batch in batches:
        for _, row_slice in iter_runs(
            offsets(_lengths(batch[0]) + ROW_BYTES)[:-1] // chunk_size
        ):
            yield batch[row_slice]


def release_memory() -> None:
    """Return freed memory to the OS so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def records_to_table(records: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*records)) or [[] for _ in schema]
    return pa.table(
        [pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema
    )


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    drop: Sequence[str] = (),
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func``, and remove those in ``drop``.

    ``func`` takes an Arrow array for each input and returns an array for each new column.
    """
    new_fields = StructType.fromDDL(schema)
    passthrough_names = df.drop(*new_fields.names, *drop).columns
    input_cols = numbered("input", inputs)
    passthrough_cols = numbered("carried", map(column, passthrough_names))
    output_schema = StructType([*df.select(*passthrough_cols).schema, *new_fields])
    pa_schema = to_arrow_schema(output_schema)
    num_inputs = len(input_cols)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_size):
            computed = func(*chunk.columns[:num_inputs])
            yield pa.record_batch(
                [*chunk.columns[num_inputs:], *computed], schema=pa_schema
            )

    return (
        df.select(*input_cols, *passthrough_cols)
        .mapInArrow(append_columns, output_schema)
        .toDF(*passthrough_names, *new_fields.names)
    )


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, in order, to aggregate sorted rows."""
    pa_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(record)
            buffer_size += ROW_BYTES + sum(
                len(value) for value in record if isinstance(value, str)
            )
            if buffer_size >= CHUNK_BYTES:
                yield from records_to_table(buffer, pa_schema).to_batches()
                buffer, buffer_size = [], 0
        yield from records_to_table(buffer, pa_schema).to_batches()

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must keep groups small."""
    pa_schema = arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: records_to_table(func(group), pa_schema), schema
    )


class Blocks:
    """Documents hash-partitioned into blocks of about ``block_bytes`` for multi-pass processing.

    A block has the same rows in the same order on every pass and task retry. An offset within a
    block therefore identifies a corpus position, and blocks can exchange packed offset arrays
    instead of one row per word. All passes in a query reuse the same shuffle of the texts.
    ``compress`` makes it a third smaller than Spark's default codec does, but costs an extra pass.

    Hashing cannot separate rows with the same key and text. If one row's duplicates would fill a
    block, rows are partitioned by row ID instead to avoid skew, and materialized to shared
    storage so that retries cannot change the assignment.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int,
        key: str = "doc_id",
        compress: bool = False,
    ):
        row_hash = xxhash64(key, "text")
        total_bytes, max_duplicate_bytes = _measure_sizes(docs, row_hash)
        is_skewed = max_duplicate_bytes > block_bytes
        partition_hash = (
            xxhash64(monotonically_increasing_id()) if is_skewed else row_hash
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            ceil(total_bytes / block_bytes), min(cores, ceil(total_bytes / CHUNK_BYTES))
        )
        self._columns = docs.columns
        passthrough_names = docs.drop(key, "text").columns
        self._names = [key, "text", *passthrough_names]
        self._rows = docs.select(
            pmod(partition_hash, lit(self.count)).alias("block"),
            F.col(key).cast("long").alias("doc_id"),
            F.col("text").alias("text"),
            *numbered("carried", map(column, passthrough_names)),
        )
        if compress:
            compressed_df = with_computed_columns(
                self._rows, [F.col("text")], _compress_texts, "text binary"
            )
            self._rows = compressed_df.select(self._rows.columns)
        if is_skewed:
            self._rows = materialize(self._rows)

    def visit(
        self, func: Callable[[pa.Table], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and prepend the block ID as the column ``block``."""
        return map_groups(
            self._rows,
            "block",
            lambda block: _prepend_block_id(
                block, func(_sort_by_doc_id_and_text(block))
            ),
            f"block long, {schema}",
        )

    def revisit(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Sequence]],
        schema: str,
    ) -> DataFrame:
        """Like ``visit``, but cogroup each block with ``messages_df`` on the column ``block``."""
        schema = f"block long, {schema}"
        pa_schema = arrow_schema(schema)
        return self._with(messages_df).applyInArrow(
            lambda block, messages: records_to_table(
                _prepend_block_id(
                    block, func(_sort_by_doc_id_and_text(block), messages)
                ),
                pa_schema,
            ),
            schema,
        )

    def finish(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Sequence],
        schema: str,
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Return the documents plus the columns ``func`` computes from a block and its messages."""
        new_fields = StructType.fromDDL(schema)
        dropped_names = {name.lower() for name in (*new_fields.names, *drop)}
        internal_names = dict(zip(self._names, self._rows.columns[1:]))
        passthrough_names = [
            name for name in internal_names if name.lower() not in dropped_names
        ]
        passthrough_cols = [internal_names[name] for name in passthrough_names]
        string_text_df = self._rows.withColumn("text", F.col("text").cast("string"))
        output_schema = StructType(
            [*string_text_df.select(passthrough_cols).schema, *new_fields]
        )
        pa_schema = to_arrow_schema(output_schema)

        def append_columns(block: pa.Table, messages: pa.Table) -> pa.Table:
            block = _sort_by_doc_id_and_text(block)
            computed = func(block, messages)
            release_memory()
            return pa.table(
                [*block.select(passthrough_cols).columns, *computed], schema=pa_schema
            )

        result_df = (
            self._with(messages_df)
            .applyInArrow(append_columns, output_schema)
            .toDF(*passthrough_names, *new_fields.names)
        )
        column_order = dict.fromkeys([*self._columns, *result_df.columns])
        return result_df.select(
            *(column(name) for name in column_order if name in result_df.columns)
        )

    def _with(self, messages_df: DataFrame):
        return self._rows.groupBy("block").cogroup(messages_df.groupBy("block"))


def span_lists(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: int
) -> pa.Array:
    """Group spans into one list of (start, end) per text. Spans must be sorted by ``text_ids``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        offsets(np.bincount(text_ids, minlength=texts)), spans
    )


def _measure_sizes(docs: DataFrame, row_hash: Column) -> tuple[int, int]:
    """Return the total bytes (at least 1) and the most bytes added by any one row's duplicates."""
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    sizes_df = docs.groupBy(row_hash).agg(
        F.sum(row_size).alias("together"), F.max(row_size).alias("alone")
    )
    total_bytes, max_duplicate_bytes = sizes_df.agg(
        F.sum("together"), expr("max(together - alone)")
    ).first()
    return total_bytes or 1, max_duplicate_bytes or 0


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def _apply_codec(
    texts: pa.Array | pa.ChunkedArray, codec: Callable[[bytes], bytes]
) -> pa.Array:
    return pa.array(
        [text and codec(text) for text in texts.cast(pa.binary()).to_pylist()], "binary"
    )


def _compress_texts(texts: pa.Array) -> list[pa.Array]:
    return [_apply_codec(texts, zstandard.ZstdCompressor().compress)]


def _sort_by_doc_id_and_text(block: pa.Table) -> pa.Table:
    if block["text"].type == pa.binary():
        texts = _apply_codec(block["text"], zstandard.ZstdDecompressor().decompress)
        block = block.set_column(
            block.column_names.index("text"), "text", texts.view(pa.string())
        )
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _prepend_block_id(block: pa.Table, records: Iterable[Sequence]) -> Iterator[tuple]:
    return ((block["block"][0].as_py(), *record) for record in records)
