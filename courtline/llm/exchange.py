"""All-to-all shuffle between blocks and shards, using columnar payloads instead of a row per entry.

With one payload per sender-receiver pair, payloads would shrink to single entries as the corpus
grows. Each task therefore sends at most ``max_fanout`` payloads. With more receivers than that,
entries are routed over multiple hops, each resolving one digit of the destination id. Two hops
handle about two terabytes of text, and three about a petabyte.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.llm.arrays import offsets, compress_ints, iter_runs, decompress_ints
from courtline.llm.tasks import Blocks, map_groups

MAX_FANOUT = 512
PAYLOAD_SCHEMA = "receiver long, parcel array<binary>"
DELTA_ENCODING_THRESHOLD = 0.9

# Integer or integer-list columns. ``to`` is the id of each entry's destination block or shard.
Entries = Mapping[str, np.ndarray | pa.Array]


class ShuffleTransport(Protocol):
    """Interface for deserializing shuffle payloads and forwarding their entries to the next hop."""

    hops: int

    def receive(self, payloads: pa.Table) -> Any: ...

    def relay(self, payloads: pa.Table, hop: int) -> Iterator[tuple[int, list]]: ...


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes entries of one schema in ``hops`` steps, each resolving one digit in ``base``."""

    schema: pa.Schema
    base: int
    hops: int

    def send(
        self, sender: int, entries: Entries, hop: int = 0
    ) -> Iterator[tuple[int, list]]:
        entries = pa.record_batch(
            [entries[name] for name in self.schema.names], self.schema
        )
        place_value = self.base**hop
        digits = (entries["to"].to_numpy() // place_value % self.base).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        entries = entries.take(order)
        for digit, run in iter_runs(digits[order]):
            arrays = (
                array
                for values in entries[run].columns
                for array in _flatten_array(values)
            )
            payload = [_encode_values(array.to_numpy()) for array in arrays]
            yield replace_digit(sender, digit, place_value, self.base), payload

    def receive(self, payloads: pa.Table) -> pa.RecordBatch:
        contents = payloads["parcel"].to_pylist()
        indices = count()

        def decode_next(arrow_type: pa.DataType) -> np.ndarray:
            index = next(indices)
            dtype = arrow_type.to_pandas_dtype()
            arrays = (_decode_values(payload[index], dtype) for payload in contents)
            return np.concatenate([np.empty(0, dtype), *arrays])

        columns = [
            (
                pa.ListArray.from_arrays(
                    offsets(decode_next(pa.int32())), decode_next(arrow_type.value_type)
                )
                if pa.types.is_list(arrow_type)
                else decode_next(arrow_type)
            )
            for arrow_type in self.schema.types
        ]
        return pa.record_batch(columns, self.schema)

    def relay(self, payloads: pa.Table, hop: int) -> Iterator[tuple[int, list]]:
        return self.send(get_block_id(payloads), self.receive(payloads), hop)


class ShuffleOutput(NamedTuple):
    """Fully routed payloads, with the destination block or shard id in the ``block`` column."""

    parcels: DataFrame
    route: ShuffleTransport


class Exchange:
    """Runs shuffle rounds between ``blocks`` and an equal number of shards.

    Each step declares the Arrow types of its entries, which arrive with ``to`` and ``sender`` too.
    """

    def __init__(self, blocks: Blocks, max_fanout: int = MAX_FANOUT):
        self._blocks = blocks
        self.hops = next(
            hops for hops in count(1) if max(max_fanout, 2) ** hops >= blocks.count
        )
        self.base = next(base for base in count(1) if base**self.hops >= blocks.count)

    def from_blocks(
        self, produce: Callable[[pa.Table], Entries], **types: pa.DataType
    ) -> ShuffleOutput:
        """Apply ``produce`` to each block's documents and shuffle the resulting entries."""
        route = self._route(types)
        return self.along(
            route, lambda block: _send_entries(route, block, produce(block))
        )

    def along(
        self,
        route: ShuffleTransport,
        serialize: Callable[[pa.Table], Iterator[tuple[int, list]]],
    ) -> ShuffleOutput:
        """Build each block's first-hop payloads with ``serialize`` and shuffle via ``route``."""
        return _to_shuffle_output(self._blocks.visit(serialize, PAYLOAD_SCHEMA), route)

    def through_blocks(
        self,
        incoming: ShuffleOutput,
        produce: Callable[[pa.Table, pa.RecordBatch], Entries],
        **types
    ) -> ShuffleOutput:
        """Apply ``produce`` to each block and its ``incoming`` entries, and shuffle the result."""
        route = self._route(types)
        receive = incoming.route.receive
        payloads_df = self._blocks.revisit(
            incoming.parcels,
            lambda block, payloads: _send_entries(
                route, block, produce(block, receive(payloads))
            ),
            PAYLOAD_SCHEMA,
        )
        return _to_shuffle_output(payloads_df, route)

    def through_shards(
        self,
        incoming: ShuffleOutput,
        produce: Callable[[Any], Entries],
        **types: pa.DataType
    ) -> ShuffleOutput:
        """Apply ``produce`` to each shard's ``incoming`` entries and shuffle the result."""
        route = self._route(types)
        receive = incoming.route.receive
        payloads_df = map_groups(
            incoming.parcels,
            "block",
            lambda group: _send_entries(route, group, produce(receive(group))),
            PAYLOAD_SCHEMA,
        )
        return _to_shuffle_output(payloads_df, route)

    def finish(
        self,
        incoming: ShuffleOutput,
        compute: Callable[[pa.Table, pa.RecordBatch], Sequence],
        schema: str,
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Return the documents plus columns computed from each block and its incoming entries."""
        receive = incoming.route.receive
        return self._blocks.finish(
            incoming.parcels,
            lambda block, payloads: compute(block, receive(payloads)),
            schema,
            drop,
        )

    def _route(self, types: Mapping[str, pa.DataType]) -> ShuffleRoute:
        schema = pa.schema({"to": pa.int32(), "sender": pa.int32(), **types})
        return ShuffleRoute(schema, self.base, self.hops)


def get_block_id(rows: pa.Table) -> int:
    """Return the id of the block or shard that holds ``rows``."""
    return rows["block"][0].as_py()


def replace_digit(number: int, digit: int, place_value: int, base: int) -> int:
    """Return ``number`` with ``digit`` substituted at ``place_value``, a power of ``base``."""
    return number + (digit - number // place_value % base) * place_value


def _send_entries(
    route: ShuffleRoute, rows: pa.Table, entries: Entries
) -> Iterator[tuple[int, list]]:
    sender = get_block_id(rows)
    receivers = np.asarray(entries["to"]).astype(np.int32)
    return route.send(
        sender, {**entries, "to": receivers, "sender": np.full_like(receivers, sender)}
    )


def _to_shuffle_output(
    payloads_df: DataFrame, route: ShuffleTransport
) -> ShuffleOutput:
    projection = ["receiver AS block", "parcel"]
    for hop in range(1, route.hops):
        relay = partial(route.relay, hop=hop)
        payloads_df = map_groups(
            payloads_df.selectExpr(projection), "block", relay, PAYLOAD_SCHEMA
        )
    return ShuffleOutput(payloads_df.selectExpr(projection), route)


def _flatten_array(values: pa.Array) -> list[pa.Array]:
    return (
        [values.value_lengths(), values.flatten()]
        if pa.types.is_list(values.type)
        else [values]
    )


def _encode_values(values: np.ndarray) -> bytes:
    """Return a flag byte and the compressed values, delta-encoded for size if mostly ascending."""
    if np.count_nonzero(values[1:] >= values[:-1]) < DELTA_ENCODING_THRESHOLD * len(
        values
    ):
        return b"\0" + compress_ints(values, values.dtype)
    return b"\1" + compress_ints(
        np.diff(values, prepend=values.dtype.type(0)), values.dtype
    )


def _decode_values(encoded: bytes, dtype: type) -> np.ndarray:
    values = decompress_ints(encoded[1:], dtype)
    return values.cumsum(dtype=dtype) if encoded[0] else values
