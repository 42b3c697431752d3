"""Routing of sorted suffixes to their range partitions using a multi-level merge sort.

If every block sent a run to every range, runs would shrink to single suffixes as the corpus grows,
and front coding would save nothing. Instead, each level splits the sort order into a bounded number
of partitions, and receivers merge their runs before repartitioning (Kurpicz, Mehnert, Sanders and
Schimek, "Scalable Distributed String Sorting", 2024).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

from courtline.llm.exchange import get_block_id, replace_digit
from courtline.llm.string_merge import Entry, front_code, merge_runs, read_run


class ReceivedSuffixes(NamedTuple):
    """The suffixes and spans received by one task."""

    task: int
    merged: Iterator[Entry]
    """Sorted suffixes, each with a ``(left context, position, block, range)`` payload."""
    own_spans: list[bytes]
    """Compressed spans of the repeats found locally by the block whose id equals ``task``."""


@dataclass(frozen=True)
class SuffixRoute:
    """Routes suffixes by one base-``base`` digit of the range id per hop, most significant first."""

    base: int
    hops: int

    def send(
        self,
        sender: int,
        suffixes: Iterable[tuple],
        local_spans: Iterable[bytes],
        hop: int = 0,
    ) -> Iterator[tuple[int, list]]:
        """Partition sorted ``(suffix, left context, position, block, range)`` records into runs.

        Yields ``(destination, message)`` pairs. ``local_spans`` are routed back to ``sender``.
        """
        place_value = self.base ** (self.hops - 1 - hop)
        by_digit = defaultdict(list)
        for suffix in suffixes:
            by_digit[suffix[-1] // place_value % self.base].append(suffix)
        for digit, run in by_digit.items():
            yield replace_digit(sender, digit, place_value, self.base), list(
                front_code(run)
            )
        for spans in local_spans:
            yield sender, [spans]

    def receive(self, messages: pa.Table) -> ReceivedSuffixes:
        contents = messages["parcel"].to_pylist()
        merged = merge_runs(
            [read_run(*message) for message in contents if len(message) == 2]
        )
        local_spans = [message[0] for message in contents if len(message) == 1]
        return ReceivedSuffixes(get_block_id(messages), merged, local_spans)

    def relay(self, messages: pa.Table, hop: int) -> Iterator[tuple[int, list]]:
        task, merged, local_spans = self.receive(messages)
        suffixes = ((suffix, *payload) for _, suffix, payload in merged)
        return self.send(task, suffixes, local_spans, hop)
