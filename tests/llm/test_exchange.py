from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from courtline.llm.exchange import ShuffleRoute
from courtline.llm.suffix_route import SuffixRoute
from tests.llm.corpus import random_text

SCHEMA = pa.schema({"to": pa.int32(), "key": pa.uint64(), "ids": pa.list_(pa.int64())})


@pytest.mark.parametrize(("base", "hops"), [(23, 1), (5, 2), (3, 3)])
def test_shuffle_route_delivers_all_entries_with_bounded_fanout(base, hops):
    route = ShuffleRoute(SCHEMA, base, hops)
    rng = np.random.default_rng(0)
    sent = []
    for _ in range(23):
        keys = np.sort(rng.integers(0, 2**64, 500, np.uint64))
        ids = [rng.integers(-(2**63), 2**63, size) for size in rng.integers(0, 3, 500)]
        sent.append(pa.record_batch([rng.integers(0, 23, 500), keys, ids], SCHEMA))
    entries_by_task = dict(enumerate(sent))
    for hop in range(hops):
        inboxes = defaultdict(list)
        for sender, entries in entries_by_task.items():
            payloads = dict(route.send(sender, entries, hop))
            assert len(payloads) <= base and len(entries) < 1000
            for receiver, payload in payloads.items():
                inboxes[receiver].append(payload)
        entries_by_task = {
            task: route.receive(pa.table({"parcel": inbox}))
            for task, inbox in inboxes.items()
        }

    assert all(
        set(entries["to"].to_pylist()) == {task}
        for task, entries in entries_by_task.items()
    )
    received = pa.concat_batches(entries_by_task.values())
    expected = pa.concat_batches(sent)
    assert received.sort_by("key") == expected.sort_by("key")


@pytest.mark.parametrize(("base", "hops"), [(23, 1), (5, 2), (3, 3)])
def test_suffix_route_range_partitions_in_sorted_order_with_bounded_fanin(base, hops):
    def group_by_receiver(payloads):
        inboxes = defaultdict(list)
        for receiver, payload in payloads:
            inboxes[receiver].append({"block": receiver, "parcel": payload})
        assert max(map(len, inboxes.values())) <= base + 1
        return [pa.Table.from_pylist(inbox) for inbox in inboxes.values()]

    route, sent, payloads = SuffixRoute(base, hops), [], []
    for block_id in range(23):
        words = enumerate(
            random_text(block_id, 300, "abcdefghijklmnopqrstuvw").encode().split()
        )
        suffixes = sorted(
            (word, b"before", pos, block_id, word[0] - ord("a")) for pos, word in words
        )
        sent += suffixes
        payloads += route.send(block_id, suffixes, [bytes([block_id])])
    for hop in range(1, hops):
        payloads = [
            payload
            for inbox in group_by_receiver(payloads)
            for payload in route.relay(inbox, hop)
        ]

    received = []
    for task, merged, local_spans in sorted(
        map(route.receive, group_by_receiver(payloads))
    ):
        suffixes = [(suffix, *metadata) for _, suffix, metadata in merged]
        assert {suffix[-1] for suffix in suffixes} == {task} and local_spans == [
            bytes([task])
        ]
        received += suffixes
    assert sorted(received) == sorted(sent)
    assert [suffix[0] for suffix in received] == sorted(suffix[0] for suffix in sent)
