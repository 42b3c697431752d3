"""Front coding and k-way merging of sorted byte strings using longest common prefixes (LCPs).

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from courtline.llm.arrays import compress_ints, decompress_ints

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, object]
EXHAUSTED: Entry = (-1, b"", None)


def common_prefix_length(left: bytes, right: bytes, start: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``start`` bytes are equal."""
    end = min(len(left), len(right))
    if start == end or left[start] != right[start]:
        return start
    difference = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(records: Iterable[tuple]) -> tuple[bytes, bytes]:
    """Front-code sorted ``(string, blob, *int_fields)`` records as a compressed header and body."""
    header, body, previous = [], [], b""
    for string, blob, *int_fields in records:
        lcp = common_prefix_length(previous, string)
        header.append((lcp, len(string) - lcp, len(blob), *int_fields))
        body += blob, string[lcp:]
        previous = string
    return compress_ints(
        np.append(len(header), np.transpose(header))
    ), zstandard.compress(b"".join(body))


def read_run(header: bytes, body: bytes) -> Iterator[Entry]:
    """Decode a front-coded run into entries whose payload is ``(blob, *int_fields)``."""
    fields = decompress_ints(header)
    data = zstandard.decompress(body)
    offset = 0
    string = b""
    if not fields[0]:
        return
    for lcp, suffix_length, blob_length, *int_fields in (
        fields[1:].reshape(-1, fields[0]).T.tolist()
    ):
        blob_end = offset + blob_length
        string = string[:lcp] + data[blob_end : blob_end + suffix_length]
        yield lcp, string, (data[offset:blob_end], *int_fields)
        offset = blob_end + suffix_length


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs using a loser tree whose nodes store the loser's LCP with the winner.

    The previous winner's successor and all losers on its path have a known LCP with it. The string
    with the longer LCP sorts first, so bytes are compared only on a tie, starting after the prefix.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, EXHAUSTED) for run in runs]
    losers, lcps = [0] * num_runs, [0] * num_runs

    def update_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        """Compare ``run`` with the run stored at ``node``, store the loser and return the winner."""
        stored_run, stored_lcp = losers[node], lcps[node]
        if stored_lcp > lcp:
            losers[node], lcps[node] = run, lcp
            return stored_run, stored_lcp
        if stored_lcp == lcp >= 0:
            key = heads[run][1]
            stored_key = heads[stored_run][1]
            offset = lcps[node] = common_prefix_length(key, stored_key, lcp)
            if stored_key[offset : offset + 1] < key[offset : offset + 1]:
                losers[node] = run
                return stored_run, lcp
        return run, lcp

    def build_subtree(node: int) -> tuple[int, int]:
        if node >= num_runs:
            return node - num_runs, heads[node - num_runs][0]
        losers[node], lcps[node] = build_subtree(2 * node)
        return update_node(node, *build_subtree(2 * node + 1))

    run, lcp = build_subtree(1)
    while lcp >= 0:
        yield lcp, heads[run][1], heads[run][2]
        heads[run] = next(runs[run], EXHAUSTED)
        lcp, node = heads[run][0], (run + num_runs) // 2
        while node:
            if lcps[node] >= lcp:
                run, lcp = update_node(node, run, lcp)
            node //= 2
