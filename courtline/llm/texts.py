"""Arrow text columns as flat arrays of bytes, characters or words. Null texts count as empty."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from courtline.llm.arrays import offsets, concat_ranges

SPACE = 0x20


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given sorted, half-open byte spans from ``text``."""
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by a space, and return the bytes and text offsets."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    return data, offsets([len(text) + 1 for text in texts])


def map_characters(
    texts: list[bytes], encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``concat_texts``, but emit ``encode_char(character)`` instead of each character's bytes."""
    strings = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    distinct_code_points = counts.nonzero()[0]
    lookup = np.zeros(len(counts), np.uint32)
    lookup[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], offsets([len(string) + 1 for string in strings])


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace."""

    data: np.ndarray
    """All words, each followed by one space."""
    starts: np.ndarray
    """The bounds of the words in ``data``."""
    bounds: np.ndarray
    """The bounds of the texts, counted in words."""
    origins: np.ndarray
    """The byte at which each word starts in its own text."""

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        raw, text_bounds = concat_texts(texts)
        in_word = (raw != SPACE) & ((raw < 0x09) | (raw > 0x0D))
        edges = np.diff(in_word, prepend=False).nonzero()[0]
        raw_starts, raw_ends = edges[0::2], edges[1::2]
        in_word[raw_ends] = True
        data = raw[in_word]
        starts = offsets(raw_ends - raw_starts + 1)
        data[starts[1:] - 1] = SPACE
        bounds = np.searchsorted(raw_starts, text_bounds)
        return cls(
            data,
            starts,
            bounds,
            raw_starts - np.repeat(text_bounds[:-1], np.diff(bounds)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def spans(
        self, word_indices: np.ndarray, length
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``data`` and the start and end byte offsets of ``length`` words from each index."""
        return (
            self.data,
            self.starts[word_indices],
            self.starts[word_indices + length] - 1,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1
