"""Per-document statistics for any space-delimited language, transformed to be roughly normal."""

import numpy as np
import pyarrow as pa

from courtline.llm.arrays import segment_ids, run_bounds, span_hashes
from courtline.llm.texts import Words, as_bytes, map_characters

SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = CLASSES = range(6)
PROSE_PUNCTUATION = ".,;:?'\"()-"
SHORT_WORD_BYTES = 3

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "vocabulary_growth",
    "lower_case",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "commonest_word",
    "echoed_words",
    "repeated_lines",
)


def text_statistics(column: pa.Array) -> np.ndarray:
    """Compute one row of finite ``STATISTICS`` per text, treating null texts as empty.

    Sizes are log-transformed. Proportions use the variance-stabilizing arcsine square root.
    """
    texts = as_bytes(column)
    num_texts = len(texts)
    char_classes, bounds = map_characters(texts, _classify_character)
    class_counts = np.bincount(
        segment_ids(bounds) * len(CLASSES) + char_classes,
        minlength=num_texts * len(CLASSES),
    )
    class_counts = class_counts.reshape(num_texts, -1)[:, LOWER:]
    non_space_counts = class_counts.sum(axis=1)

    words = Words.of(texts)
    word_counts = words.counts
    text_ids = segment_ids(words.bounds)
    hashes = span_hashes(words.data, words.starts[:-1], words.starts[1:])
    keys = text_ids << 44 | (hashes >> 20).view(np.int64)
    short_words = np.bincount(
        text_ids[np.diff(words.starts) <= SHORT_WORD_BYTES + 1], minlength=num_texts
    )
    adjacent_repeats = np.bincount(
        text_ids[1:][keys[1:] == keys[:-1]], minlength=num_texts
    )
    group_bounds = run_bounds(np.sort(keys))
    distinct_words = np.bincount(text_ids[group_bounds[:-1]], minlength=num_texts)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_ids[group_bounds[:-1]], np.diff(group_bounds) - 1)

    lines_by_text = [list(filter(None, text.splitlines())) for text in texts]
    line_counts, distinct_lines = np.array(
        [(len(lines), len(set(lines))) for lines in lines_by_text]
    ).T
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(non_space_counts / np.maximum(word_counts, 1)),
            np.log1p(word_counts / np.maximum(line_counts, 1)),
            np.log(distinct_words + 2) / np.log(word_counts + 2),
            _arcsine_share(class_counts, non_space_counts[:, None]),
            *(
                _arcsine_share(counts, word_counts)
                for counts in (short_words, max_repeats, adjacent_repeats)
            ),
            _arcsine_share(line_counts - distinct_lines, line_counts),
        ]
    )


def _arcsine_share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isnumeric():
        return DIGIT
    return PUNCTUATION if character in PROSE_PUNCTUATION else SYMBOL
