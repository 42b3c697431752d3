"""Byte-pair encoding of single words (Sennrich, Haddow and Birch, 2016) from a tokenizer file."""

import json
import re
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

# Unsupported options: with any of these set, this encoder's IDs would differ from the tokenizer's.
MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
TOKEN_OPTIONS = "single_word lstrip rstrip normalized".split()


class WordEncoder(NamedTuple):
    """A BPE vocabulary that drops white space, so that each word can be encoded on its own.

    The file's normalizer and splitter run as they are, as ids depend on their Unicode tables.
    """

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    word_end: str
    special: re.Pattern
    normalizer: Normalizer | None
    splitter: PreTokenizer

    @classmethod
    def load(cls, path: str) -> "WordEncoder":
        text = Path(path).read_text("utf-8")
        config = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        model = config["model"]
        added_tokens = config["added_tokens"]
        combined_ids, *per_word_ids = (
            tokenizer.encode(probe, add_special_tokens=False).ids
            for probe in (" a\n b", "a", "b")
        )
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in MODEL_OPTIONS)
            or any(token[option] for token in added_tokens for option in TOKEN_OPTIONS)
            or tokenizer.pre_tokenizer is None
            or combined_ids != per_word_ids[0] + per_word_ids[1]
        ):
            raise ValueError(
                f"{path} is not a plain BPE vocabulary that drops white space"
            )
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(
            tokenizer.get_vocab(),
            {tuple(pair): rank for rank, pair in enumerate(merges, 1)},
            model.get("end_of_word_suffix") or "",
            re.compile(f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"),
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )

    def encode(self, word: str) -> list[int]:
        return next(self.encode_each([word]))

    def encode_each(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token IDs. Case and punctuation variants share cached merge results."""
        cached_merge = cache(self._merged)
        for word in words:
            ids = []
            for index, part in enumerate(self.special.split(word)):
                if index % 2:
                    ids.append(self.ids[part])
                    continue
                part = (
                    part
                    if self.normalizer is None
                    else self.normalizer.normalize_str(part)
                )
                for pre_token, _ in self.splitter.pre_tokenize_str(part):
                    ids += cached_merge(pre_token)
            yield ids

    def _merged(self, pre_token: str) -> list[int]:
        """Apply BPE merges in rank order, leftmost first on ties, and return the token IDs."""
        get_rank = self.ranks.get
        # The trailing None is a sentinel for both ends of the word.
        symbols = [*pre_token[:-1], pre_token[-1] + self.word_end, None]
        next_pos = list(range(1, len(symbols)))
        prev_pos = list(range(-1, len(pre_token)))
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right = symbols[pos], symbols[next_pos[pos]]
            if get_rank((left, right)) != rank:
                continue
            merged = symbols[pos] = left + right
            symbols[next_pos[pos]] = None
            successor = next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[successor] = pos
            if rank := get_rank((symbols[prev_pos[pos]], merged)):
                heappush(heap, (rank, prev_pos[pos]))
            if rank := get_rank((merged, symbols[successor])):
                heappush(heap, (rank, pos))
        return [
            token_id
            for token_id in map(self.ids.get, filter(None, symbols))
            if token_id is not None
        ]
