"""Encode text with a `tokenizers` definition that drops whitespace, caching the token ids of each distinct word.

The library spends most of its time on normalisation and pre-tokenisation, tracking offsets that are not needed here.
A run of letters with optional trailing punctuation skips both: each letter's normalised form is precomputed, and the
run is passed directly to the model's merges. All other words fall back to the library's full pipeline.
"""

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waxtally.llm.batches import Ragged, encode_words, split_words

REMEMBERED_WORDS = 1_000_000
# End of the Latin, Greek and Cyrillic blocks. No two letters below this code point compose into one.
LETTERS_END = 0x530
ID_LISTS = pa.list_(pa.uint32())


class WordEncoder:
    """Encodes word by word, matching the library's ids for full texts. Rejects tokenizers for which the two differ."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's  1,\n\nOK\t~ é "
        if self._library_ids(probe) != [
            i for word in probe.split() for i in self._library_ids(word)
        ]:
            raise ValueError("The tokenizer must split at white space and drop it")

        letters = [
            c
            for c in map(chr, range(LETTERS_END))
            if c.isalpha() and self._stays_in_word(c)
        ]
        punctuation = [
            c for c in string.punctuation if self._pre_tokens(f"a{c}") == ["a", c]
        ]
        self._spelling = {
            ord(letter): self._pre_tokens(letter)[0] for letter in letters
        }
        self._plain = re.compile(
            f"([{''.join(letters)}]+)([ {re.escape(''.join(punctuation))}]*)"
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(self._plain.fullmatch(f"a{content}") for content in added_tokens):
            raise ValueError(
                "The tokenizer must have no added token that could be part of a plain word"
            )
        self._merge, self._stop_ids = self._tokenizer.model.tokenize, lru_cache(4096)(
            self._library_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        return encode_words(split_words(texts), self._recalled)

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.large_string()), pa.array(
            [], ID_LISTS
        )

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        words = words.cast(pa.large_string())
        # Building the hash table from the batch and probing it with the cached words is cheaper than the reverse.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        ids, sizes = [], []
        for word in uncached_words.to_numpy(zero_copy_only=False):
            ids += (word_ids := self._ids(word))
            sizes.append(len(word_ids))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, Ragged(np.array(ids, np.uint32), np.array(sizes)).lists()]
        )
        return self._word_ids.take(cache_indices)

    def _ids(self, word: str) -> list[int]:
        if match := self._plain.fullmatch(word):
            return [
                token.id for token in self._merge(match[1].translate(self._spelling))
            ] + self._stop_ids(match[2])
        return self._library_ids(word)

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _stays_in_word(self, letter: str) -> bool:
        """Return whether a letter normalises the same alone, mid-word and at a word's end, without splitting it."""
        standalone = self._pre_tokens(letter)
        return len(standalone) == 1 and self._pre_tokens(f"a{letter}" * 2) == [
            f"a{standalone[0]}" * 2
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
