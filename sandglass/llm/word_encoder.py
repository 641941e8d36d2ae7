"""Text encoding that matches the ``tokenizers`` library while minimizing calls to it.

There are two fast paths, each enabled only if it produces the same token ids on probe inputs.
If the tokenizer ignores whitespace, each distinct word is encoded once. If it also preprocesses Latin letters
one character at a time and splits off trailing punctuation, such words are passed directly to its model, which
takes a third of the time.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sandglass.llm.batches import make_list_array, split_words
from sandglass.llm.word_cache import WordCache

_ID_LISTS = pa.list_(pa.int32())

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]*)([{re.escape(string.punctuation)}]*)")

_SPACING_PROBE = " One  two,\tthree\r\n4 5\x0b. it 's\x0cend "
_PLAIN_PROBES = (
    *(f"{c}a{c}{c}" for c in _LETTERS),
    *(f"Its{mark}{mark}." for mark in string.punctuation),
    _LETTERS,
)


class WordEncoder:
    """Encodes Arrow arrays of texts, without adding special tokens, using a JSON tokenizer definition."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._spellings = {ord(letter): self._prepare(letter) for letter in _LETTERS}
        self._ask_about_ending = lru_cache(2**12)(self._ask)
        self._by_word = self._ask(_SPACING_PROBE) == sum(
            map(self._ask, _SPACING_PROBE.split()), []
        )
        encode_word = (
            self._ask_model
            if self._by_word and self._model_takes_plain_words()
            else self._ask
        )
        self._cache = WordCache(
            lambda words: pa.array(
                [*map(encode_word, words.to_numpy(False))], _ID_LISTS
            ),
            _ID_LISTS,
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        if not self._by_word:
            return pa.array(
                [
                    np.array([*self._ask(text), end_id], np.int32)
                    for text in texts.to_pylist()
                ],
                _ID_LISTS,
            )
        words, word_offsets = split_words(texts)
        distinct_ids, indices = self._cache.look_up(words)
        ids = distinct_ids.take(indices)
        offsets = ids.offsets.to_numpy()[word_offsets]
        return make_list_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
        )

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ask_model(self, word: str) -> list[int]:
        if not (word_match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._ask(word)
        letters, trailing_punctuation = word_match.groups()
        tokens = self._tokenize(letters.translate(self._spellings))
        return [token.id for token in tokens] + self._ask_about_ending(
            trailing_punctuation
        )

    def _prepare(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _model_takes_plain_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(_PLAIN_WORD_PATTERN.fullmatch(token.content) for token in added_tokens):
            return False
        return all(self._ask_model(word) == self._ask(word) for word in _PLAIN_PROBES)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return the worker's shared encoder, so its cache is reused across tasks."""
    return WordEncoder(definition)
