"""Pre-tokenization that preserves total token counts, for ``sentencepiece`` and ``tokenizers`` vocabularies.

Text is split at word boundaries only if the vocabulary definition shows that no tokenizer step crosses them.
Otherwise, the whole text is treated as a single pre-token, which is slower but still exact.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from sandglass.llm.batches import get_utf8_buffers
from sandglass.llm.pieces import check_model, split_before_spaces

# UTF-8 encodings of all whitespace characters. The highest is the ideographic space (U+3000).
_WHITESPACE_BYTES = [
    char.encode() for char in map(chr, range(0x3001)) if char.isspace()
]

# Known ``tokenizers`` pipeline steps, listed with only the relevant settings. These normalizers preserve every
# boundary between a word and a space.
_BOUNDARY_PRESERVING_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# These normalizers delete or pad characters, so a boundary may end up inside a run of whitespace.
_WHITESPACE_ALTERING_NORMALIZERS = [
    {"type": "BertNormalizer"},
    {"type": "StripAccents"},
]
# These pre-tokenizers split at every boundary, and either keep or drop the whitespace.
_WHITESPACE_KEEPING_PRE_TOKENIZERS = [{"type": "ByteLevel", "use_regex": True}]
_WHITESPACE_DROPPING_PRE_TOKENIZERS = [
    *({"type": name} for name in ("BertPreTokenizer", "Whitespace", "WhitespaceSplit")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class PieceVocabulary:
    """A serialized ``sentencepiece`` model. ``adds_up`` is true if token counts are additive across words."""

    model: bytes
    adds_up: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceVocabulary:
        """Parse a vocabulary from the contents of a model file."""
        model = ModelProto.FromString(content)
        try:
            check_model(model)
        except ValueError:
            return cls(content, adds_up=False)
        # Each word already includes its leading space.
        model.normalizer_spec.add_dummy_prefix = False
        return cls(model.SerializeToString(), adds_up=True)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and each text's offset into them."""
        return split_before_spaces(texts) if self.adds_up else _keep_unsplit(texts)

    def lengths(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens that ``sentencepiece`` produces for each pre-token."""
        encoded = _load_processor(self.model).encode(
            pre_tokens.to_numpy(False).tolist(), num_threads=1
        )
        return pa.array(map(len, encoded), pa.int64())


@dataclass(frozen=True)
class JsonVocabulary:
    """A ``tokenizers`` JSON definition. ``adds_up`` is true if token counts are additive across words."""

    definition: str
    adds_up: bool

    @classmethod
    def parse(cls, content: bytes) -> JsonVocabulary:
        """Parse a vocabulary from the contents of a ``.json`` file."""
        definition = content.decode()
        tokenizer = _tokenizer(definition)
        return cls(
            definition,
            adds_up=_preserves_pre_token_boundaries(tokenizer)
            and not _added_token_spans_boundary(tokenizer),
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """See :meth:`PieceVocabulary.split`."""
        return _split_before_whitespace(texts) if self.adds_up else _keep_unsplit(texts)

    def lengths(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens that ``tokenizers`` produces for each pre-token."""
        encode = _tokenizer(self.definition).encode
        return pa.array(
            [
                len(encode(pre_token, add_special_tokens=False))
                for pre_token in pre_tokens.to_numpy(False)
            ],
            pa.int64(),
        )


Vocabulary = PieceVocabulary | JsonVocabulary


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary, treating ``.json`` files as ``tokenizers`` format and all others as ``sentencepiece``."""
    vocabulary_cls = JsonVocabulary if Path(path).suffix == ".json" else PieceVocabulary
    return vocabulary_cls.parse(Path(path).read_bytes())


def _preserves_pre_token_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's model receives the same words with and without pre-splitting the text."""
    config = json.loads(tokenizer.to_str())
    first_step, *later_steps = _flatten_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    safe_normalizers = (
        _BOUNDARY_PRESERVING_NORMALIZERS + _WHITESPACE_ALTERING_NORMALIZERS
        if _matches_known_step(first_step, _WHITESPACE_DROPPING_PRE_TOKENIZERS)
        else _BOUNDARY_PRESERVING_NORMALIZERS
    )
    return (
        all(
            _matches_known_step(step, safe_normalizers)
            for step in _flatten_steps(config["normalizer"], "normalizers")
        )
        and _matches_known_step(
            first_step,
            _WHITESPACE_KEEPING_PRE_TOKENIZERS + _WHITESPACE_DROPPING_PRE_TOKENIZERS,
        )
        # Later steps process one word at a time, but Metaspace can treat the first word of a text differently.
        and all(step["type"] != "Metaspace" for step in later_steps)
    )


def _added_token_spans_boundary(tokenizer: Tokenizer) -> bool:
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return any(
        token.rstrip or " " in token.content + normalize(token.content)
        for token in added_tokens
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    """Flatten a step config into a list of steps, expanding sequences nested under ``children_key``."""
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if children_key in step
        else [step]
    )


def _matches_known_step(step: dict, known_steps: list[dict]) -> bool:
    return any(known_step.items() <= step.items() for known_step in known_steps)


def _keep_unsplit(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.string()), np.arange(len(texts) + 1)


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that starts a run of whitespace."""
    data, offsets = get_utf8_buffers(texts)
    space_positions = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        space_positions[~_follows_whitespace(data, space_positions)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens.cast(pa.string()), np.searchsorted(boundaries, offsets)


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each byte position in the UTF-8 data is preceded by a whitespace character."""
    preceding_bytes = np.ndarray(
        len(data) + 1, ">u4", np.pad(data, (4, 0)), strides=(1,)
    )[positions]
    whitespace_codes = [int.from_bytes(encoded) for encoded in _WHITESPACE_BYTES]
    return np.logical_or.reduce(
        [
            np.isin(preceding_bytes & mask, whitespace_codes)
            for mask in (0xFF, 0xFFFF, 0xFFFFFF)
        ]
    )


@lru_cache(maxsize=1)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
