"""SentencePiece encoding and decoding that matches the output of the ``sentencepiece`` library.

Supports BPE models with byte fallback and no normalization other than adding a leading space.
Each distinct word is encoded once, using :mod:`sandglass.llm.backtracking`. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sandglass.llm.backtracking import BacktrackingEncoder
from sandglass.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    get_value_sizes,
    make_sliced_udf,
    split_by_size,
    make_struct_array,
    get_utf8_buffers,
)
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.word_cache import WordCache

# Represents a space in model pieces. It is also treated as a space in input text.
SPACE_MARK = "▁"

_NORMAL = ModelProto.SentencePiece.NORMAL
_BYTE = ModelProto.SentencePiece.BYTE
_UNSUPPORTED_TYPES = (
    ModelProto.SentencePiece.USER_DEFINED,
    ModelProto.SentencePiece.UNUSED,
)
_ID_LISTS = pa.list_(pa.int32())
_DECODED_IDS = 2**18


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode ``text`` into an ``ids`` column, without BOS or EOS ids. Null or empty text yields an empty array.

    All other columns are preserved. Raises ``ValueError`` for unsupported models, which would encode incorrectly.
    """
    encode_udf = _make_codec_udf(
        docs.sparkSession, model_path, PieceCodec.encode, "array<int>"
    )
    return docs.withColumn("ids", encode_udf(null_to_empty("text")))


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Null ids are skipped, and a null array yields an empty string."""
    decode_udf = _make_codec_udf(
        encoded_df.sparkSession, model_path, PieceCodec.decode, "string"
    )
    return encoded_df.withColumn(
        "text", decode_udf(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    )


def round_trip_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text.

    Unlike chaining the encode and decode steps, this needs only one Python worker per task.
    """
    round_trip_udf = _make_codec_udf(
        docs.sparkSession,
        model_path,
        PieceCodec.round_trip,
        "ids array<int>, decoded string",
    )
    return docs.select(
        "doc_id", round_trip_udf(null_to_empty("text")).alias("both")
    ).select("doc_id", "both.*")


def text_pieces(model: bytes) -> list[str]:
    """Return the normal (text) pieces of a serialized model, with space markers replaced by spaces."""
    return [
        _piece_to_text(piece)
        for piece in ModelProto.FromString(model).pieces
        if piece.type == _NORMAL
    ]


class PieceCodec:
    """Encodes and decodes Arrow arrays using a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self._serialized = model
        self._model = ModelProto.FromString(model)
        pieces = list(enumerate(self._model.pieces))
        self._ids = {
            _piece_to_text(piece): piece_id
            for piece_id, piece in pieces
            if piece.type == _NORMAL
        }
        self._byte_ids = {
            int(piece.piece[1:-1], 16): piece_id
            for piece_id, piece in pieces
            if piece.type == _BYTE
        }
        self._characters = frozenset(text for text in self._ids if len(text) == 1)
        self._cache = WordCache(self._encode_words, _ID_LISTS)
        check_model(self._model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_offsets = split_before_spaces(texts)
        distinct_ids, indices = self._cache.look_up(words)
        ids = distinct_ids.take(indices)
        return make_list_array(ids.offsets.to_numpy()[word_offsets], ids.flatten())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            [
                self._decode(id_lists[row_slice])
                for row_slice in split_by_size(get_value_sizes(id_lists), _DECODED_IDS)
            ]
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and then decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return make_struct_array(ids=ids, decoded=self.decode(ids))

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        ids = flat_ids.drop_null().to_numpy()
        offsets = sizes_to_offsets(flat_ids.is_valid().to_numpy(False))[
            sizes_to_offsets(get_value_sizes(id_lists))
        ]
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._model.pieces):
            raise ValueError(
                f"Ids must lie between 0 and {len(self._model.pieces) - 1}."
            )
        surface_indices = ids.copy()
        surface_indices[offsets[:-1][np.diff(offsets) > 0]] += len(self._model.pieces)
        texts = pc.binary_join(
            make_list_array(offsets, self._surfaces.take(surface_indices)), ""
        )
        # Fall back to the library for the rare rows with control ids or bytes that may not be valid UTF-8.
        fallback_rows = np.flatnonzero(texts.is_null().to_numpy(False))
        fallback_texts = [
            self._library.decode(ids[offsets[row] : offsets[row + 1]].tolist())
            for row in fallback_rows
        ]
        return pc.replace_with_mask(
            texts, texts.is_null(), pa.array(fallback_texts, pa.string())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encode = self._encoder.encode
        is_known = self._characters.issuperset
        ids = [
            encode(word) if is_known(word) else self._encode_with_bytes(word)
            for word in words.to_numpy(False)
        ]
        return pa.array(ids, _ID_LISTS)

    def _encode_with_bytes(self, word: str) -> list[int]:
        """Encode a word using byte fallback for out-of-vocabulary characters, which are never merged."""
        ids = []
        for is_known, characters in groupby(word, self._characters.__contains__):
            segment = "".join(characters)
            ids += (
                self._encoder.encode(segment)
                if is_known
                else [self._byte_ids[byte] for byte in segment.encode()]
            )
        return ids

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        ranks = {
            text: -self._model.pieces[piece_id].score
            for text, piece_id in self._ids.items()
        }
        return BacktrackingEncoder(self._ids, ranks)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface forms indexed by id, followed by their start-of-text variants; null where context-dependent."""
        ascii_bytes = {
            piece_id: chr(byte)
            for byte, piece_id in self._byte_ids.items()
            if byte < 0x80
        }
        inner_forms = ascii_bytes | {
            piece_id: text for text, piece_id in self._ids.items()
        }
        leading_forms = ascii_bytes | {
            piece_id: text.removeprefix(" ") for text, piece_id in self._ids.items()
        }
        ids = range(len(self._model.pieces))
        return pa.array(
            [*map(inner_forms.get, ids), *map(leading_forms.get, ids)], pa.string()
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)


def check_model(model: ModelProto) -> None:
    """Raise ``ValueError`` unless the model gives the same ids for text pre-split by :func:`split_before_spaces`."""
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_texts = {
        _piece_to_text(piece) for piece in model.pieces if piece.type == _NORMAL
    }
    requirements = {
        "be of type BPE with byte fallback": trainer.model_type == TrainerSpec.BPE
        and trainer.byte_fallback,
        "not normalize text": not (
            normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or model.denormalizer_spec.precompiled_charsmap
        ),
        "put a marked space before the text": (
            normalizer.add_dummy_prefix
            and normalizer.escape_whitespaces
            and not trainer.treat_whitespace_as_suffix
        ),
        "have no user-defined or unused pieces": all(
            piece.type not in _UNSUPPORTED_TYPES for piece in model.pieces
        ),
        "have no piece that spans words": all(
            " " not in text.lstrip(" ") for text in piece_texts
        ),
        "have a piece for each character of its pieces": piece_texts.issuperset(
            "".join(piece_texts)
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The SentencePiece model must {' and '.join(unmet)}.")


def _piece_to_text(piece: ModelProto.SentencePiece) -> str:
    return piece.piece.replace(SPACE_MARK, " ")


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading spaces. Return the flattened words and each text's offset into them."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(
            pc.if_else(get_value_sizes(texts) > 0, " ", ""), texts, ""
        )
    )
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    boundaries = np.flatnonzero(is_word_start)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return words, np.searchsorted(boundaries, offsets)


def _make_codec_udf(
    spark: SparkSession,
    model_path: str,
    method: Callable[[PieceCodec, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column], Column]:
    model = Path(model_path).read_bytes()
    # Fail fast on the driver for an unsupported model, rather than in every task.
    _get_codec(model)
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_sliced_udf(
        spark,
        lambda values: method(_get_codec(broadcast_model.value), values),
        result_type,
    )


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the per-process codec, whose caches are reused across tasks."""
    return PieceCodec(model)
