"""Language identification with unigram models over a fixed, shared vocabulary of subword pieces.

Each language has its own probabilities for the same pieces, fitted by expectation-maximisation. A
text's likelihood is summed over all its segmentations, so no language is penalised by a segmentation
that favours another. Pieces do not span words, so the sum factorises over words and each distinct
word is scored once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.llm.batches import (
    SLICE_SIZE,
    prepare_workers,
    get_value_sizes,
    make_sliced_udf,
    split_by_size,
    make_struct_array,
    split_words,
)
from sandglass.llm.corpus import WORD, null_to_empty
from sandglass.llm.lattice import Lattice, Vocabulary, word_log_likelihoods
from sandglass.llm.pieces import text_pieces
from sandglass.llm.sampling import sample_texts
from sandglass.llm.word_cache import COMPUTE_BATCH_BYTES, WordCache
from sandglass.session import get_shuffle_partitions

UNDETERMINED = "und"

DOCUMENTS_PER_LANGUAGE = 500
PASSES = 3
PSEUDO_COUNT = 0.1

# The broadcast model takes four bytes per piece and language, so this allows 2,000 languages of 32,000 pieces.
MAX_MODEL_BYTES = 256 * 2**20

TRAINING_WORD_CHARS = 1_024

# Above this many languages, the slice size is reduced so that workers process less text at a time.
_LANGUAGES_PER_SLICE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models: language labels, log priors and piece log probabilities."""

    piece_model: bytes
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_path: str,
        docs_per_language: int = DOCUMENTS_PER_LANGUAGE,
        max_model_bytes: int = MAX_MODEL_BYTES,
        max_word_chars: int = TRAINING_WORD_CHARS,
    ) -> LanguageModel:
        """Train on the ``text`` of at most ``docs_per_language`` documents for each non-null ``lang``.

        ``vocabulary_path`` points to a SentencePiece model; only its pieces are used. Language priors
        are computed over all rows. Languages whose sample contains no words are skipped.
        Words longer than ``max_word_chars`` characters are split during training, but not during prediction.
        Raises ``ValueError``, before any text is read, if the model would exceed ``max_model_bytes``.
        """
        labels = docs.select("doc_id", F.col("lang").alias("label")).filter(
            F.col("label").isNotNull()
        )
        piece_model = Path(vocabulary_path).read_bytes()
        max_languages = max_model_bytes // (
            np.dtype(np.float32).itemsize * len(_build_vocabulary(piece_model).pieces)
        )
        doc_counts = dict(labels.groupBy("label").count().take(max_languages + 1))
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"There are more than {max_languages} languages. Raise max_model_bytes, now {max_model_bytes}."
            )
        word_pattern = f"{WORD.removesuffix('+')}{{1,{max_word_chars}}}"

        def fit_language(words: pa.Table) -> pa.Table:
            log_probs = _fit_piece_log_probs(
                words["word"].combine_chunks(),
                words["count"].to_numpy(),
                _build_vocabulary(piece_model),
            )
            return pa.table(
                {
                    "label": words["label"][:1],
                    "pieces": [log_probs.astype(np.float32).tobytes()],
                }
            )

        prepare_workers(docs.sparkSession)
        log_probs_by_language = dict(
            sample_texts(docs, labels, docs_per_language, max(len(doc_counts), 1))
            .select(
                "label",
                F.explode(F.regexp_extract_all("text", F.lit(word_pattern), 0)).alias(
                    "word"
                ),
            )
            .groupBy("label", "word")
            .count()
            # An explicit partition count prevents AQE from coalescing these small groups into one task.
            .repartition(
                4 * min(len(doc_counts), get_shuffle_partitions(docs.sparkSession)) + 1,
                "label",
            )
            .groupBy("label")
            .applyInArrow(fit_language, "label string, pieces binary")
            .collect()
        )
        languages = tuple(sorted(log_probs_by_language))
        log_prob_matrix = np.array(
            [
                np.frombuffer(log_probs_by_language[language], np.float32)
                for language in languages
            ]
        ).T.copy()
        return cls(
            piece_model,
            languages,
            np.log([doc_counts[language] for language in languages]),
            log_prob_matrix,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text; see :func:`identify_languages`."""
        if not self.languages:
            return make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return make_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language, summed over the text's words."""
        words, offsets = split_words(texts)
        distinct_scores, indices = self._cache.look_up(words)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        scores_by_language = (
            distinct_scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        )
        return np.column_stack(
            [
                np.bincount(row_indices, scores[indices], len(texts))
                for scores in scores_by_language
            ]
        )

    @cached_property
    def _cache(self) -> WordCache:
        def score_words(words: pa.Array) -> pa.Array:
            scores = word_log_likelihoods(
                _normalize_words(words),
                _build_vocabulary(self.piece_model),
                self.log_probabilities,
            )
            return pa.FixedSizeListArray.from_arrays(
                scores.astype(np.float32).ravel(), len(self.languages)
            )

        return WordCache(score_words, pa.list_(pa.float32(), len(self.languages)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior ``score``, without a shuffle.

    Ties resolve to the first language in code point order. Texts that are null or contain no letters get
    ``und`` and a score of 0, as do all texts if the model has no languages.
    """
    # Workers reuse broadcast values across tasks, which also preserves the model's word cache.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))
    slice_size = (
        SLICE_SIZE
        * _LANGUAGES_PER_SLICE
        // max(len(model.languages), _LANGUAGES_PER_SLICE)
    )
    schema = "lang_pred string, score double"
    predict_udf = make_sliced_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        slice_size,
    )
    return docs.select(
        "doc_id", predict_udf(null_to_empty("text")).alias("prediction")
    ).select("doc_id", "prediction.*")


def _fit_piece_log_probs(
    words: pa.Array, word_counts: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Fit one language's piece log probabilities with EM, starting from a uniform distribution."""
    log_probs = np.full(len(vocabulary.pieces), -np.log(len(vocabulary.pieces)))
    for _ in range(PASSES):
        counts = PSEUDO_COUNT + sum(
            Lattice(_normalize_words(words[batch]), vocabulary).expected_counts(
                log_probs, word_counts[batch]
            )
            for batch in split_by_size(get_value_sizes(words), COMPUTE_BATCH_BYTES)
        )
        log_probs = np.log(counts / counts.sum())
    return log_probs


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and prepend the space that marks a word-initial piece."""
    return pc.binary_join_element_wise(" ", pc.utf8_lower(words.cast(pa.string())), "")


@lru_cache(maxsize=1)
def _build_vocabulary(piece_model: bytes) -> Vocabulary:
    return Vocabulary(text_pieces(piece_model))
