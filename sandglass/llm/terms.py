"""Term extraction and weighting for similarity search over labelled examples."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.llm.arrays import bind_once, map_sliding_windows
from sandglass.llm.batches import (
    prepare_workers,
    get_value_sizes,
    split_by_size,
    get_utf8_buffers,
    split_words,
)
from sandglass.llm.block_max import SparseVectors
from sandglass.llm.corpus import WORD, null_to_empty
from sandglass.sources.scratch import materialize

# Longer words are also counted under a prefix of this many characters, as language-independent stemming.
STEM_LENGTH = 6

# Each term is modelled as either a marker of a label or independent of it. These are the prior odds of being a
# marker, the factor by which a marker raises the odds of the label, and the extra weight a marker receives.
MARKER_ODDS = 1e-3
MARKER_LIFT = 100
MARKER_EMPHASIS = 100

_SHINGLE_WORDS = 5
_MIN_HASHES = 4

# Fixed-point scale for example weights. Integer sums do not depend on aggregation order.
_PARTS = 2**16

_NORMALIZATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
).lower()


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseVectors:
    """Return a sparse vector of term counts for each text, indexed by position in ``vocabulary``."""
    offsets, word_ids, word_forms = _extract_words_and_stems(texts)
    # Probing with the vocabulary builds the hash table on the smaller side.
    form_indices = pc.index_in(vocabulary, value_set=word_forms.dictionary)
    term_ids = np.full(len(word_forms.dictionary) + 1, -1)
    term_ids[form_indices.drop_null().to_numpy()] = np.flatnonzero(
        form_indices.is_valid()
    )
    return _build_count_vectors(
        offsets, word_ids, term_ids[word_forms.indices.fill_null(-1).to_numpy()]
    )


def compute_term_emphasis(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary of ``examples`` and each term's emphasis (weight multiplier).

    ``examples`` must be a bounded sample with ``doc_id``, ``text`` and a ``label`` of 0 or 1. The emphasis is
    1 plus ``MARKER_EMPHASIS`` times the posterior probability that the term is a marker of label 1.
    """

    def sum_term_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(get_value_sizes(batch["text"])):
                offsets, word_ids, word_forms = _extract_words_and_stems(
                    batch["text"][chunk]
                )
                counts = _build_count_vectors(
                    offsets, word_ids, word_forms.indices.fill_null(-1).to_numpy()
                )
                sums = {
                    name: np.bincount(
                        counts.terms, batch[name][chunk].to_numpy()[counts.rows()]
                    ).astype(np.int64)
                    for name in ("having", "marked")
                }
                yield pa.record_batch({"term": word_forms.dictionary, **sums})

    prepare_workers(examples.sparkSession)
    weights = _downweight_near_duplicates(examples)
    sum_exprs = [F.sum(name).alias(name) for name in ("having", "marked")]
    total_weight, positive_weight = weights.agg(*sum_exprs).first()
    weighted_examples = examples.select("doc_id", "text").join(
        F.broadcast(weights), "doc_id"
    )
    partial_sums = weighted_examples.mapInArrow(
        sum_term_weights, "term string, having bigint, marked bigint"
    )
    term_stats = partial_sums.groupBy("term").agg(*sum_exprs).toArrow().sort_by("term")
    doc_freq, positive_doc_freq = (
        term_stats[name].to_numpy() / _PARTS for name in ("having", "marked")
    )
    mean_lift = 1 + (MARKER_LIFT - 1) * (
        positive_weight / total_weight if total_weight else 0
    )
    log_odds = (
        np.log(MARKER_ODDS)
        + positive_doc_freq * np.log(MARKER_LIFT)
        - doc_freq * np.log(mean_lift)
    )
    return term_stats["term"].combine_chunks(), 1 + MARKER_EMPHASIS * sigmoid(log_odds)


def compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(broadcast_vocabulary.value), np.int64)
        for batch in batches:
            for chunk in split_by_size(get_value_sizes(batch["text"])):
                np.add.at(
                    doc_freq,
                    count_terms(batch["text"][chunk], broadcast_vocabulary.value).terms,
                    1,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "having": doc_freq[doc_freq > 0]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        count_doc_frequencies, "term bigint, having bigint"
    )
    term_ids, doc_freq = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum("having").toArrow().columns
    )
    return 1 + np.log(
        (1 + docs.count()) / (1 + np.bincount(term_ids, doc_freq, len(vocabulary)))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Weight each example by the inverse number of same-label examples sharing a MinHash, averaged over its hashes.

    A cluster of near-duplicates then weighs about as much as one text. Otherwise every rare word in a heavily
    duplicated text would look like a marker. ``having`` holds the weight; ``marked`` equals it for label 1, else 0.
    """

    def compute_minhashes(shingles: Column) -> Column:
        seeds = F.sequence(F.lit(1), F.lit(_MIN_HASHES))
        return F.transform(
            seeds,
            lambda seed: F.array_min(
                F.transform(shingles, lambda shingle: F.xxhash64(shingle, seed))
            ),
        )

    words = F.regexp_extract_all("text", F.lit(WORD), 0)
    shingles = bind_once(
        words, lambda arr: map_sliding_windows(arr, _SHINGLE_WORDS, F.xxhash64)
    )
    minhashes = examples.select(
        "doc_id",
        "label",
        F.explode_outer(bind_once(shingles, compute_minhashes)).alias("least_hash"),
    )
    bucket_size = F.count("*").over(Window.partitionBy("label", "least_hash"))
    grouped_by_doc = minhashes.withColumn(
        "part", F.ceil(_PARTS / _MIN_HASHES / bucket_size)
    ).groupBy("doc_id")
    weights = grouped_by_doc.agg(
        F.sum("part").alias("having"),
        F.sum(F.col("part") * F.col("label")).alias("marked"),
    )
    return materialize(weights, "originality")


def _extract_words_and_stems(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return per-text word offsets, each word's dictionary id, and the dictionary words followed by their stems."""
    data, offsets = get_utf8_buffers(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE))
    words, word_offsets = split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    encoded = words.dictionary_encode()
    lowercase_words = pc.utf8_lower(encoded.dictionary)
    has_stem = pc.greater(pc.utf8_length(lowercase_words), STEM_LENGTH)
    stems = pc.if_else(
        has_stem, pc.utf8_slice_codeunits(lowercase_words, 0, STEM_LENGTH), None
    )
    return (
        word_offsets,
        encoded.indices.to_numpy(),
        pa.concat_arrays([lowercase_words, stems]).dictionary_encode(),
    )


def _build_count_vectors(
    offsets: np.ndarray, word_ids: np.ndarray, term_ids: np.ndarray
) -> SparseVectors:
    """Build a count vector per text. ``term_ids`` maps the dictionary words, then their stems, to terms (-1 if none)."""
    row_keys = np.arange(len(offsets)) << 32
    word_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
    keys = np.concatenate(
        [word_row_keys | term_lookup[word_ids] for term_lookup in np.split(term_ids, 2)]
    )
    keys, counts = np.unique(keys[keys >= 0], return_counts=True)
    return SparseVectors(
        np.searchsorted(keys, row_keys), keys.astype(np.int32), counts.astype(np.int32)
    )
