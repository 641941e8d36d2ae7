"""Toxicity scoring by k-nearest neighbours (k-NN) over labelled examples, which are returned as evidence.

Texts are TF-IDF vectors over the examples' full vocabulary, and the cosine similarity search is exact. Abuse is
usually a few words in a long text, so plain TF-IDF would only retrieve examples on the same topic. Each term's
IDF is therefore boosted according to how strongly it predicts the toxic label; see :mod:`sandglass.llm.terms`.
The neighbours' distance-weighted vote is calibrated to a probability with Platt scaling, fitted on the
examples' leave-one-out votes (Platt, "Probabilistic Outputs for Support Vector Machines", 1999).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    get_value_sizes,
    make_sliced_udf,
    make_struct_array,
)
from sandglass.llm.block_max import BlockMaxIndex, SparseVectors
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.sampling import sample_texts, limit_bytes_per_label
from sandglass.llm.terms import count_terms, compute_term_emphasis, compute_idf, sigmoid
from sandglass.sources.scratch import materialize

# These limits cap the labelled sample, and therefore the size of the model broadcast to every worker.
EXAMPLES_PER_LABEL = 5_000
BYTES_PER_LABEL = 32 * 2**20

NEIGHBOURS = 15

# A neighbour's weight is 1 / (distance + DISTANCE_OFFSET), where distance = 1 - cosine similarity.
DISTANCE_OFFSET = 0.1

# A search uses about 100 bytes of memory per byte of text, in addition to the index.
_SEARCH_SLICE_BYTES = 2**20

_NEWTON_STEPS = 50
_EVIDENCE_TYPE = "array<struct<doc_id: bigint, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class LabelledExamples:
    """Labelled documents sorted by id, with their term ``counts`` and the weight of each term."""

    doc_ids: np.ndarray
    labels: np.ndarray
    counts: SparseVectors
    terms: pa.Array
    term_weights: np.ndarray

    def nearest(self, texts: pa.Array, k: int) -> pa.ListArray:
        """For each text, return ``doc_id``, ``toxic`` and ``cosine`` of the ``k`` nearest examples sharing a term."""
        indices, similarities = self._index.search(
            self._unit_vectors(count_terms(texts, self.terms)), k
        )
        is_hit = similarities > 0
        hits = make_struct_array(
            doc_id=self.doc_ids[indices[is_hit]],
            toxic=self.labels[indices[is_hit]],
            cosine=similarities[is_hit],
        )
        return make_list_array(sizes_to_offsets(is_hit.sum(axis=1)), hits)

    @cached_property
    def _index(self) -> BlockMaxIndex:
        vectors = self._unit_vectors(self.counts)
        # A text's most frequent term is a proxy for its language; its unit vector's L1 norm reflects weight concentration.
        top_term_keys = np.zeros(len(vectors), np.int64)
        np.maximum.at(
            top_term_keys,
            vectors.rows(),
            self.counts.weights.astype(np.int64) << 32 | self.counts.terms,
        )
        order = np.lexsort(
            (vectors.sums(vectors.weights), top_term_keys.astype(np.int32), self.labels)
        )
        return BlockMaxIndex(vectors, len(self.terms), order)

    def _unit_vectors(self, counts: SparseVectors) -> SparseVectors:
        weights = (1 + np.log(counts.weights)) * self.term_weights[counts.terms]
        weights /= np.repeat(np.sqrt(counts.sums(weights**2)), np.diff(counts.offsets))
        return replace(counts, weights=weights)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier made up of broadcast examples, class weights and calibration coefficients.

    ``stands_for`` holds the (clean, toxic) class weights: the number of labelled documents per sampled example.
    """

    examples: Broadcast[LabelledExamples]
    stands_for: tuple[float, float]
    neighbours: int
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_label: int = EXAMPLES_PER_LABEL,
        bytes_per_label: int = BYTES_PER_LABEL,
        n_neighbours: int = NEIGHBOURS,
    ) -> ToxicityModel:
        """Fit on a sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1. Other labels are ignored.

        Each class is capped at ``examples_per_label`` untruncated texts and ``bytes_per_label`` bytes. Document
        frequencies are computed over all of ``docs``, and class proportions over all of ``labels``.
        """
        labels = labels.select(
            "doc_id", F.col("toxic").cast("int").alias("label")
        ).filter(F.col("label").isin(0, 1))
        sample = limit_bytes_per_label(
            materialize(sample_texts(docs, labels, examples_per_label, 2), "examples"),
            bytes_per_label,
        )
        terms, emphasis = compute_term_emphasis(sample)
        examples = _vectorize_examples(
            sample, terms, emphasis * compute_idf(docs, terms)
        )
        label_counts = dict(labels.groupBy("label").count().collect())
        sample_counts = np.bincount(examples.labels, minlength=2)
        class_weights = tuple(
            label_counts.get(label, 0) / max(int(sample_counts[label]), 1)
            for label in (0, 1)
        )

        # Workers reuse broadcast values across tasks, which also preserves the cached index.
        broadcast_examples = docs.sparkSession.sparkContext.broadcast(examples)
        neighbours_excluding_self = F.slice(
            F.filter("nearest", lambda example: example["doc_id"] != F.col("doc_id")),
            1,
            n_neighbours,
        )
        neighbours_df = sample.withColumn(
            "nearest",
            _find_nearest_neighbours(docs, broadcast_examples, n_neighbours + 1),
        )
        votes = (
            neighbours_df.select(
                "doc_id",
                _weighted_vote(neighbours_excluding_self, class_weights).alias("vote"),
            )
            .toArrow()
            .sort_by("doc_id")["vote"]
        )
        coefficients = _fit_logistic(
            votes.to_numpy(), examples.labels, np.take(class_weights, examples.labels)
        )
        return cls(broadcast_examples, class_weights, n_neighbours, *coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability as ``score``, and the nearest examples as ``evidence``.

    Each example has its ``doc_id``, ``toxic`` label and ``cosine`` similarity; ties go to the lower id. A text
    that shares no term with any example, such as a null or empty one, has no evidence and is scored as if all its
    neighbours were clean. A model without examples always scores 0. No shuffle is required.
    """
    log_odds = (
        model.slope * _weighted_vote(F.col("evidence"), model.stands_for)
        + model.intercept
    )
    neighbours_df = docs.select(
        "doc_id",
        _find_nearest_neighbours(docs, model.examples, model.neighbours).alias(
            "evidence"
        ),
    )
    return neighbours_df.select(
        "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "evidence"
    )


def _find_nearest_neighbours(
    docs: DataFrame, examples: Broadcast[LabelledExamples], k: int
) -> Column:
    def search(texts: pa.Array) -> pa.ListArray:
        return examples.value.nearest(texts, k)

    return make_sliced_udf(
        docs.sparkSession, search, _EVIDENCE_TYPE, _SEARCH_SLICE_BYTES
    )(null_to_empty("text"))


def _weighted_vote(neighbours: Column, class_weights: tuple[float, float]) -> Column:
    """Return the fraction of total neighbour weight that is toxic, or 0 if there are no neighbours."""

    def sum_label_weights(label: int) -> Column:
        similarities = F.filter(neighbours, lambda example: example["toxic"] == label)[
            "cosine"
        ]
        return F.aggregate(
            similarities,
            F.lit(0.0),
            lambda acc, similarity: acc + 1 / (1 - similarity + DISTANCE_OFFSET),
        )

    clean_weight, toxic_weight = (
        class_weights[label] * sum_label_weights(label) for label in (0, 1)
    )
    return F.zeroifnull(F.try_divide(toxic_weight, clean_weight + toxic_weight))


def _vectorize_examples(
    sample: DataFrame, terms: pa.Array, term_weights: np.ndarray
) -> LabelledExamples:
    broadcast_terms = sample.sparkSession.sparkContext.broadcast(terms)

    def vectorize(texts: pa.Array) -> pa.ListArray:
        counts = count_terms(texts, broadcast_terms.value)
        return make_list_array(
            counts.offsets, make_struct_array(term=counts.terms, count=counts.weights)
        )

    counts_col = make_sliced_udf(
        sample.sparkSession, vectorize, "array<struct<term: int, count: int>>"
    )("text")
    table = (
        sample.select("doc_id", "label", counts_col.alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    count_lists = table["counts"].combine_chunks()
    counts = SparseVectors(
        sizes_to_offsets(get_value_sizes(count_lists)),
        *(field.to_numpy() for field in count_lists.flatten().flatten()),
    )
    return LabelledExamples(
        table["doc_id"].to_numpy(),
        table["label"].to_numpy(),
        counts,
        terms,
        term_weights,
    )


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the slope and intercept with Newton's method. Targets are smoothed away from 0 and 1 so both stay finite."""
    if not len(votes):
        return [0.0, -np.inf]
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(votes) - n_toxic + 2)
    )
    # Votes are uninformative when all examples have the same label, so only the intercept is fitted in that case.
    features = np.column_stack(
        [votes * (0 < n_toxic < len(votes)), np.ones(len(votes))]
    )
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predictions = sigmoid(features @ coefficients)
        hessian = (features.T * (weights * predictions * (1 - predictions))) @ features
        coefficients += np.linalg.pinv(hessian) @ (
            features.T @ (weights * (targets - predictions))
        )
    return coefficients.tolist()
