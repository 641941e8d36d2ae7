"""First-order Markov models of the characters in random strings and in ordinary identifiers."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.arrays import array_literal, bind_once, map_sliding_windows

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Interpolation weight of the character-class model in each transition probability. It prevents words from
# languages missing from the training samples from being scored as random.
CLASS_SHARE = 0.5

_CHAR_TO_CLASS = {
    char: char_class for char_class in CHARACTER_CLASSES for char in char_class
}
_BIGRAMS = tuple(product(ALPHABET, repeat=2))


@dataclass(frozen=True)
class CharacterModel:
    """Log-likelihood ratio of each character bigram in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> CharacterModel:
        """Fit on the bigrams of rows with non-null ``token`` and ``is_secret``. With no data, every ratio is 1."""
        bigrams = samples.dropna(subset=["token", "is_secret"]).select(
            "is_secret", F.explode(_get_bigram_indices(F.col("token")))
        )
        counts = {True: Counter(), False: Counter()}
        for is_secret, bigram_index, count in (
            bigrams.dropna().groupBy(bigrams.columns).count().collect()
        ):
            counts[is_secret][_BIGRAMS[bigram_index]] = count
        secret_probs = _estimate_transition_probs(counts[True])
        identifier_probs = _estimate_transition_probs(counts[False])
        return cls(
            tuple(
                round(math.log(p / q), 3)
                for p, q in zip(secret_probs, identifier_probs)
            )
        )

    def score(self, token: Column) -> Column:
        """Return the mean bigram log-likelihood ratio, or 0 with no bigrams. Skips characters outside ``ALPHABET``."""

        def look_up_ratios(table: Column) -> Column:
            return F.transform(
                _get_bigram_indices(token),
                lambda index: F.zeroifnull(F.get(table, index)),
            )

        # Spark evaluates local relations before constant folding, so it would otherwise rebuild the table per bigram.
        ratios = bind_once(
            array_literal(self.log_ratios, "array<double>"), look_up_ratios
        )
        return bind_once(
            ratios,
            lambda values: F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
            / F.size(values),
        )


def _get_bigram_indices(token: Column) -> Column:
    """Return the index in ``_BIGRAMS`` of each bigram in the token, or a single null if there are none."""
    char_indices = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET)) - 1
    )
    valid_indices = F.filter(char_indices, lambda index: index >= 0)
    return bind_once(
        valid_indices,
        lambda indices: map_sliding_windows(
            indices, 2, lambda pair: F.get(pair, 0) * len(ALPHABET) + F.get(pair, 1)
        ),
    )


def _estimate_transition_probs(counts: Counter[tuple[str, str]]) -> list[float]:
    """Estimate P(second | first) for each bigram, with add-one smoothing."""
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_pair_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count
        class_totals[_CHAR_TO_CLASS[first]] += count

    def estimate_prob(first: str, second: str) -> float:
        from_class = _CHAR_TO_CLASS[first]
        to_class = _CHAR_TO_CLASS[second]
        class_prob = (class_pair_counts[from_class, to_class] + len(to_class)) / (
            class_totals[from_class] + len(ALPHABET)
        )
        char_prob = (counts[first, second] + 1) / (char_totals[first] + len(ALPHABET))
        return CLASS_SHARE * class_prob / len(to_class) + (1 - CLASS_SHARE) * char_prob

    return [estimate_prob(*bigram) for bigram in _BIGRAMS]
