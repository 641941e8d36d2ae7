"""Tests for helpers shared by multiple operators."""

import random
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sandglass.llm.arrays import running, extract_substrings
from sandglass.llm.batches import split_by_size, split_words
from sandglass.llm.corpus import read_corpus, read_documents
from sandglass.llm.id_ranges import IdRanges
from sandglass.llm.sampling import sample_texts
from sandglass.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_string_array,
    words,
)
from tests.support import integers, get_physical_plan, rows_of


@given(st.lists(st.integers(0, 30)))
def test_split_by_size_covers_all_rows_in_bounded_batches(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in split_by_size(np.array(sizes, int), 10)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(batch and sum(batch[:-1]) <= 10 for batch in batches)


def test_splits_words_on_ascii_whitespace_only():
    flat_words, offsets = split_words(
        to_string_array(["skipped", *EDGE_CASE_TEXTS])[1:]
    )
    assert [
        flat_words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [*map(words, EDGE_CASE_TEXTS)]


def test_word_cache_avoids_recomputation_and_stays_correct_after_eviction():
    for max_bytes, fits_in_cache in ((10**6, True), (300, False)):
        cache_misses = []

        def to_upper(new_words, cache_misses=cache_misses):
            cache_misses.extend(new_words.to_pylist())
            return pc.utf8_upper(new_words)

        cache = WordCache(to_upper, pa.string(), max_bytes)
        for seed in range(5):
            batch = generate_text(seed, 200).split()
            values, indices = cache.look_up(to_string_array(batch))
            assert values.take(indices).to_pylist() == [word.upper() for word in batch]
        assert (len(cache_misses) == len(set(cache_misses))) == fits_in_cache


def test_running_sum_and_max(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(50) for _ in range(size)]
        for size in (0, 1, 2, 3, 4, 8, 9, 10, 500)
    ]
    df = spark.createDataFrame(
        pa.table({"values": pa.array(arrays, pa.list_(pa.int32()))})
    )
    result_df = df.select(
        running(F.col("values"), add),
        running(F.col("values"), lambda a, b: F.greatest(a, b)),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ([*accumulate(v)], [*accumulate(v, max)]) for v in arrays
    ]


def test_extract_substrings_slices_by_code_point(spark):
    offsets = [0, 1, 255, 256, 257, 511, 512, 700, 768]
    spans = [
        {"start": start, "end": end}
        for start in offsets
        for end in offsets
        if start <= end
    ]
    texts = [
        "",
        "short",
        "".join(random.Random(1).choices("ab \né語\N{PARTY POPPER}", k=768)),
    ]
    df = spark.createDataFrame(pa.table({"text": texts, "spans": [spans] * len(texts)}))
    actual = [
        substrings
        for (substrings,) in df.select(
            extract_substrings(F.col("text"), F.col("spans"))
        ).collect()
    ]
    assert actual == [
        [text[span["start"] : span["end"]] for span in spans] for text in texts
    ]


def test_id_ranges_are_balanced_and_start_at_existing_ids(spark):
    ids = [2**62 + 1_001 * n for n in range(800)]
    docs = integers(spark, "doc_id", [(doc_id,) for doc_id in [*ids, None]])
    ranges = IdRanges.fit(docs, 8)
    stats_df = docs.groupBy(ranges.number(F.col("doc_id"))).agg(
        F.min("doc_id"), F.count("doc_id").between(80, 120)
    )
    assert rows_of(stats_df) == [
        (range_index, first_id, True)
        for range_index, first_id in enumerate(ranges.first_ids)
    ]


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [(n, text) for n in range(300) for text in ("text", "same id")]
    )
    labels = integers(
        spark, "doc_id label", [(n, None if n == 0 else int(n > 3)) for n in range(300)]
    )
    sample = rows_of(sample_texts(docs, labels, 20, 2), "label", "doc_id")
    assert [label for label, _ in sample] == [0] * 3 + [1] * 20
    assert (
        rows_of(
            sample_texts(docs.repartition(5), labels.repartition(3), 20, 2),
            "label",
            "doc_id",
        )
        == sample
    )


def test_sample_excludes_least_frequent_labels(spark):
    docs = documents(spark, [(n, "text") for n in range(10)])
    labels = integers(spark, "doc_id label", [(n, min(n // 2, 2)) for n in range(10)])
    assert rows_of(sample_texts(docs, labels, 1, 2), "label") == [(0,), (2,)]


def test_sample_with_constant_label_avoids_cross_join(spark):
    docs = documents(spark, [(n, "text") for n in range(10)])
    sample_df = sample_texts(docs, docs.select("doc_id", F.lit(0).alias("label")), 3)
    assert "NestedLoop" not in get_physical_plan(sample_df) and sample_df.count() == 3


def test_small_single_file_corpus_is_split_for_parallelism(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    docs = read_documents(spark, input_dir)
    assert len(docs.inputFiles()) >= min(spark.sparkContext.defaultParallelism, 8)
    assert rows_of(docs, F.xxhash64("*")) == rows_of(
        read_corpus(spark, input_dir), F.xxhash64("*")
    )
