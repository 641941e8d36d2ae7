"""Jobs that run each text operator with its production settings on the full corpus in an input directory."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.llm.batches import sizes_to_offsets, get_value_sizes, make_sliced_udf
from sandglass.llm.chat import format_conversations
from sandglass.llm.corpus import (
    is_in_fold,
    read_corpus,
    read_documents,
    resolve_tokenizer_path,
)
from sandglass.llm.divergence import MIN_DOCUMENTS, TOP_TERMS, audit_sources
from sandglass.llm.filter_audit import audit_filters
from sandglass.llm.language import (
    DOCUMENTS_PER_LANGUAGE,
    MAX_MODEL_BYTES,
    LanguageModel,
    identify_languages,
)
from sandglass.llm.markov import CharacterModel
from sandglass.llm.mixing import assign_cyclic_weights, plan_mix
from sandglass.llm.pieces import round_trip_pieces
from sandglass.llm.quality import QualityModel, evaluate_quality
from sandglass.llm.sampling import sample_texts
from sandglass.llm.secret_samples import generate_labelled_tokens
from sandglass.llm.secret_scan import find_secrets
from sandglass.llm.simhash import find_simhash_components
from sandglass.llm.syncmers import fingerprint_documents
from sandglass.llm.text_filters import QUALITY_FLAGS, flag_quality_issues
from sandglass.llm.token_counts import TokenCounter, count_tokens
from sandglass.llm.token_files import write_token_files
from sandglass.llm.toxicity import (
    BYTES_PER_LABEL,
    EXAMPLES_PER_LABEL,
    ToxicityModel,
    score_toxicity,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 4_096

# Maximum number of high-quality documents used to fit the trusted model.
TRUSTED_DOCUMENTS = 50_000

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def fit_quality_model(
    docs: DataFrame, input_dir: str, trusted_documents: int = TRUSTED_DOCUMENTS
) -> QualityModel:
    """Fit a quality model that contrasts the documents marked as good in ``labels`` with all of ``docs``."""
    positive_labels = read_corpus(docs.sparkSession, input_dir, "labels").filter(
        F.col("quality") == 1
    )
    return QualityModel.fit(
        docs,
        sample_texts(
            docs,
            positive_labels.withColumnRenamed("quality", "label"),
            trusted_documents,
        ),
    )


def quality_verdicts(
    spark: SparkSession, input_dir: str, *, trusted_documents: int = TRUSTED_DOCUMENTS
) -> DataFrame:
    """Classify whether each document is suitable for training; see :func:`evaluate_quality` for the columns."""
    docs = read_documents(spark, input_dir)
    return evaluate_quality(docs, fit_quality_model(docs, input_dir, trusted_documents))


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Write the corpus as token files, then read them back to index each document's offset and checksum.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian
    32-bit integers, which a training job can use to verify the data it loads.
    """

    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = sizes_to_offsets(get_value_sizes(id_lists))
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    files = write_token_files(
        read_documents(spark, input_dir), tokenizer_path, END_ID, output_dir
    )
    return (
        files.documents()
        .withColumn(
            "ids_crc32", make_sliced_udf(spark, compute_checksums, "bigint")("ids")
        )
        .drop("ids")
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint each document to detect duplicate passages. Returns ``doc_id``, ``anchors`` and ``fingerprint``."""
    return fingerprint_documents(read_documents(spark, input_dir))


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format conversations as training text with a loss mask; see :func:`format_conversations` for the columns."""
    return format_conversations(read_corpus(spark, input_dir, "conversations"))


def piece_digests(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the results for comparison with other encoders.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the comma-separated decimal ids) and ``decoded_sha256``.
    """
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return round_trip_pieces(read_documents(spark, input_dir), model_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``, a digest of the findings of those
    three patterns; ``spans``, all findings as ``kind:start:end``; and ``n_random``, the model-based finding count.
    An ``assign`` span extends from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    docs = read_documents(spark, input_dir)
    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(
        docs, CharacterModel.fit(generate_labelled_tokens(docs)), with_names=True
    ).select(
        "doc_id",
        *map(count_findings, pattern_kinds),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings("random"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents.

    Returns ``doc_id``, its SimHash in hexadecimal as ``fingerprint``, and ``component_id``, the group's minimum id.
    """
    groups = find_simhash_components(read_documents(spark, input_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer_dir: str = "",
    per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Train a language classifier on a 75% split of the documents, and predict the language of every document.

    Returns ``doc_id``, ``held_out`` (true for the 25% reserved for measuring accuracy), ``lang_pred``
    and ``score``.
    """
    docs = read_documents(spark, input_dir)
    held_out = is_in_fold(2, 4)
    vocabulary_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    model = LanguageModel.fit(
        docs.filter(~held_out), vocabulary_path, per_language, max_model_bytes
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    per_label: int = EXAMPLES_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
) -> DataFrame:
    """Train a toxicity model on an 80% split of the labels, and score every document.

    Returns ``doc_id``, ``held_out`` (true for the 20% reserved for measuring accuracy), ``score``,
    ``predicted`` (1 if ``score >= 0.5``) and ``evidence``, the comma-separated ids of the nearest examples.
    """
    docs = read_documents(spark, input_dir)
    held_out = is_in_fold(0, 5)
    labels = read_corpus(spark, input_dir, "labels").filter(~held_out)
    return score_toxicity(
        docs, ToxicityModel.fit(docs, labels, per_label, bytes_per_label)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(F.col("evidence.doc_id").cast("array<string>"), ",").alias(
            "evidence"
        ),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix that repeats no text more than three times; see :func:`plan_mix` for the columns."""
    docs = read_documents(spark, input_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def source_divergence(
    spark: SparkSession,
    input_dir: str,
    *,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Report source distances and distinctive terms within each language; see :func:`audit_sources` for the columns."""
    return audit_sources(read_documents(spark, input_dir), min_documents, top_terms)


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report removals per source for every ordering of five common filters, to help decide which are worth running.

    In ``filter_order``, A drops short texts, B repetitive texts, C texts with excessive uppercase, D texts with
    symbols and E duplicates. See :func:`audit_filters` for the counts. ``good_lost`` and ``toxic_lost`` count the
    removed documents marked as good or toxic by any row in ``labels``.
    """
    doc_labels = (
        read_corpus(spark, input_dir, "labels")
        .groupBy("doc_id")
        .agg(
            F.some(F.col("quality") == 1).alias("is_good"),
            F.some(F.col("toxic") == 1).alias("is_toxic"),
        )
    )
    flagged_docs = flag_quality_issues(read_documents(spark, input_dir)).join(
        doc_labels, "doc_id", "left"
    )
    fail_conditions = dict(zip("ABCDE", map(F.col, QUALITY_FLAGS), strict=True))
    audit = audit_filters(
        flagged_docs,
        fail_conditions,
        "part",
        {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer_dir: str = "",
    vocabulary: str = PIECE_MODEL,
    context_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's tokens, to size a training run and flag texts that exceed the context window.

    ``vocabulary`` is the filename of a SentencePiece model or a ``.json`` file from the ``tokenizers`` library.
    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    docs = read_documents(spark, input_dir)
    counts = count_tokens(
        docs, TokenCounter.fit(docs, resolve_tokenizer_path(vocabulary, tokenizer_dir))
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > context_tokens)
