"""The corpus operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.llm import (
    exact_dedup,
    importance,
    language_model,
    mixing,
    near_dedup,
    near_vectors,
    packing,
    quality,
    repeated_passages,
    spot_signatures,
    tokens,
    toxicity,
    vector_codes,
)
from clipframe.llm.storage import id_remainder, read_corpus

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return tokens.count_tokens(read_corpus(spark, folder).select("doc_id", "text"), tokenizer_path())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_corpus(spark, folder), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text (white space aside) stays."""
    return exact_dedup.group_copies(read_corpus(spark, folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near-duplicates by four-word shingles, and whether it stays."""
    return near_dedup.near_duplicate_groups(read_corpus(spark, folder), width=4).select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never sees the labels of one fold in four."""
    docs, labels = read_corpus(spark, folder), read_corpus(spark, folder, "labels")
    model = quality.fit_quality(docs, labels, id_remainder(4) != 2, metadata=("n_chars",))
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), model, metadata=("n_chars",))
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon that never sees the labels of one fold in five."""
    docs, labels = read_corpus(spark, folder), read_corpus(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels, id_remainder(5) != 0)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model that learns from six folds in seven."""
    scored = language_model.score_texts(read_corpus(spark, folder), learn=id_remainder(7) != 2)
    return scored.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its sampling probability under the target mix and whether it is drawn."""
    mixed = mixing.mix_sources(read_corpus(spark, folder), tokenizer_path())
    return mixed.select("doc_id", "source", "lang", "topic", "probability", "kept")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return spot_signatures.compare_edits(read_corpus(spark, folder))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it lies in passages of 200 bytes that occur elsewhere, and a hash of the rest."""
    cut = repeated_passages.remove_repeats(read_corpus(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter that is drawn by it."""
    return importance.resample(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every usable vector, with its label's error and a checksum of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_corpus(spark, folder, "embeddings"))
    checksum = F.lit(vector_codes.codebook_checksum(books))
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", checksum.alias("codebooks_sha256"))


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, its group of near-duplicates among those with the same label, and whether it stays."""
    return near_vectors.near_vector_groups(read_corpus(spark, folder, "embeddings"))
