"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of the session, the documents its predecessor kept, and the folder of tables.
``run`` saves every stage's result below the session's shared checkpoint folder before the next begins.

A null text counts as empty. Rows that repeat a text are copies, of which one stays, whatever their identifiers;
which one is settled by ``doc_id``, then by the order of rows. Columns that no stage knows are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.llm import exact_dedup, mixing, near_dedup, packing, quality
from clipframe.llm.queries import tokenizer_path
from clipframe.llm.storage import read_corpus, saved

METADATA = ("n_chars",)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; all of them if there are no labels to learn from."""
    model = quality.fit_quality(read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels"), F.lit(True), metadata=METADATA)
    if not model:
        return docs
    return quality.score_quality(docs, model, metadata=METADATA).where("predicted = 1").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics get their target weights."""
    return mixing.mix_sources(docs, tokenizer_path()).where("kept").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
