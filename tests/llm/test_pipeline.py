import os

import corpus_pipeline
from clipframe.llm.exact_dedup import drop_copies
from clipframe.llm.labelled import labelled_sample
from clipframe.llm.mixing import mix_sources
from clipframe.llm.near_dedup import drop_near_duplicates
from clipframe.llm.quality import score_quality
from clipframe.llm.tokens import count_tokens
from clipframe.llm.toxicity import score_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_stages_keep_documents_and_pack_them(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "start", "length", "sequence_id", "offset", "token_ids"} <= set(pieces.columns)
    packed = pieces.select("doc_id").distinct()
    assert 0.3 * docs.count() < packed.count() < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0


def test_without_labels_no_document_is_rejected(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == docs.count()


def test_columns_named_like_working_ones_come_through(spark, tmp_path):
    columns = ["_text", "_row", "_source", "_Topic", "_text_"]
    rows = [(i, f"a text of some words number {i}", "web", "en", *columns) for i in range(5)]
    spark.createDataFrame(rows, ["doc_id", "text", "source", "lang", *columns]).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    results = [
        count_tokens(docs, TOKENIZER), score_quality(docs, b""), score_toxicity(docs, {"lexicon": {}, "scale": [0, 0, 0], "exceptions": []}),
        drop_copies(docs), drop_near_duplicates(docs), mix_sources(docs, TOKENIZER, keep=1.0),
    ]
    for result in results:
        assert result.select(columns).distinct().collect() == [tuple(columns)] and result.count() == 5


def test_the_labelled_sample_is_bounded_when_identifiers_repeat(spark):
    docs = spark.createDataFrame([(i % 2, "text") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert labelled_sample(docs, labels, "quality", labels.doc_id.isNotNull(), 5).count() == 5
