"""The whole way from documents to tokens, read back as text."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rookline.llm.bpe import decode


@pytest.fixture(scope="module")
def documents(spark, data_root):
    """Documents, some of them repeated, one without text, and columns named like those that stages work with."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    blank = docs.limit(1).withColumn("text", F.lit(None).cast("string"))
    return docs.unionByName(docs.limit(30)).unionByName(blank).withColumns(
        {name: F.lit("taken") for name in ("copy", "key", "lang_pred", "group_size")})


def test_tokens_read_back_as_the_texts_that_stay(spark, documents, tmp_path, tokenizers_dir):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.where("n_tokens = 0 or n_tokens * 4 != length(ids)").isEmpty()
    texts = decode(tokens, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).select("doc_id", "text")
    assert texts.join(documents, on=["doc_id", "text"], how="left_anti").isEmpty()
    # A text may be drawn more than once, but always as the same document.
    kept = texts.distinct()
    assert 0 < kept.count() == kept.select("text").distinct().count()


def test_no_documents_give_no_tokens(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(tokens.columns)
