"""From raw documents to training tokens.

Documents in no known language go, then exact copies, then near copies.  What is left is mixed so that large sources
weigh less than their size, and encoded.  Every stage's result is a Parquet table, from which the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.bpe import encode
from rookline.llm.exact import drop_copies
from rookline.llm.language import keep_identified
from rookline.llm.mixing import mix_sources
from rookline.llm.near import drop_near_copies
from rookline.llm.tables import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known."""
    return keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in random order, each as often as its source's weight asks for."""
    return mix_sources(docs).drop("copy")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids instead of their text."""
    encoded = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [("language", identify_language), ("exact copies", drop_exact_copies), ("near copies", drop_near_duplicates),
          ("mix", mix), ("tokens", to_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
