"""From raw documents to token ids: language, exact and near duplicates, mix of sources, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.llm import exact_dedup, language, mixing, near_dedup, word_tokens
from monthcast.llm.storage import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return word_tokens.tokenize_documents(docs, word_tokens.tokenizer_file("word_bpe_49k.json"))


#: Each stage gets what the one before it kept, written and read again. All but the last keep
#: every column as it is; what each does with null texts and repeated rows stands in its operator.
STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every document of the mix with its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
