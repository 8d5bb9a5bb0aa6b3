"""Jobs over a folder of corpus tables: each reads whole tables and applies one operator to them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from verdant.llm.alignment import align_tokenizers
from verdant.llm.language import document_languages
from verdant.llm.line_templates import drop_recurring_lines
from verdant.llm.mixing import mix_sources
from verdant.llm.near_duplicates import near_duplicates
from verdant.llm.neighbours import nearest_neighbours
from verdant.llm.packing import pack_documents
from verdant.llm.personal_data import personal_data_summary
from verdant.llm.quality_ranking import quality_scores
from verdant.llm.quality_rules import quality_rule_report
from verdant.llm.toxicity import toxicity_scores
from verdant.llm.vector_copies import near_equal_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer definition, by default the one that packing uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(), with_ids=False)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=90)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training order in which large sources weigh less than their size."""
    return mix_sources(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality scores of all documents."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learned toxicity scores of all documents."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return document_languages(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data_summary(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the rules' verdict for every document."""
    return quality_rule_report(table(spark, folder, "documents"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that others have already brought."""
    return drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer correspond in every document."""
    return align_tokenizers(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly equal."""
    return near_equal_vectors(table(spark, folder, "embeddings"))
