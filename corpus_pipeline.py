"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept, and all but the last return documents again. ``run`` stores
each stage's result in the shared folder, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.jobs import table, tokenizer_file
from verdant.llm.line_templates import drop_recurring_lines
from verdant.llm.mixing import mix_sources
from verdant.llm.near_duplicates import near_duplicates
from verdant.llm.packing import pack_documents
from verdant.llm.storage import stored
from verdant.llm.toxicity import score_toxicity
from verdant.session import target_partitions

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.3; rows without an id stay."""
    scores = score_toxicity(docs, table(spark, folder, "labels"))
    return docs.join(scores.where("score >= 0.3"), "doc_id", "left_anti").select(COLUMNS)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines whose template an earlier document has."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; rows without an id stay."""
    copies = near_duplicates(docs).where("component_id != doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents in an order that mixes their sources by target weight; rows with one id stay together."""
    places = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.min("slot").alias("slot"), F.min("place").alias("place"))
    order = ["slot", "place", "doc_id"]
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col("id")), "left").repartitionByRange(target_partitions(spark), *order).sortWithinPartitions(*order).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, with their token ids, packed into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_recurring_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
