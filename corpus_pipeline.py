"""A training corpus from raw documents: five stages, each written to Parquet and read again.

Every stage takes the session, the documents that the stage before kept, and the
folder of the tables. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.llm import bpe, contamination, language, lines, simhash
from writflow.llm.common import checkpointed, held_out, small, table
from writflow.llm.queries import tokenizer_file
from writflow.session import new_scratch_dir


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is among `keys`; rows without a doc_id stay."""
    gone = checkpointed(keys.select(F.col("doc_id").alias("_gone")).where("_gone IS NOT NULL").distinct())
    return docs.join(small(gone), F.col("doc_id") == F.col("_gone"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter.

    This also holds for documents without language labels, from which no language can be learned.
    """
    vocabulary = language.read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    model = language.train(docs.where(~held_out()), vocabulary)
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    return docs.where(language.predict(F.col("text"), model)["lang"] != language.UNDETERMINED)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of long line runs; drop documents that consisted of nothing else.

    `n_chars` is the length of the new text where the text has changed.
    """
    edited = lines.remove_repeated_runs(docs, removed="_removed")
    changed = F.col("_removed") > 0
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return edited.where(~changed | (F.trim("text") != "")).withColumn("n_chars", length).select(*docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Rows that repeat a doc_id stay or go together.
    """
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies inside benchmark passages."""
    found = contamination.contamination(docs, table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(contamination.is_contaminated(F.col("n_words"), F.col("n_hit"))))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    vocabulary = bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    encoded = docs.select("doc_id", bpe.encode_checked(F.col("text"), vocabulary).alias("found"))
    return encoded.select("doc_id", "found.tokens", F.size("found.tokens").alias("n_tokens"), "found.exact")


STAGES = [
    ("known_language", known_language),
    ("unique_lines", unique_lines),
    ("unique_documents", unique_documents),
    ("uncontaminated", uncontaminated),
    ("tokenised", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir` and return the tokenised corpus."""
    docs, folder = table(spark, sf_dir, "documents"), new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
