"""Jobs that apply each operator to whole tables and summarise its results per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.llm import (
    bpe,
    chat,
    contamination,
    credentials,
    divergence,
    embeddings,
    language,
    lines,
    negatives,
    passages,
    quality,
    simhash,
    toxicity,
)
from writflow.llm.common import held_out, table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from documents that are not held out."""
    documents = table(spark, tables, "documents")
    model = language.train(documents.where(~held_out()), language.read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    found = documents.select("doc_id", held_out().alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without later copies of long line runs, and how many lines it lost."""
    return lines.remove_repeated_runs(table(spark, tables, "documents")).select("doc_id", "n_removed_lines", "text")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents that are not held out."""
    documents = table(spark, tables, "documents")
    model = toxicity.train(documents.where(~held_out()), table(spark, tables, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    documents = table(spark, tables, "documents")
    found = documents.select("doc_id", credentials.find(F.col("text"), credentials.train(documents)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("found", lambda s: s["kind"] != credentials.LEARNED)
    return found.select("doc_id", *map(count, credentials.KINDS), _sha256(listed(fixed)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels."""
    return embeddings.near_vectors(table(spark, tables, "embeddings"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and of which items."""
    found = contamination.contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), _sha256(F.array_join("items", ",")).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    encoded = table(spark, tables, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("tokens"))
    decoded = encoded.select("doc_id", "tokens", bpe.decode(F.col("tokens"), vocabulary).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("tokens").cast("array<string>"), ",")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents that are not held out."""
    stats = quality.document_statistics(table(spark, tables, "documents"))
    labels = table(spark, tables, "labels").select("doc_id", "quality").dropDuplicates(["doc_id"])
    model = quality.train(stats.where(~held_out()).join(labels, "doc_id"))
    scored = stats.select("doc_id", held_out().alias("held_out"), quality.score(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def training_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation that is no snapshot of a longer one, rendered as training text."""
    return chat.render_conversations(table(spark, tables, "conversations"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_word_use(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ from each other in word use, and by which words."""
    return divergence.source_divergence(table(spark, tables, "documents"))


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    Every seventh vector counts under the next label, so that labels and
    directions disagree for some.
    """
    vectors = table(spark, tables, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumns({"label": label, "embedding": negatives.whole_numbers(F.col("embedding"))})
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def documents_without_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in passages it shares, and a digest of the others."""
    found = passages.remove_shared_passages(table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))
