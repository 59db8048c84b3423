"""Queries that run each corpus operator with production settings on the tables in an input directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a
subset of them, and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Models are trained on
80% of the documents; the rest are flagged ``held_out`` for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, sha2, size

from loanreach.llm.jaccard_join import JaccardJoin
from loanreach.llm.language_id import fit_language_model, identify_languages
from loanreach.llm.mixing import mix_sources
from loanreach.llm.neighbours import build_index, search_index
from loanreach.llm.pieces import encode_texts
from loanreach.llm.quality_ranker import (
    Ranker,
    classify_quality,
    fit_ranker_from_labels,
)
from loanreach.llm.quality_rules import apply_quality_rules
from loanreach.llm.token_counts import length_histogram
from loanreach.llm.toxicity import fit_tagger, mark_spans, tag_toxicity
from loanreach.llm.training import held_out
from loanreach.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one label column as ``(doc_id, label)``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def train_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    return fit_ranker_from_labels(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and report what a context limit of each length would retain."""
    return length_histogram(read_table(spark, data_dir, "documents"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component (four-word shingles, Jaccard >= 0.85)."""
    jaccard_join = JaccardJoin(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return jaccard_join.groups().select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous predictions."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the weighted result of the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), packed=True, decoded=True
    )
    digests = [
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic span count and the offsets of its first span."""
    docs = read_table(spark, data_dir, "documents")
    tagged_df = tag_toxicity(
        docs,
        fit_tagger(mark_spans(docs, read_training_labels(spark, data_dir, "toxic"))),
    )
    return tagged_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("spans").alias("n_spans"),
        *(get("spans", 0)[bound].alias(f"first_{bound}") for bound in ("start", "end")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the read schedule for a data mix 1.5 times the size of the corpus, with sources rebalanced."""
    schedule_df = mix_sources(
        read_table(spark, data_dir, "documents"), columns=["doc_id", "source"]
    )
    return schedule_df.select("document.*", *schedule_df.drop("document").columns)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        materialize(build_index(embeddings)),
        embeddings.where(col("vec_id") % 20 == 0),
        k=20,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. The classifier keeps documents scoring at least 0.3."""
    scored_df = classify_quality(
        read_table(spark, data_dir, "documents"), train_ranker(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )
